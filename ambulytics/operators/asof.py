"""As-of joins to the next or previous event relative to a date."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, all_not_null, as_column
from ambulytics.functions.windows import cumulative_window
from ambulytics.operators.skew import skew_join


def filter_events_after(
    events: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    date_col: str,
    anchor_col: str,
) -> DataFrame:
    """Return the events dated strictly after their key's anchor, with ``anchor_col`` added.

    ``anchors`` must have one row per key.
    """
    joined = skew_join(events, anchors.select(*keys, anchor_col), keys)
    return joined.filter(F.col(date_col) > F.col(anchor_col))


def add_first_event_after(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    anchor_col: str,
    date_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the ``order`` columns of the first event after each key's single anchor, or nulls if none.

    Events are pre-aggregated to one row per key and day before the join, which limits skew.
    """
    first_event = F.min(F.struct(*order)).alias("_event")
    daily_events = events.groupBy(
        *[F.col(key).alias(f"_{key}") for key in (*keys, date_col)]
    ).agg(first_event)
    join_condition = [
        *[F.col(key) == F.col(f"_{key}") for key in keys],
        F.col(f"_{date_col}") > F.col(anchor_col),
    ]
    return (
        anchors.join(daily_events, join_condition, "left")
        .groupBy(anchors.columns)
        .agg(F.min("_event").alias("_event"))
        .select(*anchors.columns, "_event.*")
    )


def find_next_event_by_day(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    event: ColumnLike,
) -> DataFrame:
    """Return the minimum ``event`` on any later day for each distinct key and date in ``queries``.

    Both inputs must have ``date_col``. To get the nearest event, pass the date, or a struct starting
    with it, as ``event``. The result has the keys, the date and an ``event`` column, null if none exists.
    """
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(date_col))
    later_days = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    return _asof_lookup_by_day(
        queries, events, [*keys, date_col], event, F.min, later_days
    )


def find_last_event_by_day(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    event: ColumnLike,
) -> DataFrame:
    """Like ``find_next_event_by_day``, but return the maximum ``event`` on or before each date."""
    return _asof_lookup_by_day(
        queries,
        events,
        [*keys, date_col],
        event,
        F.max,
        cumulative_window(keys, [date_col]),
    )


def _asof_lookup_by_day(
    queries: DataFrame,
    events: DataFrame,
    grain: Sequence[str],
    event: ColumnLike,
    agg_func: Callable[[str], Column],
    window: WindowSpec,
) -> DataFrame:
    """Aggregate ``event`` over ``window`` for each queried key and day.

    Both inputs are first reduced to one row per key and day, which bounds the window partition size.
    """
    query_rows = queries.select(*grain, F.lit(True).alias("_asked"))
    event_rows = events.filter(all_not_null(*grain)).select(
        *grain, as_column(event).alias("event")
    )
    return (
        query_rows.unionByName(event_rows, allowMissingColumns=True)
        .groupBy(*grain)
        .agg(F.bool_or("_asked").alias("_asked"), agg_func("event").alias("event"))
        .withColumn("event", agg_func("event").over(window))
        .filter("_asked")
        .drop("_asked")
    )
