"""Calendar table lookups implemented with equi-joins instead of range joins.

The calendar has one row per ``calendar_date`` and may have gaps. With running totals over its days,
counting the days in a range is the difference of two lookups. Spark broadcasts the totals after
checking their size, so the other table is not shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.functions.columns import (
    ColumnLike,
    all_not_null,
    as_column,
    default_if_null,
)
from ambulytics.functions.dates import truncate_to_day

INCLUSIVE = "inc"
EXCLUSIVE = "exc"
Mode = Column | str | None

# The unpartitioned window is safe because it holds only one row per day.
_RUNNING_TOTALS_SQL = """
    SELECT day, if(day = calendar_date, before, through) AS before, through
    FROM (
      SELECT calendar_date,
             coalesce(lead(calendar_date) OVER (ORDER BY calendar_date) - 1, calendar_date + 1) AS until,
             struct(count(*) OVER earlier AS days,
                    count(isbusinessday) OVER earlier AS flagged_days,
                    count_if(isbusinessday) OVER earlier AS business_days) AS before,
             struct(count(*) OVER so_far AS days,
                    count(isbusinessday) OVER so_far AS flagged_days,
                    count_if(isbusinessday) OVER so_far AS business_days) AS through
      FROM {dim_date}
      WINDOW earlier AS (ORDER BY calendar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             so_far AS (ORDER BY calendar_date ROWS UNBOUNDED PRECEDING))
    LATERAL VIEW explode(sequence(calendar_date, until)) AS day
"""

_COUNTS_TYPE = "STRUCT<days: BIGINT, flagged_days: BIGINT, business_days: BIGINT>"

# The correlated subquery uses only an equality predicate, so Spark plans it as a hash join.
_SQL_FUNCTIONS = (
    """{db}calendar_counts_on(wanted DATE) RETURNS {counts}
    RETURN (SELECT max(through) FROM {db}calendar_totals WHERE day = wanted)
    """,
    """{db}calendar_counts_through(moment TIMESTAMP_NTZ) RETURNS {counts}
    RETURN {db}calendar_counts_on(least(date(moment), (SELECT max(day) FROM {db}calendar_totals)))
    """,
    """{db}business_days_gained(opening {counts}, closing {counts}) RETURNS INT
    RETURN CASE WHEN closing.flagged_days > zeroifnull(opening.flagged_days)
                THEN int(closing.business_days - zeroifnull(opening.business_days)) END
    """,
    """{db}business_days(start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, mode STRING DEFAULT NULL)
    RETURNS INT
    RETURN CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL
                 AND lower(left(ifnull(mode, 'inc'), 3)) IN ('inc', 'exc')
           THEN {db}business_days_gained(
               {db}calendar_counts_through(start_time - INTERVAL 1 MICROSECOND),
               {db}calendar_counts_through(
                   if(lower(left(mode, 3)) = 'exc', end_time - INTERVAL 1 MICROSECOND, end_time)))
           END
    """,
)


def with_calendar(
    df: DataFrame,
    dim_date: DataFrame,
    date_col: str,
    *columns: ColumnLike,
    how: str = "inner",
) -> DataFrame:
    """Add calendar columns for ``date_col``. The default inner join drops dates not in the calendar."""
    return df.join(
        dim_date.select(F.col("calendar_date").alias(date_col), *columns), date_col, how
    )


def calendar_totals(dim_date: DataFrame) -> DataFrame:
    """Return running counts ``before`` and ``through`` each ``day`` in the calendar's range and the next day.

    ``days`` counts calendar rows, ``flagged_days`` those with a non-null business-day flag and
    ``business_days`` those where the flag is true.
    """
    return dim_date.sparkSession.sql(_RUNNING_TOTALS_SQL, dim_date=dim_date)


def business_days_between(
    df: DataFrame,
    dim_date: DataFrame,
    start: ColumnLike,
    end: ColumnLike,
    **modes: Mode,
) -> DataFrame:
    """Count the business days whose midnight falls between ``start`` and ``end``, once per keyword.

    The bounds are dates or timezone-naive timestamps, so a 09:00 start excludes that day. Each keyword
    maps an output column name to its mode, a literal or a column. The first three letters of the mode,
    case-insensitive, determine whether a midnight equal to ``end`` is included (``inc``, or a null
    mode) or excluded (``exc``). The count is null for any other mode, for a null bound, and for a
    range with no non-null business-day flag.
    """
    counts = []
    for name, mode in modes.items():
        normalized_mode = default_if_null(
            F.lower(F.substring(F.lit(mode), 1, 3)), INCLUSIVE
        )
        end_counts = F.when(normalized_mode == INCLUSIVE, F.col("_inclusive")).when(
            normalized_mode == EXCLUSIVE, F.col("_exclusive")
        )
        count = F.when(
            _count_delta(end_counts, "flagged_days") > 0,
            _count_delta(end_counts, "business_days"),
        )
        counts.append(count.cast("int").alias(name))
    return _with_boundary_counts(df, dim_date, start, end).select(*df.columns, *counts)


def add_business_days_elapsed(
    df: DataFrame,
    dim_date: DataFrame,
    start: ColumnLike,
    end: ColumnLike,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the business days from ``start`` to ``end`` (exclusive), defaulting to 0."""
    return business_days_between(
        df, dim_date, start, end, **{output_col: EXCLUSIVE}
    ).fillna({output_col: 0})


def register_business_days(dim_date: DataFrame) -> None:
    """Register ``business_days(start, end[, mode])`` as a temporary SQL function in the session.

    Spark does not allow SQL UDFs directly in ``ORDER BY``; sort by an alias instead.
    """
    calendar_totals(dim_date).createOrReplaceTempView("calendar_totals")
    for template in _SQL_FUNCTIONS:
        definition = template.format(db="", counts=_COUNTS_TYPE)
        dim_date.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def define_business_days(spark: SparkSession, database: str) -> None:
    """Create ``business_days`` as a persistent SQL function in a database that contains ``dim_date``."""
    totals_sql = _RUNNING_TOTALS_SQL.format(dim_date=f"{database}.dim_date")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.calendar_totals AS {totals_sql}")
    for template in _SQL_FUNCTIONS:
        definition = template.format(db=f"{database}.", counts=_COUNTS_TYPE)
        spark.sql(f"CREATE OR REPLACE FUNCTION {definition}")


def expand_intervals(
    df: DataFrame, dim_date: DataFrame, start: ColumnLike, end: ColumnLike
) -> DataFrame:
    """Explode each row into one row per ``calendar_date`` from ``start`` to ``end``, inclusive.

    A row whose interval contains no calendar day is kept once, with a null date. The calendar bounds
    the fan-out, even for extreme dates.
    """
    last_index = F.col("_inclusive.days")
    num_days = _count_delta(F.col("_inclusive"), "days")
    day_index = F.row_number().over(Window.orderBy("calendar_date")).cast("long")
    return (
        _with_boundary_counts(df, dim_date, start, end)
        .withColumn(
            "_nth",
            F.explode_outer(
                F.when(num_days > 0, F.sequence(last_index - num_days + 1, last_index))
            ),
        )
        .join(dim_date.select(day_index.alias("_nth"), "calendar_date"), "_nth", "left")
        .select(*df.columns, "calendar_date")
    )


def _with_boundary_counts(
    df: DataFrame, dim_date: DataFrame, start: ColumnLike, end: ColumnLike
) -> DataFrame:
    """Add the calendar's running counts at the start of a range and at its inclusive and exclusive ends."""
    totals = calendar_totals(dim_date)
    day_after_calendar = dim_date.agg(F.max("calendar_date") + 1).scalar()
    counts_before = {}
    for side, bound in (("_start", as_column(start)), ("_end", as_column(end))):
        lookup = totals.toDF(side, f"{side}_before", f"{side}_through")
        df = df.withColumn(
            side, F.least(truncate_to_day(bound), day_after_calendar)
        ).join(lookup, side, "left")
        after_midnight = F.when(
            bound > truncate_to_day(bound), F.col(f"{side}_through")
        )
        counts_before[side] = after_midnight.otherwise(F.col(f"{side}_before"))
    is_bounded = all_not_null(start, end)
    return df.withColumns(
        {
            "_opening": counts_before["_start"],
            "_inclusive": F.when(is_bounded, F.col("_end_through")),
            "_exclusive": F.when(is_bounded, counts_before["_end"]),
        }
    )


def _count_delta(end_counts: Column, count: str) -> Column:
    """Return the increase in a running count over the range. A start before the calendar counts as 0."""
    return end_counts[count] - default_if_null(F.col("_opening")[count])
