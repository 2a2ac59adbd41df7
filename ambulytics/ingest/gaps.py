"""Detect days on which a daily feed was not loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE
from ambulytics.operators.calendars import with_calendar
from ambulytics.sources.warehouse import read_tables


def missed_load_days(
    file_log: DataFrame, landing: DataFrame, dim_date: DataFrame, as_of: date
) -> DataFrame:
    """Return the calendar days with no load for each feed, from its first load through ``as_of``.

    The feed name is the file name without its ``_<eight digits>.txt`` suffix. ``landing_rows``
    counts the rows extracted on the missed day, which shows whether the data arrived another way.
    """
    feed_name = F.regexp_replace("file_name", r"_[0-9]{8}\.txt\z", "").alias("feed")
    last_load = F.col("last_load_date")
    next_load = F.col("next_load_date")
    gap_end = F.least(next_load - 1, F.lit(as_of))
    missed_days = (
        file_log.select(feed_name, F.col("import_date").alias("last_load_date"))
        .distinct()
        .withColumn(
            "next_load_date",
            F.lead(last_load).over(Window.partitionBy("feed").orderBy(last_load)),
        )
        .filter(last_load < gap_end)
        .withColumn("missed_date", F.explode(F.sequence(last_load + 1, gap_end)))
    )
    landing_counts = landing.groupBy(
        F.col("data_import_date").alias("missed_date")
    ).count()
    return (
        with_calendar(missed_days, dim_date, "missed_date")
        .join(landing_counts, "missed_date", "left")
        .select(
            "feed",
            "missed_date",
            last_load,
            next_load,
            F.zeroifnull("count").alias("landing_rows"),
        )
    )


def run_missed_load_days(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List the days on which a daily feed was not loaded."""
    tables = read_tables(
        spark, warehouse, "etl_file_log", "appointment_raw", "dim_date"
    )
    return missed_load_days(*tables, as_of)
