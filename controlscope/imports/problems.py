"""Recurring error patterns and error spikes in the build log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, unix_date

from controlscope.functions.logs import is_problem, message_signature
from controlscope.functions.text import folded
from controlscope.sources.tables import Tables


def summarize_error_signatures(log: DataFrame) -> DataFrame:
    """Count error lines and affected runs by type and signature, with first and last seen times."""
    return (
        log.filter(is_problem())
        .groupBy(*folded("log_type"), message_signature().alias("signature"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("fk_htr_id").alias("run_count"),
            F.min("log_date").alias("first_seen"),
            F.max("log_date").alias("last_seen"),
        )
    )


def find_error_spike_days(
    log: DataFrame, lookback_days: int = 28, factor: int = 2, min_count: int = 5
) -> DataFrame:
    """Return the days on which a module's error count spiked and was at least ``min_count``.

    A spike exceeds ``factor`` times the module's daily mean over the previous ``lookback_days``,
    including days with no errors.
    """
    daily_counts = (
        log.filter(is_problem() & col("log_date").isNotNull())
        .groupBy(*folded("log_module"), col("log_date").cast("date").alias("log_day"))
        .agg(count("*").alias("line_count"))
    )
    # Each window partition has only one row per day.
    window = Window.partitionBy("log_module").orderBy(unix_date("log_day"))
    lookback_window = window.rangeBetween(-lookback_days, -1)
    line_count = col("line_count")
    return daily_counts.withColumn(
        "prior_count", coalesce(F.sum(line_count).over(lookback_window), lit(0))
    ).filter(
        (line_count >= min_count)
        & (line_count * lookback_days > col("prior_count") * factor)
    )


def run_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all non-INFO log lines by message pattern."""
    return summarize_error_signatures(Tables(spark, data_dir)["build_log"])


def run_error_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a module's error count spiked relative to the previous four weeks."""
    return find_error_spike_days(Tables(spark, data_dir)["build_log"])
