"""Import run health metrics and detection of overlapping runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    min_by,
    percentile_approx,
    posexplode,
    when,
)

from controlscope.functions.logs import is_problem
from controlscope.functions.text import fold, folded
from controlscope.functions.times import seconds_between
from controlscope.operators.sequences import Sequences
from controlscope.sources.tables import Tables

TARGET_KEY = ("htr_idsyst_target", "htr_mandant_target")

# Sort order for events with the same timestamp: run ends, pre-start probes, then run starts.
ENDS, LOOKS, STARTS = range(3)


def summarize_import_run_health(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each run's log line count, problem count, first problem and elapsed time.

    The log is aggregated before the join, so a run with a very large log cannot skew it.
    """
    problem_id = when(is_problem(), col("log_id"))
    log_stats = log.groupBy(col("fk_htr_id").alias("htr_id")).agg(
        count("*").alias("line_count"),
        count(problem_id).alias("problem_count"),
        F.min(problem_id).alias("first_problem_id"),
        min_by("log_message", problem_id).alias("first_problem_message"),
    )
    start = col("htr_date_start")
    end = col("htr_date_end")
    elapsed = when(end >= start, seconds_between(start, end).cast("double"))
    return (
        runs.join(log_stats, "htr_id", "left")
        .select(*log_stats.columns, elapsed.alias("elapsed_seconds"))
        .fillna(0, ["line_count", "problem_count"])
    )


def find_overlapping_import_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that overlap other runs on the same system and client.

    Runs that only share an endpoint do not overlap. Overlaps are counted without enumerating pairs:
    a run overlaps the runs that started before its end, minus those that had ended by its start.
    Both counts are running totals over the target's timeline.
    """
    start = col("htr_date_start")
    end = col("htr_date_end")
    event_type = col("kind")
    events = (
        runs.filter(start < end)
        .dropna(subset=TARGET_KEY)
        .select(*folded(*TARGET_KEY), "htr_id", posexplode(array(end, start, start)))
        .withColumnsRenamed({"pos": "kind", "col": "time"})
    )
    timeline = Sequences(events, TARGET_KEY, ["time", "kind", "htr_id"]).running_totals(
        started=(event_type == STARTS).cast("long"),
        ended=(event_type == ENDS).cast("long"),
    )

    def running_total_at(col_name: str, event: int) -> Column:
        return F.max(when(event_type == event, col(col_name)))

    return (
        timeline.groupBy("htr_id")
        .agg(
            (
                running_total_at("started", ENDS) - running_total_at("ended", LOOKS) - 1
            ).alias("overlap_count"),
            (
                running_total_at("started", LOOKS) - running_total_at("ended", LOOKS)
            ).alias("earlier_count"),
        )
        .filter(col("overlap_count") > 0)
    )


def estimate_import_time_quantiles(
    runs: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 import seconds per system, with rank error <= n / ``accuracy``."""
    quantiles = percentile_approx("htr_time_import", [0.5, 0.95, 0.99], accuracy)
    return (
        runs.filter(col("htr_time_import").isNotNull())
        .groupBy(fold("htr_idsyst_target").alias("system_name"))
        .agg(
            count("*").alias("run_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))),
        )
    )


def run_import_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the log of each import run."""
    tables = Tables(spark, data_dir)
    return summarize_import_run_health(tables["import_runs"], tables["build_log"])


def run_overlapping_import_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the imports that ran concurrently against the same system and client."""
    return find_overlapping_import_runs(Tables(spark, data_dir)["import_runs"])


def run_approx_import_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of import time per source system."""
    return estimate_import_time_quantiles(Tables(spark, data_dir)["import_runs"])
