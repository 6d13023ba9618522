"""Status history and status transitions of findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from controlscope.functions.actions import (
    FINDING_KEY,
    REVIEW_ORDER,
    finding_columns,
    is_closing,
    is_review,
)
from controlscope.functions.times import hours_between, seconds_between
from controlscope.operators.sequences import Sequences
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import materialize


def build_status_periods(actions: DataFrame) -> DataFrame:
    """Collapse consecutive reviews with the same status into periods, numbered per finding.

    Each period ends when the next one starts; ``valid_to`` is null for a finding's last period.
    """
    reviews = materialize(
        actions.filter(is_review()).select(*finding_columns(), *REVIEW_ORDER)
    )
    is_period_end = ~col("next.ccs_status").eqNullSafe(col("ccs_status"))
    end_flag = is_period_end.cast("long")
    return (
        Sequences(reviews, FINDING_KEY, REVIEW_ORDER)
        .running_totals(periods_ended=end_flag)
        .groupBy(
            *FINDING_KEY,
            (col("periods_ended") - end_flag + 1).alias("period_no"),
            "ccs_status"
        )
        .agg(
            F.min("ccs_date").alias("valid_from"),
            F.max(when(is_period_end, col("next.ccs_date"))).alias("valid_to"),
            F.sum("copies").alias("review_count"),
        )
    )


def summarize_status_transitions(actions: DataFrame) -> DataFrame:
    """Compute the count and mean duration in hours of each status transition per company.

    Reviews are deduplicated by date, id and status. Transitions to the same status are included.
    """
    reviews = actions.filter(is_review()).select(
        "schema_name", *finding_columns(), *REVIEW_ORDER
    )
    seconds = F.sum(seconds_between(col("ccs_date"), col("next.ccs_date"))).cast(
        "double"
    )
    return (
        Sequences(reviews, ["schema_name", *FINDING_KEY], REVIEW_ORDER)
        .steps()
        .filter(col("next").isNotNull())
        .groupBy(
            "schema_name",
            col("ccs_status").alias("from_status"),
            col("next.ccs_status").alias("to_status"),
        )
        .agg(
            count("*").alias("moves"), (seconds / count("*") / 3600).alias("mean_hours")
        )
    )


def find_reopened_findings(actions: DataFrame) -> DataFrame:
    """Return reopened findings with their reopen count, last reopen time and shortest closure."""
    reviews = actions.filter(is_review()).select(
        *finding_columns(), *REVIEW_ORDER, is_closing().alias("closes")
    )
    closed_hours = hours_between(col("ccs_date"), col("next.ccs_date"))
    return (
        Sequences(reviews, FINDING_KEY, [*REVIEW_ORDER, "closes"])
        .steps()
        .filter(col("closes") & ~col("next.closes"))
        .groupBy(*FINDING_KEY)
        .agg(
            count("*").alias("reopenings"),
            F.max("next.ccs_date").alias("last_reopened"),
            F.min(closed_hours).alias("shortest_closed_hours"),
        )
    )


def run_finding_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each finding's status periods from the action log."""
    return build_status_periods(Tables(spark, data_dir)["ccs_actions"])


def run_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status transition counts and durations per company."""
    return summarize_status_transitions(Tables(spark, data_dir)["ccs_actions"])


def run_reopened_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reopened findings, which the backlog still counts as closed."""
    return find_reopened_findings(Tables(spark, data_dir)["ccs_actions"])
