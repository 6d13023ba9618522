"""Finding status reports: latest status, changes over time, and status across fiscal years.

A finding's latest review is the maximum (date, id, status) struct. Computing it as an aggregate
allows partial aggregation: each input partition emits one row per finding before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    struct,
    try_divide,
    when,
)

from controlscope.functions.actions import (
    ANOMALY_CONFIRMED,
    FINDING_KEY,
    JUSTIFIED,
    RECORD_AND_CONTROL,
    REVIEW_ORDER,
    YEAR_AND_COMPANY,
    finding_columns,
    is_review,
)
from controlscope.functions.text import folded
from controlscope.functions.times import months_before, timestamp_ntz_literal
from controlscope.settings import REPORTING_TIME
from controlscope.sources.tables import Tables


def _last_review(condition: Column | None = None) -> Column:
    review = struct(*REVIEW_ORDER)
    return F.max(review if condition is None else when(condition, review))


def build_status_rollup(actions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count reviewed findings by latest status, with subtotals.

    Level 0 is per database, company and status, 1 per database and company, 2 per database, and 3
    is the grand total.
    """
    counts = (
        actions.filter(is_review())
        .groupBy(*YEAR_AND_COMPANY, *finding_columns())
        .agg(_last_review()["ccs_status"].alias("ccs_status"))
        .rollup(*YEAR_AND_COMPANY, "ccs_status")
        .agg(
            bit_count(grouping_id()).alias("rollup_level"), count("*").alias("findings")
        )
    )
    return counts.join(statuses, col("ccs_status") == col("csa_id"), "left").select(
        "rollup_level", *YEAR_AND_COMPANY, "ccs_status", "csa_status", "findings"
    )


def find_status_changes(
    actions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return findings whose status as of ``end`` is ``new`` or has ``changed`` since ``start``."""
    date = col("ccs_date")
    return (
        actions.filter(is_review() & (date <= timestamp_ntz_literal(end)))
        .groupBy(*finding_columns())
        .agg(
            _last_review(date <= timestamp_ntz_literal(start)).alias("old"),
            _last_review().alias("new"),
        )
        .filter(~col("new.ccs_status").eqNullSafe(col("old.ccs_status")))
        .select(
            *FINDING_KEY,
            col("old.ccs_status").alias("old_status"),
            col("new.ccs_status").alias("new_status"),
            when(col("old").isNull(), "new").otherwise("changed").alias("change_type"),
            col("new.ccs_date").alias("last_date"),
        )
    )


def get_latest_status_across_years(actions: DataFrame) -> DataFrame:
    """Return findings reviewed in multiple fiscal years, with their latest review overall."""
    latest_per_year = (
        actions.filter(is_review())
        .groupBy(
            *folded(*RECORD_AND_CONTROL), "schema_name", "table_name", "database_name"
        )
        .agg(_last_review().alias("review"))
    )
    return (
        latest_per_year.groupBy("schema_name", "table_name", *RECORD_AND_CONTROL)
        .agg(
            count("*").alias("year_count"),
            F.min("database_name").alias("first_database"),
            F.max("database_name").alias("last_database"),
            F.max("review")["ccs_date"].alias("last_date"),
            F.max("review")["ccs_status"].alias("last_status"),
        )
        .filter(col("year_count") > 1)
    )


def compute_control_yield(actions: DataFrame) -> DataFrame:
    """Count findings by latest review outcome per company and control, across all years.

    ``confirmed_share`` is the fraction of closed findings confirmed as anomalies. A control with
    many findings and a share near zero produces mostly false positives.
    """
    outcome = col("outcome")
    confirmed = col("confirmed")
    return (
        actions.groupBy(*finding_columns(), "schema_name")
        .agg(_last_review(is_review())["ccs_status"].alias("outcome"))
        .groupBy("schema_name", "ccs_ccm_code", "ccs_ccm_name")
        .agg(
            count("*").alias("findings"),
            count_if(outcome.isNull()).alias("unreviewed"),
            count_if(outcome == JUSTIFIED).alias("justified"),
            count_if(outcome == ANOMALY_CONFIRMED).alias("confirmed"),
        )
        .withColumn(
            "confirmed_share", try_divide(confirmed, confirmed + col("justified"))
        )
    )


def run_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by latest status per fiscal year and company for management reporting."""
    tables = Tables(spark, data_dir)
    return build_status_rollup(tables["ccs_actions"], tables["ccm_statuses"])


def run_status_changes_between_runs(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME, months: int = 3
) -> DataFrame:
    """List findings whose status was first set or changed in the last ``months`` months."""
    return find_status_changes(
        Tables(spark, data_dir)["ccs_actions"], months_before(now, months), now
    )


def run_latest_status_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track findings that recur across fiscal years, which the yearly reports treat separately."""
    return get_latest_status_across_years(Tables(spark, data_dir)["ccs_actions"])


def run_control_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which controls detect real anomalies and which only produce false positives."""
    return compute_control_yield(Tables(spark, data_dir)["ccs_actions"])
