"""Review backlog and turnaround metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    every,
    lead,
    lit,
    make_ym_interval,
    posexplode,
    sequence,
    trunc,
    when,
)

from controlscope.functions.actions import (
    FINDING_KEY,
    YEAR_AND_COMPANY,
    finding_columns,
    is_closing,
    is_placeholder,
)
from controlscope.functions.times import hours_between, year_month
from controlscope.operators.quantiles import exact_quantiles
from controlscope.operators.responses import first_responses
from controlscope.settings import REPORTING_TIME
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import materialize


def find_unreviewed_findings(actions: DataFrame, now: datetime) -> DataFrame:
    """Return findings that have only placeholder actions, with their age in calendar days."""
    return (
        actions.groupBy(*finding_columns())
        .agg(
            every(is_placeholder()).alias("untouched"),
            count("*").alias("times_flagged"),
            F.min("ccs_date").alias("first_flagged"),
        )
        .filter("untouched")
        .drop("untouched")
        .withColumn(
            "age_days", date_diff(lit(now.date()), col("first_flagged").cast("date"))
        )
    )


def compute_review_turnaround(actions: DataFrame) -> DataFrame:
    """Compute exact quantiles of hours from first flag to first review per database and company.

    Only actions at or after the flag count as its review; findings never flagged are ignored.
    """
    events = actions.filter(col("ccs_date").isNotNull()).select(
        *YEAR_AND_COMPANY,
        *finding_columns(),
        "ccs_date",
        is_placeholder().alias("is_flag")
    )
    flagged = first_responses(
        events, [*YEAR_AND_COMPANY, *FINDING_KEY], "ccs_date", "is_flag"
    )
    hours = hours_between(col("triggered_at"), col("responded_at"))
    durations = materialize(flagged.select(*YEAR_AND_COMPANY, hours.alias("hours")))
    counts = durations.groupBy(*YEAR_AND_COMPANY).agg(
        count("*").alias("flagged"), count("hours").alias("reviewed")
    )
    quantiles = exact_quantiles(
        durations, YEAR_AND_COMPANY, "hours", median_hours=0.5, p90_hours=0.9
    )
    return counts.join(quantiles, list(YEAR_AND_COMPANY), "left")


def compute_monthly_backlog(actions: DataFrame) -> DataFrame:
    """Count opened, closed and still-open findings per company and month, filling month gaps.

    A finding opens at its earliest action and closes at its earliest closing action.
    """
    lifecycles = (
        actions.filter(col("ccs_date").isNotNull())
        .groupBy("schema_name", *finding_columns())
        .agg(
            F.min("ccs_date").alias("opened"),
            F.min(when(is_closing(), col("ccs_date"))).alias("closed"),
        )
    )
    monthly_counts = (
        lifecycles.unpivot("schema_name", ["opened", "closed"], "event", "time")
        .filter(col("time").isNotNull())
        .groupBy("schema_name", trunc(col("time").cast("date"), "month").alias("month"))
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
    )
    # The window has only one row per month. Forward-fill the backlog into months with no events.
    window = Window.partitionBy("schema_name").orderBy("month")
    fill_end = coalesce(add_months(lead("month").over(window), -1), "month")
    month_range = sequence("month", fill_end, make_ym_interval(months=lit(1)))
    backlog = F.sum(col("opened") - col("closed")).over(window)
    has_events = col("offset") == 0
    return (
        monthly_counts.withColumns({"backlog": backlog, "covered": month_range})
        .select("*", posexplode("covered").alias("offset", "shown"))
        .select(
            "schema_name",
            year_month(col("shown")).alias("year_month"),
            when(has_events, col("opened")).otherwise(0).alias("opened"),
            when(has_events, col("closed")).otherwise(0).alias("closed"),
            "backlog",
        )
    )


def run_unreviewed_findings(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """List unreviewed findings, which the reports omit because they filter out placeholders."""
    return find_unreviewed_findings(Tables(spark, data_dir)["ccs_actions"], now)


def run_review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to first review for flagged findings."""
    return compute_review_turnaround(Tables(spark, data_dir)["ccs_actions"])


def run_monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's monthly backlog of open findings."""
    return compute_monthly_backlog(Tables(spark, data_dir)["ccs_actions"])
