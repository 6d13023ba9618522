"""Reproducible sampling of closed findings for auditors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, count, lit, sha1

from controlscope.functions.actions import (
    FINDING_KEY,
    YEAR_AND_COMPANY,
    finding_columns,
    is_closing,
)
from controlscope.operators.ranking import top_n_per_group
from controlscope.sources.tables import Tables


def draw_audit_sample(actions: DataFrame, seed: str, size: int) -> DataFrame:
    """Sample the ``size`` closed findings with the lowest hashes per database and company.

    The hash (``ticket``) is the SHA-1 of the seed and the finding key, so it is independent of
    the finding's action count and of the physical data layout.
    """
    key_parts = [coalesce(name, lit("NULL")) for name in FINDING_KEY]
    closed = (
        actions.filter(is_closing())
        .select(*YEAR_AND_COMPANY, *finding_columns())
        .distinct()
    )
    hashed = closed.withColumn("ticket", sha1(concat_ws(":", lit(seed), *key_parts)))
    sample = top_n_per_group(
        hashed, YEAR_AND_COMPANY, ["ticket", *FINDING_KEY], size, "draw_no"
    )
    population_sizes = closed.groupBy(*YEAR_AND_COMPANY).agg(
        count("*").alias("population")
    )
    return sample.join(population_sizes, list(YEAR_AND_COMPANY)).select(
        *YEAR_AND_COMPANY, "draw_no", *FINDING_KEY, "ticket", "population"
    )


def run_audit_sample(
    spark: SparkSession, data_dir: str, seed: str = "audit2024", size: int = 25
) -> DataFrame:
    """Sample closed findings per fiscal year and company for auditors to retest."""
    return draw_audit_sample(Tables(spark, data_dir)["ccs_actions"], seed, size)
