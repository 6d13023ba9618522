"""Approximate distinct counts of findings and reviewers using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from controlscope.functions.actions import (
    YEAR_AND_COMPANY,
    finding_columns,
    has_login,
    login,
)
from controlscope.functions.text import serialize_row
from controlscope.operators.skew import sketch_merge_salt
from controlscope.sources.datasets import Dataset
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import output_folder

# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_sketches(actions: DataFrame) -> DataFrame:
    """Count actions and build finding and reviewer sketches per database and company."""
    hashed_keys = actions.select(
        *YEAR_AND_COMPANY,
        sketch_merge_salt(),
        xxhash64(serialize_row(*finding_columns())).alias("finding"),
        when(has_login(), xxhash64(login())).alias("reviewer"),
    )
    salted_sketches = hashed_keys.groupBy(*YEAR_AND_COMPANY, "lane").agg(
        count("*").alias("actions"),
        hll_sketch_agg("finding", HLL_LG_CONFIG_K).alias("findings"),
        hll_sketch_agg("reviewer", HLL_LG_CONFIG_K).alias("reviewers"),
    )
    return _merge_sketches(salted_sketches.groupBy(*YEAR_AND_COMPANY))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate counts per database and company, per database and overall from sketches alone."""
    rollup = sketches
    for grouped in (sketches.groupBy("database_name"), sketches.groupBy()):
        rollup = rollup.unionByName(_merge_sketches(grouped), allowMissingColumns=True)
    return rollup.select(
        *YEAR_AND_COMPANY,
        coalesce("actions", lit(0)).alias("actions"),
        hll_sketch_estimate("findings").alias("approx_findings"),
        hll_sketch_estimate("reviewers").alias("approx_reviewers"),
    )


def _merge_sketches(grouped: GroupedData) -> DataFrame:
    union_aggs = (hll_union_agg(name).alias(name) for name in ("findings", "reviewers"))
    return grouped.agg(F.sum("actions").alias("actions"), *union_aggs)


def run_approx_distinct_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sketches and use them to estimate distinct findings and reviewers."""
    dataset = Dataset(spark, output_folder(spark, out_dir, "finding_sketches"))
    dataset.replace(build_sketches(Tables(spark, data_dir)["ccs_actions"]))
    return estimate_distinct_counts(dataset.read())
