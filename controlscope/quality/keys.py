"""Data quality checks for keys: hash collisions and heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from controlscope.functions.actions import finding_columns, finding_hash, is_placeholder
from controlscope.functions.text import folded, qualified_name
from controlscope.operators.skew import sketch_merge_salt
from controlscope.sources.tables import Tables

# The count error of Spark's frequent-items sketch is at most this factor * rows / counters.
SKETCH_ERROR_FACTOR = 3.5


def finding_hash_collisions(actions: DataFrame) -> DataFrame:
    """Return the latest-status report's ``myhash`` values that map to more than one finding."""
    return (
        actions.filter(~is_placeholder())
        .dropna(subset=["ccs_key", "ccs_ccm_name"])
        .groupBy(finding_hash(qualified_name()).alias("myhash"), *finding_columns())
        .count()
        .groupBy("myhash")
        .agg(count("*").alias("findings"), F.sum("count").alias("actions"))
        .filter(col("findings") > 1)
    )


def approx_frequent_keys(
    df: DataFrame, support: float = 0.005, margin: float = 0.001
) -> DataFrame:
    """Find each ``key_value`` whose relative frequency in its ``key_source`` reaches ``support``.

    Values below ``support - margin`` are never returned, and frequencies are accurate to half of
    ``margin``. Runs in one pass with a fixed number of counters per task, so the distinct values
    are never shuffled. Null and empty values are skipped.
    """
    threshold = support - margin / 2
    top_k = math.ceil(1 / (support - margin))
    num_counters = max(top_k, math.ceil(SKETCH_ERROR_FACTOR / (margin / 2)))
    sketch = expr(f"approx_top_k_accumulate(key_value, {num_counters})")
    top = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        df.filter(col("key_value") != "")
        .groupBy("key_source", sketch_merge_salt())
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("key_source")
        .agg(top.alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "key_source", inline("top").alias("key_value", "approx_count"), "total_rows"
        )
        .filter(col("approx_count") >= threshold * col("total_rows"))
    )


def run_finding_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List report hashes that are shared by different findings and therefore unsafe as keys."""
    return finding_hash_collisions(Tables(spark, data_dir)["ccs_actions"])


def run_approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among record keys, logins and import runs in the action and log tables."""
    tables = Tables(spark, data_dir)
    action_keys = tables["ccs_actions"].select(*folded("ccs_key", "ccs_usr_login"))
    log_keys = tables["build_log"].select(col("fk_htr_id").cast("string"))
    unpivoted = [
        df.unpivot([], None, "key_source", "key_value")
        for df in (action_keys, log_keys)
    ]
    return approx_frequent_keys(DataFrame.unionByName(*unpivoted))
