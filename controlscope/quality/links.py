"""Referential integrity checks for orphaned foreign keys and ambiguous lookups."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from controlscope.functions.actions import is_placeholder
from controlscope.functions.rules import (
    CONTROL_KEY,
    action_control_key,
    rule_control_key,
)
from controlscope.operators.joins import lookup
from controlscope.sources.tables import Tables


class ForeignKey(NamedTuple):
    """A reference from ``table.column`` to the unique key ``target_table.target_column``."""

    table: str
    column: str
    target_table: str
    target_column: str


FOREIGN_KEYS = (
    ForeignKey("ccs_actions", "ccs_status", "ccm_statuses", "csa_id"),
    ForeignKey("build_log", "fk_htr_id", "import_runs", "htr_id"),
    ForeignKey("ccm_assignments", "cus_xusr", "app_users", "usr_id"),
    ForeignKey("ccm_assignments", "cus_xccm", "ccm_rules", "ccm_id"),
    ForeignKey("mailbox", "ebx_xusr", "app_users", "usr_id"),
    ForeignKey("app_users", "usr_xpfl", "user_profiles", "pfl_id"),
)


def check_foreign_key(
    source_df: DataFrame, target_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Return one row of total, null and orphaned counts for a foreign key.

    Rows are aggregated by key before the join to avoid skew.
    """
    value = col("value")
    is_orphaned = value.isNotNull() & col("known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    target_keys_df = target_df.select(col(fk.target_column).alias("known"))
    return (
        source_df.groupBy(col(fk.column).alias("value"))
        .count()
        .join(target_keys_df, value == col("known"), "left")
        .agg(
            lit(f"{fk.table}.{fk.column}").alias("link_name"),
            count_rows_where(lit(True)).alias("total_rows"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(is_orphaned).alias("broken_rows"),
            count_if(is_orphaned).alias("broken_values"),
        )
    )


def audit_rule_lookups(actions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the matching rule count and a verdict for each control referenced by an action.

    The verdict is ``ok`` for one match and ``ambiguous`` for several, which fans out report rows.
    With no match, it is ``renamed`` if the company still has the code, otherwise ``missing``.
    """
    company, code, name = CONTROL_KEY
    action_keys_df = actions_df.filter(~is_placeholder()).select(*action_control_key())
    rule_counts_df = rules_df.groupBy(*rule_control_key()).agg(
        count("*").alias("matching_rules")
    )
    codes_df = rules_df.select(*rule_control_key()).select(
        company, code, lit(True).alias("has_code")
    )
    action_counts_df = action_keys_df.groupBy(*CONTROL_KEY).agg(
        count("*").alias("actions")
    )
    joined_df = action_counts_df.join(rule_counts_df, list(CONTROL_KEY), "left")
    verdict = (
        when(col("matching_rules") == 1, "ok")
        .when(col("matching_rules") > 1, "ambiguous")
        .when(col("has_code"), "renamed")
        .otherwise("missing")
    )
    return lookup(
        joined_df, codes_df.distinct(), [company, code], skewed_like=action_keys_df
    ).select(
        col(company).alias("schema_name"),
        col(code).alias("ccs_ccm_code"),
        col(name).alias("ccs_ccm_name"),
        "actions",
        coalesce("matching_rules", lit(0)).alias("matching_rules"),
        verdict.alias("verdict"),
    )


def run_broken_references(
    spark: SparkSession,
    data_dir: str,
    foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count the orphaned rows for each foreign key."""
    tables = Tables(spark, data_dir)
    checks = [
        check_foreign_key(tables[fk.table], tables[fk.target_table], fk)
        for fk in foreign_keys
    ]
    return reduce(DataFrame.unionByName, checks)


def run_rule_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rule lookups for controls that get no monitoring name or fan out report rows."""
    tables = Tables(spark, data_dir)
    return audit_rule_lookups(tables["ccs_actions"], tables["ccm_rules"])
