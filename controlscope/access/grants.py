"""Checks of user role assignments on controls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    transform,
    when,
)

from controlscope.functions.rules import CONTROLLER, SUPERVISOR
from controlscope.functions.text import fold, folded, join_items
from controlscope.operators.joins import lookup
from controlscope.sources.tables import Tables


def get_role_grants(assignments: DataFrame) -> DataFrame:
    """Return distinct supervisor and controller grants as (``usr_id``, ``role``, ``ccm_id``)."""
    return (
        assignments.filter(col("cus_xpfc").isin(SUPERVISOR, CONTROLLER))
        .select(
            col("cus_xusr").alias("usr_id"),
            col("cus_xpfc").alias("role"),
            col("cus_xccm").alias("ccm_id"),
        )
        .distinct()
    )


def summarize_user_role_scopes(
    assignments: DataFrame, rules: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the rule count and distinct normalized companies and reports per user and role."""

    def concat_distinct(column: str) -> Column:
        # The collected set is bounded by the number of distinct companies or reports.
        return join_items(sort_array(collect_set(column)))

    grants = lookup(
        get_role_grants(assignments), users.select("usr_id"), ["usr_id"], "left_semi"
    )
    role_name = when(col("role") == SUPERVISOR, "supervisor").otherwise("controller")
    return (
        lookup(
            grants,
            rules.select("ccm_id", *folded("ccm_xcpy", "ccm_xrpt")),
            ["ccm_id"],
            "inner",
        )
        .groupBy("usr_id", role_name.alias("role_name"))
        .agg(
            count("*").alias("rule_count"),
            concat_distinct("ccm_xcpy").alias("company_list"),
            concat_distinct("ccm_xrpt").alias("report_list"),
        )
    )


def find_role_conflicts(
    assignments: DataFrame, rules: DataFrame, users: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return users with both roles on a rule, or a role for a company outside their profile."""
    user_rules = get_role_grants(assignments).groupBy("usr_id", "ccm_id")
    user_rules = user_rules.agg((count("*") > 1).alias("both_roles"))
    user_rules = lookup(
        user_rules, users.select("usr_id", "usr_xpfl"), ["usr_id"], "inner"
    )
    user_rules = lookup(
        user_rules, rules.select("ccm_id", "ccm_xcpy"), ["ccm_id"], "inner"
    )
    profile_companies = profiles.select(
        col("pfl_id").alias("usr_xpfl"), transform("pcp_xcpy", fold).alias("covered")
    )
    is_covered = coalesce(array_contains("covered", fold("ccm_xcpy")), lit(False))
    return (
        lookup(user_rules, profile_companies, ["usr_xpfl"])
        .withColumn("outside_profile", col("ccm_xcpy").isNotNull() & ~is_covered)
        .filter(col("both_roles") | col("outside_profile"))
        .select("usr_id", "ccm_id", "ccm_xcpy", "both_roles", "outside_profile")
    )


def find_unstaffed_rules(
    assignments: DataFrame, rules: DataFrame, users: DataFrame
) -> DataFrame:
    """Return rules with no active supervisor or no active controller."""
    active_users = users.filter("usr_active").select("usr_id")
    role_counts = (
        lookup(get_role_grants(assignments), active_users, ["usr_id"], "left_semi")
        .groupBy("ccm_id")
        .agg(
            count_if(col("role") == SUPERVISOR).alias("supervisors"),
            count_if(col("role") == CONTROLLER).alias("controllers"),
        )
    )
    return (
        rules.select("ccm_id", "ccm_xcpy", "ccm_code")
        .join(role_counts, "ccm_id", "left")
        .fillna(0, ["supervisors", "controllers"])
        .filter((col("supervisors") == 0) | (col("controllers") == 0))
    )


def run_user_role_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's companies and reports per role, without the access report's duplicates."""
    tables = Tables(spark, data_dir)
    return summarize_user_role_scopes(
        tables["ccm_assignments"], tables["ccm_rules"], tables["app_users"]
    )


def run_role_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grants that violate separation of duties or fall outside the user's profile."""
    tables = Tables(spark, data_dir)
    return find_role_conflicts(
        tables["ccm_assignments"],
        tables["ccm_rules"],
        tables["app_users"],
        tables["user_profiles"],
    )


def run_unstaffed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List controls that lack an active supervisor or an active controller."""
    tables = Tables(spark, data_dir)
    return find_unstaffed_rules(
        tables["ccm_assignments"], tables["ccm_rules"], tables["app_users"]
    )
