"""Review worklists that assign open findings to control owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from controlscope.access.grants import get_role_grants
from controlscope.functions.actions import (
    CLOSING_STATUSES,
    FINDING_KEY,
    REVIEW_ORDER,
    finding_columns,
    is_review,
)
from controlscope.functions.rules import (
    CONTROL_KEY,
    CONTROLLER,
    SUPERVISOR,
    action_control_key,
    rule_control_key,
)
from controlscope.operators.joins import lookup
from controlscope.sources.tables import Tables
from controlscope.sources.workspace import materialize


def get_control_owners(
    assignments: DataFrame, rules: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per control and active user assigned to any of its rules, with role flags."""
    active_users = users.filter("usr_active").select("usr_id")
    active_grants = lookup(
        get_role_grants(assignments), active_users, ["usr_id"], "left_semi"
    )
    return (
        lookup(
            active_grants,
            rules.select("ccm_id", *rule_control_key()),
            ["ccm_id"],
            "inner",
        )
        .groupBy(*CONTROL_KEY, "usr_id")
        .agg(
            bool_or(col("role") == SUPERVISOR).alias("is_supervisor"),
            bool_or(col("role") == CONTROLLER).alias("is_controller"),
        )
    )


def build_review_worklists(actions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one row per open finding and owner, with a null ``usr_id`` if it has no owner.

    A finding is open unless its latest review closed it, so unreviewed findings are included.
    """
    last_review = F.max(when(is_review(), struct(*REVIEW_ORDER))).alias("last")
    findings = actions.groupBy(*finding_columns(), "schema_name").agg(last_review)
    is_closed = col("last.ccs_status").isin(*CLOSING_STATUSES).eqNullSafe(True)
    join_keys = action_control_key()
    open_findings = findings.filter(~is_closed).select("*", *join_keys)
    return (
        lookup(
            open_findings, owners, CONTROL_KEY, skewed_like=actions.select(join_keys)
        )
        .select(
            *FINDING_KEY,
            *owners.drop(*CONTROL_KEY).columns,
            col("last.ccs_status").alias("last_status"),
            col("last.ccs_date").alias("last_date"),
        )
        .fillna(False)
    )


def run_review_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open findings on each active controller's and supervisor's controls."""
    tables = Tables(spark, data_dir)
    owners = get_control_owners(
        tables["ccm_assignments"], tables["ccm_rules"], tables["app_users"]
    )
    return build_review_worklists(tables["ccs_actions"], materialize(owners))
