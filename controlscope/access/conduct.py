"""Checks of user activity against granted permissions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from controlscope.access.grants import get_role_grants
from controlscope.functions.actions import (
    FINDING_KEY,
    WORKING_STATUSES,
    finding_columns,
    has_login,
    is_closing,
    login,
)
from controlscope.functions.rules import (
    CONTROL_KEY,
    action_control_key,
    rule_control_key,
)
from controlscope.functions.text import fold, qualified_name
from controlscope.functions.times import timestamp_ntz_literal
from controlscope.operators.joins import lookup
from controlscope.operators.responses import first_responses
from controlscope.settings import REPORTING_TIME
from controlscope.sources.tables import Tables


def find_unauthorized_actions(
    actions: DataFrame, users: DataFrame, assignments: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return actions whose login has no role on the control, each with a reason.

    Actions without a login are ignored. A login may map to several accounts and a control to
    several rules; any matching grant authorizes the action. All three lookup tables are
    deduplicated first to avoid join fan-out.
    """
    accounts = users.select("usr_id", fold("usr_login").alias("login"))
    controls = rules.select("ccm_id", *rule_control_key())
    grants = lookup(get_role_grants(assignments), accounts, ["usr_id"], "inner")
    grants = (
        lookup(grants, controls, ["ccm_id"], "inner")
        .select("login", *CONTROL_KEY)
        .distinct()
    )
    known_logins = accounts.select("login", lit(True).alias("has_user")).distinct()
    known_controls = controls.select(
        *CONTROL_KEY, lit(True).alias("has_rule")
    ).distinct()

    user_actions = actions.filter(has_login()).select(
        qualified_name().alias("full_name"),
        "ccs_id",
        login(),
        "ccs_date",
        *action_control_key()
    )
    unauthorized = lookup(user_actions, grants, ["login", *CONTROL_KEY], "left_anti")
    enriched = lookup(unauthorized, known_logins, ["login"], skewed_like=user_actions)
    enriched = lookup(enriched, known_controls, CONTROL_KEY, skewed_like=user_actions)
    reason = (
        when(col("has_user").isNull(), "unknown_user")
        .when(col("has_rule").isNull(), "no_rule")
        .otherwise("not_assigned")
    )
    return enriched.select(
        "full_name", "ccs_id", "login", "ccs_date", reason.alias("reason")
    )


def find_self_approved_findings(actions: DataFrame) -> DataFrame:
    """Return (finding, login) pairs where the login worked on the finding and then closed it."""
    is_work = col("ccs_status").isin(*WORKING_STATUSES)
    is_relevant = has_login() & col("ccs_date").isNotNull() & (is_work | is_closing())
    events = actions.filter(is_relevant).select(
        *finding_columns(), login(), "ccs_date", is_work.alias("is_work")
    )
    return (
        first_responses(events, [*FINDING_KEY, "login"], "ccs_date", "is_work")
        .withColumnsRenamed({"triggered_at": "worked_at", "responded_at": "closed_at"})
        .filter(col("closed_at").isNotNull())
    )


def find_dormant_accounts(
    users: DataFrame, actions: DataFrame, now: datetime, lookback_days: int = 180
) -> DataFrame:
    """Return active accounts whose login has no actions in the ``lookback_days`` up to ``now``."""
    last_actions = (
        actions.filter(has_login() & (col("ccs_date") <= timestamp_ntz_literal(now)))
        .groupBy(login())
        .agg(F.max("ccs_date").alias("last_action"))
    )
    active_users = users.filter("usr_active").withColumn("login", fold("usr_login"))
    last_action = col("last_action")
    return (
        lookup(active_users, last_actions, ["login"], small=False)
        .filter(
            last_action.isNull()
            | (last_action < timestamp_ntz_literal(now - timedelta(days=lookback_days)))
        )
        .select("usr_id", "usr_login", "usr_isadmin", "last_action")
    )


def run_unauthorized_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actions by users who are neither a controller nor a supervisor of the control."""
    tables = Tables(spark, data_dir)
    return find_unauthorized_actions(
        tables["ccs_actions"],
        tables["app_users"],
        tables["ccm_assignments"],
        tables["ccm_rules"],
    )


def run_self_approved_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List findings closed by a user who had worked on them (four-eyes check)."""
    return find_self_approved_findings(Tables(spark, data_dir)["ccs_actions"])


def run_dormant_accounts(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """List active accounts with no actions in the last 180 days."""
    tables = Tables(spark, data_dir)
    return find_dormant_accounts(tables["app_users"], tables["ccs_actions"], now)
