"""Checks for account risks that weaken the audit trail."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, nullif, when

from controlscope.access.grants import get_role_grants
from controlscope.functions.text import fold
from controlscope.operators.joins import lookup
from controlscope.settings import REPORTING_TIME
from controlscope.sources.tables import Tables


def find_account_risks(
    users: DataFrame,
    assignments: DataFrame,
    rules: DataFrame,
    now: datetime,
    max_password_age_days: int = 365,
) -> DataFrame:
    """Return one row per account and applicable ``risk``.

    ``shared_login``: another account has the same login, so actions cannot be attributed.
    ``old_password``: active, with a password never changed or older than ``max_password_age_days``.
    ``inactive_with_duties``: inactive, but still a supervisor or controller of a rule.
    ``admin_with_duties``: an active administrator who reviews rules they can also configure.
    """
    accounts = users.withColumn("login", nullif(fold("usr_login"), lit("")))
    shared_logins = accounts.groupBy("login").count().filter(col("count") > 1)
    grants = lookup(
        get_role_grants(assignments), rules.select("ccm_id"), ["ccm_id"], "left_semi"
    )
    assigned_users = grants.select("usr_id", lit(True).alias("has_duties")).distinct()

    is_active = col("usr_active").eqNullSafe(True)
    has_duties = col("has_duties")
    password_date = col("usr_pwddate")
    is_password_stale = password_date.isNull() | (
        password_date < now.date() - timedelta(days=max_password_age_days)
    )
    risks = array(
        when(col("count").isNotNull(), "shared_login"),
        when(is_active & is_password_stale, "old_password"),
        when(~is_active & has_duties, "inactive_with_duties"),
        when(is_active & col("usr_isadmin") & has_duties, "admin_with_duties"),
    )
    return (
        lookup(accounts, shared_logins, ["login"])
        .join(assigned_users, "usr_id", "left")
        .select("usr_id", "usr_login", explode(array_compact(risks)).alias("risk"))
    )


def run_account_risks(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """List shared logins, stale passwords and roles held by inactive or admin accounts."""
    tables = Tables(spark, data_dir)
    return find_account_risks(
        tables["app_users"], tables["ccm_assignments"], tables["ccm_rules"], now
    )
