"""Constants and column expressions for the action log.

A control flags a *finding*; an *action* is one row of the log and sets the finding's status.
The system writes a *placeholder* each time it flags a finding. A *review* is any other action
that has a date and a status.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, rtrim, sha1

from controlscope.functions.code_pages import encode
from controlscope.functions.text import fold, folded, qualified_name

# Status codes of the audit application.
NEW = 1
IN_REVIEW = 2
AWAITING_EVIDENCE = 3
JUSTIFIED = 4
ANOMALY_CONFIRMED = 5
ESCALATED = 6
WORKING_STATUSES = (IN_REVIEW, AWAITING_EVIDENCE, ESCALATED)
CLOSING_STATUSES = (JUSTIFIED, ANOMALY_CONFIRMED)

RECORD_AND_CONTROL = ("ccs_key", "ccs_ccm_code", "ccs_ccm_name")
FINDING_KEY = ("full_name", *RECORD_AND_CONTROL)
YEAR_AND_COMPANY = ("database_name", "schema_name")
REVIEW_ORDER = ("ccs_date", "ccs_id", "ccs_status")


def finding_columns() -> list[Column]:
    """Return the ``FINDING_KEY`` columns: raw source table name, normalized key and control."""
    return [qualified_name().alias("full_name"), *folded(*RECORD_AND_CONTROL)]


def has_login() -> Column:
    """Check whether the action has a non-blank user or service login. Never null."""
    return col("ccs_usr_login").isNotNull() & (rtrim("ccs_usr_login") != "")


def login() -> Column:
    """Return the action's normalized login."""
    return fold("ccs_usr_login").alias("login")


def is_placeholder() -> Column:
    """Check whether the action has no login and a null or ``NEW`` status. Never null."""
    return ~has_login() & (col("ccs_status").isNull() | (col("ccs_status") == NEW))


def is_review() -> Column:
    """Check whether the action has a date and a status and is not a placeholder."""
    return (
        col("ccs_date").isNotNull() & col("ccs_status").isNotNull() & ~is_placeholder()
    )


def is_closing() -> Column:
    """Check whether the action's status closes the finding."""
    return col("ccs_status").isin(*CLOSING_STATUSES)


def finding_hash(full_name: Column, charset: str = "UTF-8") -> Column:
    """Return the hex SHA-1 of the raw ``table:key:control name``, or null if any part is null.

    The control code is excluded, so different findings can share a hash. ``charset`` may be a
    code page such as windows-1252, to match hashes computed by the source system.
    """
    text = concat(full_name, lit(":"), "ccs_key", lit(":"), "ccs_ccm_name")
    return sha1(encode(text, charset))
