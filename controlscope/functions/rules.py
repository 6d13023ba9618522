"""Join keys for matching actions to rules, and role codes for rule assignments."""

from pyspark.sql import Column

from controlscope.functions.text import fold

# Role codes of the audit application; any other code grants neither role.
SUPERVISOR = 1
CONTROLLER = 2

CONTROL_KEY = ("control_company", "control_code", "control_name")


def action_control_key() -> list[Column]:
    """Return the ``CONTROL_KEY`` columns of an action. The key may match multiple rules."""
    return _build_control_key("schema_name", "ccs_ccm_code", "ccs_ccm_name")


def rule_control_key() -> list[Column]:
    """Return the ``CONTROL_KEY`` columns of a rule."""
    return _build_control_key("ccm_xcpy", "ccm_code", "ccm_name")


def _build_control_key(*columns: str) -> list[Column]:
    return [
        fold(column).alias(name)
        for column, name in zip(columns, CONTROL_KEY, strict=True)
    ]
