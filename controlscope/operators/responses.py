"""Find the first response to the first trigger in each group of events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from controlscope.operators.joins import lookup
from controlscope.sources.workspace import materialize


def first_responses(
    events: DataFrame, keys: Sequence[str], time_col: str, trigger_col: str
) -> DataFrame:
    """Return the keys, ``triggered_at`` and ``responded_at`` of each group that has a trigger.

    ``trigger_col`` is true for triggers and false for responses. ``triggered_at`` is the earliest
    trigger and ``responded_at`` is the earliest response at or after it, if any.

    A single aggregation resolves groups whose responses all fall on one side of the trigger. Only
    the remaining groups are joined back to their events. No group is sorted or collected.
    """
    event_time = col(time_col)
    triggered_at = col("triggered_at")
    response_time = when(~col(trigger_col), event_time)
    bounds_df = materialize(
        events.groupBy(*keys)
        .agg(
            F.min(when(col(trigger_col), event_time)).alias("triggered_at"),
            F.min(response_time).alias("first_response"),
            F.max(response_time).alias("last_response"),
        )
        .filter(triggered_at.isNotNull())
    )
    first = col("first_response")
    last = col("last_response")
    spans_trigger = first.isNotNull() & (first < triggered_at) & (last >= triggered_at)
    resolved_df = bounds_df.filter(~spans_trigger).select(
        *keys, triggered_at, when(first >= triggered_at, first).alias("responded_at")
    )
    unresolved_df = bounds_df.filter(spans_trigger).select(*keys, triggered_at)
    rejoined_df = (
        lookup(
            events.filter(~col(trigger_col)),
            unresolved_df,
            keys,
            "inner",
            nulls_match=True,
        )
        .filter(event_time >= triggered_at)
        .groupBy(*keys, triggered_at)
        .agg(F.min(event_time).alias("responded_at"))
    )
    return resolved_df.unionByName(rejoined_df)
