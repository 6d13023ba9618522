"""Search the hot log table and monthly archives for matching lines and their context."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, lower, when

from controlscope.operators.joins import lookup
from controlscope.operators.ranking import top_n_per_group
from controlscope.operators.sequences import Sequences
from controlscope.sources.workspace import Scratch, materialize
from controlscope.upkeep.log_store import LogStore

RUN_ID_COLUMN = "fk_htr_id"


@dataclass(frozen=True)
class LogSearch:
    """A search for ``phrase`` in ``[start, end)``, with ``context`` lines on each side of a hit."""

    phrase: str
    start: datetime
    end: datetime
    context: int = 2

    def __post_init__(self) -> None:
        if self.context < 0:
            raise ValueError("the number of context lines cannot be negative")


def search_logs(store: LogStore, search: LogSearch) -> DataFrame:
    """Return the deduplicated hits and context lines, with ``is_hit`` and ``store`` columns.

    The phrase is matched literally and case-insensitively. Context lines come from the same import
    run, ordered by date and ID, across months and stores. Only lines in the time range are
    considered, and only their months are read. A line with no run ID can match but has no context.

    Only the IDs and dates of runs with a hit are sorted, and a skewed run is split across tasks.
    """
    is_hit = lower("log_message").contains(lower(lit(search.phrase))).eqNullSafe(True)
    stored = store.lines_between(search.start, search.end)
    lines = stored.select(
        *stored.drop("store").columns, is_hit.alias("is_hit"), "store"
    )
    with Scratch(lines.sparkSession) as scratch:
        hit_flags = scratch.store(
            lines.select("log_id", "log_date", RUN_ID_COLUMN, "is_hit")
        )
        hits = hit_flags.filter("is_hit")
        candidates = lookup(
            hit_flags,
            hits.select(RUN_ID_COLUMN).distinct(),
            [RUN_ID_COLUMN],
            "left_semi",
        )
        context_ids = _find_context_line_ids(
            scratch.store(candidates), search.context, scratch
        )
        result_ids = materialize(
            context_ids.union(hits.filter(col(RUN_ID_COLUMN).isNull()).select("log_id"))
        )
    results = lookup(lines, result_ids, ["log_id"], "left_semi")
    # An interrupted compaction leaves lines in both stores; keep the archived copy.
    return top_n_per_group(results, ["log_id"], ["store"], 1, "_copy").select(
        lines.columns
    )


def _find_context_line_ids(
    hit_flags: DataFrame, context: int, scratch: Scratch
) -> DataFrame:
    """Return the IDs of lines at most ``context`` positions from a hit in the same run.

    Positions are grouped into buckets of ``context + 1``, so a hit's context can only overlap its
    own bucket and the two adjacent ones. Coverage is aggregated into one prefix and one suffix per
    bucket, so the cost does not depend on the context size.
    """
    sequences = Sequences(hit_flags, [RUN_ID_COLUMN], ["log_date", "log_id", "is_hit"])
    numbered = sequences.running_totals(place=lit(1))
    position = col("place")
    bucket = floor(position / (context + 1)).alias("stretch")
    bucketed = scratch.store(
        numbered.select(RUN_ID_COLUMN, bucket, "place", "log_id", "is_hit")
    )
    bucket_offset = col("step")
    coverage = (
        bucketed.filter("is_hit")
        .withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(RUN_ID_COLUMN, (col("stretch") + bucket_offset).alias("stretch"))
        .agg(
            F.max(when(bucket_offset >= 0, position + context)).alias("up_to"),
            F.min(when(bucket_offset < 0, position - context)).alias("from"),
        )
    )
    joined = lookup(bucketed, coverage, [RUN_ID_COLUMN, "stretch"], "inner")
    return joined.filter((position <= col("up_to")) | (position >= col("from"))).select(
        "log_id"
    )
