"""Streaming jobs over review actions.

Each job has a directory holding its output table and checkpoint. ``start`` resumes from the last
checkpoint and ``read`` returns the current result, which is independent of batch boundaries,
arrival order and restarts.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from controlscope.functions.actions import (
    FINDING_KEY,
    finding_columns,
    has_login,
    is_closing,
    is_placeholder,
    is_review,
    login,
)
from controlscope.functions.text import digest
from controlscope.functions.times import timestamp_ntz_literal
from controlscope.operators.bursts import number_bursts, slot_number
from controlscope.settings import DEFAULT_SCOPE, Scope
from controlscope.staging.consolidation import stage_actions
from controlscope.streaming.digests import BUCKET_ROWS, DigestIndex
from controlscope.streaming.runtime import AVAILABLE_NOW, Pace, start_query
from controlscope.streaming.sinks import TOMBSTONE_COLUMN, AppendOnlyTable, UpsertTable

STAGED_SCHEMA = """
    schema_name string, table_name string, company string, ccs_id bigint, ccs_key string,
    ccs_ccm_code string, ccs_ccm_name string, ccs_usr_login string, ccs_usr_name string,
    ccs_date timestamp_ntz, ccs_status int, ccs_comment string, ccs_file string, fiscal_year int,
    _identity binary
"""


class LiveStaging:
    """Streams actions into the staging table, deduplicating repeated deliveries.

    Duplicates are detected by digest, using a ``DigestIndex`` with up to roughly ``bucket_rows``
    digests per bucket. The index is rebuilt from the table if it is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scope: Scope = DEFAULT_SCOPE,
        bucket_rows: int = BUCKET_ROWS,
    ):
        self._spark = spark
        self._folder = folder
        self._scope = scope
        self._table = AppendOnlyTable(spark, folder, STAGED_SCHEMA, "fiscal_year")
        index_path = posixpath.join(folder, "digests")
        self.index = DigestIndex(
            spark, index_path, "_identity", "ccs_date", bucket_rows
        )

    def start(
        self, actions_df: DataFrame, companies_df: DataFrame, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the staging query."""
        staged_df = stage_actions(actions_df, companies_df, self._scope)
        writer = staged_df.writeStream.foreachBatch(self.take_batch)
        return start_query(self._spark, writer, self._folder, pace)

    def take_batch(self, staged_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's new actions, then add their digests to the index.

        If the job stops between the two writes, the replayed batch finds the same new actions and
        writes only their digests.
        """
        if not self.index.dataset.exists() and self._table.last_batch() >= 0:
            self.index.add(self._table.read(), self._table.last_batch())
        if self.index.last_batch() >= batch_id:
            return
        # Exclude the company label, which may be corrected between deliveries of the same action.
        row_digest = digest(*map(col, staged_df.drop("company").columns))
        with (
            _cached(staged_df.withColumn("_identity", row_digest)) as batch_df,
            _cached(self.index.unseen(batch_df)) as new_df,
        ):
            self._table.append(new_df, batch_id, balanced=True)
            self.index.add(new_df, batch_id)

    def read(self) -> DataFrame:
        """Return the staged actions, ready for reporting."""
        return self._table.read().drop("_identity")


class LiveStatus:
    """Tracks the current status of every reviewed finding.

    The state holds the latest date and review count per finding and status. Both are simple
    aggregates, so a late review cannot overwrite a newer one and hot keys are partially aggregated
    before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, [*FINDING_KEY, "ccs_status"])

    def start(
        self, actions_df: DataFrame, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the status tracking query."""
        per_status_df = (
            actions_df.filter(is_review())
            .groupBy(*finding_columns(), "ccs_status")
            .agg(F.max("ccs_date").alias("date"), count("*").alias("reviews"))
        )
        return self._table.follow(per_status_df, pace)

    def read(self) -> DataFrame:
        """Return each finding's latest review time, the statuses set at that time and its review count."""
        latest_statuses = F.filter(
            "statuses", lambda status: status["date"] == col("last_date")
        )
        statuses_csv = array_join(
            sort_array(latest_statuses["ccs_status"]).cast("array<string>"), ","
        )
        return (
            self._table.read(grouped_by=FINDING_KEY)
            .groupBy(*FINDING_KEY)
            .agg(
                F.max("date").alias("last_date"),
                collect_list(struct("date", "ccs_status")).alias("statuses"),
                F.sum("reviews").alias("review_count"),
            )
            .select(
                *FINDING_KEY,
                "last_date",
                statuses_csv.alias("last_statuses"),
                "review_count",
            )
        )


class OverdueReviews:
    """Tracks flagged findings that were not reviewed by their due date.

    The table holds every flagged finding without an on-time review. A row is tombstoned when such
    a review arrives, however late it is delivered. Rows become overdue without being updated,
    because ``read`` compares their due dates with the time it is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        review_period: timedelta = timedelta(days=30),
    ):
        self._table = UpsertTable(spark, folder, FINDING_KEY)
        self._allowed = review_period

    def start(
        self, actions_df: DataFrame, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query that tracks review deadlines."""
        action_date = col("ccs_date")
        reviewed_at = col("reviewed_at")
        flagged_at = F.min(when(is_placeholder(), action_date))
        timelines_df = (
            actions_df.filter(action_date.isNotNull())
            .groupBy(*finding_columns())
            .agg(
                flagged_at.alias("flagged_at"),
                (flagged_at + lit(self._allowed)).alias("due_at"),
                F.min(when(~is_placeholder(), action_date)).alias("reviewed_at"),
            )
        )
        is_on_time = reviewed_at.isNotNull() & (reviewed_at <= col("due_at"))
        # A finding that was never flagged was never written to the table, so it needs no tombstone.
        updates_df = timelines_df.filter(col("flagged_at").isNotNull()).withColumn(
            TOMBSTONE_COLUMN, is_on_time
        )
        return self._table.follow(updates_df, pace)

    def read(self, now: datetime) -> DataFrame:
        """Return the findings that are overdue as of ``now``, ignoring reviews dated after it."""
        reviewed_at = when(
            col("reviewed_at") <= timestamp_ntz_literal(now), col("reviewed_at")
        )
        overdue_df = self._table.read().filter(
            col("due_at") < timestamp_ntz_literal(now)
        )
        return overdue_df.withColumn("reviewed_at", reviewed_at)


class ReviewSessions:
    """Sessionizes each user's actions to reveal findings signed off in bulk.

    State is keyed by login and time slot, so a high-volume service account is spread across all
    tasks. Slots are merged into sessions at read time, so a late action can connect two sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        self._table = UpsertTable(spark, folder, ["login", "slot"])
        self._gap = gap

    def start(
        self, actions_df: DataFrame, pace: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query that aggregates actions per login and time slot."""
        slots_df = (
            actions_df.filter(has_login() & col("ccs_date").isNotNull())
            .groupBy(login(), slot_number(col("ccs_date"), self._gap))
            .agg(
                F.min("ccs_date").alias("first_at"),
                F.max("ccs_date").alias("last_at"),
                count("*").alias("actions"),
                count_if(is_closing()).alias("closings"),
            )
        )
        return self._table.follow(slots_df, pace)

    def read(self) -> DataFrame:
        """Return one row per session. Inactivity longer than ``gap`` starts a new session."""
        return (
            number_bursts(self._table.read(), ["login"], lit(self._gap.total_seconds()))
            .groupBy("login", "burst")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                F.sum("actions").alias("actions"),
                F.sum("closings").alias("closings"),
            )
            .drop("burst")
        )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
