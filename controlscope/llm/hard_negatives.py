"""Hard negative mining for contrastive training, using exact brute-force scoring.

Vectors are quantised to integers and stored once as packed bit planes. Candidates are
hash-partitioned by id into *lanes* and anchors into *blocks*, both bounded in size regardless of
label skew. A task keeps one block in memory and streams a lane one *shard* at a time, scoring it
with lookup tables. The first pass finds the positives within each label. The second searches across
labels for rows that score slightly below each positive. Only the top k rows per lane are emitted.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from controlscope.llm.batches import run_bounds
from controlscope.llm.bit_planes import (
    unpack_planes,
    inner_products,
    pack_planes,
    stack_planes,
)
from controlscope.llm.corpus import read_table
from controlscope.llm.vectors import Quantiser, select_embeddings
from controlscope.operators.joins import fits_broadcast, lookup
from controlscope.operators.ranking import top_n_per_group
from controlscope.sources.workspace import materialize

POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
NEGATIVE_COLUMNS = (*POSITIVE_COLUMNS, "negative_id", "negative_score")
# Number of anchors that share one set of lookup tables.
ANCHOR_BATCH_SIZE = 128
# Identifies a (block, lane) pair within a search space, i.e. the rows with the same join keys.
SEARCH_GROUP_KEY = ("space", "block", "lane")
FULL_SCORE_RANGE = (-(1 << 63), (1 << 63) - 1)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score:
    lower scores give no training signal, and higher ones are likely mislabelled positives.
    ``block_anchors`` and ``shard_rows`` roughly cap the anchors and candidates a task holds in
    memory, and ``lane_rows`` is the target lane size; these three only affect performance.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256
    block_anchors: int = 4096
    shard_rows: int = 16_384
    lane_rows: int = 1 << 20

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for a negative."""
        min_score = -(-self.least_percent * positive_score // 100)
        return min_score, self.most_percent * positive_score // 100


class TopKSearch:
    """Tracks the top ``count`` candidates with scores in the inclusive ``score_range``.

    ``subject`` holds the key values that identify the search. Once ``count`` candidates are held,
    the lower bound is raised above the lowest retained score, so most later shards need no sorting.
    """

    def __init__(
        self,
        subject: tuple[int, ...],
        count: int,
        score_range: tuple[int, int] = FULL_SCORE_RANGE,
    ):
        self.subject, self._count, (self._least, self._most) = (
            subject,
            count,
            score_range,
        )
        self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray) -> None:
        """Merge a shard's eligible candidates into the top k. Ties go to the first one seen."""
        indices = np.flatnonzero(
            eligible & (scores >= self._least) & (scores <= self._most)
        )
        if not (len(indices) and self._count):
            return
        scores = np.concatenate([self.scores, scores[indices]])
        top_k = _top_k_indices(scores, self._count)
        self.ids, self.scores = (
            np.concatenate([self.ids, ids[indices]])[top_k],
            scores[top_k],
        )
        if len(top_k) == self._count:
            self._least = int(self.scores[-1]) + 1


class MiningPass(NamedTuple):
    """A pass that scores anchors against candidates equal on ``alike`` and different on ``apart``.

    ``columns`` lists the output columns: the search's ``subject``, then the candidate id and score.
    """

    alike: list[str]
    apart: str
    searches: Callable[[dict], list[TopKSearch]]
    columns: tuple[str, ...]


def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the ranked hard negatives, with scores, for each (``anchor_id``, ``positive_id``).

    Both inputs need ``vec_id``, ``embedding`` and ``label``. The score is the inner product of two
    quantised vectors of equal dimension; rows are ranked by descending score, then ascending id.
    Positives are the top rows with the anchor's label, excluding the anchor. Negatives are the top
    rows with other labels in the configured score range. A positive with no negatives, such as one
    that scores below 0, produces no rows.

    Rows are dropped if the label is null, the vector is null or empty or has a null or non-finite
    component, or its squared norm overflows a long. The result is empty if either input is empty.
    Ids are handled as in ``deduplicate_by_key``; other columns are ignored.
    """

    def build_positive_searches(anchor: dict) -> list[TopKSearch]:
        return [TopKSearch((anchor["vec_id"],), config.positives)]

    def build_negative_searches(anchor: dict) -> list[TopKSearch]:
        return [
            TopKSearch(
                (anchor["vec_id"], positive_id, score),
                config.negatives,
                config.band(score),
            )
            for positive_id, score in map(dict.values, anchor["positives"])
        ]

    positive_pass = MiningPass(
        ["length", "label"], "vec_id", build_positive_searches, POSITIVE_COLUMNS
    )
    negative_pass = MiningPass(
        ["length"], "label", build_negative_searches, NEGATIVE_COLUMNS
    )
    candidates, anchors = (
        materialize(_packed(df, config)) for df in (embeddings, anchors)
    )
    scored_positives = _score_candidates(anchors, candidates, positive_pass, config)
    top_positives = (
        _top_k_per_key(scored_positives, ["anchor_id"], "positive", config.positives)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(struct("positive_id", "positive_score")).alias("positives"))
    )
    anchors_with_positives = materialize(anchors.join(top_positives, "vec_id"))
    scored_negatives = _score_candidates(
        anchors_with_positives, candidates, negative_pass, config
    )
    return _top_k_per_key(
        scored_negatives, ["anchor_id", "positive_id"], "negative", config.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def select_default_anchors(embeddings: DataFrame) -> DataFrame:
    """Select the rows whose ``vec_id`` is divisible by 100."""
    return embeddings.filter(col("vec_id") % 100 == 0)


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives from the embeddings table for the default anchors."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, select_default_anchors(embeddings))


def _packed(embeddings: DataFrame, config: MiningConfig) -> DataFrame:
    """Quantise and pack valid rows, returning ``vec_id``, ``label``, ``length`` and ``planes``."""

    def pack_or_null(matrix: np.ndarray) -> pa.Array:
        # An inner product is bounded by the larger squared norm, so this check prevents overflow.
        fits_int64 = (matrix.astype(float) ** 2).sum(axis=1) < 0.999 * 2.0**63
        return pc.if_else(fits_int64, pack_planes(matrix * fits_int64[:, None]), None)

    labelled = select_embeddings(embeddings, col("label").cast("string")).dropna(
        subset="label"
    )
    packed = Quantiser(config.scale).map(pack_or_null, "binary").alias("planes")
    dimension = array_size("embedding").alias("length")
    return labelled.select("vec_id", "label", dimension, packed).dropna()


def _top_k_per_key(
    scored: DataFrame, keys: list[str], prefix: str, count: int
) -> DataFrame:
    return top_n_per_group(
        scored, keys, [desc(f"{prefix}_score"), f"{prefix}_id"], count, "rank"
    )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, breaking ties by lowest index."""
    kth = max(len(scores) - count, 0)
    indices = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _score_candidates(
    anchors: DataFrame, candidates: DataFrame, task: MiningPass, config: MiningConfig
) -> DataFrame:
    """Score candidates against anchors and return each search's top k from every lane."""
    layout = materialize(_layout(anchors, candidates, task.alike, config))
    can_broadcast = fits_broadcast(layout)

    def assign_search_groups(
        df: DataFrame, bucket_col: str, fanout_col: str
    ) -> DataFrame:
        return lookup(df, layout, task.alike, "inner", small=can_broadcast).select(
            *df.columns,
            "space",
            (1 + pmod(xxhash64("vec_id"), col(f"{bucket_col}s"))).alias(bucket_col),
            explode(sequence(lit(1), f"{fanout_col}s")).alias(fanout_col),
            lit(bucket_col == "lane").alias("is_candidate"),
        )

    schema = ", ".join(f"{name} long" for name in task.columns)
    return (
        assign_search_groups(anchors, "block", "lane")
        .unionByName(
            assign_search_groups(candidates, "lane", "block"), allowMissingColumns=True
        )
        .repartition(*SEARCH_GROUP_KEY)
        .sortWithinPartitions(*SEARCH_GROUP_KEY, "is_candidate", "vec_id")
        .mapInArrow(partial(_search_groups, task, config.shard_rows), schema)
    )


def _layout(
    anchors: DataFrame, candidates: DataFrame, keys: list[str], config: MiningConfig
) -> DataFrame:
    """Count ``blocks`` and ``lanes`` per ``space``, with the fewest lanes that use every core."""
    count = col("count")
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    block_counts = anchors.groupBy(keys).agg(
        ceil(F.count("*") / config.block_anchors).alias("blocks")
    )
    parallel_lanes = least(ceil(cores / col("blocks")), ceil(count / config.shard_rows))
    lane_count = greatest(ceil(count / config.lane_rows), parallel_lanes).alias("lanes")
    space_id = monotonically_increasing_id().alias("space")
    return block_counts.join(candidates.groupBy(keys).count(), keys).select(
        *keys, space_id, "blocks", lane_count
    )


def _search_groups(
    task: MiningPass, shard_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each group. Rows must be sorted by group, anchors first, then candidates by id."""

    def iter_keyed_shards() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = np.rec.fromarrays(
                [batch[name] for name in (*SEARCH_GROUP_KEY, "is_candidate")]
            )
            for start, end in pairwise(run_bounds(keys)):
                yield from (
                    (keys[start].item(), s)
                    for s in _iter_slices(batch[start:end], shard_rows)
                )

    block_key, block = None, None
    for (*group_key, is_candidate), group in groupby(
        iter_keyed_shards(), itemgetter(0)
    ):
        shards = map(itemgetter(1), group)
        if not is_candidate:
            block_key = group_key
            block = pa.Table.from_batches(list(shards))
        elif group_key == block_key:
            yield _search_shards(block, shards, task)


def _search_shards(
    block: pa.Table, shards: Iterable[pa.RecordBatch], task: MiningPass
) -> pa.RecordBatch:
    dimension = block["length"][0].as_py()
    exclusion_keys = pc.unique(block[task.apart])

    def encode_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return pc.index_in(rows[task.apart], exclusion_keys).fill_null(-1).to_numpy()

    anchor_batches = _iter_slices(block["planes"], ANCHOR_BATCH_SIZE)
    vectors = [
        unpack_planes(stack_planes(batch, dimension)) for batch in anchor_batches
    ]
    searches_by_anchor = list(map(task.searches, block.to_pylist()))
    anchor_codes = encode_keys(block)
    for shard in shards:
        ids, planes = shard["vec_id"].to_numpy(), stack_planes(
            shard["planes"], dimension
        )
        candidate_codes = encode_keys(shard)
        scores = (inner_products(batch, planes) for batch in vectors)
        for searches, anchor_code, anchor_scores in zip(
            searches_by_anchor, anchor_codes, chain.from_iterable(scores)
        ):
            eligible = candidate_codes != anchor_code
            for search in searches:
                search.offer(ids, anchor_scores, eligible)
    subjects, ids, scores = zip(
        *(
            (s.subject, s.ids, s.scores)
            for searches in searches_by_anchor
            for s in searches
        )
    )
    subject_columns = np.repeat(subjects, list(map(len, ids)), axis=0).T
    return pa.record_batch(
        [*subject_columns, *map(np.concatenate, (ids, scores))], list(task.columns)
    )


def _iter_slices(rows: pa.RecordBatch | pa.ChunkedArray, size: int) -> Iterator:
    return (rows[start : start + size] for start in range(0, len(rows), size))
