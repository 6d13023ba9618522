"""Near-duplicate detection with SimHash, using the anchor points of a covering code as join keys.

The join follows Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The build side assigns each
fingerprint to the single anchor within its covering radius. The probe side replicates it to every
anchor within the covering radius plus the distance threshold. By the triangle inequality, these
include the anchor of each of its neighbours, so an equi-join on the anchor finds all similar pairs.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    shiftleft,
)

from controlscope.llm.batches import limit_text_batches, map_texts
from controlscope.llm.components import find_connected_components
from controlscope.llm.corpus import wrap_in_struct, deduplicate_by_key, read_table
from controlscope.operators.joins import lookup
from controlscope.sources.tables import create_local_df
from controlscope.sources.workspace import materialize

HASH_SEED = 42
CHUNK_BYTES = 1 << 20
# Number of shingles of a text to hash per batch.
SHINGLE_BATCH_SIZE = 1 << 15
# Probing a bucket of this size costs about as much as the longer code's extra replication.
SMALL_BUCKET_SIZE = 64


@dataclass(frozen=True)
class HammingCode:
    """A perfect code with covering radius 1 over the low ``2 ** check_bits - 1`` bits of a value.

    The Hamming distance on those bits never exceeds the distance on all 64, so every code length
    finds the same pairs. At a threshold of 2, five check bits replicate each fingerprint to 156 of
    2^26 anchors, and six replicate it to 651 of 2^57.
    """

    check_bits: int

    covering_radius = 1

    @classmethod
    def for_size(cls, num_fingerprints: int) -> "HammingCode":
        """Choose the code with the least replication that keeps the average bucket small."""
        codes = map(cls, (5, 6))
        return next(
            c
            for c in codes
            if num_fingerprints >> (c.length - c.check_bits) < SMALL_BUCKET_SIZE
        )

    @property
    def length(self) -> int:
        """The code length in bits."""
        return 2**self.check_bits - 1

    def covered_bits(self, value: Column) -> Column:
        """Mask a value to the bits covered by the code."""
        return value.bitwiseAND(lit(2**self.length - 1).cast("long"))

    def syndrome(self, value: Column) -> Column:
        """Return the 1-based bit position to flip to reach a codeword, or 0 for a codeword."""
        positions = range(1, self.length + 1)
        masks = [
            _bit_mask(p for p in positions if p >> bit & 1)
            for bit in range(self.check_bits)
        ]
        parities = (bit_count(value.bitwiseAND(lit(mask))) % 2 for mask in masks)
        return reduce(
            add, (shiftleft(parity, bit) for bit, parity in enumerate(parities))
        )

    def moves(self, radius: int) -> list[tuple[int, int]]:
        """Return ``(syndrome, bit mask)`` for every error pattern of at most ``radius`` bits."""
        positions = range(1, self.length + 1)
        patterns = (
            bits for size in range(radius + 1) for bits in combinations(positions, size)
        )
        return [(reduce(xor, bits, 0), _bit_mask(bits)) for bits in patterns]

    def with_anchors(self, df: DataFrame, value_col: str, radius: int) -> DataFrame:
        """Replicate each row for every codeword (``anchor``) within ``radius`` of ``value_col``."""
        # Safe to broadcast: the table's size depends only on the code and the radius.
        masks_df = create_local_df(
            df.sparkSession, self.moves(radius), "syndrome int, move long"
        )
        anchor = self.covered_bits(col(value_col)).bitwiseXOR(col("move"))
        return (
            df.withColumn("syndrome", self.syndrome(col(value_col)))
            .join(broadcast(masks_df), "syndrome")
            .select(*df.columns, anchor.alias("anchor"))
        )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle of
    ``shingle_words`` words is hashed with XXH64, and an output bit is set if a strict majority of
    the hashes set it. A shorter text forms a single shingle; a null or blank text hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = map(
            partial(_simhash, shingle_words), texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(fingerprints, pa.int64())

    return map_texts(text, lambda: hash_batch, "long", CHUNK_BYTES)


def find_similar_fingerprint_pairs(
    distinct_df: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each pair appears once, as the smaller value's row with the larger value in ``visitor``. A
    fingerprint has a bounded number of neighbours, so the output is at most linear in the input.
    """
    build_df = code.with_anchors(distinct_df, "fingerprint", code.covering_radius)
    query_df = distinct_df.select(col("fingerprint").alias("visitor"))
    # Repartition explicitly because the small input size understates the downstream work.
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probe_radius = code.covering_radius + max_distance
    probe_df = code.with_anchors(
        query_df.repartition(num_partitions, "visitor"), "visitor", probe_radius
    )
    candidates_df = lookup(
        probe_df, build_df.hint("shuffle_hash"), ["anchor"], "inner", small=False
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("visitor")))
    is_match = (col("fingerprint") < col("visitor")) & (distance <= max_distance)
    return candidates_df.filter(is_match).select(*distinct_df.columns, "visitor")


def simhash_components(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Identical fingerprints are grouped first, so any
    number of copies costs the same as one document. Null and empty texts share fingerprint 0 and
    are matched normally, and long texts are not truncated. Empty input returns no rows. Ids are
    deduplicated with ``deduplicate_by_key``; other columns are ignored.
    """
    texts_df = deduplicate_by_key(
        documents_df.select("doc_id", "text"), "doc_id", "text"
    )
    fingerprints_df = materialize(
        texts_df.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    pairs_df = find_similar_fingerprint_pairs(
        nodes_df, max_distance, HammingCode.for_size(nodes_df.count())
    )
    edges_df = pairs_df.join(nodes_df.toDF("visitor", "target"), "visitor")
    components_df = find_connected_components(
        edges_df.withColumnRenamed("node", "source")
    )
    component_ids_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    members_df = lookup(fingerprints_df, component_ids_df, ["fingerprint"], small=False)
    return members_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the lowest-id document, with all columns, from each ``simhash_components`` cluster."""
    documents_df = deduplicate_by_key(documents_df, "doc_id", "text")
    members_df = simhash_components(documents_df, shingle_words, max_distance)
    duplicates_df = materialize(
        members_df.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return lookup(
        wrap_in_struct(documents_df, "doc_id"), duplicates_df, ["doc_id"], "left_anti"
    ).select("row.*")


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate component id."""
    limit_text_batches(spark)
    members_df = simhash_components(read_table(spark, data_dir, "documents"))
    return members_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _bit_mask(positions: Iterable[int]) -> int:
    return sum(1 << (position - 1) for position in positions)


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view("<i8").item()
