"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a queue of its documents' tokens, with documents in pseudorandom order. Deficit
round-robin fills each sequence from all queues. Any number of sources without an explicit share
form the leaves of a tree of nested round-robins, built in Spark. Each queue is split into shards
(the ``lane`` column) in proportion to its size, so a large source is spread over many tasks. A
header row gives each shard's starting offset, from which its task derives the deficits there.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    floor,
    lit,
    octet_length,
    repeat,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from controlscope.llm.batches import (
    to_binary_array,
    limit_text_batches,
    lengths_to_offsets,
)
from controlscope.llm.corpus import lot, deduplicate_by_key, read_table
from controlscope.llm.round_robin import QueueSplit, RoundRobin
from controlscope.llm.tokens import Vocabulary
from controlscope.operators.joins import lookup
from controlscope.operators.sequences import Sequences
from controlscope.operators.skew import slice_count
from controlscope.sources.workspace import materialize

SEQUENCE_TOKENS = 4096
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "source string, ids binary"
)


@dataclass(frozen=True)
class Queues:
    """Sources with an explicit share, and each queue's token count. Queue 0 nests all other sources."""

    sources: list[str]
    sizes: list[int]

    def number(self) -> Column:
        """Return the queue index for a row's ``source``."""
        source_names = lit(self.sources).cast("array<string>")
        return coalesce(array_position(source_names, col("source")), lit(0)).cast("int")


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    shares: Mapping[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents into pieces and assign them to sequences, all full except the last.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, as
    little-endian 32-bit ``ids``. It is placed at ``offset`` in sequence ``sequence_id``. The result
    does not depend on how the input is partitioned.

    ``shares`` sets each ``source``'s proportion of every sequence, to within a few tokens, until
    that source is exhausted. Unlisted sources, including null, fill the remaining sequences in
    proportion to their sizes. By default, each sequence therefore has the corpus's source mix.

    Nothing is dropped or truncated: null or empty text yields only its end token, and a long
    document spans as many sequences as it needs. Empty input yields no pieces. Duplicate ids are
    resolved by ``deduplicate_by_key``; other columns are ignored.
    """
    columns = [col("doc_id").cast("long"), col("source").cast("string"), "text"]
    encoded = materialize(
        deduplicate_by_key(documents.select(columns), "doc_id", "text", "source")
        .select("doc_id", "source", vocabulary.encode("text").alias("ids"))
        .withColumn("tokens", (octet_length("ids") / vocabulary.id_bytes).cast("long"))
    )
    source_totals = materialize(
        encoded.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    queues = _build_queues(source_totals, shares or {})
    schedule = RoundRobin(
        queues.sizes, [0, *(shares[s] for s in queues.sources)], sequence_tokens
    )
    queued_docs = _assign_queue_positions(encoded, source_totals, sum(queues.sizes))
    headers = _build_shard_headers(
        queued_docs, _build_source_tree(source_totals.filter(queues.number() == 0))
    )
    return (
        queued_docs.unionByName(
            headers.withColumn("queue", queues.number()), allowMissingColumns=True
        )
        .repartition("source", "lane")
        .sortWithinPartitions("source", "lane", "place", "doc_id")
        .mapInArrow(
            partial(_split_shards_into_pieces, schedule, vocabulary.id_type),
            PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, unpadded ``tokens`` count and piece ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", F.hex("ids").alias("digits")))
    )
    pad_hex = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    padding = repeat(pad_hex, (sequence_tokens - col("tokens")).cast("int"))
    token_ids = unhex(concat(array_join("parts.digits", ""), padding))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            "tokens",
            col("parts.offset").alias("offsets"),
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids so that readers can verify them."""
    doc_columns = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_columns, "sequence_id", "offset", "source", "ids")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents using the corpus's source mix and return each piece's placement."""
    limit_text_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    return with_checksums(pack_documents(documents, Vocabulary.load())).drop("ids")


def _build_queues(source_totals: DataFrame, shares: Mapping[str, float]) -> Queues:
    """Build queues in ascending order of share, so the largest absorbs the rounding error."""
    listed_source = when(col("source").isin(list(shares)), col("source"))
    sizes = dict(source_totals.groupBy(listed_source).sum("tokens").collect())
    unlisted_tokens = sizes.pop(None, 0)
    sources = sorted(sizes, key=lambda source: (shares[source], source))
    return Queues(sources, [unlisted_tokens, *map(sizes.get, sources)])


def _build_source_tree(source_totals: DataFrame) -> DataFrame:
    """Return each ``source`` with its path (``forks``) in a binary tree that pairs similar sizes."""
    depth = max(1, (source_totals.count() - 1).bit_length())
    numbered = Sequences(source_totals, [], ["tokens", "source"]).running_totals(
        number=lit(1)
    )
    node = call_function("shiftright", col("number") - 1, col("level"))
    path_nodes = materialize(
        numbered.withColumn("level", explode(lit(list(range(depth))))).select(
            "source",
            "tokens",
            "level",
            shiftright(node, 1).alias("fork"),
            (node % 2 == 1).alias("is_second"),
        )
    )
    split_sizes = path_nodes.groupBy("level", "fork").agg(
        F.sum("tokens").alias("both"),
        F.sum(when(~col("is_second"), col("tokens"))).alias("first"),
    )
    child_size = when(col("is_second"), col("both") - col("first")).otherwise(
        col("first")
    )
    split = struct(
        "level", struct(child_size.alias("own"), "both", "is_second").alias("fork")
    )
    splits = sort_array(collect_list(split), asc=False)["fork"].alias("forks")
    return (
        lookup(path_nodes, split_sizes, ["level", "fork"], "inner")
        .groupBy("source")
        .agg(splits)
    )


def _assign_queue_positions(
    encoded: DataFrame, source_totals: DataFrame, total_tokens: int
) -> DataFrame:
    """Add each document's sort key within its queue (``place``) and its shard (``lane``)."""
    num_shards = 1 + floor(
        col("tokens") * (slice_count(encoded.sparkSession) / (total_tokens or 1))
    )
    # Small enough to broadcast: at most ``slice_count`` sources can have multiple shards.
    large_sources = source_totals.select("source", num_shards.alias("lanes")).filter(
        col("lanes") > 1
    )
    sort_key = lot("packing", "doc_id")
    shard = floor(sort_key * coalesce("lanes", lit(1)))
    with_shard_counts = lookup(
        encoded, large_sources, ["source"], nulls_match=True, small=True
    )
    return with_shard_counts.withColumns({"place": sort_key, "lane": shard}).drop(
        "lanes"
    )


def _build_shard_headers(queued_docs: DataFrame, source_tree: DataFrame) -> DataFrame:
    """Return each shard's token offset in its queue (``before``) and, if nested, its ``forks``."""
    shard_totals = queued_docs.groupBy("source", "lane").agg(
        F.sum("tokens").alias("tokens")
    )
    running_total = F.sum("tokens").over(Window.partitionBy("source").orderBy("lane"))
    headers = shard_totals.select(
        "source", "lane", (running_total - col("tokens")).alias("before")
    )
    join_condition = col("source").eqNullSafe(col("leaf"))
    return headers.join(source_tree.toDF("leaf", "forks"), join_condition, "left").drop(
        "leaf"
    )


def _split_shards_into_pieces(
    schedule: RoundRobin, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_header = batch["before"].is_valid().to_numpy(zero_copy_only=False)
        header_idx = np.flatnonzero(is_header)
        for start, end in pairwise(
            np.unique([0, *header_idx, *header_idx + 1, len(batch)])
        ):
            rows = batch[start:end]
            if is_header[start]:
                queue = rows["queue"][0].as_py()
                queue_offset = rows["before"][0].as_py()
                splits = [
                    QueueSplit(**split) for split in rows["forks"][0].as_py() or ()
                ]
                continue
            doc_offsets = queue_offset + lengths_to_offsets(rows["tokens"].to_numpy())
            queue_offset = doc_offsets[-1]
            token_ids = np.frombuffer(
                b"".join(rows["ids"].to_pylist()), id_type
            ).astype(TOKEN_ID_DTYPE)
            yield _pieces(
                rows,
                token_ids,
                doc_offsets,
                schedule.turns(queue, doc_offsets[0], queue_offset, splits),
            )


def _pieces(
    docs: pa.RecordBatch,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    turns: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    """Split consecutive documents, bounded by ``doc_offsets`` in their queue, at each turn start."""
    windows, turn_starts, turn_offsets = turns
    boundaries = np.union1d(doc_offsets, turn_starts[1:])
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    turn_idx = np.searchsorted(turn_starts, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": docs["tokens"].take(doc_idx),
            "sequence_id": windows[turn_idx],
            "offset": turn_offsets[turn_idx] + starts - turn_starts[turn_idx],
            "source": docs["source"].take(doc_idx),
            "ids": to_binary_array(token_ids, boundaries - boundaries[0]),
        }
    )
