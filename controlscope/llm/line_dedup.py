"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

Documents that share a rare line are aligned with patience diff. Each is paired only with the first
document containing that line, so the number of pairs is bounded by the number of lines. A frequent
line such as "Yes." is not evidence of overlap. To still catch frequent blocks, such as those in
heavily duplicated documents, pairs are also generated from *passages*: the shortest runs of lines
that qualify for removal.

Long documents are paired and aligned in overlapping sections, so the cost of a pair does not grow
with document length.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from controlscope.llm.batches import limit_text_batches, map_texts
from controlscope.llm.corpus import wrap_in_struct, deduplicate_by_key, read_table
from controlscope.llm.patience import find_common_blocks
from controlscope.operators.joins import lookup
from controlscope.sources.workspace import Scratch, materialize

CHUNK_BYTES = 1 << 20


class Section(NamedTuple):
    """Word counts, line hashes and passage hashes for a sequence of non-blank lines.

    ``numbers`` holds the previous non-blank line's number (or -1), then the section's line numbers.
    """

    numbers: list[int]
    words: list[int]
    lines: list[int]
    passages: list[int]


@dataclass(frozen=True)
class LineDedupConfig:
    """Deduplication settings. Blocks under ``block_words`` words may match by chance and are kept.

    A section starts every ``section_lines`` lines, and a line is rare if at most ``rare_holders``
    sections contain it. These two control candidate pairing, not the minimum block size.
    """

    block_words: int = 5
    rare_holders: int = 32
    section_lines: int = 1024


def remove_repeated_blocks(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and record their line numbers in ``removed``.

    A line is removed if and only if it is in a long enough block that also appears in an earlier
    document (one with a smaller ``doc_id``), so its first occurrence is always kept. Lines are
    split on line feeds, numbered from 0 and compared after normalizing whitespace. Blank lines are
    removed only between two removed lines. Duplicates within a single document are kept.

    A fully duplicated text becomes empty, null text stays null, and long texts follow the same
    rules. Empty input returns no rows. Ids are handled as in ``deduplicate_by_key``. An existing
    ``removed`` column is overwritten; all others pass through.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    joined = lookup(
        wrap_in_struct(documents, "doc_id"),
        find_repeated_lines(documents, config),
        ["doc_id"],
    )
    lines = when(col("removed").isNotNull(), split("row.text", "\n"))
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    text = array_join(transform(retained_indices, lambda i: col("lines")[i]), "\n")
    cleaned_row = (
        col("row")
        .withField("text", coalesce(text, "row.text"))
        .withField("removed", coalesce("removed", array()))
    )
    return (
        joined.withColumn("lines", lines)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def find_repeated_lines(documents: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each ``doc_id`` that has duplicate blocks, with their line numbers in ``removed``."""
    with Scratch(documents.sparkSession) as scratch:
        exploded = documents.select(
            "doc_id", posexplode(_split_into_sections("text", config))
        )
        keyed_sections = exploded.select(
            struct("doc_id", "pos").alias("section"), "col.*"
        )
        sections = scratch.store(keyed_sections)
        pairs = scratch.store(find_candidate_section_pairs(sections, config))
        earlier_sections = sections.select("section", "lines").toDF("earlier", "other")
        pairs_with_earlier = lookup(
            pairs, earlier_sections, ["earlier"], "inner", small=False
        )
        diff_inputs = pairs_with_earlier.join(sections, "section")
        duplicate_lines = diff_inputs.select(
            "section.doc_id", explode(_find_lines_in_common_blocks(config))
        )
        duplicates_by_doc = duplicate_lines.groupBy("doc_id").agg(
            sort_array(collect_set("col")).alias("gone")
        )

        def include_blank_lines(line: Column, index: Column) -> Column:
            is_previous_removed = get("gone", index - 1).number == line.previous
            start = when(is_previous_removed, line.previous + 1).otherwise(line.number)
            return sequence(start, line.number)

        removed = flatten(transform("gone", include_blank_lines)).alias("removed")
        return materialize(duplicates_by_doc.select("doc_id", removed))


def find_candidate_section_pairs(
    sections: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Pair each ``section`` with the ``earlier`` ones where its rare lines or passages first occur."""
    exploded = sections.select(
        "section",
        "passages",
        posexplode(array_union("passages", "lines")).alias("at", "clue"),
    )
    section_hashes = exploded.select(
        "section", "clue", (col("at") < array_size("passages")).alias("whole")
    )
    section_count = count("*")
    is_blocking_key = (section_count > 1) & (
        (section_count <= config.rare_holders) | bool_or("whole")
    )
    first_occurrences = section_hashes.groupBy("clue").agg(
        F.min("section").alias("earlier"), is_blocking_key.alias("telling")
    )
    pairs = lookup(
        section_hashes,
        first_occurrences.filter("telling"),
        ["clue"],
        "inner",
        small=False,
    )
    is_later = col("earlier.doc_id") < col("section.doc_id")
    return pairs.filter(is_later).select("section", "earlier").distinct()


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate blocks from the documents table and report the removed lines."""
    limit_text_batches(spark)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_blocks(documents).withColumn(
        "lines_removed", array_size("removed")
    )


def _split_into_sections(text_col: str, config: LineDedupConfig) -> Column:
    def split_batch(texts: pa.Array) -> pa.Array:
        rows = [list(_iter_sections(text, config)) for text in texts.to_pylist()]
        section_type = pa.struct(
            [(name, pa.list_(pa.int64())) for name in Section._fields]
        )
        return pa.array(rows, pa.list_(section_type))

    fields = ", ".join(f"{name}: array<long>" for name in Section._fields)
    return map_texts(
        text_col, lambda: split_batch, f"array<struct<{fields}>>", CHUNK_BYTES
    )


def _iter_sections(text: str, config: LineDedupConfig) -> Iterator[Section]:
    """Yield sections with enough overlap that every passage is fully contained in one."""
    line_numbers, word_counts, hashes = [-1], [], []
    for line_number, line in enumerate(text.split("\n")):
        if words := line.split():
            line_numbers.append(line_number)
            word_counts.append(len(words))
            hashes.append(_hash(" ".join(words).encode()))
    for start in range(0, len(hashes), config.section_lines):
        span = slice(max(0, start - config.block_words), start + config.section_lines)
        line_hashes, passage_bounds = hashes[span], _find_minimal_passages(
            word_counts[span], config.block_words
        )
        passage_hashes = {
            _hash_line_run(line_hashes[first:end]) for first, end in passage_bounds
        }
        yield Section(
            line_numbers[span.start : span.stop + 1],
            word_counts[span],
            line_hashes,
            sorted(passage_hashes),
        )


def _find_minimal_passages(
    word_counts: list[int], min_words: int
) -> set[tuple[int, int]]:
    """Return the shortest ranges of at least ``min_words`` words that start or end at each line.

    Together they cover any longer range.
    """
    prefix_sums = [0, *accumulate(word_counts)]
    forward = (
        (i, bisect_left(prefix_sums, total + min_words))
        for i, total in enumerate(prefix_sums)
    )
    backward = (
        (bisect_right(prefix_sums, total - min_words) - 1, i)
        for i, total in enumerate(prefix_sums)
    )
    return {
        (start, end)
        for start, end in chain(forward, backward)
        if 0 <= start < end < len(prefix_sums)
    }


def _hash_line_run(hashes: list[int]) -> int:
    return hashes[0] if len(hashes) == 1 else _hash(np.array(hashes, "<i8").tobytes())


def _hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) - (1 << 63)


def _find_lines_in_common_blocks(config: LineDedupConfig) -> Column:
    """Return a section's lines in blocks of ``block_words`` or more words shared with ``other``.

    Each entry holds the line ``number`` and the number of the ``previous`` non-blank line.
    """

    def find_duplicates(
        line_numbers: list, word_counts: list, hashes: list, other_hashes: list
    ) -> list[tuple[int, int]]:
        duplicate_indices = set()
        passages = [
            range(*bounds)
            for bounds in _find_minimal_passages(word_counts, config.block_words)
        ]
        for block in find_common_blocks(hashes, other_hashes, passages):
            if sum(word_counts[block.start : block.stop]) >= config.block_words:
                duplicate_indices.update(block)
        return [(line_numbers[i + 1], line_numbers[i]) for i in duplicate_indices]

    @arrow_udf("array<struct<number: int, previous: int>>")
    def align_pairs(*columns: pa.Array) -> pa.Array:
        rows = (
            [cell.values.to_numpy().tolist() for cell in row] for row in zip(*columns)
        )
        line_type = pa.struct([("number", pa.int32()), ("previous", pa.int32())])
        return pa.array([find_duplicates(*row) for row in rows], pa.list_(line_type))

    return align_pairs("numbers", "words", "lines", "other")
