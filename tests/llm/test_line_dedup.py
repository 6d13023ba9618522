"""Tests for patience diff and duplicate block removal on synthetic documents."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from controlscope.llm.line_dedup import (
    LineDedupConfig,
    remove_repeated_blocks,
    run_line_dedup,
)
from controlscope.llm.patience import align, find_common_blocks
from tests.llm.support import documents, generate_text
from tests.support import (
    collect_multiset,
    connect_duckdb,
    collect_tuples,
    without_broadcasts,
)

LINES = st.lists(st.integers(0, 9), max_size=20)


def cleaned(spark, texts, config=LineDedupConfig()):
    result_df = remove_repeated_blocks(documents(spark, enumerate(texts)), config)
    return [
        text for _, text in sorted(collect_tuples(result_df.select("doc_id", "text")))
    ]


def test_alignment_anchors_on_unique_lines_and_extends_to_repeated_lines():
    assert align("x}A}B}y", "z}}}A}B}w") == {1: 3, 2: 4, 3: 5, 4: 6, 5: 7}
    assert align("CAB", "ABC") == {1: 0, 2: 1}


@given(later=LINES, earlier=LINES)
def test_alignment_preserves_order_and_blocks_cover_all_shared_lines(later, earlier):
    matches = sorted(align(later, earlier).items())
    assert all(
        later[later_idx] == earlier[earlier_idx] for later_idx, earlier_idx in matches
    )
    assert all(a[1] < b[1] for a, b in zip(matches, matches[1:]))
    blocks = find_common_blocks(later, earlier)
    assert all(
        bytes(later[block.start : block.stop]) in bytes(earlier) for block in blocks
    )
    assert set().union(*blocks) == {
        idx for idx, line in enumerate(later) if line in earlier
    }


@pytest.mark.parametrize(
    "overlap", [LineDedupConfig(), LineDedupConfig(rare_holders=2, section_lines=4)]
)
def test_line_dedup_matches_brute_force(spark, overlap):
    rng = random.Random(0)
    pool = [f"{n} {generate_text(n, n % 6)}" for n in range(40)]
    texts = [rng.sample(pool, rng.randint(1, 15)) for _ in range(200)]
    expected, seen = [], set()
    for lines in texts:
        runs = {
            tuple(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        blocks = [run for run in runs & seen if len(" ".join(run).split()) >= 5]
        expected.append(
            "\n".join(line for line in lines if line not in set().union(*blocks))
        )
        seen |= runs
    with without_broadcasts(spark):
        assert cleaned(spark, map("\n".join, texts), overlap) == expected


def reference_line_dedup(texts):
    """Yield each text without the line blocks of five or more words seen in an earlier text."""
    seen = set()
    for text in texts:
        lines = text.split("\n")
        non_empty = [idx for idx, line in enumerate(lines) if line]
        spans = (
            non_empty[start:end]
            for start, end in combinations(range(len(non_empty) + 1), 2)
        )
        runs = [(span, tuple(lines[idx] for idx in span)) for span in spans]
        blocks = (
            span
            for span, run in runs
            if run in seen and len(" ".join(run).split()) >= 5
        )
        removed = set().union(*blocks)
        removed = removed.union(
            *(range(a, b) for a, b in pairwise(non_empty) if {a, b} <= removed)
        )
        seen.update(run for _, run in runs)
        yield "\n".join(line for idx, line in enumerate(lines) if idx not in removed)


@pytest.mark.parametrize("section_lines", [1, 3, 1024])
def test_checks_every_occurrence_of_lines_repeated_within_a_document(
    spark, section_lines
):
    rng, texts = random.Random(1), []
    for group_id in range(150):
        pool = ["", *(f"{group_id}.{n} {generate_text(n, n % 3)}" for n in range(4))]
        texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(4)]
    a, b = "a a a", "b b b"
    texts += ["\n".join(lines) for lines in ([b, a, "filler", a, a, b, b], [a, b])]
    expected = list(reference_line_dedup(texts))
    assert expected[-1] == ""
    assert (
        cleaned(spark, texts, LineDedupConfig(section_lines=section_lines)) == expected
    )


def test_removes_short_and_blank_lines_only_within_duplicate_blocks(spark):
    shared = generate_text("shared", 9)
    texts = [
        f"Yes.\n{generate_text(0, 9)}\n{shared}\nNo.",
        f"Yes.\n{generate_text(1, 9)}\n\n {shared}\r\n\nNo.",
    ]
    assert cleaned(spark, texts) == [texts[0], f"Yes.\n{generate_text(1, 9)}\n"]


def test_deduplicates_high_frequency_passages_and_documents(spark):
    passage = "\n".join(generate_text(f"p{n}", 4) for n in range(14))
    short_text = generate_text("short", 6)
    unique_parts = [(generate_text(n, 9), generate_text(-n - 1, 9)) for n in range(300)]
    texts = [
        *(f"{head}\n{passage}\n{tail}" for head, tail in unique_parts),
        *[short_text] * 300,
    ]
    assert cleaned(spark, texts) == [
        texts[0],
        *map("\n".join, unique_parts[1:]),
        short_text,
        *[""] * 299,
    ]


def test_handles_edge_case_documents_and_extra_columns(spark):
    lines = [generate_text(n, 6) for n in range(20_000)]
    long_text = "\n".join(lines)
    reversed_text = "\n".join(["Own.", *lines[::-1]])
    repetitive_text = "la la la\n" * 5
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (2, long_text),
        (3, reversed_text),
        (4, repetitive_text),
        (5, repetitive_text),
        (None, "x"),
    ]
    df = documents(spark, rows).withColumns(
        {n: lit("own") for n in ("lines", "row", "removed")}
    )
    result_df = remove_repeated_blocks(df)
    assert collect_multiset(
        result_df, "doc_id", "text", size("removed"), "lines"
    ) == Counter(
        (*row, "own")
        for row in [
            (0, None, 0),
            (1, "", 0),
            (2, long_text, 0),
            (3, "Own.", 20_000),
            (4, repetitive_text, 0),
            (5, "", 5),
        ]
    )
    assert remove_repeated_blocks(df.limit(0)).isEmpty()


def test_sample_keeps_all_distinct_lines_and_deduplicates_long_lines(spark, sample_dir):
    def count_docs_per_line(texts):
        return Counter(
            line
            for (text,) in texts
            for line in {tuple(raw_line.split()) for raw_line in text.split("\n")}
            if line
        )

    before = count_docs_per_line(
        connect_duckdb(sample_dir).execute("SELECT text FROM documents").fetchall()
    )
    after = count_docs_per_line(
        collect_tuples(run_line_dedup(spark, sample_dir).select("text"))
    )
    assert before.keys() == after.keys()
    assert {count for line, count in after.items() if len(line) >= 5} == {1}
