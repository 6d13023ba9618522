"""Tests for tokenization, round-robin scheduling and packing against sequential references."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from controlscope.llm.batches import WordCache
from controlscope.llm.packing import (
    assemble_sequences,
    pack_documents,
    run_packing,
    with_checksums,
)
from controlscope.llm.round_robin import QueueSplit, RoundRobin
from controlscope.llm.tokens import Vocabulary, build_encoder
from tests.llm.support import documents, generate_text
from tests.support import collect_multiset, configured, connect_duckdb, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"aJİΣéßя中각क़1 \n\t\x0b\x1c\x85\xa0.,!?'š̸😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def assert_packed(index_df, texts, seq_len):
    """Assert that chunks cover every document and sequence without gaps or overlaps.

    Only the last sequence may be partially filled.
    """
    ids = {doc_id: reference_token_ids(text) for doc_id, text in texts.items()}
    chunks = index_df.collect()
    doc_offsets = Counter()
    seq_offsets = Counter()
    for doc_id, start, length, checksum, total, *_ in sorted(chunks):
        assert (start, total) == (doc_offsets[doc_id], len(ids[doc_id])) and length > 0
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_offsets[chunk.sequence_id]
        seq_offsets[chunk.sequence_id] += chunk.length
    n_full, remainder = divmod(doc_offsets.total(), seq_len)
    assert [seq_offsets[n] for n in range(len(seq_offsets))] == [seq_len] * n_full + [
        remainder
    ] * (remainder > 0)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_fast_encoder_matches_tokenizer_ids(name, texts):
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert build_encoder(tokenizer(name))(pa.array(texts)).to_pylist() == expected


def test_word_cache_returns_same_results_after_eviction():
    word_cache = WordCache(pa.compute.utf8_upper, max_bytes=20)
    for words in (["a", "b", "a"], ["b", "c", "d"], ["d", "a"], []):
        assert word_cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


def test_schedule_matches_sequential_deficit_round_robin_at_every_window():
    shares, seq_len = [1, 2, 5, 8], 13
    schedule = RoundRobin([10**6] * 4, shares, seq_len)
    deficits, allocated = [Fraction(0)] * 4, [0] * 4
    for window in range(200):
        remaining = seq_len
        for queue, share in enumerate(shares):
            assert (
                schedule.given_before(queue, np.array([window]))[0] == allocated[queue]
            )
            tokens, deficits[queue] = divmod(
                deficits[queue] + Fraction(remaining * share, sum(shares[queue:])), 1
            )
            allocated[queue] += tokens
            remaining -= tokens


@settings(deadline=None)
@given(
    queues=st.lists(
        st.tuples(st.integers(0, 60), st.sampled_from([0, 0.001, 1, 2.5, 7])),
        max_size=5,
    ),
    width=st.integers(1, 20),
)
def test_assigns_unique_position_to_every_token(queues, width):
    sizes = [size for size, _ in queues]
    schedule = RoundRobin(sizes, [share for _, share in queues], width)
    positions = []
    for queue in np.flatnonzero(sizes):
        windows, starts, offsets = schedule.turns(queue, 0, sizes[queue])
        for first_pos, length in zip(
            windows * width + offsets, np.diff([*starts, sizes[queue]])
        ):
            positions += range(first_pos, first_pos + length)
    assert sorted(positions) == list(range(sum(sizes)))


def test_schedule_handles_hundred_trillion_tokens():
    sizes = [10**3, 3 * 10**13, 7 * 10**13]
    schedule = RoundRobin(sizes, sizes, 4096)
    before, after = schedule.given_before(1, np.array([10**10, 10**10 + 1]))[0]
    assert after - before in (1228, 1229) and len(schedule.turns(0, 0, 1000)[0]) <= 1000


@settings(deadline=None)
@given(
    first=st.integers(1, 10**14), second=st.integers(1, 10**14), part=st.floats(0, 1)
)
def test_queue_split_assigns_each_position_to_exactly_one_queue(first, second, part):
    total = first + second
    position = int(part * (total - 1))
    splits = (QueueSplit(first, total, False), QueueSplit(second, total, True))
    served = [split.serve(np.array([position, position + 1])) for split in splits]
    assert served[0][0] == (position * first + total // 2) // total
    assert sum(served).tolist() == [position, position + 1]
    for split, (before, after) in zip(splits, served):
        assert split.places(np.arange(before, after)).tolist() == [position] * (
            after - before
        )


@pytest.mark.parametrize("sources", [100, 1000])
def test_sequences_preserve_source_proportions_with_many_sources(spark, sources):
    names = [None, *map(str, range(1, sources)), *["hot"] * (sources // 2)]
    rows = [
        (n, generate_text(n, 10 + n % 30), None, names[n % len(names)])
        for n in range(1500)
    ]
    index_df = with_checksums(
        pack_documents(documents(spark, rows), Vocabulary.load())
    ).drop("ids")
    assert_packed(index_df, {n: text for n, text, *_ in rows}, 4096)
    chunks = collect_tuples(index_df.select("sequence_id", "source", "length"))
    total = sum(length for *_, length in chunks)
    tokens_by_source = defaultdict(Counter)
    for sequence_id, source, length in chunks:
        tokens_by_source[source][sequence_id] += length
    for counts in tokens_by_source.values():
        deviations = (
            np.array([counts[n] for n in range(total // 4096)])
            - 4096 * counts.total() / total
        )
        assert np.abs(deviations).max() < 4 and np.abs(deviations.cumsum()).max() < 3


def test_sequences_match_target_shares_until_a_source_is_exhausted(spark):
    rows = [
        (n, generate_text(n, 60), None, ("hot", "hot", "rare", "unnamed", None)[n % 5])
        for n in range(100)
    ]
    df = documents(spark, rows)
    shares = {"hot": 0.3, "rare": 0.7, "absent": 9}
    index_df = with_checksums(pack_documents(df, Vocabulary.load(), shares, 64))
    assert_packed(index_df, {n: text for n, text, *_ in rows}, 64)
    tokens_by_source = defaultdict(Counter)
    for sequence_id, source, length in collect_tuples(
        index_df.select("sequence_id", "source", "length")
    ):
        tokens_by_source[source][sequence_id] += length
    mixed_seq_ids = range(max(tokens_by_source["rare"]))
    assert len(mixed_seq_ids) > 30 and {
        tokens_by_source["rare"][n] for n in mixed_seq_ids
    } == {44, 45}
    assert (
        abs(
            sum(tokens_by_source["rare"][n] for n in mixed_seq_ids)
            - 0.7 * 64 * len(mixed_seq_ids)
        )
        <= 1
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 13}):
        repacked_df = pack_documents(df.repartition(7), Vocabulary.load(), shares, 64)
        assert collect_multiset(with_checksums(repacked_df)) == collect_multiset(
            index_df
        )


def test_packs_and_assembles_edge_case_documents_without_truncation(spark):
    texts = {
        0: None,
        1: "",
        2: " \n",
        3: generate_text(0, 150_000),
        4: "x" * 9000,
        5: "a",
    }
    rows = [(n, text, None, str(n)) for n, text in texts.items()]
    df = documents(spark, [*rows, rows[-1], (5, "b"), (None, "no id")])
    df = df.withColumns({name: lit(1) for name in ("ids", "tokens", "lane", "start")})
    chunks_df = pack_documents(df, Vocabulary.load())
    assert_packed(with_checksums(chunks_df), texts, 4096)
    sequences = dict(
        collect_tuples(
            assemble_sequences(chunks_df, pad_id=1).select("sequence_id", "ids")
        )
    )
    for sequence_id, offset, ids in collect_tuples(
        chunks_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
    assert {len(ids) for ids in sequences.values()} == {4 * 4096}
    assert sequences[max(sequences)].endswith(b"\1\0\0\0")


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(documents(spark, []), Vocabulary.load()).isEmpty()


def test_sample_documents_round_trip_exactly(spark, sample_dir):
    texts = dict(
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert_packed(run_packing(spark, sample_dir), texts, 4096)
