"""Tests for SimHash fingerprints, the covering code and clustering against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from controlscope.llm.simhash import (
    HammingCode,
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    run_simhash_dedup,
    simhash_components,
)
from controlscope.sources.tables import create_local_df
from tests.llm.support import documents, reference_components, generate_text
from tests.support import collect_multiset, connect_duckdb, collect_tuples


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return {
        doc_id: (fingerprints[doc_id], component)
        for doc_id, component in reference_components(fingerprints, edges).items()
    }


@pytest.mark.parametrize("check_bits, distance", [(3, 3), (5, 1), (5, 2), (6, 2)])
def test_finds_each_pair_within_hamming_distance_once(spark, check_bits, distance):
    rng = random.Random(check_bits)
    unsigned = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(500):
        unsigned.append(rng.choice(unsigned) ^ 1 << rng.randrange(64))
    fingerprints = sorted({value - 2**63 for value in unsigned})
    df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert (
        sorted(
            collect_tuples(
                find_similar_fingerprint_pairs(df, distance, HammingCode(check_bits))
            )
        )
        == expected
    )


def test_hamming_code_length_scales_with_corpus_size():
    assert [HammingCode.for_size(size).length for size in (0, 10**9, 10**11)] == [
        31,
        31,
        63,
    ]


def test_components_match_brute_force_for_edit_chains_duplicates_and_edge_cases(spark):
    words, texts = generate_text(0, 600).split(), []
    for edit in range(60):
        words[edit * 10] = "changed"
        texts.append(" ".join(words))
    edge_cases = [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        "ÉA\xa0b\x0bc\x1cd e",
        generate_text(1, 40_000),
    ]
    texts = dict(enumerate([*texts[::-1], *["the same few words"] * 200, *edge_cases]))
    actual = collect_tuples(simhash_components(documents(spark, texts.items())))
    expected = groups(texts)
    assert {
        doc_id: (fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    } == expected
    assert len({component for _, component in expected.values()}) < len(
        set(expected.values())
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (5, None),
        (6, ""),
        (None, "no id"),
    ]
    df = documents(spark, rows).withColumns(
        {name: lit("own") for name in ("fingerprint", "row", "place")}
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_multiset(deduped_df, "doc_id", "fingerprint") == Counter(
        [(2, "own"), (5, "own")]
    )
    assert drop_near_duplicates(df.limit(0)).isEmpty()


def test_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = groups(
        dict(
            connect_duckdb(sample_dir)
            .execute("SELECT doc_id, text FROM documents")
            .fetchall()
        )
    )
    assert collect_multiset(run_simhash_dedup(spark, sample_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, (fingerprint, component) in expected.items()
    )
