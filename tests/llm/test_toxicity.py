"""Tests for the string kernel against its definition and the classifier on held-out texts.

The insults are invented words embedded in synthetic text.
"""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from controlscope.llm.string_kernel import SubsequenceKernel, fit_string_svm
from controlscope.llm.toxicity import (
    fit_toxicity,
    run_toxicity,
    score_toxicity,
    split_words,
)
from controlscope.llm.window_kernel import Windows
from controlscope.sources.tables import create_local_df
from tests.llm.support import documents, generate_text
from tests.support import collect_multiset, connect_duckdb, collect_tuples

INSULTS = ["grumkip", "vaxwidd", "zoglump", "skwirmy"]
LABELLED = "text string, toxic int"


def subsequences(word, kernel):
    padded, weights = f" {word} ", Counter()
    for size in kernel.sizes:
        for indices in combinations(range(len(padded)), size):
            if (gaps := indices[-1] - indices[0] + 1 - size) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
    norm = np.linalg.norm(list(weights.values()))
    return Counter({text: weight / norm for text, weight in weights.items()})


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_text(n, 12), 0) for n in range(600)]
    toxic = [
        (f"{generate_text(n, 4)} {INSULTS[n % 4]} {generate_text(-n, 4)}", 1)
        for n in range(600, 760)
    ]
    return fit_toxicity(
        create_local_df(
            spark, [*clean, *toxic, (None, 1), ("", 0), ("x", None)], LABELLED
        )
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    kernel = SubsequenceKernel()
    words = ["grumkip", "gruumkip", "banana", "ananas", "é", "aaaaaaa"]
    features = [subsequences(word, kernel) for word in words]
    expected = [
        [sum(a[text] * b[text] for text in a) for b in features] for a in features
    ]
    assert kernel.gram(pa.array(words), pa.array(words)) == pytest.approx(
        np.array(expected)
    )


def test_svm_margins_match_kernel_expansion(model):
    svm = model.machine
    words = pa.array([*INSULTS, "thering"])
    expansion = svm.kernel.gram(words, svm.landmarks) @ svm.coefficients + svm.bias
    assert svm.margins(words) == pytest.approx(expansion)


def test_matches_exact_svm_when_all_examples_are_landmarks():
    kernel = SubsequenceKernel()
    labels = np.repeat([1, -1], [4, 30])
    words = pa.array([*INSULTS, *sorted(set(generate_text(0, 99).split()))[:30]])
    dual = np.outer(labels, labels) * (kernel.gram(words, words) + 1) + np.eye(
        len(words)
    )
    multipliers = np.zeros(len(words))
    for i in np.tile(np.arange(len(words)), 500):
        step = (1 - dual[i] @ multipliers) / dual[i, i]
        multipliers[i] = max(0, multipliers[i] + step)
    unseen = pa.array(["grumkips", "zog7lump", *generate_text(1, 9).split()])
    expected = (kernel.gram(unseen, words) + 1) @ (labels * multipliers)
    svm = fit_string_svm(words, labels, words, kernel)
    assert svm.margins(unseen) == pytest.approx(expected, abs=1e-3)


def test_sliding_window_margins_match_kernel_expansion(model):
    svm = model.window_machine
    texts = ["gr um kip", "é", generate_text(0, 4200), "zoglump"]
    words = split_words(pa.array(texts))
    width = svm.kernel.width
    tokenized = [re.sub("[.,]", "", text).split() for text in texts]
    window_texts = [
        " ".join(["", *tokens[n : n + width]])
        for tokens in tokenized
        for n in range(len(tokens))
    ]
    expected_windows = pa.array([text.ljust(width)[:width] for text in window_texts])
    windows = Windows(words.vocabulary, words.word, words.text, width)
    expansion = (
        svm.kernel.gram(expected_windows, svm.landmarks) @ svm.coefficients + svm.bias
    )
    assert windows.take(np.arange(len(expected_windows))) == expected_windows
    assert windows.margins(svm) == pytest.approx(expansion, abs=1e-4)


def test_detects_toxic_phrase_of_two_benign_words(spark):
    def embed_phrase(seed, phrase):
        return f"{generate_text(seed, 4)} {phrase} {generate_text(-seed, 4)}. {generate_text(f'{seed}+', 8)}"

    phrases = ["wet", "sock", "sock wet", "wet", "wet sock"]
    rows = [(embed_phrase(n, phrases[n % 5]), int(n % 5 == 4)) for n in range(1300)]
    model = fit_toxicity(create_local_df(spark, rows[:800], LABELLED))
    scored_df = score_toxicity(create_local_df(spark, rows[800:], LABELLED), model)
    assert collect_multiset(scored_df, "toxic", "predicted") == {
        (1, 1): 100,
        (0, 0): 400,
    }


def test_split_words_strips_punctuation_and_joins_spaced_letters():
    words = split_words(pa.array(["A b", "c - D e Big-wig!", "", "?"]))
    actual = list(zip(words.text, words.vocabulary.take(words.word).to_pylist()))
    assert actual == [(0, "a"), (0, "b"), (1, "cde"), (1, "d"), (1, "e"), (1, "bigwig")]


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscations = [
        "GRUMKIP!",
        "g.r.u.m.k.i.p",
        "z o g l u m p",
        "vaxwiidd",
        "zog7lump",
        "skwxirmy",
        "grumkips",
        "gr um kip",
        "zog lump",
        "gxrxuxmxkxixp",
    ]
    texts = [
        f"{generate_text(n, 30)} {word} {generate_text(-n, 30)}"
        for n, word in enumerate(obfuscations + [""] * 100, 1000)
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert [
        predicted
        for _, predicted in sorted(
            collect_tuples(scored_df.select("doc_id", "predicted"))
        )
    ] == [1] * len(obfuscations) + [0] * 100


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = generate_text(0, 200_000)
    rows = [
        (0, None),
        (1, ""),
        (1, ""),
        (None, "th" * 50_000),
        (2, long_text),
        (3, f"{long_text} zoglump"),
    ]
    df = documents(spark, rows).withColumns({"score": lit("own"), "toxic": lit(1)})
    scored_df = score_toxicity(df, model).filter(col("score").between(0, 1))
    assert collect_multiset(scored_df, "doc_id", "predicted") == Counter(
        [(0, 0), (1, 0), (1, 0), (None, 0), (2, 0), (3, 1)]
    )
    assert score_toxicity(df.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("fine", 0)], [("fine", 0), ("?!", 1)]])
def test_score_is_zero_without_training_words_from_both_classes(spark, rows):
    model = fit_toxicity(create_local_df(spark, rows, LABELLED))
    assert collect_tuples(
        score_toxicity(documents(spark, [(1, "grumkip")]), model).select("score")
    ) == [(0.0,)]


def test_held_out_recall_and_false_positives_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(
        connect_duckdb(data_dir).execute("SELECT doc_id, toxic FROM labels").fetchall()
    )
    held_out = collect_tuples(
        run_toxicity(spark, data_dir).filter("held_out").select("doc_id", "predicted")
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
