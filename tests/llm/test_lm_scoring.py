"""Language model tests against reference formulas and on held-out data. Texts are synthetic."""

import math
import re
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, lit

from controlscope.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    run_lm_scoring,
    score_texts,
)
from controlscope.llm.log_bilinear import Network, Weights, compute_gradients
from controlscope.llm.word_counts import get_suffix_classes, split_tokens
from tests.llm.support import documents, generate_text
from tests.support import connect_duckdb, collect_tuples

SMALL_CONFIG = LanguageModelConfig(
    own_words=60,
    context_words=40,
    endings=8,
    rounds=2,
    lane_tokens=8000,
    held_words=100,
)
REPEATED_PHRASE = "one two three four five six seven eight"
TEXTS = [
    f"{generate_text(n, 30)} {REPEATED_PHRASE} {generate_text(-n, 10)}"
    for n in range(900)
]


def reference_tokens(text):
    return [*re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()), ""]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, None)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, SMALL_CONFIG)


@pytest.fixture
def weights():
    shapes = map(np.shape, Weights.initial(contexts=5, symbols=2500, features=3))
    return Weights(*(np.random.default_rng(0).normal(size=shape) for shape in shapes))


def network_scores(weights, context_ids):
    contexts, positions, targets = (matrix[:, :-1] for matrix in weights)
    predicted = (
        contexts[context_ids[:, 0]] @ positions[:3]
        + contexts[context_ids[:, 1]] @ positions[3:]
    )
    return predicted @ targets[:, :-1].T + targets[:, -1]


@settings(deadline=None)
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85\xa0😀"), min_size=1))
def test_splits_tokens_on_ascii_whitespace_and_appends_end_token(texts):
    words, indices, lengths = split_tokens(pa.array(texts))
    assert words.take(indices).to_pylist() == [
        token for text in texts for token in reference_tokens(text)
    ]
    assert lengths.tolist() == [len(reference_tokens(text)) for text in texts]
    unbatched_classes = [
        get_suffix_classes(pa.array([word]), 99)[0] for word in words.to_pylist()
    ]
    assert get_suffix_classes(words, 99).tolist() == unbatched_classes


def test_gradients_match_finite_difference_of_contrastive_loss(weights):
    rng = np.random.default_rng(1)
    context_ids = rng.integers(5, size=(8, 2))
    symbols = rng.integers(6, size=8)

    def loss(params):
        logits = network_scores(params, context_ids)[:, symbols]
        odds = np.exp([logits[:4, :4], logits[4:, 4:]]) / 3
        return -np.log(np.where(np.eye(4), odds, 1) / (1 + odds)).sum()

    deltas = [rng.normal(size=matrix.shape) * 1e-7 for matrix in weights]
    grad_terms = zip(
        deltas,
        (context_ids.ravel(), range(6), symbols),
        compute_gradients(weights, context_ids, symbols, 3),
    )
    expected_change = sum(
        (delta[rows, :-1] * grad).sum() for delta, rows, grad in grad_terms
    )
    assert loss(list(map(np.add, weights, deltas))) - loss(weights) == pytest.approx(
        expected_change, 1e-4
    )


def test_log_probabilities_match_softmax_over_all_symbols(weights):
    rng = np.random.default_rng(2)
    context_ids = rng.integers(5, size=(99, 2))
    symbols = rng.integers(2500, size=99)
    frequencies = rng.dirichlet([1] * 2500)
    odds = frequencies * np.exp(network_scores(weights, context_ids))
    expected = np.log(odds[range(99), symbols] / odds.sum(axis=1))
    actual = Network.of(weights, frequencies).log_probabilities(context_ids, symbols)
    assert actual == pytest.approx(expected, abs=1e-5)


def test_scores_match_softmax_over_full_vocabulary(spark, model):
    counts = Counter(
        token for text in [*TEXTS, TEXTS[0], None] for token in reference_tokens(text)
    )
    assert dict(collect_tuples(model.counts.select("word", "count"))) == counts
    assert (
        len(model.alphabet.lexicon.words) <= SMALL_CONFIG.held_words < len(counts) / 9
    )
    alphabet, network = model.alphabet, model.network

    def encode_words(words):
        return alphabet.symbols(
            pa.array(words), alphabet.lexicon.ranks(pa.array(words))
        )

    vocab_symbols = np.append(encode_words(list(counts)), range(SMALL_CONFIG.endings))
    smoothed = np.append(list(counts.values()), [0] * SMALL_CONFIG.endings) + 0.1
    biases = network.biases - np.log(alphabet.masses)

    def reference_score(text):
        total = 0
        prev1 = SMALL_CONFIG.endings
        prev2 = SMALL_CONFIG.endings
        for token in reference_tokens(text):
            predicted = network.nearer[prev1] + network.farther[prev2]
            odds = np.exp(network.targets @ predicted + biases)
            [symbol] = encode_words([token])
            total += math.log10(
                (counts[token] + 0.1) * odds[symbol] / (smoothed @ odds[vocab_symbols])
            )
            prev1, prev2 = alphabet.contexts[symbol], prev1
        return total

    texts = [
        None,
        " ",
        TEXTS[5],
        f"{generate_text('new', 40)} Unseen {REPEATED_PHRASE.upper()}",
    ]
    scored_df = score_texts(documents(spark, enumerate(texts)).coalesce(1), model)
    actual = [
        score
        for _, score in sorted(collect_tuples(scored_df.select("doc_id", "score")))
    ]
    assert actual == pytest.approx(list(map(reference_score, texts)), abs=1e-4)


def test_scoring_uses_word_order_and_handles_edge_cases_without_truncation(
    spark, model
):
    reversed_text = " ".join(REPEATED_PHRASE.split()[::-1])
    long_text = f"{generate_text(0, 200_000)} {'x' * 99_999}"
    rows = [
        (0, REPEATED_PHRASE),
        (1, reversed_text),
        (2, long_text),
        (3, None),
        (None, ""),
        (None, ""),
    ]
    conflicting_columns = {
        name: lit("own") for name in ("row", "rare", "reading", "score", "word")
    }
    scored_df = score_texts(
        documents(spark, rows).withColumns(conflicting_columns), model
    )
    ordered_row, reversed_row, long_row, *empty_rows = scored_df.orderBy(
        asc_nulls_last("doc_id")
    ).collect()
    assert (
        ordered_row.base_score == pytest.approx(reversed_row.base_score)
        and ordered_row.score > reversed_row.score + 8
    )
    assert long_row.n_known < long_row.n_tokens == 200_002
    assert len(empty_rows) == 3 and {
        (row.n_tokens, row.n_known) for row in empty_rows
    } == {(1, 1)}
    assert score_texts(documents(spark, []), model).isEmpty()


def test_model_is_independent_of_partitioning(corpus, model):
    repartitioned_model = fit_language_model(corpus.repartition(5), SMALL_CONFIG)
    assert repartitioned_model.network.targets == pytest.approx(
        model.network.targets, abs=1e-5
    )


def test_model_fitted_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = fit_language_model(documents(spark, []), SMALL_CONFIG)
    [scored_row] = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert scored_row == pytest.approx(
        (1, 3, 0, 0, 0, -3 * math.log10(SMALL_CONFIG.endings + 1))
    )


def test_sample_matches_reference_sql_and_context_lowers_held_out_perplexity(
    spark, sample_dir
):
    conn = connect_duckdb(sample_dir)
    ids = [
        doc_id for (doc_id,) in conn.execute("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [doc_id for doc_id in ids if zlib.crc32(b"%d" % doc_id) % 10 == 0]
    conn.register("held_out", pa.table({"id": held_out}))
    sql = (
        files("controlscope.llm")
        .joinpath("unigram_scores.sql")
        .read_text(encoding="utf-8")
    )
    actual = np.array(sorted(collect_tuples(run_lm_scoring(spark, sample_dir))))
    assert actual[:, :-1] == pytest.approx(
        np.array(sorted(conn.execute(sql).fetchall())), 1e-10
    )
    _, _, n_tokens, _, _, base_score, score = actual[actual[:, 1] == 1].sum(axis=0)
    assert 10 ** (-score / n_tokens) < 10 ** (-base_score / n_tokens) / 1.8
