"""Tests for language identification on held-out texts and for the classifier components."""

import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from controlscope.llm.batches import BATCH_BYTES_CONFIG_KEY
from controlscope.llm.language import (
    fit_language_classifier,
    identify_languages,
    filter_by_language_score,
    run_language_id,
)
from controlscope.llm.text_classifier import (
    ClassifierTrainingConfig,
    fit_temperature,
    count_ngrams,
    softmax,
    tf_idf,
)
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support import collect_multiset, configured, connect_duckdb, collect_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 5 + n % 40, lang), lang)
        for n in range(150)
        for lang in SYLLABLES
    ]
    return documents(spark, [*rows, (0, None, "xx"), (0, "unlabelled", None)])


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_classifier(labelled)


def test_counts_ngrams_per_text():
    texts = ["", "Abab😀", "ab\nab"]
    offsets, _, counts = count_ngrams(pa.array(texts), (1, 3))
    for text, text_counts in zip(texts, np.split(counts, offsets[1:])):
        padded = f" {text.lower()} ".replace("\n", " ")
        expected = Counter(
            padded[n : n + size]
            for size in (1, 3)
            for n in range(len(padded) - size + 1)
        )
        assert sorted(text_counts) == sorted(expected.values())


def test_classifier_matches_dense_tf_idf_ftrl_reference(spark):
    rows = [
        (n, generate_text(n, 6, lang), lang) for n in range(4) for lang in SYLLABLES
    ]
    config = ClassifierTrainingConfig(min_updates=60)
    df = documents(spark, rows)
    langs, texts = zip(
        *collect_tuples(df.orderBy(xxhash64("text")).select("lang", "text"))
    )
    sparse = count_ngrams(
        pa.array([*texts, generate_text("new", 9, "de")]), config.ngram_sizes
    )
    counts = np.zeros((13, len(set(sparse.features))))
    row_indices = np.repeat(range(13), np.diff(sparse.offsets))
    counts[row_indices, np.unique(sparse.features, return_inverse=True)[1]] = (
        sparse.values
    )
    idf = 1 + np.log(13 / (1 + np.count_nonzero(counts[:12], axis=0)))
    dense = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)

    linear_term, grad_sq_sum, weights = np.zeros((3, len(idf), 3))
    for row in np.arange(60) % 12:
        one_hot = np.array(sorted(SYLLABLES)) == langs[row]
        grad = np.outer(dense[row], softmax(dense[row] @ weights) - one_hot)
        linear_term += (
            grad
            - (np.sqrt(grad_sq_sum + grad**2) - np.sqrt(grad_sq_sum))
            / config.alpha
            * weights
        )
        grad_sq_sum += grad**2
        denominator = (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        weights = (
            -np.sign(linear_term)
            * (np.abs(linear_term) - config.l1).clip(0)
            / denominator
        )

    model = fit_language_classifier(df, config)
    assert model.logits(tf_idf(sparse, model.idf)) == pytest.approx(
        dense @ weights, abs=1e-3
    )
    prediction = identify_languages(
        documents(spark, [(1, generate_text("new", 9, "de"))]), model
    ).first()
    assert prediction[-2:] == (
        "de",
        pytest.approx(softmax(dense[-1] @ weights).max(), abs=1e-4),
    )


def test_breaks_language_ties_alphabetically(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, log_priors=0 * model.log_priors
    )
    prediction = identify_languages(
        documents(spark, [(1, "words")]), uniform_model
    ).first()
    assert prediction[-2:] == ("de", pytest.approx(1 / 3))


def test_building_posteriors_column_does_not_modify_spark_conf(spark, model):
    with configured(spark, {BATCH_BYTES_CONFIG_KEY: 1}):
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
        model.posteriors("text")
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    classes = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.1)


def test_stronger_l1_penalty_produces_sparser_model(labelled, model):
    sparse_model = fit_language_classifier(
        labelled, ClassifierTrainingConfig(l1=1, min_updates=0)
    )
    assert 1 < len(sparse_model.weights) < len(model.weights) / 2


def test_model_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_language_classifier(labelled.repartition(7)).weights, model.weights
    )


def test_classifies_edge_case_rows_without_truncation(spark, model):
    long_text = f"{generate_text(0, 2000, 'fr')} {generate_text(0, 200_000, 'de')}"
    duplicate_row = (None, generate_text("new", 20, "fr"))
    df = documents(
        spark,
        [
            (0, None),
            (1, ""),
            (2, "12 ?!"),
            (3, long_text, "en"),
            duplicate_row,
            duplicate_row,
        ],
    )
    df = df.withColumns({name: lit("own") for name in ("lang_pred", "score", "row")})
    predictions_df = identify_languages(df, model).select(
        "doc_id", "lang_pred", F.round("score")
    )
    assert collect_multiset(predictions_df) == Counter(
        [*((n, "und", 0) for n in range(3)), (3, "de", 1), *[(None, "fr", 1)] * 2]
    )
    filtered_df = filter_by_language_score(df, model)
    assert filtered_df.columns == df.columns
    assert collect_multiset(filtered_df, "lang", "score") == Counter(
        {("en", "own"): 1, ("fr", "own"): 2}
    )


def test_filters_out_unknown_script(spark, model):
    assert filter_by_language_score(
        documents(spark, [(1, "这是一个编造的句子")]), model
    ).isEmpty()


def test_language_is_undetermined_without_labels(spark, model):
    df = documents(spark, [(1, "words")])
    assert collect_tuples(
        identify_languages(df, fit_language_classifier(df)).select("lang_pred", "score")
    ) == [("und", 0)]
    assert identify_languages(df.limit(0), model).isEmpty()


def test_held_out_sample_predictions_are_accurate_and_calibrated(spark, sample_dir):
    languages = dict(
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    rows = run_language_id(spark, sample_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in languages
    }
    accuracy, confidence = np.mean(
        [(r.lang_pred == languages[r.doc_id], r.score) for r in rows if r.held_out],
        axis=0,
    )
    assert accuracy >= 0.98 and abs(accuracy - confidence) <= 0.02
