"""Tests for fitted sampling rates against their targets and a brute-force least-squares solver."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from controlscope.llm.mixing import (
    RIDGE,
    DEFAULT_WEIGHTS,
    MixtureConfig,
    fit_domains,
    fit_rates,
    mix_documents,
    compute_mixing_rates,
    run_domain_mixing,
)
from controlscope.sources.tables import create_local_df
from tests.llm.support import documents, generate_text
from tests.support import collect_multiset, collect_tuples

LANGUAGES = ("en", "en", "en", "de", "fr")


def fit(spark, tokens, posteriors, config):
    rows = zip(range(len(tokens)), tokens.tolist(), posteriors.tolist())
    memberships_df = create_local_df(
        spark, rows, "doc_id long, tokens long, posteriors array<double>"
    )
    return fit_rates(memberships_df.repartition(3), tuple(config.weights), config)


def fit_sampling_rates(spark, tokens, posteriors, config):
    rates_df = fit(spark, tokens, posteriors, config)
    return np.array(
        [rate for _, rate in sorted(collect_tuples(rates_df.select("doc_id", "rate")))]
    )


def bounded_least_squares(matrix, targets):
    """Return the least-squares rates in [0, 1] by enumerating every set of active bounds."""
    candidates = []
    for rates in map(np.array, product([0, 1, np.nan], repeat=matrix.shape[1])):
        free = np.isnan(rates)
        rates[free] = np.linalg.lstsq(
            matrix[:, free], targets - matrix[:, ~free] @ rates[~free]
        )[0]
        candidates.append(rates.clip(0, 1))
    return min(candidates, key=lambda rates: np.linalg.norm(matrix @ rates - targets))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            (n, generate_text(n, 40, LANGUAGES[n % 5]), LANGUAGES[n % 5])
            for n in range(1500)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_domains(
        corpus,
        spark.range(300).select(col("id").alias("doc_id"), lit(1).alias("quality")),
    )


def test_soft_memberships_meet_targets_with_rates_at_both_bounds(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 800)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 800)
    total = tokens.sum() / 2
    rates = fit_sampling_rates(
        spark,
        tokens,
        posteriors,
        MixtureConfig({"a": 3, "b": 3, "c": 4}, total, max_rate=2),
    )
    assert (rates.min(), rates.max()) == (0, 2)
    assert (rates * tokens) @ posteriors / total == pytest.approx(
        [0.3, 0.3, 0.4], abs=2e-4
    )


def test_undersized_domain_is_fully_sampled(spark, caplog):
    tokens = np.array([100, 100, 10])
    posteriors = np.eye(2)[[0, 0, 1]]
    rates = fit_sampling_rates(
        spark, tokens, posteriors, MixtureConfig({"a": 1, "b": 1}, total_tokens=100)
    )
    assert (
        rates == pytest.approx([0.25, 0.25, 1], abs=1e-4)
        and "instead of" in caplog.text
    )


def test_totals_for_infeasible_targets_match_brute_force_solver(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(50, 500, 6)
    posteriors = 0.8 * np.eye(3)[[0, 0, 0, 1, 1, 2]] + 0.2 * rng.dirichlet([1] * 3, 6)
    domain_tokens = tokens * posteriors.T
    targets = np.array([0.2, 0.2, 0.6]) * tokens.sum()
    gram_matrix = domain_tokens @ posteriors + RIDGE * np.diag(
        domain_tokens.sum(axis=1)
    )
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(gram_matrix))
    expected = domain_tokens @ bounded_least_squares(
        inv_cholesky @ domain_tokens, inv_cholesky @ targets
    )
    rates = fit_sampling_rates(
        spark, tokens, posteriors, MixtureConfig({"a": 1, "b": 1, "c": 3}, tokens.sum())
    )
    assert expected[2] < targets[2] and domain_tokens @ rates == pytest.approx(
        expected, rel=1e-3
    )


def test_smallest_domain_limits_default_token_budget():
    config = MixtureConfig({"a": 1, "b": 1})
    domains = ("a", "b")
    assert config.targets(domains, np.array([600, 400])) == pytest.approx([380, 380])
    assert config.targets(domains, np.array([999, 1])) == pytest.approx([0.95, 0.95])


def test_rare_domain_reaches_target_despite_small_posteriors_in_other_documents(spark):
    group_posteriors = np.array([[0.99, 0.01, 0], [0.01, 0.99, 0], [0.01, 0.01, 0.98]])
    tokens = np.full(100, 50)
    posteriors = group_posteriors.repeat([88, 2, 10], axis=0)
    rates = fit_sampling_rates(
        spark, tokens, posteriors, MixtureConfig({"en": 3, "de": 1, "other": 0})
    )
    totals = (rates * tokens) @ posteriors
    assert totals / totals.sum() == pytest.approx([0.75, 0.25, 0], abs=2e-4)


def test_result_reports_missed_targets_and_non_convergence(spark):
    tokens = np.array([300, 100])
    posteriors = np.array([[0.999, 0, 0.001], [0, 0.999, 0.001]])
    configs = (
        MixtureConfig({"a": 1, "b": 1, "absent": 2}, max_steps=steps)
        for steps in (9, 0)
    )
    completed, stopped = (
        fit(spark, tokens, posteriors, config).first() for config in configs
    )
    assert (
        completed.target_shares == {"a": 0.25, "b": 0.25, "absent": 0.5}
        and completed.converged
    )
    assert completed.reached_shares == pytest.approx(
        {"a": 0.5, "b": 0.5, "absent": 0}, abs=2e-3
    )
    assert stopped.reached_shares["a"] > 0.74 and not stopped.converged


def test_mixed_corpus_matches_target_language_distribution(corpus, model):
    config = MixtureConfig({"en": 0.2, "de": 0.8, "unknown": 5}, max_rate=4)
    lang_counts = collect_multiset(mix_documents(corpus, model, config), "lang")
    shares = [lang_counts[(lang,)] / lang_counts.total() for lang in ("en", "de", "fr")]
    assert (
        shares == pytest.approx([0.2, 0.8, 0], abs=0.03) and lang_counts[("de",)] > 900
    )


def test_assigns_one_rate_per_edge_case_document_and_preserves_columns(spark, model):
    long_row = (2, generate_text(0, 100_000))
    df = documents(spark, [(0, None), (1, " \n"), long_row, long_row, (None, "no id")])
    df = df.withColumns(
        {name: lit("own") for name in ("rate", "copies", "row", "tokens")}
    )
    config = MixtureConfig({"en": 1}, total_tokens=10**6, max_rate=2)
    rates_df = compute_mixing_rates(df, model, config).select(
        "doc_id", "tokens", "rate", "copies"
    )
    assert sorted(collect_tuples(rates_df)) == [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 100_000, 2, 2),
    ]
    mixed_df = mix_documents(df, model, config)
    assert mixed_df.columns == df.columns and collect_multiset(
        mixed_df, "doc_id", "copies"
    ) == {(2, "own"): 2}
    assert mix_documents(df.limit(0), model).isEmpty()


def test_corpus_is_unchanged_without_labels(spark, corpus):
    model = fit_domains(
        corpus, create_local_df(spark, [(1, None)], "doc_id long, quality int")
    )
    assert collect_multiset(
        compute_mixing_rates(corpus, model), "rate", "copies"
    ) == Counter({(1.0, 1): 1500})


def test_sample_matches_default_mixture_weights(spark, sample_dir):
    totals = Counter()
    for row in run_domain_mixing(spark, sample_dir).collect():
        assert 0 <= row.rate <= 1
        totals.update(
            {name: row.rate * row.tokens * p for name, p in row.posteriors.items()}
        )
    shares = {name: tokens / totals.total() for name, tokens in totals.items()}
    assert shares == pytest.approx(DEFAULT_WEIGHTS, abs=5e-4)
