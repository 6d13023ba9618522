"""Resample a corpus to target domain weights when domain membership is probabilistic.

A classifier gives each document a posterior over the domains. A document sampled at a given rate
adds rate x tokens x posterior to each domain's expected token count. Projected gradient descent
finds one sampling rate per document, between 0 and a maximum, that brings those counts closest to
the targets in the least-squares sense. The rates remain distributed; each step collects only one
value per domain to the driver.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from controlscope.llm.batches import limit_text_batches, map_texts
from controlscope.llm.corpus import wrap_in_struct, lot, deduplicate_by_key, read_table
from controlscope.llm.text_classifier import (
    TextClassifier,
    ClassifierTrainingConfig,
    fit_classifier,
)
from controlscope.operators.joins import lookup
from controlscope.sources.workspace import Scratch, materialize

NOISE = "noise"
# The default mixture downweights English and noise relative to a raw crawl.
DEFAULT_WEIGHTS = {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.11, NOISE: 0.03}
DOMAIN_TRAINING = ClassifierTrainingConfig(ngram_sizes=(2,))
# Number of steps between checkpoints of the rates, which keep the query plan short.
CHECKPOINT_INTERVAL = 8
# Ridge regularisation keeps the steps finite when the classifier cannot distinguish two domains.
RIDGE = 1e-3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain ``weights`` for an output corpus of ``total_tokens`` tokens.

    Missing weights default to 0, and weights for unknown domains are ignored. Each document's
    sampling rate is capped at ``max_rate``. By default, the total is chosen so that the scarcest
    domain uses a ``usage`` fraction of its capacity, however small that makes the output. Fitting
    stops when every domain is within ``tolerance`` of its target, as a fraction of the total, or
    when the fit no longer improves.
    """

    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    total_tokens: float | None = None
    max_rate: float = 1.0
    usage: float = 0.95
    tolerance: float = 1e-4
    max_steps: int = 64

    def shares(self, domains: tuple[str, ...]) -> np.ndarray:
        """Return the weights of the given domains, normalised by their sum."""
        weights = np.array([self.weights.get(domain, 0.0) for domain in domains], float)
        return weights / (weights.sum() or 1)

    def targets(
        self, domains: tuple[str, ...], available_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the target token count per domain, or 0 for domains with no available tokens."""
        shares = self.shares(domains) * (available_tokens > 0)
        has_share = shares > 0
        if not has_share.any():
            return shares
        if self.total_tokens is not None:
            return shares / shares.sum() * self.total_tokens
        return (
            shares
            * self.usage
            * self.max_rate
            * (available_tokens[has_share] / shares[has_share]).min()
        )


def compute_mixing_rates(
    documents: DataFrame,
    model: TextClassifier | None,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``tokens``, domain ``posteriors``, ``rate`` and ``copies``.

    Every row also includes the diagnostics from ``fit_rates``. ``copies`` is the sampling rate
    after stochastic rounding seeded by the ID. ``token_count`` defaults to the word count, and long
    texts are classified and sampled without truncation. Null texts and texts with no tokens have
    rate 0. Without a model, all other texts have rate 1. Empty input returns no rows. IDs are
    handled as in ``deduplicate_by_key``; other columns are ignored.
    """
    domains = model.labels if model else ()
    posteriors = model.posteriors("text") if model else array().cast("array<double>")
    token_count = (
        word_count("text")
        if token_count is None
        else coalesce(token_count.cast("long"), lit(0))
    )
    posteriors_df = deduplicate_by_key(documents, "doc_id", "text").select(
        "doc_id", token_count.alias("tokens"), posteriors.alias("posteriors")
    )
    return fit_rates(posteriors_df, domains, config).withColumns(
        {
            "posteriors": _to_domain_map(domains, col("posteriors")),
            "copies": floor(col("rate") + lot("mixing", "doc_id")).cast("int"),
        }
    )


def fit_rates(
    posteriors_df: DataFrame, domains: tuple[str, ...], config: MixtureConfig
) -> DataFrame:
    """Add a sampling ``rate`` to rows with ``tokens`` and a ``posteriors`` array over ``domains``.

    Also adds the per-domain ``target_shares`` and ``reached_shares``, which differ when the targets
    are infeasible, and ``converged``, which is false if fitting was cut off at ``max_steps``. If no
    domain in the corpus has a weight, the mixture is left unchanged.

    Squared residuals are weighted by the inverse of the domain overlap matrix, and each rate update
    by its token count. The gradient then has Lipschitz constant 1, so unit steps never overshoot,
    and the first step reaches the targets unless it is clipped.
    """
    with Scratch(posteriors_df.sparkSession) as scratch:
        rates_df = scratch.store(posteriors_df).withColumn(
            "rate", _clip_rate(lit(1.0), config.max_rate)
        )
        available_tokens, overlap = _compute_supply_and_overlap(
            rates_df, config.shares(domains)
        )
        targets = config.targets(domains, available_tokens)
        active_mask = (available_tokens > 0) & (
            config.shares(domains) @ available_tokens > 0
        )
        regularised_overlap = overlap + RIDGE * np.diag(overlap.sum(axis=1))
        preconditioner = np.linalg.pinv(
            regularised_overlap * np.outer(active_mask, active_mask)
        )
        tolerance, totals = config.tolerance * targets.sum(), np.inf
        for step in range(config.max_steps + 1):
            prev_totals, totals = totals, compute_expected_tokens(
                rates_df, len(domains)
            )
            residuals = (totals - targets) * active_mask
            converged = _within_tolerance(residuals, tolerance) or _within_tolerance(
                totals - prev_totals, tolerance / 100
            )
            if converged or step == config.max_steps:
                break
            coefficients = enumerate((preconditioner @ residuals).tolist())
            gradient = sum(
                col("posteriors")[domain] * coefficient
                for domain, coefficient in coefficients
            )
            rates_df = rates_df.withColumn(
                "rate", _clip_rate(col("rate") - gradient, config.max_rate)
            )
            if (step + 1) % CHECKPOINT_INTERVAL == 0:
                rates_df = scratch.store(rates_df)
        if not _within_tolerance(residuals, tolerance):
            log.warning(
                "%s get %s tokens instead of %s",
                domains,
                totals.round(),
                targets.round(),
            )
        reached_shares = totals / (totals.sum() or 1)
        return materialize(rates_df).withColumns(
            {
                "target_shares": _to_domain_map(
                    domains, lit(config.shares(domains).tolist())
                ),
                "reached_shares": _to_domain_map(domains, lit(reached_shares.tolist())),
                "converged": lit(converged),
            }
        )


def compute_expected_tokens(rates_df: DataFrame, domain_count: int) -> np.ndarray:
    """Return the expected token count per domain, given each row's sampling ``rate``."""
    return _sum_by_domain(rates_df, [col("rate") * col("tokens")], domain_count)[:, 0]


def mix_documents(
    documents: DataFrame,
    model: TextClassifier | None,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Resample documents using ``copies`` from ``compute_mixing_rates``, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    copies_df = compute_mixing_rates(documents, model, config).select(
        "doc_id", "copies"
    )
    sampled_df = lookup(
        wrap_in_struct(documents, "doc_id"),
        copies_df.filter("copies > 0"),
        ["doc_id"],
        "inner",
    )
    return sampled_df.select(inline(array_repeat("row", "copies")))


def fit_domains(documents: DataFrame, labels: DataFrame) -> TextClassifier | None:
    """Fit the default domain classifier on documents that have a ``quality`` in ``labels``.

    Documents with quality 0 are labelled as noise, and all others with their ``lang``.
    """
    quality_df = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    texts = documents.select("doc_id", "lang", "text")
    domain = when(col("quality") == 0, NOISE).otherwise(col("lang"))
    return fit_classifier(texts, domain, DOMAIN_TRAINING, quality_df)


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        trimmed = pc.ascii_trim_whitespace(texts)
        counts = pc.ascii_split_whitespace(trimmed).value_lengths().cast(pa.int64())
        return pc.if_else(pc.equal(trimmed, ""), 0, counts)

    return map_texts(text_col, lambda: count_words, "long", 1 << 20)


def run_domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's posteriors, sampling rate and copy count for the default mixture."""
    limit_text_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    return compute_mixing_rates(
        documents, fit_domains(documents, read_table(spark, data_dir, "labels"))
    )


def _clip_rate(rate: Column, max_rate: float) -> Column:
    clipped = least(greatest(rate, lit(0.0)), lit(float(max_rate)))
    return when(col("tokens") > 0, clipped).otherwise(0.0)


def _within_tolerance(differences: np.ndarray, tolerance: float) -> bool:
    return bool((np.abs(differences) <= tolerance).all())


def _to_domain_map(domains: tuple[str, ...], values: Column) -> Column:
    keys = lit(list(domains)).cast("array<string>")
    return map_from_arrays(keys, values.cast("array<double>"))


def _compute_supply_and_overlap(
    df: DataFrame, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the available tokens per domain and the token-weighted Gram matrix of posteriors.

    A document counts towards a domain's available tokens only if that is its most likely domain or
    its posterior is at least the domain's target share. Smaller contributions cannot be sampled
    without adding far more tokens from other domains.
    """
    target_share = lit(shares.tolist()).cast("array<double>")[col("domain")]
    is_eligible = col("posterior") >= least(target_share, array_max("posteriors"))
    overlap_cols = [
        col("tokens") * col("posteriors")[domain] for domain in range(len(shares))
    ]
    sums = _sum_by_domain(
        df, [col("tokens") * is_eligible.cast("int"), *overlap_cols], len(shares)
    )
    return sums[:, 0], sums[:, 1:]


def _sum_by_domain(
    df: DataFrame, value_cols: list[Column], domain_count: int
) -> np.ndarray:
    """Return the posterior-weighted sum of each value column for each domain."""
    sums = np.zeros((domain_count, len(value_cols)))
    if domain_count:
        exploded_df = df.select(
            "*", posexplode("posteriors").alias("domain", "posterior")
        )
        agg_exprs = [F.sum(value_col * col("posterior")) for value_col in value_cols]
        for domain, *values in exploded_df.groupBy("domain").agg(*agg_exprs).collect():
            sums[domain] = values
    return sums
