"""Detect license notices anywhere in a document, using only built-in DataFrame functions.

Texts are split into overlapping windows of word shingles. MinHash LSH retrieves candidate templates
for each window, which are verified by exact containment: the fraction of their shingles it has.

A window spans two strides, and each template's stride is derived from its length, so every
occurrence fits inside some window and covers a substantial part of it. This gives a lower bound on
their Jaccard similarity, which determines the number of bands for each stride. Shingles that appear
in no template are filtered out: they cannot contribute to containment, and dropping them only
increases the similarity and leaves most windows empty.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from controlscope.llm.corpus import deduplicate_by_key, read_table
from controlscope.llm.license_templates import TEMPLATES
from controlscope.operators.joins import fits_broadcast, lookup
from controlscope.sources.tables import create_local_df
from controlscope.sources.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
REQUIRED_PHRASE_PATTERN = r"\{([^{}]*)\}"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings. ``containment`` is the fraction of a template's shingles needed for a match.

    An occurrence may be up to ``stretch`` times as long as its template. Each LSH band has
    ``band_rows`` hashes, and the band count caps the false negative probability at ``miss``.
    """

    shingle_words: int = 3
    containment: float = 0.8
    stretch: float = 1.25
    band_rows: int = 2
    miss: float = 1e-4

    def least_similarity(self, shingle_count: int, stride: int) -> float:
        """Return the minimum Jaccard similarity between a template and a matching window."""
        min_overlap = math.ceil(self.containment * shingle_count - 1e-9)
        return min_overlap / (2 * stride + shingle_count - min_overlap)

    def band_count(self, similarity: float) -> int:
        """Return the number of LSH bands needed to meet the ``miss`` rate at this similarity."""
        return math.ceil(
            math.log(self.miss) / math.log1p(-(similarity**self.band_rows))
        )


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates with columns ``license``, ``notice`` and ``text``."""
    return create_local_df(
        spark, TEMPLATES, "license string, notice string, text string"
    )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` and matched template, with its ``containment`` and word span.

    Matching ignores case and punctuation and requires every shingle inside a template's braces.
    ``first_word`` and ``last_word`` are zero-based word offsets of the best occurrence, with ties
    going to the earliest. A match is suppressed by an overlapping one with higher containment, or
    with equal containment and a longer span; exact ties are all kept.

    Texts and templates that are null or shorter than a shingle never match, and long texts are not
    truncated. The result is empty if either input is empty. Ids are handled as in
    ``deduplicate_by_key``; other columns are ignored.
    """
    prepared_templates = materialize(_prepare_templates(templates, config))
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    strides = _compute_stride_params(prepared_templates, config)
    lsh_index = materialize(
        _explode_minhash_bands(
            prepared_templates.join(broadcast(strides), "stride"), config, "template"
        )
    )
    # This also covers the other two lookup tables, which have one row per shingle and per template.
    small = fits_broadcast(lsh_index) and fits_broadcast(prepared_templates)

    windows = materialize(
        _build_candidate_windows(texts, prepared_templates, strides, config, small)
    )
    # Many windows contain the same notice, so deduplicate to hash each shingle set only once.
    shingle_sets = materialize(windows.select("stride", "shingles", "bands").distinct())
    band_keys = _explode_minhash_bands(shingle_sets, config, "stride", "shingles")
    candidates = (
        lookup(band_keys, lsh_index, ["band"], "inner", small=small)
        .drop("band")
        .distinct()
    )
    template_shingles = prepared_templates.drop("stride").withColumnRenamed(
        "shingles", "wanted"
    )
    intersection_size = array_size(array_intersect("shingles", "wanted"))
    verified = (
        lookup(candidates, template_shingles, ["template"], "inner", small=small)
        .withColumn("containment", intersection_size / array_size("wanted"))
        .filter(col("containment") >= config.containment)
        .filter(array_size(array_except("required", "shingles")) == 0)
    )
    matches = lookup(windows, materialize(verified), ["stride", "shingles"], "inner")
    return _select_best_matches(matches, config)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents table for license notices using the default templates."""
    return find_licenses(
        read_table(spark, data_dir, "documents"), load_default_templates(spark)
    )


def _explode_shingles(texts: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Explode ``text`` into one row per hashed ``shingle``, with its word offset in ``place``."""
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    # Unlike a projection, a generator is never inlined, so each text is tokenized only once.
    tokenized = texts.withColumn("words", explode(array(words))).drop("text")
    exploded = tokenized.select("*", posexplode("words").alias("place", "word"))
    ngram = [
        get("words", col("place") + offset) for offset in range(config.shingle_words)
    ]
    return (
        exploded.filter(col("place") + config.shingle_words <= array_size("words"))
        .withColumn("shingle", xxhash64(*ngram))
        .drop("words", "word")
    )


def _prepare_templates(templates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Compute each template's ``shingles``, ``required`` shingles and power-of-two ``stride``."""
    deduplicated = templates.select("license", "notice", "text").distinct()
    parts = array_prepend(
        regexp_extract_all("text", lit(REQUIRED_PHRASE_PATTERN)), col("text")
    )
    template_id = xxhash64(*deduplicated.columns).alias("template")
    exploded = deduplicated.select(
        template_id, "license", "notice", posexplode(parts).alias("part", "text")
    )
    is_full_text = col("part") == 0
    stride = F.pow(lit(2), ceil(log2(floor(count_if(is_full_text) * config.stretch))))
    return (
        _explode_shingles(exploded, config)
        .groupBy("template", "license", "notice")
        .agg(
            collect_set("shingle").alias("shingles"),
            collect_set(when(~is_full_text, col("shingle"))).alias("required"),
            stride.cast("int").alias("stride"),
        )
    )


def _compute_stride_params(
    templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Compute the minimum shingle count (``fewest``) and ``bands`` per stride (at most 31 rows)."""
    min_sizes = templates.groupBy("stride").agg(F.min(array_size("shingles"))).collect()
    rows = []
    for stride, min_size in min_sizes:
        similarity = min(
            config.least_similarity(size, stride)
            for size in range(min_size, stride + 1)
        )
        rows.append((stride, min_size, config.band_count(similarity)))
    return create_local_df(
        templates.sparkSession, rows, "stride int, fewest int, bands int"
    )


def _build_candidate_windows(
    texts: DataFrame,
    templates: DataFrame,
    strides: DataFrame,
    config: LicenseScanConfig,
    small: bool,
) -> DataFrame:
    """Return windows with enough ``shingles`` to match a template, with positions in ``hits``."""
    template_shingles = templates.select(
        explode("shingles").alias("shingle"), "stride"
    ).distinct()
    hits = lookup(
        _explode_shingles(texts, config),
        template_shingles,
        ["shingle"],
        "inner",
        small=small,
    )
    window_index = floor(col("place") / col("stride"))
    return (
        hits.withColumn("window", explode(array(window_index - 1, window_index)))
        .groupBy("doc_id", "stride", "window")
        .agg(collect_list(struct("place", "shingle")).alias("hits"))
        .withColumn("shingles", sort_array(array_distinct("hits.shingle")))
        .join(broadcast(strides), "stride")
        .filter(array_size("shingles") / col("fewest") >= config.containment)
        .select("doc_id", "stride", "bands", "shingles", "hits")
    )


def _explode_minhash_bands(
    shingle_sets: DataFrame, config: LicenseScanConfig, *keep_cols: str
) -> DataFrame:
    """Return one row per ``band`` of the MinHash signature of ``shingles``, with ``keep_cols``."""

    def minhash(seed: int) -> Column:
        return array_min(
            transform("shingles", lambda s: xxhash64("number", lit(seed), s))
        )

    band_hash = xxhash64("stride", "number", *map(minhash, range(config.band_rows)))
    exploded = shingle_sets.withColumn("number", explode(sequence(lit(1), "bands")))
    return exploded.select(*keep_cols, band_hash.alias("band"))


def _select_best_matches(matches: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Keep the best match per document and template, then suppress weaker overlapping matches."""
    template_hits = F.filter("hits", lambda hit: array_contains("wanted", hit.shingle))
    matches_with_hits = matches.withColumn("own", sort_array(template_hits))
    # Use each shingle's first position so that a match does not span two occurrences.
    first_hits = F.filter(
        "own", lambda hit, i: array_position("own.shingle", hit.shingle) == i + 1
    )
    occurrence = struct(
        "containment",
        array_min("own.place").alias("first_word"),
        (array_max(first_hits["place"]) + config.shingle_words - 1).alias("last_word"),
    )
    sort_key = struct(-col("found.containment"), "found.first_word", "found.last_word")
    best_matches = (
        matches_with_hits.withColumn("found", occurrence)
        .groupBy("doc_id", "license", "notice")
        .agg(min_by("found", sort_key).alias("found"))
    )

    def suppresses(other: Column, match: Column) -> Column:
        start, end = match.first_word, match.last_word
        overlap = least(end, other.last_word) - greatest(start, other.first_word)
        is_longer = other.last_word - other.first_word > end - start
        is_tied = other.containment == match.containment
        is_better = (other.containment > match.containment) | is_tied & is_longer
        return is_better & (2 * overlap >= end - start)

    # The list is bounded: a document has at most one match per template.
    doc_matches = collect_list(struct("license", "notice", "found.*")).alias("found")
    unsuppressed = F.filter(
        "found", lambda m: ~exists("found", lambda other: suppresses(other, m))
    )
    return (
        best_matches.groupBy("doc_id")
        .agg(doc_matches)
        .select("doc_id", inline(unsuppressed))
    )
