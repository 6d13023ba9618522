"""Tests for license detection in synthetic texts against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from controlscope.llm.license_templates import TEMPLATES
from controlscope.llm.licenses import (
    LicenseScanConfig,
    find_licenses,
    run_license_scan,
    load_default_templates,
)
from controlscope.sources.tables import create_local_df
from tests.llm.support import assert_native, documents, generate_text
from tests.support import (
    collect_multiset,
    connect_duckdb,
    collect_tuples,
    without_broadcasts,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template, window_size=None):
    """Return the maximum template containment over windows of ``window_size`` shingles.

    Only windows that contain all required shingles (the template's parts in braces) count.
    """
    text_shingles = shingles(text)
    template_shingles = set(shingles(template))
    required = {
        shingle
        for part in re.findall("{(.*?)}", template)
        for shingle in shingles(part)
    }
    window_size = window_size or int(len(shingles(template)) * 1.25)
    windows = (
        set(text_shingles[n : n + window_size]) for n in range(len(text_shingles))
    )
    return max(
        (len(template_shingles & window) for window in windows if required <= window),
        default=0,
    ) / len(template_shingles)


@pytest.mark.parametrize("size, stride", [(1, 1), (3, 4), (7, 8), (27, 64)])
def test_lsh_bands_meet_target_miss_rate_in_worst_case(size, stride):
    config = LicenseScanConfig()
    similarity = config.least_similarity(size, stride)
    assert (1 - similarity**config.band_rows) ** config.band_count(
        similarity
    ) <= config.miss


def test_finds_intact_and_corrupted_templates_by_containment_at_any_offset(spark):
    rng, rows, expected = random.Random(0), [], {}
    for license_id, notice, template in TEMPLATES:
        for offset in range(24):
            words = template.upper().split()
            for _ in range(offset % 4):
                words[rng.randrange(len(words))] = "smudge"
            text = f"{generate_text(offset, offset * 5)}\n{' '.join(words)} {generate_text(1, 9)}"
            expected[len(rows), license_id, notice] = best_containment(text, template)
            rows.append((len(rows), text))
    matches_df = find_licenses(documents(spark, rows), load_default_templates(spark))
    actual = {row[:3]: row[3] for row in collect_tuples(matches_df)}
    assert actual == {
        key: containment for key, containment in expected.items() if containment >= 0.8
    }
    assert any(containment < 1 for containment in actual.values())


def test_distinguishes_related_licenses_and_spdx_tags(spark):
    header = (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU {} Public License as published by the Free Software Foundation; either version "
        "{} of the License, or (at your option) any later version."
    )
    notices = [
        ("AGPL-3.0", header.format("Affero General", 3)),
        ("GPL-2.0", header.format("General", 2)),
        ("GPL-3.0", header.format("General", 3)),
        ("LGPL-2.1", header.format("Lesser General", 2.1)),
        ("LGPL-3.0", header.format("Lesser General", 3)),
        (
            "LGPL-2.1",
            "Licensed under the GNU Lesser General Public License, version 2.1.",
        ),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("MIT-0", "# SPDX-License-Identifier: MIT-0"),
        ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ]
    unknown_notices = [
        header.format("General", 1),
        header.format("Imaginary General", 3),
    ]
    df = documents(spark, enumerate([text for _, text in notices] + unknown_notices))
    matches_df = find_licenses(df, load_default_templates(spark)).select(
        "doc_id", "license"
    )
    assert sorted(collect_tuples(matches_df)) == list(
        enumerate(name for name, _ in notices)
    )


def test_keeps_best_matching_version_and_ignores_scattered_shingles(spark):
    line = "Licensed under the GNU General Public License, version 3."
    scattered = f" {generate_text(0, 40)} ".join(
        " ".join(shingle) for shingle in shingles(line)
    )
    df = documents(
        spark, [(1, f"One two. {line} All rights reserved. {line}"), (2, scattered)]
    )
    with without_broadcasts(spark):
        actual = collect_multiset(
            find_licenses(df, load_default_templates(spark)).drop("notice")
        )
    assert actual == Counter(
        [(1, "GPL-3.0", 1.0, 2, 10), (1, "LicenseRef-Proprietary", 1.0, 11, 13)]
    )


def test_handles_edge_case_documents_and_templates(spark):
    notice = "Frei für alle Zwecke"
    rows = [
        ("own", None, notice),
        ("own", None, notice),
        ("tie", "", notice),
        ("a", "", None),
        ("b", "", "Frei"),
    ]
    templates_df = create_local_df(
        spark, rows, "license string, notice string, text string"
    )
    long_row = (3, f"{generate_text(0, 100_000)} {notice}")
    df = documents(
        spark, [(0, None), (1, ""), (2, "Frei"), long_row, long_row, (None, notice)]
    )
    df = df.withColumns(
        {name: lit(1) for name in ("license", "place", "words", "stride")}
    )
    assert collect_multiset(
        find_licenses(df, templates_df), "doc_id", "license", "first_word"
    ) == Counter([(3, "own", 100_000), (3, "tie", 100_000)])
    assert find_licenses(df, templates_df.limit(0)).isEmpty()
    assert find_licenses(df.limit(0), templates_df).isEmpty()


def test_finds_all_sample_notices_without_python_udfs(spark, sample_dir, monkeypatch):
    notice_pattern = "(?i)licensed under|MIT License|rights reserved"
    expected_sql = (
        f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{notice_pattern}')"
    )
    actual = set(collect_tuples(run_license_scan(spark, sample_dir).select("doc_id")))
    assert actual == set(connect_duckdb(sample_dir).execute(expected_sql).fetchall())
    assert_native(spark, monkeypatch, lambda: run_license_scan(spark, sample_dir))
