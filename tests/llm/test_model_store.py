"""Tests that saving and loading a model preserves its output. Texts and vectors are synthetic."""

import numpy as np
import pytest

from controlscope.llm.__main__ import main
from controlscope.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_texts,
)
from controlscope.llm.model_store import (
    load_language_model,
    load_whitening,
    save_language_model,
    save_whitening,
)
from controlscope.llm.vectors import Quantiser
from controlscope.llm.whitening import fit_whitening, whiten
from tests.llm.support import UNUSABLE_VECTORS, documents, embeddings, generate_text
from tests.support import collect_tuples

SMALL_CONFIG = LanguageModelConfig(
    own_words=30, context_words=20, endings=8, rounds=1, held_words=60
)


@pytest.mark.parametrize("count", [0, 60])
def test_loaded_language_model_is_self_contained_and_preserves_scores(
    spark, tmp_path, count
):
    texts = [
        f"{generate_text(n, 30)} nul\0 no\N{NO-BREAK SPACE}break 😀" for n in range(61)
    ]
    fitted = fit_language_model(
        documents(spark, enumerate(texts[:count])), SMALL_CONFIG
    )
    save_language_model(spark, fitted, str(tmp_path))
    loaded = load_language_model(spark, str(tmp_path))
    assert all(str(tmp_path) in file for file in loaded.counts.inputFiles())
    assert loaded.alphabet.lexicon.words == fitted.alphabet.lexicon.words

    eval_df = documents(
        spark, enumerate([*texts[-3:], generate_text(0, 20, "de"), "", None])
    )
    expected, actual = (
        sorted(collect_tuples(score_texts(eval_df, model)))
        for model in (fitted, loaded)
    )
    assert len(expected) == 6 and np.allclose(expected, actual, rtol=1e-14, atol=0)


def test_whitening_round_trip_is_exact_for_mixed_dimensions_and_sums_exceeding_int64(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    large_vectors = 2.0**52 + rng.integers(0, 99, (40, 3))
    df = embeddings(
        spark, [*large_vectors, *rng.normal(size=(40, 5)), *UNUSABLE_VECTORS]
    )
    fitted = fit_whitening(df, Quantiser(scale=256, zero=7))
    save_whitening(spark, fitted, str(tmp_path))
    loaded = load_whitening(spark, str(tmp_path))
    assert loaded.axes[3].mean.sums.tolist() == fitted.axes[3].mean.sums.tolist()
    assert min(loaded.axes[3].mean.sums) > 2**63
    assert sorted(collect_tuples(whiten(df, loaded))) == sorted(
        collect_tuples(whiten(df, fitted))
    )


def test_save_overwrites_model_and_load_rejects_wrong_model_type(spark, tmp_path):
    for vectors in ([[1.0], [2.0]], []):
        save_whitening(spark, fit_whitening(embeddings(spark, vectors)), str(tmp_path))
    assert load_whitening(spark, str(tmp_path)).axes == {}
    for model_dir in (tmp_path, tmp_path / "nothing"):
        with pytest.raises(FileNotFoundError, match="no language model"):
            load_language_model(spark, str(model_dir))


def test_cli_fits_on_one_table_and_transforms_another(spark, tmp_path):
    for name, vectors in {"known": [[1.0], [3.0]], "new": [[5.0]]}.items():
        embeddings(spark, vectors).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/out"
    main(["whitening", "--fit", "--data", f"{tmp_path}/known", "--out", model_dir])
    main(
        [
            "whitening",
            "--model",
            model_dir,
            "--data",
            f"{tmp_path}/new",
            "--out",
            output_dir,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(output_dir).select("vec_id", "whitened")
    ) == [(0, [3.0])]
    with pytest.raises(SystemExit):
        main(["packing", "--fit", "--data", f"{tmp_path}/known", "--out", model_dir])
