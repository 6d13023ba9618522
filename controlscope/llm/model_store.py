"""Save and load fitted whitening and language models for use on other tables in later runs.

Each model is stored in a versioned folder, so saving replaces the previous model atomically. The
folder contains only Parquet and JSON, with arrays serialized in NumPy's ``.npy`` format. Loading
never executes stored code and restores every value bit for bit.
"""

import io
from dataclasses import asdict, fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from controlscope.llm.lm_scoring import SymbolVocabulary, LanguageModel
from controlscope.llm.log_bilinear import Network
from controlscope.llm.vectors import Quantiser
from controlscope.llm.whitening import Axes, Mean, Whitening
from controlscope.llm.word_counts import Lexicon
from controlscope.sources.formats import PARQUET
from controlscope.sources.tables import create_local_df
from controlscope.sources.versions import Version, VersionedFolder

WHITENING = "whitening"
LANGUAGE_MODEL = "language model"
PCA_ARRAY_NAMES = ("covariance", "variances", "directions")


class ModelArtifacts(NamedTuple):
    """A model's JSON metadata (``facts``), arrays replicated to every task, and DataFrames."""

    facts: dict
    arrays: dict[str, np.ndarray]
    tables: dict[str, DataFrame]


def save_whitening(spark: SparkSession, whitening: Whitening, folder: str) -> None:
    """Save ``whitening`` as the current model in ``folder``."""
    # Store the sums as JSON numbers because they may overflow a long.
    means = [
        (dim, axes.mean.count, axes.mean.sums.tolist())
        for dim, axes in whitening.axes.items()
    ]
    arrays = {
        f"{name} {dim}": getattr(axes, name)
        for dim, axes in whitening.axes.items()
        for name in PCA_ARRAY_NAMES
    }
    metadata = {"grid": asdict(whitening.grid), "means": means}
    _save(spark, folder, WHITENING, ModelArtifacts(metadata, arrays, {}))


def load_whitening(spark: SparkSession, folder: str) -> Whitening:
    """Load the whitening model from ``folder``, or raise ``FileNotFoundError`` if there is none."""
    metadata, arrays, _ = _load(spark, folder, WHITENING)
    means = {
        dim: Mean(count, np.array(sums, object))
        for dim, count, sums in metadata["means"]
    }
    axes = {
        dim: Axes(mean, **{name: arrays[f"{name} {dim}"] for name in PCA_ARRAY_NAMES})
        for dim, mean in means.items()
    }
    return Whitening(Quantiser(**metadata["grid"]), axes)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save ``model`` as the current model in ``folder``. Executors write its word count table."""
    vocabulary = model.alphabet
    metadata = {
        "totals": {
            name: getattr(model, name) for name in ("tokens", "distinct", "smoothing")
        },
        "endings": vocabulary.endings,
    }
    # Words never contain spaces, so a space is a safe delimiter.
    words = " ".join(vocabulary.lexicon.words.to_pylist())
    arrays = vars(model.network) | {
        "words": np.frombuffer(words.encode(), np.uint8),
        "counts": vocabulary.lexicon.counts,
        "masses": vocabulary.masses,
        "contexts": vocabulary.contexts,
    }
    _save(
        spark,
        folder,
        LANGUAGE_MODEL,
        ModelArtifacts(metadata, arrays, {"counts": model.counts}),
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the language model from ``folder``, or raise ``FileNotFoundError`` if there is none.

    The word count table is read lazily, so it remains backed by the files in ``folder``.
    """
    metadata, arrays, tables = _load(spark, folder, LANGUAGE_MODEL)
    lexicon = Lexicon(
        pa.array(arrays["words"].tobytes().decode().split(" ")), arrays["counts"]
    )
    return LanguageModel(
        tables["counts"],
        **metadata["totals"],
        alphabet=SymbolVocabulary(
            lexicon, metadata["endings"], arrays["masses"], arrays["contexts"]
        ),
        network=Network(*(arrays[field.name] for field in fields(Network))),
    )


def _save(
    spark: SparkSession, folder: str, model_type: str, artifacts: ModelArtifacts
) -> None:
    serialized_arrays = [
        (name, _serialize_array(array)) for name, array in artifacts.arrays.items()
    ]
    tables = artifacts.tables | {
        "arrays": create_local_df(spark, serialized_arrays, "name string, npy binary")
    }
    versions = VersionedFolder(spark, folder)
    with versions.draft() as staging_dir:
        for name, df in tables.items():
            PARQUET.save(df, versions.absolute(f"{staging_dir}/{name}"))
    table_paths = {name: [f"{staging_dir}/{name}"] for name in tables}
    versions.publish(
        Version(table_paths, {"kind": model_type, "facts": artifacts.facts})
    )


def _load(spark: SparkSession, folder: str, model_type: str) -> ModelArtifacts:
    versions = VersionedFolder(spark, folder)
    version = versions.current()
    if version.notes.get("kind") != model_type:
        raise FileNotFoundError(f"no {model_type} has been saved in {folder}")
    tables = {
        name: spark.read.parquet(versions.absolute(path))
        for name, [path] in version.parts.items()
    }
    arrays = {
        name: np.load(io.BytesIO(npy)) for name, npy in tables.pop("arrays").collect()
    }
    return ModelArtifacts(version.notes["facts"], arrays, tables)


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
