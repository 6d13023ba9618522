"""Run a corpus operator with its default settings on a directory of tables."""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from controlscope.llm.batches import limit_text_batches
from controlscope.llm.corpus import read_table
from controlscope.llm.embedding_dedup import run_embedding_dedup
from controlscope.llm.hard_negatives import run_hard_negatives
from controlscope.llm.language import run_language_id
from controlscope.llm.licenses import run_license_scan
from controlscope.llm.line_dedup import run_line_dedup
from controlscope.llm.lm_scoring import fit_language_model, run_lm_scoring, score_texts
from controlscope.llm.mixing import run_domain_mixing
from controlscope.llm.model_store import (
    load_language_model,
    load_whitening,
    save_language_model,
    save_whitening,
)
from controlscope.llm.neighbours import run_nearest_neighbours
from controlscope.llm.packing import run_packing
from controlscope.llm.quotations import run_chat_formatting
from controlscope.llm.simhash import run_simhash_dedup
from controlscope.llm.toxicity import run_toxicity
from controlscope.llm.whitening import fit_whitening, run_whitening, whiten

OPERATORS = {
    "chat_formatting": run_chat_formatting,
    "domain_mixing": run_domain_mixing,
    "embedding_dedup": run_embedding_dedup,
    "hard_negatives": run_hard_negatives,
    "language_id": run_language_id,
    "license_scan": run_license_scan,
    "line_dedup": run_line_dedup,
    "lm_scoring": run_lm_scoring,
    "nearest_neighbours": run_nearest_neighbours,
    "packing": run_packing,
    "simhash_dedup": run_simhash_dedup,
    "toxicity": run_toxicity,
    "whitening": run_whitening,
}


class ModelOperator(NamedTuple):
    """An operator whose model can be fitted on one ``table`` and applied to another."""

    table: str
    fit: Callable
    save: Callable
    load: Callable
    apply: Callable


MODEL_OPERATORS = {
    "lm_scoring": ModelOperator(
        "documents",
        fit_language_model,
        save_language_model,
        load_language_model,
        score_texts,
    ),
    "whitening": ModelOperator(
        "embeddings", fit_whitening, save_whitening, load_whitening, whiten
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the operator's result as Parquet, or save its fitted model with ``--fit``."""
    parser = argparse.ArgumentParser(prog="controlscope.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument(
        "--data", required=True, help="folder with <table>.parquet for each table"
    )
    parser.add_argument("--out", required=True, help="new folder to write to")
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--fit", action="store_true", help="only learn a model from all rows"
    )
    mode_group.add_argument(
        "--model", help="apply the model that --fit wrote to this folder"
    )
    args = parser.parse_args(argv)
    uses_model_store = args.fit or args.model is not None
    if uses_model_store and args.operator not in MODEL_OPERATORS:
        parser.error(f"--fit and --model go with {' or '.join(MODEL_OPERATORS)}")
    spark = SparkSession.builder.appName(args.operator).getOrCreate()
    if not uses_model_store:
        OPERATORS[args.operator](spark, args.data).write.parquet(args.out)
        return
    limit_text_batches(spark)
    operator = MODEL_OPERATORS[args.operator]
    df = read_table(spark, args.data, operator.table)
    if args.fit:
        operator.save(spark, operator.fit(df), args.out)
    else:
        operator.apply(df, operator.load(spark, args.model)).write.parquet(args.out)


if __name__ == "__main__":
    main()
