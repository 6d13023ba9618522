"""Language identification using a classifier trained on documents with a language label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, lit, when

from controlscope.llm.batches import limit_text_batches
from controlscope.llm.corpus import wrap_in_struct, in_fold, read_table
from controlscope.llm.text_classifier import (
    TextClassifier,
    ClassifierTrainingConfig,
    fit_classifier,
)

UNDETERMINED = "und"


def fit_language_classifier(
    documents: DataFrame, config: ClassifierTrainingConfig = ClassifierTrainingConfig()
) -> TextClassifier | None:
    """Train a model to predict ``lang`` from ``text``. Return None if no document has both."""
    return fit_classifier(
        documents.select("lang", "text").dropna(), col("lang"), config
    )


def identify_languages(documents: DataFrame, model: TextClassifier | None) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text, and its calibrated probability ``score``.

    Text that is null or has no letters gets ``und`` with score 0, as does every row if ``model`` is
    None. Ties are broken alphabetically by language. Rows are scored independently, so duplicates
    and rows with a null id are kept, and empty input returns no rows. Existing ``lang_pred`` and
    ``score`` columns are overwritten; all others pass through.
    """
    if model is None:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    has_letter = col("text").rlike(r"\p{L}")
    posteriors = col("lang_pred")
    return documents.withColumn("lang_pred", model.posteriors("text")).withColumns(
        {
            "lang_pred": when(has_letter, model.likeliest(posteriors)).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, array_max(posteriors)).otherwise(0.0),
        }
    )


def filter_by_language_score(
    documents: DataFrame, model: TextClassifier | None, min_score: float = 0.5
) -> DataFrame:
    """Keep documents classified as a known language with probability at least ``min_score``.

    A null ``lang`` is filled with the predicted language; all other values are unchanged.
    """
    predictions = identify_languages(wrap_in_struct(documents, "text"), model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    filled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter(is_confident).select(filled_row.alias("row")).select("row.*")
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure accuracy."""
    return in_fold(4, 2)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    limit_text_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_classifier(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
