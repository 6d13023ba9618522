"""Predict which findings will be confirmed as anomalies.

The model uses only features available when a finding is flagged: company, table, control and record
type. It is a logistic regression on hashed categorical features, so it needs no vocabulary, has a
fixed size regardless of the number of controls, and assigns unseen values the average risk.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, when

from controlscope.functions.actions import (
    ANOMALY_CONFIRMED,
    FINDING_KEY,
    finding_columns,
    is_closing,
)
from controlscope.functions.text import fold
from controlscope.models.storage import load_model, save_model
from controlscope.settings import DEFAULT_SCOPE, Scope
from controlscope.sources.schemas import SOURCE_TABLE_COLUMNS
from controlscope.sources.tables import Tables, create_local_df
from controlscope.sources.workspace import Scratch, output_folder

FEATURE_COLUMNS = ("company", "table", "control_name", "record_kind")
HASH_BUCKETS = 1 << 15
# L2 penalty, in units of findings. It keeps the weights of rare feature values close to zero.
REGULARISATION = 5.0


def label_findings(actions: DataFrame) -> DataFrame:
    """Return one row per finding with its ``FEATURE_COLUMNS`` and ``label``.

    The label is 1 if the finding was ever confirmed, else 0 if it was ever justified, else null.
    """
    outcome = when(is_closing(), (col("ccs_status") == ANOMALY_CONFIRMED).cast("int"))
    findings = actions.groupBy(*SOURCE_TABLE_COLUMNS, *finding_columns()).agg(
        F.max(outcome).alias("label")
    )
    return findings.select(*FINDING_KEY, "label", *_feature_columns())


def train(findings: DataFrame) -> PipelineModel:
    """Fit the model on the labelled findings."""
    spark = findings.sparkSession
    # Aggregate findings with identical features and label into one weighted example.
    examples = (
        findings.filter(col("label").isNotNull())
        .groupBy(*FEATURE_COLUMNS, "label")
        .count()
    )
    # One featureless example per class keeps the odds finite when a class is missing from the data.
    prior = create_local_df(spark, [(0, 1), (1, 1)], "label int, count bigint")
    with Scratch(spark) as scratch:
        examples = scratch.store(examples.unionByName(prior, allowMissingColumns=True))
        [(total_weight,)] = examples.agg(F.sum("count")).collect()
        hasher = FeatureHasher(
            inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=HASH_BUCKETS
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=REGULARISATION / total_weight,
            standardization=False,
            maxIter=20,
        )
        return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, findings: DataFrame) -> DataFrame:
    """Score each finding with ``risk``, its probability of being confirmed."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(findings).select(*FINDING_KEY, "label", risk.alias("risk"))


def _feature_columns() -> list[Column]:
    values = (
        fold("schema_name"),
        fold("table_name"),
        col("ccs_ccm_name"),
        regexp_extract("ccs_key", r"\p{L}+", 0),
    )
    return [
        value.alias(name) for value, name in zip(values, FEATURE_COLUMNS, strict=True)
    ]


def run_predict_finding_outcome(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Train on all but the scope's latest year, save the model and score that year's findings."""
    actions = Tables(spark, data_dir)["ccs_actions"]
    is_latest_year = Scope((max(scope.years),), scope.database_prefix).covers_database()
    model_dir = output_folder(spark, out_dir, "outcome_model")
    save_model(
        spark,
        train(label_findings(actions.filter(~is_latest_year & is_closing()))),
        model_dir,
    )
    return score(
        load_model(spark, model_dir), label_findings(actions.filter(is_latest_year))
    )
