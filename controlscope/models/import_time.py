"""Predict the duration of import runs.

System, client, time of day and weekday each have a multiplicative effect on duration, so the model
is a ridge regression on log seconds. Unseen feature values have no effect.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, floor, hour, lit, log, weekday

from controlscope.functions.text import fold
from controlscope.functions.times import timestamp_ntz_literal
from controlscope.models.storage import load_model, save_model
from controlscope.settings import REPORTING_TIME
from controlscope.sources.tables import Tables, create_local_df
from controlscope.sources.workspace import Scratch, output_folder

FEATURE_COLUMNS = ("system", "client", "quarter_of_day", "weekday")
HASH_BUCKETS = 1 << 14
# L2 penalty, in units of runs. It keeps the weights of rare feature values close to zero.
REGULARISATION = 1.0
DEFAULT_IMPORT_SECONDS = 900


def train(runs: DataFrame) -> PipelineModel:
    """Fit the model on runs with a positive import time."""
    spark = runs.sparkSession
    # Least squares needs only the mean label and run count for each feature combination.
    grouped_runs = runs.filter(col("htr_time_import") > 0).groupBy(*_feature_columns())
    with Scratch(spark) as scratch:
        examples = scratch.store(
            grouped_runs.agg(
                avg(log("htr_time_import")).alias("label"), count("*").alias("count")
            )
        )
        [(total_weight,)] = examples.agg(F.sum("count")).collect()
        if total_weight is None:
            fallback_df = create_local_df(spark, [(1,)], "count bigint")
            fallback_df = fallback_df.withColumn(
                "label", log(lit(DEFAULT_IMPORT_SECONDS))
            )
            examples, total_weight = (
                examples.unionByName(fallback_df, allowMissingColumns=True),
                1,
            )
        hasher = FeatureHasher(
            inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=HASH_BUCKETS
        )
        regression = LinearRegression(
            weightCol="count",
            regParam=REGULARISATION / total_weight,
            standardization=False,
            tol=1e-4,
        )
        return Pipeline(stages=[hasher, regression]).fit(examples)


def predict(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Return each run's ``expected_seconds`` and its ``actual_seconds``, which is not a feature."""
    features_df = runs.select(
        "htr_id", col("htr_time_import").alias("actual_seconds"), *_feature_columns()
    )
    expected = exp("prediction").alias("expected_seconds")
    return model.transform(features_df).select("htr_id", "actual_seconds", expected)


def _feature_columns() -> list[Column]:
    values = (
        fold("htr_idsyst_target"),
        fold("htr_mandant_target"),
        floor(hour("htr_date_start") / 6),
        weekday("htr_date_start"),
    )
    return [
        value.cast("string").alias(name)
        for value, name in zip(values, FEATURE_COLUMNS, strict=True)
    ]


def run_predict_import_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORTING_TIME,
) -> DataFrame:
    """Train on previous years, save the model and predict durations for the current year's runs."""
    runs = Tables(spark, data_dir)["import_runs"]
    is_current_year = col("htr_date_start") >= timestamp_ntz_literal(
        datetime(now.year, 1, 1)
    )
    model_dir = output_folder(spark, out_dir, "import_time_model")
    save_model(spark, train(runs.filter(~is_current_year)), model_dir)
    return predict(load_model(spark, model_dir), runs.filter(is_current_year))
