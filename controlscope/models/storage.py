"""Model persistence. Models are replaced atomically, like any other output."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from controlscope.sources.versions import Version, VersionedFolder


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save ``model`` and publish it as the current version in ``model_dir``."""
    versions = VersionedFolder(spark, model_dir)
    with versions.draft() as staging_path:
        model.write().session(spark).save(versions.absolute(staging_path))
    versions.publish(Version({"model": [staging_path]}))


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the current model version from ``model_dir``."""
    versions = VersionedFolder(spark, model_dir)
    parts = versions.current().parts
    if "model" not in parts:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return (
        PipelineModel.read().session(spark).load(versions.absolute(parts["model"][0]))
    )
