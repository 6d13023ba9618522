"""Apply Spark config overrides in isolated sessions so that other threads are unaffected."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    # A builder can set core configs (e.g. the checkpoint dir) on a running session; copying them needs this flag.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a session from ``clone_session``. An attached ``Observation`` does not carry over."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    # Add a no-op filter, because dropping a view with the same plan as df would also uncache df.
    df.filter(lit(True)).createGlobalTempView(view_name)
    try:
        return clone_session(spark, overrides).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
