"""Company lookup by schema. Each company's tables are in a schema named after its code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from controlscope.functions.text import fold
from controlscope.operators.joins import lookup


def with_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``company`` label for ``schema_name`` (null if unmatched), preserving row count."""
    labels = companies.groupBy(fold("cpy_code").alias("_code")).agg(
        F.min("cpy_label").alias("company")
    )
    return lookup(df.withColumn("_code", fold("schema_name")), labels, ["_code"]).drop(
        "_code"
    )
