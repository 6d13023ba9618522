"""Register DataFrames as temporary views for SQL queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Register a temp view and yield its unique name. Queries built in the block stay valid after it exits."""
    view_name = f"view_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
