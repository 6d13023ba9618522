"""Default reporting scope and run settings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, substr

# End of the reporting period. Library functions never read the system clock, so runs are
# reproducible; the CLI passes the current time instead.
REPORTING_TIME = datetime(2024, 3, 31, 10)

# Applied to sessions this package creates. Capturing each column's Python call site for error
# messages takes several JVM calls, which is a significant share of a small job's runtime.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


@dataclass(frozen=True)
class Scope:
    """The fiscal years to report on and how their databases and action tables are named.

    Each year has one database, named ``database_prefix`` plus the year. ``table_pattern`` is a
    case-insensitive LIKE pattern, so each underscore matches any single character.
    """

    years: tuple[int, ...] = (2021, 2022, 2023)
    database_prefix: str = "fy"
    table_pattern: str = "T_%_CCS"

    def covers_database(self) -> Column:
        """Return a predicate on ``database_name`` that matches in-scope databases."""
        database_names = [f"{self.database_prefix}{year}" for year in self.years]
        return col("database_name").isin(database_names)

    def covers_action_table(self) -> Column:
        """Return a predicate on ``database_name`` and ``table_name`` for in-scope action tables."""
        return self.covers_database() & col("table_name").ilike(self.table_pattern)

    def fiscal_year(self) -> Column:
        """Extract the fiscal year from an in-scope ``database_name``."""
        year = substr("database_name", lit(len(self.database_prefix) + 1))
        return year.try_cast("int").alias("fiscal_year")

    def each_year(self) -> Column:
        """Explode each row into one row per fiscal year in scope."""
        return explode(lit(sorted(set(self.years))).cast("array<int>")).alias(
            "fiscal_year"
        )


DEFAULT_SCOPE = Scope()
