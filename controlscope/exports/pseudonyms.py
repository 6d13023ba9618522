"""Pseudonymized table exports for external sharing. Pseudonyms remain usable as join keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, nullif, sha2
from pyspark.sql.types import StructType

from controlscope.exports.extracts import folder_name
from controlscope.functions.text import fold, quote_name
from controlscope.operators.tasks import run_in_parallel
from controlscope.reports.user_access import MASK
from controlscope.sources import files
from controlscope.sources.formats import PARQUET
from controlscope.sources.tables import Tables, create_local_df
from controlscope.sources.versions import Version, VersionedFolder
from controlscope.sources.workspace import output_folder

# This secret is public, so use it for demo runs only.
DEMO_SECRET = "handover2024"


@dataclass(frozen=True)
class MaskingPolicy:
    """A table's columns to pseudonymize, mapped to their identifier kind, and columns to mask."""

    kinds: Mapping[str, str] = field(default_factory=dict)
    masked: tuple[str, ...] = ()


# PII columns in the audit application's tables.
MASKING_POLICIES = {
    "app_users": MaskingPolicy(
        {"usr_id": "user", "usr_login": "login"},
        (
            "usr_sname",
            "usr_fname",
            "usr_pwd",
            "usr_email",
            "usr_virtualpath",
            "usr_physicalpath",
        ),
    ),
    "ccs_actions": MaskingPolicy(
        {"ccs_usr_login": "login"}, ("ccs_usr_name", "ccs_comment", "ccs_file")
    ),
    "ccm_assignments": MaskingPolicy({"cus_xusr": "user"}),
    "mailbox": MaskingPolicy(
        {"ebx_xusr": "user"}, ("ebx_to", "ebx_subject", "ebx_body")
    ),
}
ROW_COUNT_COLUMNS = {
    "app_users": "accounts",
    "ccs_actions": "actions",
    "ccm_assignments": "grants",
    "mailbox": "mails",
}


def pseudonym(value: Column, kind: str, secret: Column) -> Column:
    """Normalize ``value`` and return the hex SHA-256 of ``secret:kind:value``.

    The result is null if the normalized value is null or empty.
    """
    normalized = nullif(fold(value.cast("string")), lit(""))
    return sha2(concat(secret, lit(f":{kind}:"), normalized), 256)


def pseudonymize_table(df: DataFrame, policy: MaskingPolicy, secret: str) -> DataFrame:
    """Apply the masking policy, keeping all rows and columns. Masked columns are never read.

    Raises ``ValueError`` if a policy column is missing from ``df``, since a misspelled name would
    leave the real column exposed.
    """
    column_names = {name.lower(): name for name in df.columns}
    if missing := [
        n for n in (*policy.kinds, *policy.masked) if n.lower() not in column_names
    ]:
        raise ValueError(f"cannot disguise missing columns: {', '.join(missing)}")
    # Pass the secret as a scalar subquery; a literal would appear in query plans and event logs.
    secret_col = create_local_df(df.sparkSession, [(secret,)], "secret string").scalar()
    replacements = {
        name: pseudonym(col(quote_name(name)), kind, secret_col)
        for name, kind in policy.kinds.items()
    }
    replacements |= dict.fromkeys(policy.masked, lit(MASK))
    return df.withColumns(
        {column_names[name.lower()]: value for name, value in replacements.items()}
    )


class PseudonymizedExport:
    """A folder of pseudonymized tables, replaced atomically to keep pseudonyms consistent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def replace(
        self, tables: Tables, policies: Mapping[str, MaskingPolicy], secret: str
    ) -> None:
        """Export the tables in ``policies`` without a shuffle, publishing only if all succeed."""
        if not secret:
            raise ValueError("without a secret, anyone could work the pseudonyms out")
        for name in policies:
            if files.overlap(self._spark, tables.path(name), self._versions.folder):
                raise ValueError(
                    f"{self._versions.folder} overlaps the source of {name}"
                )
        masked_tables = {
            n: pseudonymize_table(tables.as_stored(n), policy, secret)
            for n, policy in policies.items()
        }
        with self._versions.draft() as draft:
            parts = {name: [f"{draft}/{folder_name(name)}"] for name in masked_tables}
            paths = {
                name: self._versions.absolute(folder)
                for name, [folder] in parts.items()
            }
            write_tasks = {
                name: partial(PARQUET.save, masked_tables[name], paths[name])
                for name in masked_tables
            }
            run_in_parallel(self._spark, write_tasks)
        metadata = {
            name: {"schema": df.schema.jsonValue(), "kinds": dict(policies[name].kinds)}
            for name, df in masked_tables.items()
        }
        self._versions.publish(Version(parts, metadata))

    def read(self, table_name: str) -> DataFrame:
        """Read one pseudonymized table."""
        version = self._versions.current()
        folders = list(map(self._versions.absolute, version.parts[table_name]))
        schema = StructType.fromJson(version.notes[table_name]["schema"])
        return PARQUET.load(self._spark, folders, schema)

    def mentions(self) -> DataFrame:
        """Count occurrences of each ``kind`` and ``pseudonym``, with one column per table."""
        metadata = self._versions.current().notes
        occurrence_dfs = [
            self.read(name).select(lit(name), lit(kind), quote_name(column))
            for name, table_metadata in metadata.items()
            for column, kind in table_metadata["kinds"].items()
        ]
        empty_df = create_local_df(
            self._spark, [], "copy string, kind string, pseudonym string"
        )
        return (
            reduce(DataFrame.union, occurrence_dfs, empty_df)
            .dropna(subset="pseudonym")
            .groupBy("kind", "pseudonym")
            .agg(*(count_if(col("copy") == name).alias(name) for name in metadata))
        )


def run_pseudonymize_audit_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export pseudonymized copies of the tables containing PII and count rows per pseudonym.

    Without a ``secret``, the public demo secret is used. That output is unsafe to share, so
    ``out_dir`` is rejected.
    """
    if secret is None and out_dir is not None:
        raise ValueError("copies that are to be handed over need a secret of their own")
    export = PseudonymizedExport(spark, output_folder(spark, out_dir, "handover"))
    export.replace(
        Tables(spark, data_dir),
        MASKING_POLICIES,
        DEMO_SECRET if secret is None else secret,
    )
    return export.mentions().withColumnsRenamed(ROW_COUNT_COLUMNS)
