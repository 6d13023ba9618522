"""String comparison matching the source system's collation, and string formatting for reports."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rtrim,
    sha2,
    size,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

MAX_PREFIXES = 16
DIGEST_BYTES = 32


def fold(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces.

    Leading spaces and accents stay significant, as they are in the source system.
    """
    return lower(rtrim(text))


def folded(*names: str) -> list[Column]:
    """Normalize the given columns with ``fold``, preserving their names."""
    return [fold(name).alias(name) for name in names]


def equals_text(text: Column | str, value: str) -> Column:
    """Check whether the text equals ``value`` after normalization. Null never matches."""
    return fold(text) == fold(lit(value))


def prefix_pushdown_filter(text: str, value: str) -> Column:
    """Build a prefix filter that, unlike a ``fold`` comparison, supports predicate pushdown.

    It lists case variants of the first few ASCII characters, so every match of ``value`` passes.
    """
    prefixes = [""]
    # An i followed by a combining dot may be the lowercase form of a single dotted capital I.
    for character in re.match(r"(?:(?!i\u0307)[ -~])*", value.rstrip(" ").lower())[0]:
        # The Kelvin sign is the only other character that lowercases to an ASCII letter.
        variants = {
            character,
            character.upper(),
            character.replace("k", "\N{KELVIN SIGN}"),
        }
        if len(prefixes) * len(variants) > MAX_PREFIXES:
            break
        prefixes = [
            prefix + variant for prefix in prefixes for variant in sorted(variants)
        ]
    return reduce(or_, map(col(text).startswith, prefixes))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text equals any of ``values`` after normalization."""
    return fold(text).isin([fold(lit(value)) for value in values])


def quote_name(name: str) -> str:
    """Quote ``name`` as a single Spark identifier, even if it has dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote ``text`` as a Spark string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified_name() -> Column:
    """Build a ``[database_name].[schema_name].[table_name]`` label, not a table identifier."""
    parts = concat_ws("].[", "database_name", "schema_name", "table_name")
    return concat(lit("["), parts, lit("]"))


def replace_words(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal (old, new) replacements in order, matching case-insensitively."""
    for old, new in replacements:
        pattern = "(?iu)" + re.escape(old)
        text = regexp_replace(
            text, pattern, new.replace("\\", "\\\\").replace("$", "\\$")
        )
    return text


def to_latin1(text: Column | str) -> Column:
    """Replace each character outside ISO-8859-1 with a single question mark."""
    return regexp_replace(text, r"[^\x00-\xFF]", "?")


def join_items(items: Column, separator: str = ", ") -> Column:
    """Join an array's non-null items, returning null (not an empty string) if there are none."""
    return when(size(array_compact(items)) > 0, array_join(items, separator))


def exact_text(column: StructField) -> Column:
    """Serialize a column of any type so that distinct values produce distinct strings."""
    value = col(quote_name(column.name))
    if isinstance(column.dataType, ArrayType | MapType | StructType):
        ts_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
        return to_json(
            value,
            {"timestampFormat": f"{ts_format}XXX", "timestampNTZFormat": ts_format},
        )
    if isinstance(column.dataType, TimestampType):
        value = unix_micros(value)
    return (
        F.hex(value)
        if isinstance(column.dataType, BinaryType)
        else value.cast("string")
    )


def compact_key(text: Column) -> Column:
    """Return a binary key: the text itself if under 32 bytes, otherwise its SHA-256 digest."""
    is_short = octet_length(text) < DIGEST_BYTES
    return when(is_short, text.cast("binary")).otherwise(unhex(sha2(text, 256)))


def serialize_row(*values: Column) -> Column:
    """Serialize values into one unambiguous, null-safe string using length prefixes."""
    strings = [value.cast("string") for value in values]
    prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in strings
    ]
    return concat(*(coalesce(text, lit("-")) for text in prefixed))


def digest(*values: Column) -> Column:
    """Return a 32-byte SHA-256 digest of the values, for use where only equality matters."""
    return unhex(sha2(serialize_row(*values), 256))
