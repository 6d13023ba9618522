"""Support for single-byte code pages like windows-1252, which Spark rejects without a legacy flag.

Spark supports ISO-8859-1, where each code point equals its byte value. To encode text in another
code page, each character is mapped to its *carrier*, the ISO-8859-1 character with the target byte
value. This needs only built-in expressions and leaves ASCII text unchanged.
"""

import codecs
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_replace,
    translate,
    when,
)

CARRIER_ENCODING = "ISO-8859-1"
NOT_ASCII = r"[^\x00-\x7F]"


@dataclass(frozen=True)
class CodePage:
    """Mapping between a code page's non-ASCII ``characters`` and their ISO-8859-1 carriers."""

    codec: str
    characters: str
    carriers: str

    def to_carriers(self, text: Column) -> Column:
        """Map text to carriers, replacing each unsupported code point with a single ``?``."""
        sanitized = regexp_replace(
            text, _unsupported_char_pattern(self.characters), "?"
        )
        encoded = _translate_chars(sanitized, self.characters, self.carriers)
        unchanged_chars = "".join(
            old for old, new in zip(self.characters, self.carriers) if old == new
        )
        is_non_ascii_or_invalid = _has_non_ascii(text) | ~is_valid_utf8(text)
        return when(
            is_non_ascii_or_invalid
            & text.rlike(_unsupported_char_pattern(unchanged_chars)),
            encoded,
        ).otherwise(text)

    def from_carriers(self, encoded: Column) -> Column:
        """Map carriers back to text. Bytes undefined in the code page remain control codes."""
        remapped_chars = "".join(
            new for old, new in zip(self.characters, self.carriers) if old != new
        )
        if not remapped_chars:
            return encoded
        needs_translation = _has_non_ascii(encoded) & encoded.rlike(
            f"[{remapped_chars}]"
        )
        return when(
            needs_translation, _translate_chars(encoded, self.carriers, self.characters)
        ).otherwise(encoded)

    def carry(self, text: str) -> str:
        """Apply the ``to_carriers`` mapping to a Python string, such as a column name."""
        return text.encode(self.codec, "replace").decode(CARRIER_ENCODING)

    def uncarry(self, encoded: str) -> str:
        """Apply the ``from_carriers`` mapping to a Python string."""
        return encoded.translate(str.maketrans(self.carriers, self.characters))


@cache
def code_page(encoding: str) -> CodePage | None:
    """Return the named code page, or None for a Unicode encoding, which Spark handles natively."""
    codec = codecs.lookup(encoding)
    if codec.name.startswith("utf"):
        return None
    charmap = [
        codec.incrementaldecoder("replace").decode(bytes([byte])) for byte in range(256)
    ]
    if not all(charmap) or charmap[:128] != list(map(chr, range(128))):
        raise ValueError(f"{encoding} is no single-byte extension of ASCII")
    defined_bytes = [
        byte for byte in range(128, 256) if charmap[byte] != "\N{REPLACEMENT CHARACTER}"
    ]
    return CodePage(
        codec.name,
        "".join(charmap[byte] for byte in defined_bytes),
        "".join(map(chr, defined_bytes)),
    )


def encode(text: Column, encoding: str) -> Column:
    """Encode text as bytes using a Unicode encoding or a single-byte code page."""
    page = code_page(encoding)
    return (
        F.encode(page.to_carriers(text), CARRIER_ENCODING)
        if page
        else F.encode(text, encoding)
    )


def encoding_loss_metrics(*columns: Column | str) -> list[Column]:
    """Return encoding loss aggregates: counts of question marks and remaining non-ASCII chars."""
    text = concat_ws("", *columns)

    def count_chars(has_match: Column, exclude_pattern: str) -> Column:
        count = when(has_match, length(regexp_replace(text, exclude_pattern, "")))
        return coalesce(F.sum(count), lit(0))

    return [
        count_chars(text.contains("?"), r"[^?]+").alias("question_marks"),
        count_chars(_has_non_ascii(text), r"[\x00-\x7F]+").alias("non_ascii_chars"),
    ]


def _has_non_ascii(text: Column) -> Column:
    """Check valid UTF-8 text for non-ASCII characters. Unlike a regex, this needs no decoding."""
    return octet_length(text) > length(text)


def _unsupported_char_pattern(allowed_chars: str) -> str:
    """Build a regex for disallowed non-ASCII characters. ASCII skips the long lookbehind."""
    return f"{NOT_ASCII}(?<![{allowed_chars}])" if allowed_chars else NOT_ASCII


def _translate_chars(text: Column, source_chars: str, target_chars: str) -> Column:
    replacements = [
        pair for pair in zip(source_chars, target_chars) if pair[0] != pair[1]
    ]
    if not replacements:
        return text
    return translate(text, *map("".join, zip(*replacements)))
