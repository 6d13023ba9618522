"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import unicodedata
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from controlscope.llm.batches import (
    ArrayFunction,
    WordCache,
    to_binary_array,
    map_texts,
    lengths_to_offsets,
    release_memory,
    iter_text_chunks,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
CHUNK_BYTES = 1536 << 10
# The library uses on the order of a hundred bytes of memory per input byte in a batch.
ENCODE_BYTES = 256 << 10
ID_LISTS = pa.list_(pa.uint32())
# Lowercase Latin, Greek and Cyrillic letters, none of which affects adjacent characters.
LOWERCASE_LETTERS = "".join(
    c for c in map(chr, range(0x500)) if unicodedata.category(c) == "Ll"
)
TRAILING_PUNCTUATION = ".,;:!?"
# Detects tokenizers that are sensitive to case, whitespace or a word's context.
PROBE_TEXT = (
    "The  CAT sat,\n\tthen It's 42 Éclairs... (Really?) x_y, déjà Straße. The end. "
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer, its token id width in bytes, and its end-of-text token id."""

    definition: str
    id_bytes: int
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 2) -> "Vocabulary":
        """Load ``path``, or the default file in ``$TOKENIZER_DIR``. Only the driver reads it."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        release_memory()
        return cls(definition, 2 if max_id < 1 << 16 else 4, end_id)

    @property
    def id_type(self) -> np.dtype:
        """The dtype of the token ids returned by ``encode``."""
        return np.dtype(f"<u{self.id_bytes}")

    def encode(self, text: Column | str) -> Column:
        """Pack a text's token ids, then ``end_id``, into a binary value. Treat null as empty."""
        return map_texts(text, self._encoder, "binary", CHUNK_BYTES)

    def _encoder(self) -> ArrayFunction:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(self._packed, build_encoder(tokenizer))

    def _packed(self, encode: ArrayFunction, texts: pa.Array) -> pa.Array:
        id_lists = encode(texts)
        lengths = id_lists.value_lengths().to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(lengths), self.end_id)
        return to_binary_array(
            ids.astype(self.id_type), lengths_to_offsets(lengths + 1)
        )


def build_encoder(tokenizer: Tokenizer) -> ArrayFunction:
    """Build a function that maps texts to lists of token ids.

    Most words in a corpus repeat. If the tokenizer lowercases and encodes words independently, each
    distinct word is encoded once and cached, giving the same ids about seven times faster.
    """
    text_encoder = partial(_encode_full_texts, tokenizer)
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return text_encoder
    spellings = {
        ord(letter): _normalise_letter(tokenizer, letter)
        for letter in LOWERCASE_LETTERS
    }
    word_encoder = partial(
        _encode_by_word, WordCache(partial(_encode_words, tokenizer, spellings))
    )
    probe = pa.array([PROBE_TEXT])
    return (
        word_encoder
        if word_encoder(probe).equals(text_encoder(probe))
        else text_encoder
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    chunks = (
        encode(chunk.to_pylist()) for chunk in iter_text_chunks(texts, ENCODE_BYTES)
    )
    return pa.array([encoding.ids for chunk in chunks for encoding in chunk], ID_LISTS)


def _normalise_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(letter)
    )
    return "".join(piece for piece, _ in pieces)


def _encode_words(
    tokenizer: Tokenizer, spellings: dict[int, str], words: pa.Array
) -> pa.Array:
    """Encode words, skipping pre-tokenization for those with only lowercase letters."""
    is_lowercase = pc.equal(pc.utf8_ltrim(words, LOWERCASE_LETTERS), "").to_numpy(
        zero_copy_only=False
    )
    lowercase_words = words.filter(is_lowercase).to_numpy(zero_copy_only=False)
    normalised = (
        word if word.isascii() else word.translate(spellings)
        for word in lowercase_words
    )
    token_lists = map(tokenizer.model.tokenize, normalised)
    lowercase_ids = pa.array(
        ([token.id for token in tokens] for tokens in token_lists), ID_LISTS
    )
    encoded = pa.concat_arrays(
        [_encode_full_texts(tokenizer, words.filter(~is_lowercase)), lowercase_ids]
    )
    return encoded.take(np.argsort(np.argsort(is_lowercase, kind="stable")))


def _encode_by_word(encode: ArrayFunction, texts: pa.Array) -> pa.Array:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    part_ids = encode(_split_trailing_punctuation(dict_encoded.dictionary))
    word_ids = _concat_list_groups(part_ids, np.full(len(dict_encoded.dictionary), 2))
    return _concat_list_groups(
        word_ids.take(dict_encoded.indices), words.value_lengths().to_numpy()
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a stem and trailing punctuation: ``The,`` becomes ``the`` and ``,``.

    Punctuation is only split off after a lowercase letter; otherwise the second part is empty.
    """
    stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    can_split = pc.is_in(
        pc.utf8_slice_codeunits(stems, -1), pa.array(list(LOWERCASE_LETTERS))
    )
    stem_lengths = pc.binary_length(pc.if_else(can_split, stems, words)).to_numpy()
    lengths = np.column_stack(
        [stem_lengths, pc.binary_length(words).to_numpy() - stem_lengths]
    )
    content = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    parts = to_binary_array(content, lengths_to_offsets(lengths.ravel())).view(
        pa.string()
    )
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)


def _concat_list_groups(lists: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive groups of lists."""
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(
        offsets[lengths_to_offsets(group_sizes)], lists.flatten()
    )
