"""Byte-level BPE vocabulary loading and pre-tokenization."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stillwatch.llm.batches import from_byte_buffers, to_byte_buffers

# Byte-level pre-tokenization: contractions, letters, numbers, other symbols and whitespace.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_CACHED_WORD_BYTES = 64
# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


class Vocabulary(NamedTuple):
    """Token bytes indexed by id, merge rules as (left, right, merged) ids, and special tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    specials: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local tokenizer file in the JSON format of the ``tokenizers`` library.

    Truncation and padding settings are ignored. Raises ``ValueError`` for anything other than
    plain byte-level BPE.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = model["vocab"]
    byte_decoder = _byte_alphabet()
    specials = {token["content"]: token["id"] for token in added_tokens}
    tokens = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
    for text, token_id in (vocab | specials).items():
        is_special = text in specials
        tokens[token_id] = (
            text.encode()
            if is_special
            else text.translate(byte_decoder).encode("latin-1")
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return Vocabulary(tokens, np.array(merges, np.int32).reshape(-1, 3), specials)


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points in tokenizer files back to the bytes they represent.

    Visible Latin-1 bytes represent themselves. All others are assigned code points in order,
    starting at U+0100.
    """
    escaped_bytes = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, start=256))


class TextEncoder:
    """Encodes batches of texts as token ids, using ``merge`` to apply BPE to each pre-token.

    Texts are first split into words at boundaries that no pre-token can cross. Each distinct word
    in a batch is encoded once, and an LRU cache keeps up to ``cached_words`` words across batches.
    """

    def __init__(
        self,
        specials: dict[str, int],
        merge: Callable[[str], Sequence[int]],
        cached_words: int,
    ):
        self._cached_words = cached_words
        self._specials = specials
        self._merge = merge
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._ends_word, self._starts_word = _build_word_boundary_tables(specials)
        # LRU cache, most recent first. Arrow columns use a fifth of the memory of a dict.
        empty = pa.array([], pa.binary())
        self._recent = pa.record_batch({"word": empty, "ids": empty})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        data, offsets = to_byte_buffers(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word.take(byte_pairs)
        is_boundary[:-2] |= self._starts_word.take(byte_pairs)
        is_boundary[offsets[offsets > 0] - 1] = (
            False  # The byte pair starting here spans two texts.
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary.cast(pa.binary()))
        ids, word_offsets = to_byte_buffers(encoded.take(words.indices))
        return from_byte_buffers(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._recent["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        encoded_misses = map(
            self._encode_word, words.take(misses).to_numpy(zero_copy_only=False)
        )
        id_arrays = [
            self._recent["ids"].filter(word_indices.is_valid()),
            pa.array(encoded_misses, pa.binary()),
        ]
        ids = pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        new_entries = pa.record_batch({"word": words, "ids": ids})
        new_entries = new_entries.filter(
            pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        )
        old_entries = self._recent.filter(word_indices.is_null())
        self._recent = pa.concat_batches([new_entries, old_entries])[
            : self._cached_words
        ]
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        ids = (
            self._merge(text)
            if text.removeprefix(" ").isalpha()
            else [*self._ids(text)]
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, text: str) -> Iterator[int]:
        for i, segment in enumerate(self._special.split(text)):
            if i % 2:
                yield self._specials[segment]
            else:
                for pre_token in self._pieces(segment):
                    yield from self._merge(pre_token)

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or "Cn" not in map(category, text):
            return self._piece.findall(text)
        # Regex engines disagree on recently added Unicode characters, so defer to ``tokenizers``.
        from tokenizers.pre_tokenizers import ByteLevel

        pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pre_tokens]


def _build_word_boundary_tables(
    specials: dict[str, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables marking the byte pairs that are safe to split between and before."""
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    split_between = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
    split_before = np.zeros((256, 256), bool)
    split_before[ord(" ")] = True
    split_before[:, list(_WHITESPACE_LEAD_BYTES)] = False
    for special in specials:
        token_bytes = np.frombuffer(f" {special}".encode(), np.uint8)
        split_between[token_bytes[:-1], token_bytes[1:]] = split_before[
            token_bytes[:-1], token_bytes[1:]
        ] = False
        split_before[token_bytes[-1]] = False
    return split_between.ravel(), split_before.ravel()
