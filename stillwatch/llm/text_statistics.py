"""Structural text statistics that are independent of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillwatch.llm.batches import to_byte_buffers

# Each byte class is reported as a fraction of the text's total bytes.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&<>{}[]=_~^@\\",
    "bars": b"|",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "distinct_triples",
    "words_per_line",
    "distinct_lines",
)

_CODE_BITS = 44
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Most are ratios, with 0 for a zero denominator."""
    num_texts = len(texts)
    data, offsets = to_byte_buffers(texts)
    byte_counts = np.stack(
        [np.bincount(x, minlength=256) for x in np.split(data, offsets[1:-1])]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    stats = {
        name: byte_counts[:, list(chars)].sum(1) / sizes
        for name, chars in BYTE_CLASSES.items()
    }

    text_ids, codes, lengths = _pieces(pc.ascii_split_whitespace(texts))
    word_counts = np.bincount(text_ids, minlength=num_texts)

    def mean_per_word(
        group_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(group_ids, weights, num_texts) / np.maximum(word_counts, 1)

    distinct_word_text_ids, occurrences = _count_codes_per_group(text_ids, codes)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, distinct_word_text_ids, occurrences)
    trigrams = (
        (codes[:-2] * _HASH_MULTIPLIER + codes[1:-1]) * _HASH_MULTIPLIER + codes[2:]
    ) * _HASH_MULTIPLIER >> (64 - _CODE_BITS)
    same_text = text_ids[:-2] == text_ids[2:]
    line_text_ids, line_codes, _ = _pieces(pc.split_pattern(texts, "\n"))
    line_counts = np.maximum(np.bincount(line_text_ids, minlength=num_texts), 1)
    stats |= {
        "words": word_counts,
        "word_length": mean_per_word(text_ids, lengths),
        "short_words": mean_per_word(text_ids[lengths <= 3]),
        "long_words": mean_per_word(text_ids[lengths >= 20]),
        "distinct_words": mean_per_word(distinct_word_text_ids),
        "top_word": top_word_counts / np.maximum(word_counts, 1),
        "doubled_words": mean_per_word(
            text_ids[1:][(codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])]
        ),
        "distinct_triples": mean_per_word(
            _count_codes_per_group(text_ids[2:][same_text], trigrams[same_text])[0]
        ),
        "words_per_line": word_counts / line_counts,
        "distinct_lines": np.bincount(
            _count_codes_per_group(line_text_ids, line_codes)[0], None, num_texts
        )
        / line_counts,
    }
    return np.stack([stats[name] for name in STATISTICS], axis=1).astype(np.float32)


def _pieces(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent list index, dictionary code and byte length of each non-empty string."""
    values = lists.flatten()
    lengths = pc.binary_length(values).to_numpy()
    parent_indices = pc.list_parent_indices(lists).to_numpy()
    codes = values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    non_empty = lengths > 0
    return parent_indices[non_empty], codes[non_empty], lengths[non_empty]


def _count_codes_per_group(
    group_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id and occurrence count of each distinct (group, code) pair."""
    keys, occurrences = np.unique(
        group_ids << _CODE_BITS | codes.view(np.int64), return_counts=True
    )
    return keys >> _CODE_BITS, occurrences
