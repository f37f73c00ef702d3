"""Language-agnostic text quality statistics based on length, character classes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from galewatch.llm.arrays import RaggedArray
from galewatch.llm.words import (
    STOP_WORDS,
    Words,
    is_in_terms,
    sequence_hashes,
    hash_shingles,
)

# Character classes by byte. Non-ASCII bytes count as lowercase letters; unlisted bytes count as symbols.
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "line_breaks": b"\n",
    "spaces": b" \t\r\v\f",
    "symbols": bytes(range(256)),
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(i for i, members in enumerate(_CHAR_CLASSES.values()) if byte in members)
    for byte in range(256)
)
_N_LETTER_CLASSES = 2

STATISTICS = (
    "log_words",
    "log_word_length",
    "word_length_spread",
    *_CHAR_CLASSES,
    "words_without_letters",
    "words_ending_in_letters",
    "common_words",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per full text. All but the first three are fractions of bytes, words or lines."""
    text_bytes = RaggedArray.from_strings(texts)
    tokenized = Words.between_spaces(texts)
    words = tokenized.hashes()
    starts = tokenized.starts.values
    char_classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    is_letter = char_classes < _N_LETTER_CLASSES
    words_with_whitespace = RaggedArray(
        char_classes, np.append(starts, len(char_classes))
    )
    log_lengths = np.log(tokenized.lengths)
    mean_log_length = _row_means(words, log_lengths)
    columns = [
        np.log1p(words.lengths),
        mean_log_length,
        np.sqrt(np.maximum(_row_means(words, log_lengths**2) - mean_log_length**2, 0)),
        *(
            _row_means(text_bytes, char_classes == class_id)
            for class_id in range(len(_CHAR_CLASSES))
        ),
        _row_means(words, words_with_whitespace.sums(is_letter) == 0),
        _row_means(words, is_letter[starts + tokenized.lengths - 1]),
        _row_means(words, is_in_terms(words.values, STOP_WORDS)),
        _duplicate_fraction(words),
        _row_means(words, ~words.changes()),
        _duplicate_fraction(hash_shingles(words, 3)),
        _duplicate_fraction(
            _hash_lines(
                words, words_with_whitespace.sums(text_bytes.values == ord("\n")) > 0
            )
        ),
    ]
    return np.column_stack(columns)


def _row_means(rows: RaggedArray, values: np.ndarray) -> np.ndarray:
    return rows.sums(values) / np.maximum(rows.lengths, 1)


def _duplicate_fraction(rows: RaggedArray) -> np.ndarray:
    return _row_means(rows, ~rows.sorted().changes())


def _hash_lines(words: RaggedArray, ends_line: np.ndarray) -> RaggedArray:
    """Hash the non-blank lines of each text."""
    is_boundary = np.append(True, ends_line)
    is_boundary[words.offsets] = True
    line_offsets = np.flatnonzero(is_boundary)
    return RaggedArray(
        sequence_hashes(RaggedArray(words.values, line_offsets)),
        np.searchsorted(line_offsets, words.offsets),
    )
