"""Vectorized word tokenization and hashing over batches of UTF-8 encoded texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galewatch.llm.arrays import RaggedArray, mix64, concat_ranges, window_hashes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from had has have in is it not of on or that the this to was were will with
    als auf das dem den der des die ein eine für im ist mit nicht sich sind und von zu
    au avec ce dans de du en est et il la le les ne par pas pour que qui sur un une
    al con del el es las los no para por se su una y
    """.split())

_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_TERM_BYTE_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as lowercased bytes with the byte offset and length of each word."""

    text: RaggedArray
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on whitespace, equivalent to ``WORD_PATTERN``, and lowercase ASCII letters."""
        return cls._split(texts, _NON_SPACE_TABLE)

    @classmethod
    def terms(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercased runs of letters and digits in any script, dropping punctuation."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            ),
            _TERM_BYTE_TABLE,
        )

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        data, offsets = RaggedArray.from_strings(texts)
        lowercased = data.tobytes().lower()
        in_word = np.frombuffer(
            b"\0" + lowercased.translate(word_byte_table) + b"\0", bool
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        text = RaggedArray(np.frombuffer(lowercased, np.uint8), offsets)
        return cls(
            text, RaggedArray(starts, np.searchsorted(starts, offsets)), ends - starts
        )

    def hashes(self, n_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word, or of its first ``n_bytes`` bytes, grouped by text."""
        starts = self.starts.values
        lengths = self.lengths if n_bytes is None else np.minimum(self.lengths, n_bytes)
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
        blocks = (
            uint64_view[starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        hashes[long_words] += RaggedArray.of_lengths(blocks, n_extra_blocks).sums(
            mix64(blocks ^ mix64(block_offsets))
        )
        return RaggedArray(mix64(hashes), self.starts.offsets)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words in each text, preserving order."""
    counts = np.maximum(words.lengths - width + 1, 0)
    windows = window_hashes(words.values, width)
    is_full_window = np.ones(len(words.values), bool)
    is_full_window[
        concat_ranges(words.offsets[:-1] + counts, words.lengths - counts)
    ] = False
    return RaggedArray.of_lengths(windows[is_full_window[: len(windows)]], counts)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text."""
    words = Words.between_spaces(texts).hashes()
    shingles = hash_shingles(words, width)
    is_short = (words.lengths > 0) & (words.lengths < width)
    short_text_hashes = sequence_hashes(words.take(np.flatnonzero(is_short)))
    return RaggedArray.of_lengths(
        np.insert(shingles.values, shingles.offsets[:-1][is_short], short_text_hashes),
        shingles.lengths + is_short,
    ).sets()


def sequence_hashes(words: RaggedArray) -> np.ndarray:
    """Return one order-sensitive hash of all the words in each text."""
    return mix64(words.sums(mix64(words.values + words.positions().view(np.uint64))))


def is_in_terms(hashes: np.ndarray, terms: tuple[str, ...]) -> np.ndarray:
    """Return a mask of the hashes that match any of the given terms."""
    term_hashes = Words.terms(pa.array(terms, pa.string())).hashes().values
    return pc.is_in(pa.array(hashes), pa.array(term_hashes)).to_numpy(
        zero_copy_only=False
    )
