"""Load a byte-level BPE tokenizer file and pre-tokenize texts for merging."""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from galewatch.llm.arrays import RaggedArray

# Sentinel rank for pairs with no merge rule.
NO_MERGE = 2**31 - 1

# Supported split patterns: the byte-level pre-tokenizer's default, and one that drops whitespace.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Outside Latin, Greek, Cyrillic and general punctuation, Unicode versions disagree on letters, case and
# composition. Words with such characters are normalised and split by the tokenizers library's own tables.
_DEPENDS_ON_UNICODE_VERSION = regex.compile(r"[^\x00-ԯ -⁯]")
# This byte never occurs in valid UTF-8, so it can mark added tokens among pre-tokens.
_ADDED_TOKEN_MARKER = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE vocabulary and merge rules.

    ``pairs`` and ``merged`` are indexed by merge rank. ``byte_ids`` has one row for non-final bytes and one for
    word-final bytes.
    """

    pairs: pd.Index
    merged: np.ndarray
    byte_ids: np.ndarray
    added: dict[str, int]
    spellings: pa.Array
    separator: bytes
    splitter: _PreTokenizer

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Truncation, padding and post-processor settings are ignored. Unsupported options raise ``ValueError``.
        """
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        _require(
            model["type"] == "BPE" and decoder in (None, "ByteLevel"),
            "model or decoder",
        )
        _require(
            not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            ),
            "model option",
        )
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        byte_chars = _bytes_to_unicode()
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in rules], np.int64)
            .reshape(-1, 3)
            .T
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merge_ranks = np.full(max(ids.values()) + 1, -1)
        merge_ranks[merged] = np.arange(len(rules))
        _require(
            (
                np.maximum(merge_ranks[left], merge_ranks[right])
                < np.arange(len(rules))
            ).all(),
            "order of merges",
        )
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        token_bytes = {
            i: bytes(map(char_to_byte.get, token)) if decoder else token.encode()
            for token, i in ids.items()
        }
        token_bytes |= {i: token.encode() for token, i in added_tokens.items()}
        return cls(
            pd.Index(_pair_keys(left, right)),
            merged.astype(np.int32),
            np.array(
                [[ids[char + end] for char in byte_chars] for end in ("", suffix)],
                np.int32,
            ),
            added_tokens,
            pa.array(
                [token_bytes.get(i) for i in range(max(token_bytes) + 1)], pa.binary()
            ),
            b"" if decoder else b" ",
            _PreTokenizer.of(config),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair. Negative symbols never merge."""
        return (self.pairs.get_indexer(_pair_keys(left, right)) & NO_MERGE).astype(
            np.int32
        )

    def pre_tokenize(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the distinct pre-tokens as rows of unmerged symbols, and each text as a row of pre-token indices."""
        chunks, chunk_ids_by_text = _split_distinct_chunks(texts)
        pre_tokens = list(map(self.splitter.split, chunks))
        encoded = pa.array(
            chain.from_iterable(pre_tokens), pa.binary()
        ).dictionary_encode()
        ids_by_chunk = RaggedArray.of_lengths(
            encoded.indices.to_numpy(),
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens)),
        )
        ordered_ids = ids_by_chunk.take(chunk_ids_by_text.values)
        return self._symbols(encoded.dictionary), RaggedArray(
            ordered_ids.values, ordered_ids.offsets[chunk_ids_by_text.offsets]
        )

    def _symbols(self, pre_tokens: pa.Array) -> RaggedArray:
        data, offsets = RaggedArray.from_strings(pre_tokens)
        symbols = self.byte_ids[0][data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self.byte_ids[1][data[last_indices]]
        for row in np.flatnonzero(data[offsets[:-1]] == _ADDED_TOKEN_MARKER[0]):
            symbols[offsets[row] : offsets[row + 1]] = -1
            symbols[offsets[row]] = self.added[pre_tokens[row].as_py()[1:].decode()]
        return RaggedArray(symbols, offsets).where(symbols >= 0)


@dataclass(frozen=True)
class _PreTokenizer:
    added: regex.Pattern
    pattern: regex.Pattern
    normalizes: bool
    library: Tokenizer

    @classmethod
    def of(cls, config: dict) -> _PreTokenizer:
        *splits, byte_level = _get_component_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{"type": None}]
        _require(
            byte_level["type"] == "ByteLevel" and not byte_level["add_prefix_space"],
            "pre-tokenizer",
        )
        word_splits = [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            }
        ]
        _require(
            splits == ([] if byte_level.get("use_regex", True) else word_splits),
            "split pattern",
        )
        steps = _get_component_steps(config["normalizer"], "normalizers")
        whitespace_step = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        _require(
            not steps
            or (
                splits
                and steps == [{"type": "NFC"}, whitespace_step, {"type": "Lowercase"}]
            ),
            "normalizer",
        )
        options = ("single_word", "lstrip", "rstrip", "normalized")
        _require(
            not any(
                token[option] for token in config["added_tokens"] for option in options
            ),
            "added token",
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        empty_model_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return cls(
            regex.compile(f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"),
            regex.compile(_WORD_PATTERN if splits else _BYTE_LEVEL_PATTERN),
            bool(steps),
            Tokenizer.from_str(json.dumps(empty_model_config)),
        )

    def split(self, chunk: str) -> list[str | bytes]:
        if not self.added.search(chunk):
            return self._split_plain(chunk)
        parts = enumerate(self.added.split(chunk))
        return list(
            chain(
                *(
                    (
                        [_ADDED_TOKEN_MARKER + part.encode()]
                        if i % 2
                        else self._split_plain(part)
                    )
                    for i, part in parts
                )
            )
        )

    def _split_plain(self, chunk: str) -> list[str]:
        if chunk.isascii():
            return self.pattern.findall(chunk.lower() if self.normalizes else chunk)
        if _DEPENDS_ON_UNICODE_VERSION.search(chunk):
            chunk = (
                self.library.normalizer.normalize_str(chunk)
                if self.normalizes
                else chunk
            )
            return [
                chunk[start:end]
                for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(
                    chunk
                )
            ]
        if self.normalizes:
            # Lowercasing is applied per character, so a capital sigma never becomes a final sigma.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return self.pattern.findall(chunk)


def _split_distinct_chunks(texts: pa.Array) -> tuple[list[str], RaggedArray]:
    """Split before each space adjacent to a visible ASCII character, which is always a pre-token boundary.

    Most of the resulting chunks are duplicates, and only the distinct ones need to be normalised and split.
    """
    data, offsets = RaggedArray.from_strings(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    next_is_visible = np.append(is_visible[1:], [False, False])
    next_is_visible[offsets[1:] - 1] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (
        is_visible[:-1] | next_is_visible[1 : len(data)]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    encoded = chunks.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct, RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 maps to itself, and the rest to code points from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _require(condition: object, feature: str) -> None:
    if not condition:
        raise ValueError(f"the tokenizer file has an unsupported {feature}")
