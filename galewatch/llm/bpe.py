"""BPE encoding and decoding. The encoder uses a segment tree over the merge ranks of adjacent pairs.

Leaf ``i`` of a pre-token's tree stores the rank of the pair starting at position ``i``, packed with ``i``.
Each internal node stores the minimum of its children, so the root is the leftmost pair with the lowest
rank. Each merge updates three leaves, so encoding a pre-token of n bytes takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from galewatch.llm.arrays import RaggedArray, concat_ranges, group_indices_by_label
from galewatch.llm.batches import Columns, map_slices, map_texts
from galewatch.llm.vocabulary import NO_MERGE, Vocabulary

_SLICE_BYTES = 4 * 2**20
# Same-size trees are vectorized in batches of this many leaves. With too few trees, a scalar loop is faster.
_LEAVES_PER_BATCH = 2**16
_MIN_TREES_TO_VECTORIZE = 32
_TOMBSTONE = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text. Null or empty text yields no tokens.

    No special tokens are added, but any that appear literally in the text are encoded as such. ``with_decoded``
    also adds the ``decode`` output for the ids in the same pass. No shuffle is required.
    """

    def encode_slice(texts: pa.Array) -> Columns:
        ids = encode_texts(texts, vocabulary)
        return (
            [ids.to_arrow(), decode_ids(ids, vocabulary)]
            if with_decoded
            else [ids.to_arrow()]
        )

    return map_texts(
        docs,
        encode_slice,
        "ids array<int>" + ", decoded string" * with_decoded,
        n_bytes=_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters. If the
    tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces.
    """

    def decode_slice(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            decode_ids(RaggedArray.from_arrow(batch["ids"]), vocabulary),
        ]

    schema = StructType([*encoded_df.select("doc_id").schema]).add("decoded", "string")
    return map_slices(
        encoded_df.select("doc_id", "ids"), decode_slice, schema, sized_by="ids"
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    pre_tokens, pre_token_indices = vocabulary.pre_tokenize(texts)
    ids = _apply_merges(pre_tokens, vocabulary).take(pre_token_indices.values)
    return RaggedArray(ids.values, ids.offsets[pre_token_indices.offsets])


def decode_ids(ids: RaggedArray, vocabulary: Vocabulary) -> pa.Array:
    ids = ids.where((ids.values >= 0) & (ids.values < len(vocabulary.spellings)))
    tokens = vocabulary.spellings.take(ids.values.astype(np.int32, copy=False))
    offsets = ids.where(tokens.is_valid().to_numpy(zero_copy_only=False)).offsets
    token_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tokens.drop_null()
    )
    joined = pc.binary_join(token_lists, pa.scalar(vocabulary.separator))
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in joined.to_pylist()])


def _apply_merges(sequences: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    symbols = sequences.values.copy()
    lengths = sequences.lengths
    pair_ranks = dict(zip(vocabulary.pairs.tolist(), range(len(vocabulary.pairs))))
    merged_ids = vocabulary.merged.tolist()
    for height, rows in group_indices_by_label(
        np.frexp(lengths - 1)[1].astype(np.uint8)
    ).items():
        batch_size = max(_LEAVES_PER_BATCH >> height, 1)
        for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
            indices = concat_ranges(sequences.offsets[batch], lengths[batch])
            if len(batch) >= _MIN_TREES_TO_VECTORIZE:
                symbols[indices] = _merge_batch(
                    sequences.take(batch), height, vocabulary
                )
            else:
                results = [
                    _merge_sequence(
                        sequences.row(row).tolist(), height, pair_ranks, merged_ids
                    )
                    for row in batch
                ]
                symbols[indices] = np.concatenate(results)
    return RaggedArray(symbols, sequences.offsets).where(symbols != _TOMBSTONE)


def _merge_sequence(
    symbols: list[int],
    height: int,
    pair_ranks: dict[int, int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Apply BPE merges to one sequence, leaving each token at its first byte and ``_TOMBSTONE`` elsewhere."""
    n_symbols, width = len(symbols), 1 << height
    symbols = [*symbols, _TOMBSTONE]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    tree = [NO_MERGE << height] * (2 * width)

    def update_tree(position: int) -> None:
        rank = pair_ranks.get(
            symbols[position] << 32 | symbols[next_pos[position]], NO_MERGE
        )
        node = width + position
        value = rank << height | position
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    for position in range(n_symbols):
        update_tree(position)
    while (rank := tree[1] >> height) < NO_MERGE:
        left = tree[1] & (width - 1)
        right = next_pos[left]
        symbols[left], symbols[right] = merged_ids[rank], _TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (right, left, max(prev_pos[left], 0)):
            update_tree(position)
    return symbols[:-1]


def _merge_batch(
    sequences: RaggedArray, height: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Vectorized version of ``_merge_sequence``. Each sequence occupies ``2 * width`` elements of each flat array."""
    width = 1 << height
    offsets = 2 * width * np.arange(sequences.n_rows)
    symbol_indices = concat_ranges(offsets, sequences.lengths)
    symbols = np.full(2 * width * sequences.n_rows, _TOMBSTONE, np.int32)
    symbols[symbol_indices] = sequences.values
    next_pos = np.arange(1, len(symbols) + 1)
    prev_pos = np.arange(-1, len(symbols) - 1)
    tree = np.full(len(symbols), NO_MERGE << height)

    def compute_leaves(pos: np.ndarray) -> np.ndarray:
        return vocabulary.ranks(symbols[pos], symbols[next_pos[pos]]).astype(
            np.int64
        ) << height | pos & (width - 1)

    tree[symbol_indices + width] = compute_leaves(symbol_indices)
    nodes = tree.reshape(-1, 2 * width)
    for level in reversed(range(height)):
        children = nodes[:, 2 << level : 4 << level]
        nodes[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    while len(offsets := offsets[tree[offsets + 1] >> height < NO_MERGE]):
        root = tree[offsets + 1]
        left = offsets + (root & (width - 1))
        right = next_pos[left]
        symbols[left], symbols[right] = vocabulary.merged[root >> height], _TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        changed = np.concatenate([right, left, np.maximum(prev_pos[left], offsets)])
        tree_offsets = np.tile(offsets, 3)
        tree[changed + width] = compute_leaves(changed)
        node = changed - tree_offsets + width
        for _ in range(height):
            child_min = np.minimum(
                tree[tree_offsets + node], tree[tree_offsets + (node ^ 1)]
            )
            node >>= 1
            tree[tree_offsets + node] = child_min
    return symbols[symbol_indices]
