"""Collinear chaining of exact matches between a text and a source, and alignment of the resulting chains."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise, takewhile
from operator import add, eq
from typing import NamedTuple

import numpy as np

from galewatch.llm.segments import find_maximal_segments

# Chaining score per matched word. Each word skipped in the text or the source has a penalty of 1.
_CHAIN_WORD_SCORE = 10
# Alignment penalty per edit. A matched word scores 1, so in any segment with a positive score,
# more than three quarters of the steps are matches.
_EDIT_COST = 3
# Minimum number of matches at each end of a passage with edits. With fewer, trimming that end would not lower the score.
END_WORDS = _EDIT_COST + 1
# Stop extending an alignment once its score drops more than this far below the best score so far.
_X_DROP = 24
# Up to this source length in words, Python loops fill a score matrix row faster than NumPy.
_SHORT_SEQUENCE_WORDS = 8
# Alignments are cached because chains from repetitive texts and near duplicates share most gaps and extensions.
_ALIGNMENT_CACHE_SIZE = 1024


class Match(NamedTuple):
    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


# (text words consumed, source words consumed, score)
AlignmentStep = tuple[int, int, int]


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple[int, int]):
        self._lowest = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, position: int, value: tuple[int, int]) -> None:
        node = position + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def among_first(self, node: int) -> tuple[int, int]:
        best = self._lowest
        while node:
            best = max(best, self._nodes[node])
            node -= node & -node
        return best


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[int], list[int]]:
    """Return the best chain score ending at each match and its predecessor index. Matches must be sorted by start.

    The gap cost separates into one term per match, so the best predecessor is a prefix maximum over the
    source ends of the matches that have already ended in the text. Runs in O(n log n).
    """
    ends = [
        (start + length, source_start + length)
        for start, source_start, length in matches
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(source_ends), (0, -1))
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while ends[pending[-1]][0] <= start:
            index = pending.pop()
            end, source_end = ends[index]
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[index] + end + source_end, index),
            )
        value, index = tree.among_first(bisect_right(source_ends, source_start))
        gain = value - start - source_start
        scores.append(_CHAIN_WORD_SCORE * length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition matches into chains, highest score first, splitting at gaps longer than ``max_gap`` words."""
    matches = sorted(matches)
    scores, predecessors = compute_chain_scores(matches)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        reversed_chain: list[Match] = []
        while index in unassigned:
            unassigned.remove(index)
            match, index = matches[index], predecessors[index]
            successor = reversed_chain[-1] if reversed_chain else match
            if (
                max(
                    successor.start - match.end,
                    successor.source_start - match.source_end,
                )
                > max_gap
            ):
                yield reversed_chain[::-1]
                reversed_chain = []
            reversed_chain.append(match)
        if reversed_chain:
            yield reversed_chain[::-1]


def get_extension_bounds(
    matches: list[Match], margin: int
) -> tuple[int, int, int, int]:
    """Return ``(start, end, source_start, source_end)`` spanning the matches, padded by ``margin`` for extension."""
    starts, source_starts, lengths = zip(*matches)
    return (
        max(min(starts) - margin, 0),
        max(map(add, starts, lengths)) + margin,
        max(min(source_starts) - margin, 0),
        max(map(add, source_starts, lengths)) + margin,
    )


def align_chain(
    chain: Sequence[Match], text: list[int], source: list[int]
) -> list[Passage]:
    """Align the gaps of a chain, extend it at both ends, and return its maximal-scoring segments.

    Matches are verified first, and any whose words differ are dropped.
    """
    chain = [match for match in chain if _is_exact_match(match, text, source)]
    if not chain:
        return []
    first, last = chain[0], chain[-1]
    left_steps = _align(
        text[: first.start][::-1], source[: first.source_start][::-1], to_the_end=False
    )[::-1]
    steps = [*left_steps, (first.length,) * 3]
    for a, b in pairwise(chain):
        steps += [
            *_align(text[a.end : b.start], source[a.source_end : b.source_start]),
            (b.length,) * 3,
        ]
    steps += _align(text[last.end :], source[last.source_end :], to_the_end=False)
    *step_sizes, scores = zip(*steps)
    pos, source_pos = (
        list(accumulate(sizes, initial=start - sum(sizes[: len(left_steps)])))
        for start, sizes in zip(first, step_sizes)
    )
    return [
        Passage(
            pos[start],
            pos[end],
            source_pos[start],
            source_pos[end],
            scores[start:end].count(-_EDIT_COST),
        )
        for start, end, _ in find_maximal_segments(scores)
    ]


def alignment_candidate_mask(
    texts: np.ndarray, sources: np.ndarray, min_words: int
) -> np.ndarray:
    """For a batch of text/source pairs, return a mask of the text words that could be in a passage of ``min_words``.

    A candidate word lies on a long path where the scores before and after each edit both exceed the edit cost.
    Runs of a repeated word create many such paths, so the pair's best local alignment must also be nearly as long.
    """
    n_pairs, width = texts.shape
    # Each cell packs the best score ending there, times ``scale``, plus the number of text words in that alignment.
    scale = 1 << width.bit_length()
    dtype = np.min_scalar_type((width + END_WORDS) * scale)
    gain = END_WORDS * scale
    curr, prev, prev2, buffer, max_aligned_words = np.zeros(
        (5, width + 1, n_pairs), dtype
    )
    # For the last three antidiagonals: the longest path to each cell in words, and the same where its score allows an edit.
    *lengths, max_path_words = np.zeros(
        (7, width + 1, n_pairs), np.min_scalar_type(width)
    )
    paths = deque(lengths[:3])
    editable = deque(lengths[3:])
    for prev_cells, cells, is_equal, can_edit in reversed(
        _antidiagonals(texts, sources)
    ):
        curr, prev, prev2 = prev2, curr, prev
        best, factor = curr[cells], buffer[cells]
        best[:] = is_equal
        best *= gain
        best += prev2[prev_cells]
        np.maximum(best, prev[prev_cells], out=best)
        best += 1
        np.maximum(best, prev[cells], out=best)
        can_edit &= (best >= gain).view(np.uint8)
        factor[:] = is_equal | can_edit
        best -= _EDIT_COST * scale
        best *= factor
        np.maximum(
            max_aligned_words[cells],
            np.bitwise_and(best, scale - 1, out=factor),
            out=max_aligned_words[cells],
        )

        paths.rotate()
        editable.rotate()
        path = np.maximum(
            editable[2][prev_cells], editable[1][prev_cells], out=paths[0][cells]
        )
        path += 1
        np.maximum(path, editable[1][cells], out=path)
        path *= can_edit
        np.maximum(path, (paths[2][prev_cells] + 1) * is_equal, out=path)
        np.multiply(path, (best >= gain).view(np.uint8), out=editable[0][cells])
        np.maximum(max_path_words[cells], path, out=max_path_words[cells])
    # Gaps can make a passage longer than the best alignment, as long as they cost at most half of the match score.
    n_aligned = max_aligned_words.max(axis=0)
    is_long = (max_path_words >= min_words) & (
        n_aligned + n_aligned // (2 * _EDIT_COST) >= min_words
    )
    ends = np.arange(width + 1)[:, None]
    return (
        np.minimum.accumulate((ends - max_path_words * is_long)[:0:-1])[::-1]
        <= ends[:-1]
    ).T


def _antidiagonals(
    texts: np.ndarray, sources: np.ndarray
) -> list[tuple[slice, slice, np.ndarray, np.ndarray]]:
    """Return the antidiagonals of the score matrix in reverse order. Cells are indexed by text prefix length.

    Each entry is (cells one word earlier, cells, match mask, mask of cells whose suffix score exceeds the edit cost).
    """
    n_pairs, width = texts.shape
    text_words = texts.T.copy()
    reversed_source_words = sources[:, ::-1].T.copy()
    diagonals = []
    # Each cell holds the best score of an alignment starting there.
    curr, prev, prev2, costs = np.zeros(
        (4, width + 1, n_pairs), np.min_scalar_type(width + END_WORDS)
    )
    costs += _EDIT_COST
    for shift in range(1 - width, width):
        low = max(-shift, 0)
        high = min(width - shift, width)
        curr, prev, prev2, cells, next_cells = (
            prev2,
            curr,
            prev,
            slice(low, high),
            slice(low + 1, high + 1),
        )
        best = curr[cells]
        suffix_score = prev2[next_cells]
        cost = costs[cells]
        is_equal = (
            text_words[cells] == reversed_source_words[low + shift : high + shift]
        ).view(np.uint8)
        np.multiply(is_equal, END_WORDS, out=best)
        best += suffix_score
        for candidate in (prev[cells], prev[next_cells], cost):
            np.maximum(best, candidate, out=best)
        best -= cost
        diagonals.append(
            (cells, next_cells, is_equal, (suffix_score > cost).view(np.uint8))
        )
    return diagonals


def _is_exact_match(match: Match, text: list[int], source: list[int]) -> bool:
    words = text[match.start : match.end]
    return (
        len(words) == match.length
        and words == source[match.source_start : match.source_end]
    )


def _iter_end_ngrams(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
    return zip(*(words[start:] for start in range(END_WORDS)))


def _align(
    text: list[int], source: list[int], to_the_end: bool = True
) -> list[AlignmentStep]:
    """Align two short sequences from their starts: globally if ``to_the_end``, otherwise up to the best score."""
    prefix_length = sum(takewhile(bool, map(eq, text, source)))
    steps = _align_from_mismatch(
        tuple(text[prefix_length:]), tuple(source[prefix_length:]), to_the_end
    )
    return [(prefix_length,) * 3, *steps] if prefix_length else list(steps)


@lru_cache(_ALIGNMENT_CACHE_SIZE)
def _align_from_mismatch(
    text: tuple[int, ...], source: tuple[int, ...], to_the_end: bool
) -> tuple[AlignmentStep, ...]:
    """Align two sequences whose first words differ. See ``_align``."""
    if not to_the_end:
        # It takes ``END_WORDS`` consecutive matches to outweigh an edit, so the best score cannot be past the last such run.
        is_shared_ngram = bytes(
            map(set(_iter_end_ngrams(source)).__contains__, _iter_end_ngrams(text))
        )
        if True not in is_shared_ngram:
            return ()
        text = text[: is_shared_ngram.rindex(True) + END_WORDS]
    elif set(text).isdisjoint(source):
        n_replaced = min(len(text), len(source))
        return (
            *_gap_steps(len(text) - n_replaced, len(source) - n_replaced),
            *[(1, 1, -_EDIT_COST)] * n_replaced,
        )
    scores = (
        _score_matrix_python
        if to_the_end and len(source) <= _SHORT_SEQUENCE_WORDS
        else _score_matrix_numpy
    )(text, source)
    i, j = (len(text), len(source)) if to_the_end else _find_best_cell(scores)
    steps = []
    while i and j:
        if text[i - 1] == source[j - 1]:
            step = (
                sum(takewhile(bool, map(eq, text[i - 1 :: -1], source[j - 1 :: -1]))),
            ) * 3
        else:
            prev_row = scores[i - 1]
            diagonal = prev_row[j - 1]
            up = prev_row[j]
            left = scores[i][j - 1]
            move = (
                (1, 1)
                if diagonal >= up and diagonal >= left
                else (1, 0) if up >= left else (0, 1)
            )
            step = (*move, -_EDIT_COST)
        steps.append(step)
        i, j = i - step[0], j - step[1]
    return (*_gap_steps(i, j), *reversed(steps))


def _gap_steps(n_words: int, n_source_words: int) -> list[AlignmentStep]:
    return [(1, 0, -_EDIT_COST)] * n_words + [(0, 1, -_EDIT_COST)] * n_source_words


def _score_matrix_python(text: Sequence[int], source: Sequence[int]) -> list[list[int]]:
    """Compute the best alignment score of every text prefix against every source prefix."""
    scores = [[-_EDIT_COST * column for column in range(len(source) + 1)]]
    for word in text:
        prev_row = scores[-1]
        row = [score := prev_row[0] - _EDIT_COST]
        for source_word, diagonal, up in zip(source, prev_row, prev_row[1:]):
            row.append(
                score := (
                    diagonal + 1
                    if word == source_word
                    else max(diagonal, up, score) - _EDIT_COST
                )
            )
        scores.append(row)
    return scores


def _score_matrix_numpy(text: Sequence[int], source: Sequence[int]) -> np.ndarray:
    """Row-vectorized ``_score_matrix_python``. Deferring a gap cost for every word makes each row a running maximum."""
    text_words, source_words = (
        np.fromiter(words, np.int64, len(words)) for words in (text, source)
    )
    gains = np.where(
        text_words[:, None] == source_words, 2 * _EDIT_COST + 1, _EDIT_COST
    )
    scores = np.zeros((len(text) + 1, len(source) + 1), gains.dtype)
    for gain, diagonal, up, row in zip(
        gains, scores[:, :-1], scores[:, 1:], scores[1:, 1:]
    ):
        gain += diagonal
        np.maximum.accumulate(np.maximum(gain, up, out=gain), out=row)
    return scores - _EDIT_COST * np.add.outer(*map(np.arange, scores.shape))


def _find_best_cell(scores: np.ndarray) -> tuple[int, int]:
    """Return the first highest-scoring cell among the rows before the X-drop cutoff."""
    row_max = scores.max(axis=1)
    before_cutoff = np.logical_and.accumulate(
        row_max >= np.maximum.accumulate(row_max) - _X_DROP
    )
    row = int(row_max[before_cutoff].argmax())
    return row, int(scores[row].argmax())
