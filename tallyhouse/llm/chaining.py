"""Anchor chaining and word-level alignment for one document pair, run inside a task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

import numpy as np

# Chain scoring: the reward per anchor word and the penalty per word advanced in either document.
_WORD_GAIN, _GAP_COST = 0.2, 0.01
# X-drop cutoff: stop extending once the score falls this many edits below the best score.
_X_DROP_EDITS = 6


class Anchor(NamedTuple):
    """Exact match of ``length`` words at document offset ``here`` and source offset ``there``."""

    here: int
    there: int
    length: int


class Match(NamedTuple):
    """Two aligned word ranges (end-exclusive) and the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def drop_redundant_anchors(anchors: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
    """Drop anchors already covered by their neighbours on the same diagonal.

    ``anchors`` has one row per anchor, and ``pair_ids`` gives each row's document pair. If a pair
    has several anchors at one position, the longest is used. Returns the indices of the retained
    rows, grouped by pair.
    """
    doc_pos, source_pos, length = anchors.T.astype(np.int64)
    diagonals = (pair_ids << 32) + doc_pos - source_pos
    order = np.lexsort(((doc_pos << 32) + length, diagonals))
    # Map all diagonals onto one axis, spaced so anchors on different diagonals cannot touch.
    starts = (np.cumsum(np.diff(diagonals[order], prepend=0) != 0) << 32) + doc_pos[
        order
    ]
    is_longest = np.diff(starts, append=-1) != 0
    order = order[is_longest]
    starts = starts[is_longest]

    # An anchor's successor is the last one it overlaps or abuts, unless an earlier one ends later.
    ends = starts + length[order]
    next_indices = np.arange(1, len(order) + 1)
    peaks = np.append(np.flatnonzero(np.diff(ends) < 0), len(order))
    last_overlapping = np.searchsorted(starts, ends, "right") - 1
    successors = np.clip(
        last_overlapping, next_indices, peaks[np.searchsorted(peaks, next_indices)]
    )
    selected, idx = [], 0
    while idx < len(order):
        selected.append(idx)
        idx = successors.item(idx)
    return order[selected]


def find_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition anchors into chains that ascend in both documents, highest score first."""
    # Sorting `there` descending prevents anchors at the same document position from chaining.
    anchors = sorted(anchors, key=lambda anchor: (anchor.here, -anchor.there))
    scores, predecessors = chain_scores(anchors)
    unvisited = [True] * len(anchors)
    for idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while idx >= 0 and unvisited[idx]:
            anchor, unvisited[idx] = anchors[idx], False
            successor = chain[-1] if chain else anchor
            if (
                max(successor.here - anchor.here, successor.there - anchor.there)
                > max_gap
            ):
                yield chain[::-1]
                chain = []
            chain.append(anchor)
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def chain_scores(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor for the best chain ending at each of the sorted anchors.

    The gap cost separates into one term for the earlier anchor and one for the later anchor, so
    the best predecessor is a prefix maximum over source positions, computed with a Fenwick tree.
    """
    positions = sorted({anchor.there for anchor in anchors})
    tree = [(-inf, -1)] * (len(positions) + 1)
    scores, predecessors = [], []
    for idx, (doc_pos, source_pos, length) in enumerate(anchors):
        rank = bisect_left(positions, source_pos)
        best, node = tree[0], rank
        while node:
            best = max(best, tree[node])
            node = node & (node - 1)
        position_cost = _GAP_COST * (doc_pos + source_pos)
        scores.append(_WORD_GAIN * length + max(0, best[0] - position_cost))
        predecessors.append(best[1] if best[0] > position_cost else -1)
        candidate = (scores[-1] + position_cost, idx)
        node = rank + 1
        while node < len(tree):
            tree[node] = max(tree[node], candidate)
            node += node & -node
    return scores, predecessors


def align(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    min_identity: float,
    max_edits: int,
) -> Iterator[Match]:
    """Yield the aligned spans along a chain with a sequence identity of at least ``min_identity``.

    Gaps between anchors are bridged using edit distance, unless a gap needs more than ``max_edits``
    or would violate the identity threshold. Both ends are then extended to maximize the score.
    """
    edit_cost = round(1 / (1 - min_identity), 9) if min_identity < 1 else len(words) + 1
    for core in _bridge_gaps(words, source, chain, edit_cost, max_edits):
        left = _best_extension(
            words[: core.start][::-1], source[: core.source_start][::-1], edit_cost
        )
        right = _best_extension(words[core.end :], source[core.source_end :], edit_cost)
        yield Match(
            core.start - left[0],
            core.end + right[0],
            core.source_start - left[1],
            core.source_end + right[1],
            core.edits + left[2] + right[2],
        )


def _bridge_gaps(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    edit_cost: float,
    max_edits: int,
) -> Iterator[Match]:
    first, last, edits = chain[0], chain[0], 0
    for anchor in chain[1:]:
        edit_budget = min(
            max_edits, int((anchor.here - first.here) / edit_cost) - edits
        )
        gap = words[last.here : anchor.here], source[last.there : anchor.there]
        if (gap_edits := edit_distance(*gap, edit_budget)) is None:
            yield Match(first.here, last.here, first.there, last.there, edits)
            first, edits = anchor, 0
        last, edits = anchor, edits + (gap_edits or 0)
    yield Match(first.here, last.here, first.there, last.there, edits)


def edit_distance(seq_a: list[int], seq_b: list[int], limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``."""
    if seq_a == seq_b:
        return 0
    for edits, front in zip(range(limit + 1), _wavefronts(seq_a, seq_b)):
        if front.get(len(seq_b) - len(seq_a)) == len(seq_a):
            return edits
    return None


def _best_extension(
    seq_a: list[int], seq_b: list[int], edit_cost: float
) -> tuple[int, int, int]:
    """Return the two prefix lengths and the edit count that maximize length minus edit cost."""
    best_score, extension = 0.0, (0, 0, 0)
    for edits, front in enumerate(_wavefronts(seq_a, seq_b)):
        best_diag = max(front, key=lambda diag: (front[diag], -abs(diag)))
        score = front[best_diag] - edits * edit_cost
        if score > best_score:
            best_score = score
            extension = (front[best_diag], front[best_diag] + best_diag, edits)
        if (
            len(seq_a) - (edits + 1) * edit_cost <= best_score
            or score < best_score - _X_DROP_EDITS * edit_cost
        ):
            break
        # Edits only improve the score if one is followed by a run of `edit_cost` matching words.
        if not edits and not _share_a_run(
            seq_a[front[0] :], seq_b[front[0] :], int(edit_cost)
        ):
            break
    return extension


def _share_a_run(seq_a: list[int], seq_b: list[int], length: int) -> bool:
    ngrams_a, ngrams_b = (
        zip(*(words[i:] for i in range(length))) for words in (seq_a, seq_b)
    )
    return not set(ngrams_a).isdisjoint(ngrams_b)


def _wavefronts(seq_a: list[int], seq_b: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest offset reached in ``seq_a`` on each diagonal after 0, 1, 2 ... edits."""
    front = {0: 0}
    while True:
        for diag, offset in front.items():
            end = min(len(seq_a), len(seq_b) - diag)
            while offset < end and seq_a[offset] == seq_b[offset + diag]:
                offset += 1
            front[diag] = min(offset, end)
        yield front
        diagonals = range(
            max(min(front) - 1, -len(seq_a)), min(max(front) + 1, len(seq_b)) + 1
        )
        get_offset = front.get
        front = {
            diag: max(
                get_offset(diag, -1) + 1,
                get_offset(diag + 1, -1) + 1,
                get_offset(diag - 1, 0),
            )
            for diag in diagonals
        }
