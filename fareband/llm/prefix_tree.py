"""Set similarity search within a single task, using a prefix tree of globally ordered, weighted tokens."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fareband.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class TokenSets:
    """Sets stored as ascending token IDs. A set's size also includes the elements unique to that set."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "TokenSets":
        return TokenSets([self.tokens[index] for index in indices], self.sizes[indices])


def is_similar(overlap, size, other_size, percent: int):
    """Check that Jaccard similarity is at least ``percent``, using integer arithmetic on arrays or Spark columns."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def similar_sets(
    indexed: TokenSets,
    probes: TokenSets,
    weights: np.ndarray,
    owned_mask: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, probe indices)`` for each indexed set with matching probes.

    A probe matches if it is similar to the set and their first common token is flagged in ``owned_mask``.

    The indexed sets form a prefix tree that all probes traverse together, so the overlap with a common prefix is
    computed once per subtree. A probe is pruned as soon as its remaining tokens, or those of the longest set in the
    subtree, cannot reach the overlap required by the smallest set in the subtree.
    """
    tree = _Tree(indexed, weights)
    probe_index = _ProbeIndex(probes, weights)
    stack = [
        (
            0,
            len(tree.paths),
            0,
            np.arange(len(probes.sizes)),
            np.zeros(len(probes.sizes), np.int64),
        )
    ]
    while stack:
        start, end, depth, candidates, overlap = stack.pop()
        path = tree.shared_path(start, end)
        if len(edge := path[depth:]):
            hits = probe_index.hits(edge, candidates)
            edge_overlap = np.einsum("t,tp->p", weights[edge], hits)
            is_owned = np.ones(len(candidates), bool)
            first_matches = np.flatnonzero((overlap == 0) & (edge_overlap > 0))
            is_owned[first_matches] = owned_mask[
                edge[hits[:, first_matches].argmax(axis=0)]
            ]
            candidates, overlap = (
                candidates[is_owned],
                (overlap + edge_overlap)[is_owned],
            )
        if len(path):
            max_suffix_weight = tree.totals[start:end].max() - weights[path].sum()
            max_overlap = overlap + np.minimum(
                max_suffix_weight, probe_index.weight_after(path[-1], candidates)
            )
            can_match = is_similar(
                max_overlap,
                tree.sizes[start:end].min(),
                probes.sizes[candidates],
                percent,
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
        if not len(candidates):
            continue
        if end - start == 1:
            yield tree.order[start], candidates
        else:
            stack.extend(
                (*child, len(path), candidates, overlap)
                for child in tree.children(start, end, len(path))
            )


class _Tree:
    """A path-compressed prefix tree. The sets are sorted, so each node is a contiguous range of sets."""

    def __init__(self, sets: TokenSets, weights: np.ndarray):
        self.order = sorted(
            range(len(sets.tokens)),
            key=lambda index: sets.tokens[index].astype(">u4").tobytes(),
        )
        self.paths = [sets.tokens[index] for index in self.order]
        self.sizes = sets.sizes[self.order]
        self.totals = np.array([weights[path].sum() for path in self.paths])
        self._forks = np.array(
            [_common_prefix_length(*neighbours) for neighbours in pairwise(self.paths)],
            int,
        )

    def shared_path(self, start: int, end: int) -> np.ndarray:
        """Return the tokens on the path from the root to a node."""
        path = self.paths[start]
        return path[: self._forks[start : end - 1].min(initial=len(path))]

    def children(self, start: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
        boundaries = start + 1 + np.flatnonzero(self._forks[start : end - 1] == depth)
        return pairwise([start, *boundaries.tolist(), end])


class _ProbeIndex:
    """An index over probe sets for vectorised lookups of token membership and the weight remaining after a token."""

    def __init__(self, sets: TokenSets, weights: np.ndarray):
        lengths = [len(tokens) for tokens in sets.tokens]
        tokens = np.concatenate(sets.tokens)
        probes = np.repeat(np.arange(len(lengths)), lengths)
        self._n_tokens = len(weights)
        self._bitmaps = np.zeros((len(weights), len(lengths) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            self._bitmaps, (tokens, probes // 8), (0x80 >> probes % 8).astype(np.uint8)
        )
        self._entries = probes * self._n_tokens + tokens
        self._running_weight = lengths_to_offsets(weights[tokens])
        self._weight_at_end = self._running_weight[lengths_to_offsets(lengths)[1:]]

    def hits(self, tokens: np.ndarray, probes: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bitmaps[tokens], axis=1).take(probes, axis=1)

    def weight_after(self, token: int, probes: np.ndarray) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._entries, probes * self._n_tokens + token, side="right"
        )
        return self._weight_at_end[probes] - self._running_weight[suffix_starts]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
