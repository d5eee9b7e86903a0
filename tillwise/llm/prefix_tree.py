"""Similarity-join two blocks of ordered sets by probing a prefix tree of one with the other."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa


class _ProbeBatch:
    """An inverted index over the known tokens of a batch of probe sets. Tokens are dense ranks."""

    def __init__(self, sets: Sequence[np.ndarray], n_tokens: int):
        self.known = np.array([len(tokens) for tokens in sets])
        self._starts = self.known.cumsum() - self.known
        self._n_tokens = n_tokens
        tokens = np.concatenate(sets)
        probe_ids = np.repeat(np.arange(len(sets)), self.known)
        self._by_owner = probe_ids * n_tokens + tokens
        offsets = np.append(0, np.bincount(tokens, minlength=n_tokens).cumsum())
        self._holders = pa.LargeListArray.from_arrays(
            offsets, probe_ids[tokens.argsort(kind="stable")]
        )

    def overlaps(self, edge_tokens: np.ndarray) -> np.ndarray:
        """Count how many of a tree edge's tokens each probe contains."""
        return np.bincount(
            self._holders.take(edge_tokens).values.to_numpy(), minlength=len(self.known)
        )

    def passed(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        """Count each given probe's known tokens up to and including ``token``."""
        ends = self._by_owner.searchsorted(probe_ids * self._n_tokens + token, "right")
        return ends - self._starts[probe_ids]


def find_candidate_sets(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    n_probes: int,
    first_target: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each target with the preceding probes whose Jaccard similarity can reach the threshold.

    ``sets`` holds sorted, non-empty token prefixes, and ``sizes`` holds the full set sizes. The
    result is exact for complete sets and has no false negatives for prefixes.

    The first ``n_probes`` sets are probes, and those from ``first_target`` onwards are indexed in
    the tree. In lexicographic order, a node is a range of sets with a common prefix, so a probe's
    overlap with that prefix is computed once for all of them. A probe is pruned from a subtree when
    it could not reach the threshold even if all remaining tokens matched, and subtrees with no
    active probes are skipped.
    """
    vocabulary, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(ranks, np.cumsum([len(tokens) for tokens in sets])[:-1])
    probes = _ProbeBatch(sets[:n_probes], len(vocabulary))
    targets = sorted(
        range(first_target, len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()
    )
    prefix_lengths = np.array(
        [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(targets)],
        np.int64,
    )
    target_sizes = sizes[targets].tolist()
    numerator, denominator = threshold.as_integer_ratio()

    stack = [(0, len(targets), 0, np.arange(n_probes), np.zeros(n_probes, np.int64))]
    while stack:
        low, high, depth, active, overlap = stack.pop()
        precedes_target = active < max(targets[low:high])
        active, overlap = active[precedes_target], overlap[precedes_target]
        path = sets[targets[low]]
        branch_depth = prefix_lengths[low : high - 1].min(initial=len(path))
        min_size = min(target_sizes[low:high])
        max_size = max(target_sizes[low:high])

        # Prefix filter: on a long edge, also prune at the depth by which a probe must have matched.
        filter_depth = max_size * (denominator - numerator) // denominator + 1
        for stop in (
            (filter_depth, branch_depth)
            if depth < filter_depth < branch_depth
            else (branch_depth,)
        ):
            if stop and len(active):
                overlap, depth = (
                    overlap + probes.overlaps(path[depth:stop])[active],
                    stop,
                )
                consumed = probes.passed(active, path[depth - 1])
                # Once a probe's known tokens are exhausted, any path token could still be a match.
                mismatches = (depth - overlap) * (consumed < probes.known[active])
                max_overlap = np.minimum(
                    overlap + sizes[active] - consumed, max_size - mismatches
                )
                min_union = sizes[active] + np.maximum(
                    min_size - max_overlap, mismatches
                )
                is_candidate = max_overlap * denominator >= min_union * numerator
                active, overlap = active[is_candidate], overlap[is_candidate]

        if not len(active):
            continue
        if high - low == 1:
            yield targets[low], active
        else:
            split_points = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == branch_depth)
            )
            stack += [
                (a, b, branch_depth, active, overlap)
                for a, b in pairwise([low, *split_points, high])
            ]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return np.append(a[:length] != b[:length], True).argmax()
