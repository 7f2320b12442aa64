"""Deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Multikey quicksort orders suffixes by their leading bytes. Groups that are still tied at the shallow depth have
long common prefixes and are sorted with blind tries, which test only the bits where suffixes diverge.
Each step is vectorized across all groups with NumPy. A group is identified by its rank: the number of
suffixes known to sort before it.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from patronage.llm.buffers import uint64_sort_keys, index_in_run, is_run_start

SHALLOW_BYTES = 16


def suffix_array(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions in ``data`` by their next ``depth`` bytes, within each run of equal ``buckets``.

    The sort is stable. Returns the sorted positions and a mask marking the first in each group of ties.
    """
    # The last member written for a group becomes its pivot, so permuting the input randomizes the pivots.
    permutation = np.random.default_rng(0).permutation(len(suffixes))
    shuffled = suffixes[permutation]
    ranks = permutation - index_in_run(buckets)[permutation]
    _multikey_quicksort(data, shuffled, ranks, min(SHALLOW_BYTES, depth // 8 * 8))
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    ranks[tied] += _BlindTries(
        sliding_window_view(data, depth), shuffled[tied], ranks[tied]
    ).ranks()

    unshuffled_ranks = np.empty_like(ranks)
    unshuffled_ranks[permutation] = ranks
    order = np.argsort(unshuffled_ranks, kind="stable")
    return suffixes[order], is_run_start(unshuffled_ranks[order])


def _multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray, max_depth: int
) -> None:
    """Refine ``ranks`` in place by the first ``max_depth`` bytes of each suffix.

    Each pass partitions the groups three ways and advances the equal partition to its next key.
    """
    sort_keys = uint64_sort_keys(data)
    count = len(suffixes)
    pivots = np.empty(count, np.uint64)
    active = np.arange(count)
    depths = np.zeros(count, np.int64)
    while max_depth and len(active):
        groups, keys = ranks[active], sort_keys[suffixes[active] + depths]
        pivots[groups] = keys
        is_less, is_greater = keys < pivots[groups], keys > pivots[groups]
        is_equal = ~(is_less | is_greater)
        n_less, n_equal = (
            np.bincount(groups[mask], minlength=count)[groups]
            for mask in (is_less, is_equal)
        )
        ranks[active] = groups = groups + n_less * ~is_less + n_equal * is_greater
        depths += 8 * is_equal
        is_active = (np.bincount(groups)[groups] > 1) & (depths < max_depth)
        active = active[is_active]
        depths = depths[is_active]


class _BlindTries:
    """One binary blind trie per group of suffixes.

    Inserting member ``m`` creates leaf ``~m`` and internal node ``m``, which stores only the bit position it tests.
    ``_links`` holds the two children of each node, followed by the roots.
    """

    def __init__(
        self, prefixes: np.ndarray, suffixes: np.ndarray, groups: np.ndarray
    ) -> None:
        self._prefixes = prefixes
        self._suffixes = suffixes
        self._members = np.arange(len(suffixes))
        self._roots = 2 * len(suffixes) + groups
        self._links = np.zeros(self._roots.max(initial=0) + 1, np.int64)
        self._tested_bits = np.zeros(len(suffixes), np.int64)
        self._links[self._roots] = ~self._members
        pending = self._members[self._links[self._roots] != ~self._members]
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each member's rank within its group: the number of members that sort before it."""
        ranks = np.zeros_like(self._members)
        members = self._members
        nodes = self._links[self._roots]
        while (is_internal := nodes >= 0).any():
            members = members[is_internal]
            nodes = nodes[is_internal]
            sides = self._bit(members, self._tested_bits[nodes])
            ranks[members] += (
                sides * np.bincount(nodes[sides == 0], minlength=len(ranks))[nodes]
            )
            nodes = self._links[2 * nodes + sides]
        return ranks

    def _insert(self, members: np.ndarray) -> np.ndarray:
        """Insert one member per edge and return those still pending. Members equal to a leaf are skipped."""
        leaves = ~self._links[
            self._descend(members, np.full(len(members), 8 * self._prefixes.shape[1]))
        ]
        diffs = (
            self._prefixes[self._suffixes[members]]
            ^ self._prefixes[self._suffixes[leaves]]
        )
        common_bytes = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(members)), common_bytes]
        _, bit_length = np.frexp(first_diff.astype(np.float32))
        members = members[first_diff > 0]
        bits = (8 * common_bytes + 8 - bit_length)[first_diff > 0]

        edges = self._descend(members, bits)
        subtrees = self._links[edges]
        self._links[edges] = members
        is_inserted = self._links[edges] == members
        nodes = members[is_inserted]
        sides = self._bit(members[is_inserted], bits[is_inserted])
        self._tested_bits[nodes] = bits[is_inserted]
        self._links[2 * nodes + sides], self._links[2 * nodes + 1 - sides] = (
            ~nodes,
            subtrees[is_inserted],
        )
        return members[~is_inserted]

    def _descend(self, members: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the edge where each member reaches a leaf, or a node testing a bit at or after ``stop_bits``."""
        edges = self._roots[members]
        active = np.arange(len(members))
        while len(active):
            nodes = self._links[edges[active]]
            should_descend = (nodes >= 0) & (
                self._tested_bits[nodes] < stop_bits[active]
            )
            active = active[should_descend]
            nodes = nodes[should_descend]
            edges[active] = 2 * nodes + self._bit(
                members[active], self._tested_bits[nodes]
            )
        return edges

    def _bit(self, members: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._prefixes[self._suffixes[members], bits >> 3] >> (7 - (bits & 7))
        ) & 1
