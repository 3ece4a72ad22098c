"""Find word pairs at edit distance 1 using a trie of letter frequencies.

Letters are bucketed into groups, and level g of the trie branches on a word's letter count in
group g. A single edit adds at most one letter and removes at most one, so a search may deviate from
the query word's counts by +1 at one level and by -1 at another. Only words in the leaves it reaches
are compared with the query word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfcast.llm import arrays

N_GROUPS = 16

# The next allowed count delta, indexed by the number of deltas already used. A search applies +1
# before -1, because the opposite order would find the same pairs in reverse.
NEXT_DELTA = np.array([1, -1, 0])

# Batch sizes for vectorized trie traversal and letter comparison.
PATHS_PER_BATCH = 1 << 15
LETTERS_PER_BATCH = 1 << 21


class FrequencyTrie:
    """Trie over the rows of `counts`, with one level per column and one root per distinct cell.

    Each level is a sorted array of node keys encoded as `parent_index * base + count`, so a node's
    children are contiguous.
    """

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        # Leave one unused key between parents so a +/-1 delta cannot reach another node's children.
        self.base = counts.max() + 2
        roots, nodes = np.unique(cells, return_inverse=True)
        self.n_roots, self.levels = len(roots), []
        for column in counts.T:
            level, nodes = np.unique(nodes * self.base + column, return_inverse=True)
            self.levels.append(level)
        self.rows = np.argsort(nodes, kind="stable")
        self.leaf_bounds = arrays.run_boundaries(nodes[self.rows])

    def leaves_within_budget(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf paired with itself and with leaves reachable by one insertion or substitution.

        Runs a vectorized depth-first search for all words at once. Each path is a (source, target)
        node pair, so words with a common count prefix share traversal work.
        """
        roots = np.arange(self.n_roots)
        stack = [(0, roots, roots, np.zeros_like(roots))]
        while stack:
            depth, sources, targets, n_deltas = stack.pop()
            if depth == len(self.levels):
                yield sources, targets
                continue
            paths = self._descend(self.levels[depth], sources, targets, n_deltas)
            for start in range(0, paths.shape[1], PATHS_PER_BATCH):
                stack.append((depth + 1, *paths[:, start : start + PATHS_PER_BATCH]))

    def candidates(
        self, is_query: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unique candidate pairs of each `is_query` row and the rows in its reachable leaves."""
        starts = self.leaf_bounds[:-1]
        ends = self.leaf_bounds[1:]
        for leaf_pairs in self.leaves_within_budget():
            sources, targets = np.array(leaf_pairs)[
                :, is_query[self.rows[starts[leaf_pairs[0]]]]
            ]
            for pair_idx, left in arrays.expand_ranges_in_batches(
                starts[sources], ends[sources], batch_size
            ):
                target_leaves = targets[pair_idx]
                right_starts = np.where(
                    sources[pair_idx] == target_leaves, left + 1, starts[target_leaves]
                )
                for left_idx, right in arrays.expand_ranges_in_batches(
                    right_starts, ends[target_leaves], batch_size
                ):
                    yield self.rows[left[left_idx]], self.rows[right]

    def _descend(
        self,
        level: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        n_deltas: np.ndarray,
    ) -> np.ndarray:
        """Extend each path by one level, either matching the count exactly or using the next delta."""
        child_ranges = np.searchsorted(
            level, np.array([sources, sources + 1]) * self.base
        )
        path_idx, children = arrays.expand_ranges(*child_ranges)
        exact_keys = targets[path_idx] * self.base + level[children] % self.base
        n_deltas = n_deltas[path_idx]
        delta = NEXT_DELTA[n_deltas]
        delta_paths = np.array([children, exact_keys + delta, n_deltas + 1])[
            :, delta != 0
        ]
        next_paths = np.hstack(
            [np.array([children, exact_keys, n_deltas]), delta_paths]
        )
        next_paths[1] = arrays.find_sorted(level, next_paths[1])
        return next_paths[:, next_paths[1] >= 0]


def find_one_edit_pairs(
    words: list[str], cells: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of words in the same cell that are at edit distance 1.

    Each pair is ordered by length, then lexicographically. All words must have `width` or
    `width + 1` code points. Pairs in which both words have `width + 1` are excluded.
    """
    letters = np.array(words, f"U{width + 1}").view(np.uint32).reshape(len(words), -1)
    is_short = np.fromiter(map(len, words), int) == width
    trie = FrequencyTrie(cells, count_letter_groups(letters, width + 1 - is_short))
    by_position = np.ascontiguousarray(letters.T)
    ranks = np.argsort(sorted(range(len(words)), key=words.__getitem__))
    for left, right in trie.candidates(
        is_short, max(LETTERS_PER_BATCH // (width + 1), 1)
    ):
        left_letters = by_position[:-1].take(left, axis=1)
        right_letters = by_position.take(right, axis=1)
        mismatches = left_letters != right_letters[:-1]
        is_substitution = mismatches.sum(axis=0, dtype=np.int32) == 1
        is_insertion = ~(
            np.logical_or.accumulate(mismatches) & (left_letters != right_letters[1:])
        ).any(axis=0)
        is_one_edit = np.where(is_short[right], is_substitution, is_insertion)
        left = left[is_one_edit]
        right = right[is_one_edit]
        is_reversed = is_short[right] & (ranks[left] > ranks[right])
        yield np.where(is_reversed, right, left), np.where(is_reversed, left, right)


def count_letter_groups(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count each row's letters per group. Letters are assigned to groups round-robin by frequency."""
    row_idx, col_idx = arrays.expand_ranges(np.zeros_like(lengths), lengths)
    _, letter_ids, frequencies = np.unique(
        letters[row_idx, col_idx], return_inverse=True, return_counts=True
    )
    groups = np.argsort(np.argsort(-frequencies)) % N_GROUPS
    counts = np.bincount(
        row_idx * N_GROUPS + groups[letter_ids], minlength=len(letters) * N_GROUPS
    )
    return counts.reshape(-1, N_GROUPS)
