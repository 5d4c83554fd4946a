"""Fixed-depth deep-shallow suffix sorting within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort orders the suffixes by their leading bytes. Groups that are still tied
at the shallow depth have long common prefixes, so they are sorted with blind tries to avoid
rescanning those prefixes. Every step is vectorized across all unsorted groups, and a "character"
is eight bytes.
"""

import numpy as np

from playmart.llm import arrays

SHALLOW_CHARACTERS = 2

# Quicksort keeps partitioning tied groups until they are no larger than this.
MAX_TRIE_LEAVES = 32


class Suffixes:
    """The suffixes of ``data``, truncated to ``depth`` bytes and identified by start offset."""

    def __init__(self, data: np.ndarray, depth: int):
        self._blocks = arrays.uint64_windows(data, ">")
        self._characters = -(-depth // 8)
        self._masks = np.full(self._characters, 2**64 - 1, np.uint64)
        self._masks[-1] <<= np.uint64(8 * (-depth % 8))

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Return the suffix array: ``starts`` sorted lexicographically by suffix."""
        suffix_array = starts.copy()
        offsets, sizes = self._quicksort(suffix_array)
        for chunk in arrays.chunk_slices(sizes, 1 << 16):
            indices = arrays.concat_ranges(offsets[chunk], sizes[chunk])
            tied = suffix_array[indices]
            deep_levels = range(SHALLOW_CHARACTERS, self._characters)
            # Append the start offset as a tiebreaker so that every key is unique.
            keys = np.column_stack(
                [
                    *(self._character(tied, level) for level in deep_levels),
                    tied.astype("u8"),
                ]
            )
            ranks = _BlindTries(keys, sizes[chunk]).ranks()
            suffix_array[np.repeat(offsets[chunk], sizes[chunk]) + ranks] = tied
        return suffix_array

    def equal_runs(self, suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of suffixes that are equal to the full depth."""
        last_characters = self._character(suffix_array, self._characters - 1)
        tied = np.flatnonzero(last_characters[1:] == last_characters[:-1])
        for level in range(self._characters - 1):
            tied = tied[
                self._character(suffix_array[tied], level)
                == self._character(suffix_array[tied + 1], level)
            ]
        starts = np.delete(np.arange(len(suffix_array)), tied + 1)
        return starts, np.diff(starts, append=len(suffix_array))

    def _character(self, starts: np.ndarray, level: np.ndarray | int) -> np.ndarray:
        return self._blocks[starts + 8 * level] & self._masks[level]

    def _quicksort(self, suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partially sort in place; return the offsets and sizes of groups left for the tries."""
        deep_offsets = [np.zeros(0, np.int64)]
        deep_sizes = [np.zeros(0, np.int64)]
        rng = np.random.default_rng(0)
        pending = suffix_array.copy()
        keys = self._character(suffix_array, 0)
        offsets = np.array([0])
        sizes = np.array([len(suffix_array)])
        levels = np.array([0])
        while len(pending):
            group_starts = arrays.sizes_to_offsets(sizes)[:-1]
            pivot_indices = group_starts + (rng.random(len(sizes)) * sizes).astype(
                np.int64
            )
            pivots = np.repeat(keys[pivot_indices], sizes)
            is_less, is_greater = keys < pivots, keys > pivots
            num_less = np.add.reduceat(is_less, group_starts, dtype=np.int32)
            num_greater = np.add.reduceat(is_greater, group_starts, dtype=np.int32)
            partition_masks = (is_less, is_greater, ~(is_less | is_greater))
            order = np.concatenate([np.flatnonzero(mask) for mask in partition_masks])
            offsets = np.concatenate(
                [offsets, offsets + sizes - num_greater, offsets + num_less]
            )
            sizes = np.concatenate(
                [num_less, num_greater, sizes - num_less - num_greater]
            )
            levels = np.concatenate([levels, levels, levels + 1])

            is_tied = (sizes > 1) & (levels < self._characters)
            is_deep = (
                is_tied & (levels >= SHALLOW_CHARACTERS) & (sizes <= MAX_TRIE_LEAVES)
            )
            deep_offsets.append(offsets[is_deep])
            deep_sizes.append(sizes[is_deep])
            is_active = is_tied & ~is_deep
            is_pending = np.repeat(is_active, sizes)
            done_groups = np.flatnonzero(~is_active & (sizes > 0))
            active_groups = np.flatnonzero(is_active)
            suffix_array[
                arrays.concat_ranges(offsets[done_groups], sizes[done_groups])
            ] = pending[order[~is_pending]]

            order = order[is_pending]
            pending, keys = pending[order], keys[order]
            offsets = offsets[active_groups]
            sizes = sizes[active_groups]
            levels = levels[active_groups]
            # Groups equal to their pivot come last and advance to their next character.
            equal_groups = slice(
                active_groups.searchsorted(2 * len(group_starts)), None
            )
            equal_suffixes = slice(len(pending) - sizes[equal_groups].sum(), None)
            next_levels = np.repeat(levels[equal_groups], sizes[equal_groups])
            keys[equal_suffixes] = self._character(pending[equal_suffixes], next_levels)
        return np.concatenate(deep_offsets), np.concatenate(deep_sizes)


class _BlindTries:
    """Binary blind tries, one per group of distinct keys, built in a single vectorized batch.

    An internal node stores only the position of the bit it branches on. To insert a key, follow
    those bits to a leaf and compare the full key with that leaf only.

    Node ``i`` is created when key ``i`` is inserted. ``links`` holds each node's two children,
    followed by each group's root; a link to the leaf of key ``i`` is encoded as ``~i``.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        self.keys = keys
        group_starts = arrays.sizes_to_offsets(sizes)[:-1]
        self.root = 2 * len(keys) + arrays.parent_indices(sizes)
        self.links = np.concatenate([np.zeros(2 * len(keys), np.int64), ~group_starts])
        self.branch_bit = np.zeros(len(keys), np.int64)
        self.leaves = np.zeros(len(keys), np.int64)
        for i in range(1, sizes.max()):
            self._insert(group_starts[sizes > i] + i)

    def ranks(self) -> np.ndarray:
        """Return each key's rank within its group: the number of leaves to its left."""
        ranks = np.zeros(len(self.keys), np.int64)
        keys = np.arange(len(self.keys))
        nodes = self.links[self.root]
        while len(keys):
            side = self._bit(keys, self.branch_bit[nodes])
            ranks[keys] += side * self._leaves_below(self.links[2 * nodes])
            nodes = self.links[2 * nodes + side]
            keys, nodes = keys[nodes >= 0], nodes[nodes >= 0]
        return ranks

    def _insert(self, keys: np.ndarray) -> None:
        leaf_slots, _ = self._descend(keys, np.full(len(keys), 64 * self.keys.shape[1]))
        branch_bits = _first_set_bits(
            self.keys[keys] ^ self.keys[~self.links[leaf_slots]]
        )
        slots, ancestors = self._descend(keys, branch_bits)
        side = self._bit(keys, branch_bits)
        self.branch_bit[keys] = branch_bits
        self.leaves[ancestors] += 1
        self.leaves[keys] = self._leaves_below(self.links[slots]) + 1
        self.links[2 * keys + side] = ~keys
        self.links[2 * keys + 1 - side] = self.links[slots]
        self.links[slots] = keys

    def _descend(
        self, keys: np.ndarray, stop_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend to each key's stop bit or a leaf; return the final link slots and visited nodes."""
        slots = self.root[keys]
        active = np.arange(len(keys))
        visited = []
        while len(active):
            nodes = self.links[slots[active]]
            should_descend = (nodes >= 0) & (self.branch_bit[nodes] < stop_bits[active])
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = 2 * nodes + self._bit(keys[active], self.branch_bit[nodes])
            visited.append(nodes)
        return slots, np.concatenate(visited)

    def _bit(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self.keys[keys, positions >> 6].view(np.int64) >> (63 - (positions & 63))
            & 1
        )

    def _leaves_below(self, links: np.ndarray) -> np.ndarray:
        return np.where(links < 0, 1, self.leaves[links])


def _first_set_bits(rows: np.ndarray) -> np.ndarray:
    """Return the position, from the left, of the first set bit in each row of 64-bit characters."""
    first_nonzero = (rows != 0).argmax(axis=1)
    smeared = rows[np.arange(len(rows)), first_nonzero]
    for shift in (1, 2, 4, 8, 16, 32):
        smeared |= smeared >> shift
    return 64 * (first_nonzero + 1) - np.bitwise_count(smeared)
