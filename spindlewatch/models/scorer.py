"""Evaluating a stored model on one Arrow batch inside a task."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any

import numpy as np

# Always evaluating full blocks keeps the work in the processor's cache. It also sends every row down the same
# arithmetic path, so equal inputs get equal scores, bit for bit, wherever they stand in a batch.
BLOCK_ROWS = 1024
# Sets of leaves, at 64 to a word, are quicker than walking while trees take few words and the tables stay small.
MAX_WORDS_PER_TREE, MAX_TABLE_WORDS = 8, 4_000_000
WORDS_PER_STEP = 12_000
TREES_PER_STEP = 16

NODE_FIELDS = ("input_no", "cut", "low", "high", "probability")
# A record per node, or a matrix of nodes by ``NODE_FIELDS`` with NaN for what a node lacks.
Tree = Sequence[Mapping[str, Any]] | np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


ACTIVATIONS = {
    "linear": lambda values: values,
    "relu": lambda values: np.maximum(values, 0, out=values),
    "sigmoid": sigmoid,
}


class Scorer:
    """Maps scaled inputs, one column per reading, to scores: through trees, then layers, then knots.

    A model that ``reconstructs`` scores the mean squared difference between its inputs and its output.
    """

    def __init__(
        self,
        layers: Sequence[Mapping[str, Any]] = (),
        trees: Sequence[Tree] = (),
        knots: Sequence[Mapping[str, float]] = (),
        reconstructs: bool = False,
    ):
        self._layers = [
            (
                np.array(layer["weights"]),
                np.array(layer["biases"])[:, None],
                ACTIVATIONS[layer["activation"]],
            )
            for layer in layers
        ]
        self._trees = _TreeEnsemble(trees) if trees else None
        self._knots = np.array([(knot["raw"], knot["probability"]) for knot in knots]).T
        self._reconstructs = reconstructs

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        scores = np.empty(inputs.shape[1])
        for places, block in _iter_blocks(inputs):
            signal = self._trees.mean_leaf(block) if self._trees else block
            scores[places] = self._finish(signal, block)[: places.stop - places.start]
        return scores

    def with_swaps(
        self, inputs: np.ndarray, donors: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """The scores, by donor and group, when one group of inputs takes its values from one of the ``donors``.

        ``groups`` gives the number of each input's group, and every donor has the shape of ``inputs``.
        """
        if not self._trees:
            swaps = groups == np.arange(groups.max() + 1)[:, None]
            return np.array(
                [
                    [self(np.where(swap[:, None], donor, inputs)) for swap in swaps]
                    for donor in donors
                ]
            )
        scores = np.empty((len(donors), groups.max() + 1, inputs.shape[1]))
        for (places, block), (_, donated) in zip(
            _iter_blocks(inputs), _iter_blocks(donors)
        ):
            means = self._trees.mean_leaf_with_swaps(block, donated, groups)
            for variant in np.ndindex(means.shape[:2]):
                scores[*variant, places] = self._finish(means[variant][None], block)[
                    : places.stop - places.start
                ]
        return scores

    def _finish(self, signal: np.ndarray, block: np.ndarray) -> np.ndarray:
        for weights, biases, activate in self._layers:
            signal = weights @ signal
            signal += biases
            signal = activate(signal)
        scores = (
            np.square(signal - block).mean(axis=0) if self._reconstructs else signal[0]
        )
        return np.interp(scores, *self._knots) if self._knots.size else scores


def _iter_blocks(inputs: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The last axis in full blocks, each with the places that it holds. One array serves all blocks in turn."""
    block = np.zeros((*inputs.shape[:-1], BLOCK_ROWS))
    for start in range(0, inputs.shape[-1], BLOCK_ROWS):
        places = slice(start, min(start + BLOCK_ROWS, inputs.shape[-1]))
        block[..., : places.stop - start] = inputs[..., places]
        yield places, block


def _as_matrix(tree: Tree) -> np.ndarray:
    if isinstance(tree, np.ndarray):
        return tree
    return np.array(
        [[node[field] for field in NODE_FIELDS] for node in tree], dtype=float
    )


class _TreeEnsemble:
    """All trees as flat arrays, so that a whole block descends one level of many trees per step."""

    def __init__(self, trees: Sequence[Tree]):
        sizes = [len(tree) for tree in trees]
        nodes = np.concatenate([_as_matrix(tree) for tree in trees])
        self._roots = np.cumsum([0, *sizes[:-1]])
        self._cut = nodes[:, 1].copy()
        self._value = nodes[:, 4].copy()
        self._row_start = np.nan_to_num(nodes[:, 0]).astype(np.intp) * BLOCK_ROWS
        self._last_input = self._row_start.max() // BLOCK_ROWS
        is_leaf = ~np.isnan(self._value)
        # A leaf is its own child, so a reading that arrives early waits there.
        children = nodes[:, 2:4] + np.repeat(self._roots, sizes)[:, None]
        self._children = np.where(
            is_leaf[:, None], np.arange(len(nodes))[:, None], children
        ).astype(np.intp)
        self._depth, level = 0, self._roots
        while (level := self._children[level[~is_leaf[level]]].ravel()).size:
            self._depth += 1

    def mean_leaf(self, block: np.ndarray) -> np.ndarray:
        if self._last_input >= len(block):
            raise IndexError(
                f"The trees cut input {self._last_input}, but there are only {len(block)}"
            )
        total = np.zeros((1, BLOCK_ROWS))
        places = np.tile(np.arange(BLOCK_ROWS), (TREES_PER_STEP, 1))
        for first in range(0, len(self._roots), TREES_PER_STEP):
            at = np.repeat(
                self._roots[first : first + TREES_PER_STEP, None], BLOCK_ROWS, axis=1
            )
            for _ in range(self._depth):
                cells = self._row_start.take(at, mode="wrap")
                cells += places[: len(at)]
                goes_high = block.take(cells, mode="wrap") > self._cut.take(
                    at, mode="wrap"
                )
                at += at
                at += goes_high.view(np.uint8)
                at = self._children.take(at, mode="wrap")
            for leaves in self._value.take(at, mode="wrap"):
                total += leaves
        return total / len(self._roots)

    def mean_leaf_with_swaps(
        self, block: np.ndarray, donors: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """The mean leaf by donor and swapped group. A swap is only followed from where it leaves the own path."""
        if self._leaf_sets:
            return self.mean_leaf(block) + self._leaf_sets.gains(
                block, donors, groups
            ) / len(self._roots)
        places = np.arange(BLOCK_ROWS)
        group_count = groups.max() + 1
        group_at = groups[self._row_start // BLOCK_ROWS]
        at = np.repeat(self._roots[:, None], BLOCK_ROWS, axis=1)
        has_left = np.zeros((len(donors), group_count, at.size), bool)
        detours = []
        for _ in range(self._depth):
            cells = self._row_start.take(at) + places
            cuts = self._cut.take(at)
            goes_high = block.take(cells) > cuts
            for number, donor in enumerate(donors):
                walks = np.flatnonzero((donor.take(cells) > cuts) != goes_high)
                walks = walks[~has_left[number, group_at.take(at.take(walks)), walks]]
                forks = at.take(walks)
                has_left[number, group_at[forks], walks] = True
                turned = self._children.take(forks + forks + ~goes_high.take(walks))
                detours.append(
                    np.array(
                        [np.full(len(walks), number), group_at[forks], walks, turned]
                    )
                )
            at = self._children.take(at + at + goes_high)

        numbers, swapped, walks, nodes = np.hstack(
            [np.zeros((4, 0), np.intp), *detours]
        )
        readings = walks % BLOCK_ROWS
        moving = np.arange(len(nodes))
        while (moving := moving[np.isnan(self._value.take(nodes.take(moving)))]).size:
            now = nodes.take(moving)
            cells = self._row_start.take(now) + readings.take(moving)
            donated = donors.take(numbers.take(moving) * block.size + cells)
            values = np.where(
                group_at.take(now) == swapped.take(moving), donated, block.take(cells)
            )
            nodes[moving] = self._children.take(
                now + now + (values > self._cut.take(now))
            )

        own = self._value.take(at)
        shape = (len(donors), group_count, BLOCK_ROWS)
        variants = np.ravel_multi_index((numbers, swapped, readings), shape)
        gains = np.bincount(
            variants, self._value.take(nodes) - own.take(walks), np.prod(shape)
        )
        return own.mean(axis=0) + gains.reshape(shape) / len(own)

    @cached_property
    def _leaf_sets(self) -> "_LeafSets | None":
        is_leaf = ~np.isnan(self._value)
        inputs = self._row_start // BLOCK_ROWS
        cuts = {
            int(number): np.unique(self._cut[~is_leaf & (inputs == number)])
            for number in set(inputs[~is_leaf])
        }
        leaves = np.add.reduceat(is_leaf, self._roots)
        words = (leaves + 63) // 64
        if (
            words.mean() > MAX_WORDS_PER_TREE
            or words.sum() * sum(map(len, cuts.values())) > MAX_TABLE_WORDS
        ):
            return None
        unused = 64 * words - leaves
        bits = np.arange(leaves.sum()) + np.repeat(unused.cumsum() - unused, leaves)
        values, tables = np.zeros((words.sum(), 65)), {}
        values[bits // 64, bits % 64] = self._value[is_leaf]
        for number, own in cuts.items():
            first = np.zeros(len(inputs), int)
            last = np.full(len(inputs), len(own))
            level = self._roots
            while (level := level[~is_leaf[level]]).size:
                (low, high), rank = self._children[level].T, np.searchsorted(
                    own, self._cut[level]
                )
                first[low], last[high] = first[level], last[level]
                last[low] = np.where(
                    inputs[level] == number, np.minimum(last[level], rank), last[level]
                )
                first[high] = np.where(
                    inputs[level] == number,
                    np.maximum(first[level], rank + 1),
                    first[level],
                )
                level = np.append(low, high)
            spans = np.full((2, 64 * words.sum()), -1, np.int32)
            ranks = np.arange(len(own) + 1, dtype=np.int32)
            spans[:, bits] = first[is_leaf], last[is_leaf]
            allowed = (spans[0] <= ranks[:, None]) & (ranks[:, None] <= spans[1])
            tables[number] = np.packbits(allowed, axis=1, bitorder="little").view("<u8")
        return _LeafSets(cuts, tables, values)


class _LeafSets:
    """Per input and stretch between its cuts, the leaves that it allows, as bits (Lucchese et al., "QuickScorer").

    All inputs together allow one leaf per tree. So a swap costs one intersection with what the other inputs allow.
    """

    def __init__(
        self,
        cuts: dict[int, np.ndarray],
        tables: dict[int, np.ndarray],
        values: np.ndarray,
    ):
        self._cuts = cuts
        self._tables = tables
        self._values = values
        self._word_starts = values.shape[1] * np.arange(len(values))

    def gains(
        self, block: np.ndarray, donors: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """By donor and swapped group, how much the sum of the leaves changes."""
        sides = np.vstack([block[None], donors])
        gains = np.zeros((len(donors), groups.max() + 1, BLOCK_ROWS))
        ranks = {
            number: np.searchsorted(own, sides[:, number])
            for number, own in self._cuts.items()
        }
        members = {
            groups[one]: [other for other in ranks if groups[other] == groups[one]]
            for one in ranks
        }
        step = max(1, WORDS_PER_STEP // len(self._values))

        def narrowed(
            leaves: np.ndarray, group: int, side: int, rows: slice
        ) -> np.ndarray:
            for number in members[group]:
                allowed = self._tables[number].take(ranks[number][side, rows], axis=0)
                leaves = np.bitwise_and(allowed, leaves, out=allowed)
            return leaves

        for rows in (
            slice(start, start + step)
            for start in range(0, BLOCK_ROWS, step)
            if members
        ):
            before, after = [~np.uint64(0)], ~np.uint64(0)
            for group in members:
                before.append(narrowed(before[-1], group, 0, rows))
            own = self._summed(before.pop())
            for group in reversed(members):
                others = before.pop() & after
                after = narrowed(after, group, 0, rows)
                for donor in range(len(donors)):
                    gains[donor, group, rows] = (
                        self._summed(narrowed(others, group, donor + 1, rows)) - own
                    )
        return gains

    def _summed(self, leaves: np.ndarray) -> np.ndarray:
        """Taking 1 from a word sets the bits below its leaf, or all 64 if it has none, which is worth 0."""
        places = np.bitwise_count(np.subtract(leaves, np.uint64(1), out=leaves)).astype(
            np.intp
        )
        places += self._word_starts
        return self._values.take(places, mode="wrap").sum(axis=1)
