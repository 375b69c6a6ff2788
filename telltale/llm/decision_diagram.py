"""A count-weighted decision diagram of failure masks that enumerates filter orders by swapping adjacent levels."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add

Weights = tuple[int, ...]


@dataclass(eq=False)
class Node:
    """A node holding the total ``weights`` of the masks below it, with children for those that ``passed`` and ``failed``."""

    weights: Weights
    passed: "Node | None" = None
    failed: "Node | None" = None


class DecisionDiagram:
    """A diagram whose level i tests filter ``order[i]``. A set mask bit marks a failure, and terminals hold weights.

    The diagram is quasi-reduced: no level is skipped, and identical subdiagrams share a node.
    """

    def __init__(self, n_filters: int, weights: Mapping[int, Weights]):
        zero_weights = (0,) * len(next(iter(weights.values())))
        terminals = {
            mask_weights: Node(mask_weights)
            for mask_weights in (zero_weights, *weights.values())
        }
        nodes = [
            terminals[weights.get(mask, zero_weights)] for mask in range(2**n_filters)
        ]
        self.order = list(range(n_filters))
        self.levels: list[list[Node]] = []
        for level in reversed(self.order):
            unique_table: dict[tuple[Node, Node], Node] = {}
            nodes = [
                _shared(unique_table, passed, failed)
                for passed, failed in zip(nodes, nodes[2**level :])
            ]
            self.levels.insert(0, list(unique_table.values()))
        (self.root,) = nodes

    def swap(self, level: int) -> None:
        """Swap the filters at ``level`` and ``level + 1``, leaving other levels unchanged."""
        unique_table: dict[tuple[Node, Node], Node] = {}
        for node in self.levels[level]:
            passed, failed = node.passed, node.failed
            node.passed = _shared(unique_table, passed.passed, failed.passed)
            node.failed = _shared(unique_table, passed.failed, failed.failed)
        self.levels[level + 1] = list(unique_table.values())
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def each_order(self) -> Iterator[tuple[int, ...]]:
        """Yield every filter order once, reordering the diagram in place with one swap between orders."""
        yield tuple(self.order)
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield tuple(self.order)

    def all_pass_path(self) -> Iterator[tuple[int, Weights, Weights]]:
        """Yield the filter index, kept weights and removed weights for each step of the current order."""
        node = self.root
        for filter_index in self.order:
            yield filter_index, node.passed.weights, node.failed.weights
            node = node.passed

    def failing_only(self, filter_index: int) -> Weights:
        node = self.root
        for level_filter in self.order:
            node = node.failed if level_filter == filter_index else node.passed
        return node.weights


def generate_adjacent_swaps(size: int) -> list[int]:
    """Return the adjacent swaps that enumerate all permutations (Steinhaus-Johnson-Trotter algorithm).

    The last element sweeps back and forth. Between sweeps, the other elements advance by one permutation.
    """
    if size < 2:
        return []
    swaps = list(reversed(range(size - 1)))
    for sweep, inner_swap in enumerate(generate_adjacent_swaps(size - 1)):
        at_front = sweep % 2 == 0
        swaps += (
            [inner_swap + 1, *range(size - 1)]
            if at_front
            else [inner_swap, *reversed(range(size - 1))]
        )
    return swaps


def _shared(
    unique_table: dict[tuple[Node, Node], Node], passed: Node, failed: Node
) -> Node:
    if (passed, failed) not in unique_table:
        unique_table[passed, failed] = Node(
            tuple(map(add, passed.weights, failed.weights)), passed, failed
        )
    return unique_table[passed, failed]
