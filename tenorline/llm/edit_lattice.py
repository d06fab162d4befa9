"""Find the minimum-cost edits that make a conversation's roles alternate, using bidirectional Dijkstra.

A lattice node pairs the number of rows consumed with a state of the grammar ``(s?(ua)+)?`` over role
initials. Each row is a *layer* of transitions between nodes. The same search also runs at the segment
level, where a layer holds the shortest paths through an entire segment of a long conversation.
"""

import heapq
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

START, OPENED, ASKED, ANSWERED, DONE = range(5)

# Cost of each edit operation, and the extra penalty for retaining a truncated row.
KEEP = 0
REROLE = 2
INSERT = 2
DELETE = 3
TRUNCATION = 1

# A row's layer is encoded as the initials of its role and fault. This sentinel layer follows the last row.
END = "$"

_NON_TERMINAL_STATES = (START, OPENED, ASKED, ANSWERED)
# Transition tables: the next state after the expected role, and after a row that keeps its original role.
_NEXT_STATE = {START: ASKED, OPENED: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
_KEEP_TRANSITIONS = {
    "s": {START: OPENED},
    "u": {START: ASKED, OPENED: ASKED, ANSWERED: ASKED},
    "a": {ASKED: ANSWERED},
}

Node = tuple[int, int]


class Transition(NamedTuple):
    source: int
    target: int
    cost: int
    letter: str
    advance: int = 1


class Path(NamedTuple):
    """A lattice path, ordered by cost and then by ``audit``, the concatenated edit codes of its transitions."""

    cost: int
    audit: str

    def then(self, other: "Path") -> "Path":
        return Path(self.cost + other.cost, self.audit + other.audit)


@lru_cache(maxsize=4096)
def moves(layer: str) -> tuple[Transition, ...]:
    if layer.startswith("["):
        return tuple(Transition(*fields) for fields in json.loads(layer))
    transitions = [
        Transition(state, _NEXT_STATE[state], INSERT, "I", advance=0)
        for state in _NON_TERMINAL_STATES
    ]
    if layer == END:
        return (
            *transitions,
            Transition(START, DONE, 0, ""),
            Transition(ANSWERED, DONE, 0, ""),
        )
    role, fault = layer[0], layer[1:]
    transitions += [
        Transition(state, state, DELETE, "D") for state in _NON_TERMINAL_STATES
    ]
    if fault in ("", "t"):
        penalty = TRUNCATION if fault else 0
        transitions += [
            Transition(state, _NEXT_STATE[state], REROLE + penalty, "R")
            for state in _NON_TERMINAL_STATES
        ]
        transitions += [
            Transition(state, next_state, KEEP + penalty, "K")
            for state, next_state in _KEEP_TRANSITIONS.get(role, {}).items()
        ]
    return tuple(transitions)


def find_shortest_path(
    layers: Sequence[str], start_state: int = START, end_state: int = DONE
) -> Path | None:
    """Return the minimum-cost path between two states through one or more layers.

    Ties go to the lexicographically smallest audit string. The searches continue until the sum of their
    radii strictly exceeds the best path's cost, so that every meeting point with that cost is considered.
    """
    forward = _DijkstraSearch(layers, (0, start_state), 1)
    backward = _DijkstraSearch(layers, (len(layers), end_state), -1)
    best = None
    while (
        forward.heap
        and backward.heap
        and (best is None or forward.radius + backward.radius <= best.cost)
    ):
        active_search = min(forward, backward, key=lambda search: len(search.settled))
        for node in active_search.settle_next():
            if node in forward.paths and node in backward.paths:
                candidate = forward.paths[node].then(backward.paths[node])
                best = min(best or candidate, candidate)
    return best


def collapse_layers(layers: Sequence[str]) -> str:
    """Collapse ``layers`` into one layer whose transitions are their shortest paths, labelled by audit string rank.

    Every audit string ends at the last row, so none is a prefix of another. Comparing the labels of
    several collapsed layers is therefore equivalent to comparing the concatenated audit strings.
    """
    transitions = []
    for start_state in _NON_TERMINAL_STATES:
        paths = [
            (find_shortest_path(layers, start_state, end_state), end_state)
            for end_state in (*_NON_TERMINAL_STATES, DONE)
        ]
        sorted_paths = sorted(
            (path.audit, end_state, path.cost) for path, end_state in paths if path
        )
        transitions += [
            (start_state, end_state, cost, str(rank))
            for rank, (_, end_state, cost) in enumerate(sorted_paths)
        ]
    return json.dumps(transitions)


def replay_audit(layers: Sequence[str], start_state: int, audit: str) -> Iterator[Node]:
    """Yield the layer index and resulting state for each edit code in ``audit``."""
    position, state = 0, start_state
    for edit_code in audit:
        transition = next(
            transition
            for transition in moves(layers[position])
            if transition.source == state and transition.letter == edit_code
        )
        yield position, transition.target
        position, state = position + transition.advance, transition.target


class _DijkstraSearch:
    """One side of a bidirectional Dijkstra search; ``direction`` is 1 (forward) or -1 (backward).

    Among nodes of equal cost, the one fewer layers from the origin is settled first. Zero-cost transitions
    always cross a layer, so a node's smallest audit string is known by the time it is settled.
    """

    def __init__(self, layers: Sequence[str], origin: Node, direction: int):
        self._layers, self._direction = layers, direction
        self.paths = {origin: Path(0, "")}
        self.heap = [(0, 0, origin)]
        self.settled: set[Node] = set()

    @property
    def radius(self) -> int:
        return self.heap[0][0]

    def settle_next(self) -> Iterator[Node]:
        """Settle the nearest node, relax its edges and yield the neighbours whose paths improved."""
        node = heapq.heappop(self.heap)[2]
        if node in self.settled:
            return
        self.settled.add(node)
        for neighbour, path in self._extended(node):
            if neighbour not in self.paths or path < self.paths[neighbour]:
                self.paths[neighbour] = path
                heapq.heappush(
                    self.heap, (path.cost, self._direction * neighbour[0], neighbour)
                )
                yield neighbour

    def _extended(self, node: Node) -> Iterator[tuple[Node, Path]]:
        (position, state), path = node, self.paths[node]
        for layer in (position,) if self._direction > 0 else (position - 1, position):
            for transition in (
                moves(self._layers[layer]) if 0 <= layer < len(self._layers) else ()
            ):
                if self._direction > 0 and transition.source == state:
                    yield (position + transition.advance, transition.target), path.then(
                        Path(transition.cost, transition.letter)
                    )
                elif (
                    self._direction < 0
                    and transition.target == state
                    and layer + transition.advance == position
                ):
                    yield (layer, transition.source), Path(
                        transition.cost, transition.letter
                    ).then(path)
