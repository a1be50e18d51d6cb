"""Find the minimum-cost edits that make a conversation's roles alternate, using bidirectional Dijkstra.

A lattice node pairs the number of rows consumed with a state of the automaton for the role initials
`(s?(ua)+)?`. An edge is one edit. The state determines which role must come next, so the string of
one-letter edit codes, the *audit*, fully describes a repair.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)
# Maps each state to its expected role and the resulting state.
_EXPECTED_TRANSITIONS = {
    state: (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )
    for state in _STATES
}

Node = tuple[int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping is free, and a truncated row incurs the `truncated` penalty unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and truncation cannot earn anything"
            )


class TurnFeatures(NamedTuple):
    """The features of a row used by the repair search."""

    initial: str
    must_go: bool
    truncated: bool


class Edge(NamedTuple):
    """A single edit. Edges sort by edit code."""

    edit: str
    cost: int
    tail: Node
    head: Node


class Repair(NamedTuple):
    """The selected edits. Each entry in `turns` holds an optional source row index and an optional new role."""

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


class PartialRepair(NamedTuple):
    """The minimum-cost repair of consecutive rows that leads from state `before` to state `after`."""

    before: int
    after: int
    repair: Repair


@dataclass(frozen=True)
class _Lattice:
    rows: Sequence[TurnFeatures]
    costs: EditCosts
    ends_conversation: bool = True

    def leaving(self, node: Node) -> Iterator[Edge]:
        row_index, state = node
        role, next_state = _EXPECTED_TRANSITIONS[state]
        if row_index < len(self.rows) or self.ends_conversation:
            yield Edge(INSERT, self.costs.insert, node, (row_index, next_state))
        if row_index == len(self.rows):
            return
        row = self.rows[row_index]
        yield Edge(DELETE, self.costs.delete, node, (row_index + 1, state))
        if row.must_go:
            return
        penalty = self.costs.truncated * row.truncated
        if row.initial == role[0]:
            yield Edge(KEEP, penalty, node, (row_index + 1, next_state))
        else:
            yield Edge(
                REROLE, self.costs.rerole + penalty, node, (row_index + 1, next_state)
            )
        if row.initial == "s" and state == _START:
            yield Edge(KEEP, penalty, node, (row_index + 1, _AFTER_SYSTEM))

    def entering(self, node: Node) -> Iterator[Edge]:
        tails = (
            (row_index, state)
            for row_index in range(max(node[0] - 1, 0), node[0] + 1)
            for state in _STATES
        )
        return (
            edge for tail in tails for edge in self.leaving(tail) if edge.head == node
        )


class _Frontier:
    """One direction of the search: a heap of tentative distances and the `settled` nodes."""

    def __init__(
        self, sources: Sequence[Node], edges_at: Callable[[Node], Iterator[Edge]]
    ):
        self.settled: dict[Node, int] = {}
        self._heap = [(0, node) for node in sorted(sources)]
        self._edges_at = edges_at

    @property
    def reach(self) -> float:
        """The search radius. Every node at a smaller distance has been settled."""
        return self._heap[0][0] if self._heap else math.inf

    def advance(self) -> list[Edge]:
        """Settle the nearest node and return its edges."""
        distance, node = heapq.heappop(self._heap)
        if node in self.settled:
            return []
        self.settled[node] = distance
        edges = list(self._edges_at(node))
        for edge in edges:
            heapq.heappush(
                self._heap,
                (distance + edge.cost, edge.head if edge.tail == node else edge.tail),
            )
        return edges


def _bidirectional_search(
    forward: _Frontier, reverse: _Frontier
) -> tuple[int, list[Edge]]:
    """Return the minimum cost and every edge where a shortest path crosses between the two frontiers.

    The search continues while the radii sum to that cost, not only while they are below it, so every
    node on every shortest path is settled in at least one direction. If no path exists, the cost is infinite.
    """
    min_cost, crossing_edges = math.inf, []
    while (
        forward.reach + reverse.reach <= min_cost
        or min(forward.reach, reverse.reach) == 0
    ):
        if forward.reach == reverse.reach == math.inf:
            break
        for edge in (forward if forward.reach <= reverse.reach else reverse).advance():
            if edge.tail in forward.settled and edge.head in reverse.settled:
                cost = (
                    forward.settled[edge.tail] + edge.cost + reverse.settled[edge.head]
                )
                if cost < min_cost:
                    min_cost, crossing_edges = cost, []
                if cost == min_cost:
                    crossing_edges.append(edge)
    return min_cost, crossing_edges


def _compute_remaining_costs(
    lattice: _Lattice, source: Node, targets: Sequence[Node]
) -> dict[Node, int]:
    """Return the remaining cost from every node on a shortest path. Other nodes may also be included."""
    forward = _Frontier([source], lattice.leaving)
    reverse = _Frontier(targets, lattice.entering)
    min_cost, crossing_edges = _bidirectional_search(forward, reverse)
    distances = forward.settled
    remaining_costs = {}
    stack = [edge.tail for edge in crossing_edges]
    while stack:
        if (node := stack.pop()) not in remaining_costs:
            remaining_costs[node] = min_cost - distances[node]
            stack += [
                tail
                for _, cost, tail, _ in lattice.entering(node)
                if distances.get(tail) == distances[node] - cost
            ]
    return reverse.settled | remaining_costs


def _find_shortest_path(
    lattice: _Lattice, start_state: int, end_states: Sequence[int]
) -> Repair | None:
    """Return the minimum-cost repair of all rows from `start_state` to any of `end_states`, or None if there is none.

    Ties go to the lexicographically smallest audit. Audits are compared edit by edit instead of being
    materialized, so memory stays linear in the row count however many repairs tie.
    """
    node, targets = (0, start_state), [
        (len(lattice.rows), state) for state in end_states
    ]
    if node in targets:
        return Repair(0, "", [])
    remaining_costs = _compute_remaining_costs(lattice, node, targets)
    path = []
    if node not in remaining_costs:
        return None
    while node not in targets:
        remaining = remaining_costs[node]
        path.append(
            min(
                edge
                for edge in lattice.leaving(node)
                if remaining_costs.get(edge.head) == remaining - edge.cost
            )
        )
        node = path[-1].head
    turns = [
        (
            None if edit == INSERT else row_index,
            None if edit == KEEP else _EXPECTED_TRANSITIONS[state][0],
        )
        for edit, _, (row_index, state), _ in path
        if edit != DELETE
    ]
    return Repair(
        sum(edge.cost for edge in path), "".join(edge.edit for edge in path), turns
    )


def find_min_cost_repair(
    rows: Sequence[TurnFeatures], costs: EditCosts = EditCosts()
) -> Repair:
    """Return the minimum-cost repair of a whole conversation, breaking ties by the smallest audit."""
    return _find_shortest_path(_Lattice(rows, costs), _START, _ACCEPTING_STATES)


def passages(
    rows: Sequence[TurnFeatures], costs: EditCosts = EditCosts()
) -> list[PartialRepair]:
    """Return the minimum-cost repair of a conversation part for each feasible pair of states, sorted by audit.

    A partial repair ends at the part's last row and defers further inserts to the next part. So no audit is a
    prefix of another, and sequences of partial repairs are ordered by their first differing element.
    """
    lattice = _Lattice(rows, costs, ends_conversation=False)
    state_pairs = [
        (before, after)
        for before in _STATES
        for after in _STATES
        if after >= min(before, _AFTER_USER)
    ]
    candidates = (
        PartialRepair(before, after, _find_shortest_path(lattice, before, [after]))
        for before, after in state_pairs
    )
    return sorted(
        (candidate for candidate in candidates if candidate.repair),
        key=lambda candidate: candidate.repair.audit,
    )


def find_min_cost_route(
    reversed_parts: Iterable[Sequence[tuple[int, int, int]]],
    costs: EditCosts = EditCosts(),
) -> tuple[list[int], Repair]:
    """Return the optimal index into each part's `passages`, and the trailing inserts that complete the conversation.

    Parts are given last to first, each as (state before, state after, cost) tuples. Four choices are stored per part.
    """
    trailing_repairs = [
        _find_shortest_path(_Lattice((), costs), state, _ACCEPTING_STATES)
        for state in _STATES
    ]
    remaining_costs, choices = [repair.cost for repair in trailing_repairs], []
    for options in reversed_parts:
        candidates = [
            (before, cost + remaining_costs[after], index)
            for index, (before, after, cost) in enumerate(options)
        ]
        _, remaining_costs, indices = zip(
            *(min(c for c in candidates if c[0] == state) for state in _STATES),
            strict=True,
        )
        choices.append([(index, options[index][1]) for index in indices])
    state, route = _START, []
    for choice_by_state in reversed(choices):
        index, state = choice_by_state[state]
        route.append(index)
    return route, trailing_repairs[state]
