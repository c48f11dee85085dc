"""Find the minimum-cost edits that make a role sequence match the grammar ``(s?(ua)+)?``.

A *signature* has one symbol per conversation row. Reversed signatures form an acyclic automaton with one node per
distinct suffix. The optimal repair of a suffix depends only on the grammar state in which it is entered, so each
node stores, per state, the remaining cost and the first edit of the optimal edit script (the audit). The script
continues at that edit's target entry, so signatures with a common suffix share its nodes and edit scripts.
"""

from dataclasses import dataclass
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

# Role symbols: system, user, assistant and other. Uppercase marks a truncated row; x marks a row that must be deleted.
SOUND, TRUNCATED, DOOMED = "suao", "SUAO", "x"
DELETE, INSERT, KEEP, REROLE = "DIKR"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_FINAL_STATES = _START, _AFTER_ASSISTANT
_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
# Each state accepts either a user or an assistant turn, so an insert or role change has exactly one next state.
_NEXT_SPEAKER_STATE = {
    state: next_state
    for (state, role), next_state in _TRANSITIONS.items()
    if role != "s"
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated row. Keeping an intact row costs nothing."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must have positive costs, and a truncated row must not earn any."
            )


class _EditTransition(NamedTuple):
    """A transition from a node and state. Each has a distinct edit, so cost ties go to the smallest edit script."""

    cost: float
    edit: str
    state: int


class SuffixAutomaton:
    """Solver for reversed signatures. Holds one path at a time, and builds each node once if the input is sorted."""

    def __init__(self, costs: EditCosts):
        self.n_nodes = 0
        self._costs = costs
        self._backwards = ""
        terminal = [
            _EditTransition(0 if state in _FINAL_STATES else float("inf"), "", state)
            for state in _STATES
        ]
        self._nodes = [self._with_inserts(terminal)]
        self._floors = [0]
        # Costs are relative to a node's cheapest state, so equivalent nodes compare equal and share a cache entry.
        self._node_before = cache(self._node_before)

    def solve(self, reversed_signature: str) -> tuple[int, str]:
        """Return the minimum repair cost and its edit script, breaking ties by ASCII order."""
        n_shared = len(commonprefix([self._backwards, reversed_signature]))
        del self._nodes[n_shared + 1 :], self._floors[n_shared + 1 :]
        for symbol in reversed_signature[n_shared:]:
            cost_delta, node = self._node_before(symbol, self._nodes[-1])
            self._nodes.append(node)
            self._floors.append(self._floors[-1] + cost_delta)
        self._backwards = reversed_signature
        self.n_nodes += len(reversed_signature) - n_shared

        edits = []
        depth = len(reversed_signature)
        state = _START
        while (transition := self._nodes[depth][state]).edit:
            edits.append(transition.edit)
            depth = depth - (transition.edit != INSERT)
            state = transition.state
        return self._floors[-1] + self._nodes[-1][_START].cost, "".join(edits)

    def _node_before(
        self, symbol: str, suffix: tuple[_EditTransition, ...]
    ) -> tuple[int, tuple[_EditTransition, ...]]:
        """Prepend ``symbol`` to the ``suffix`` node, returning the change in minimum cost and the new node."""
        penalty = self._costs.truncated * (symbol in TRUNCATED)
        best = []
        for state in _STATES:
            edits = [(self._costs.delete, DELETE, state)]
            if symbol != DOOMED:
                edits.append(
                    (self._costs.rerole + penalty, REROLE, _NEXT_SPEAKER_STATE[state])
                )
            if (state, symbol.lower()) in _TRANSITIONS:
                edits.append((penalty, KEEP, _TRANSITIONS[state, symbol.lower()]))
            best.append(
                min(
                    _EditTransition(cost + suffix[next_state].cost, edit, next_state)
                    for cost, edit, next_state in edits
                )
            )
        node = self._with_inserts(best)
        cost_delta = min(transition.cost for transition in node)
        return cost_delta, tuple(
            transition._replace(cost=transition.cost - cost_delta)
            for transition in node
        )

    def _with_inserts(self, best: list[_EditTransition]) -> tuple[_EditTransition, ...]:
        """Relax insert transitions, which stay on the same node. An optimal run of inserts never revisits a state."""
        for _ in _STATES:
            for state, next_state in _NEXT_SPEAKER_STATE.items():
                best[state] = min(
                    best[state],
                    _EditTransition(
                        self._costs.insert + best[next_state].cost, INSERT, next_state
                    ),
                )
        return tuple(best)
