"""Find the minimum-cost repair of a role sequence by dynamic programming over a state machine."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

START_STATE = "start"

# State machine of valid turn orders. The state is the role of the previous message.
ALLOWED_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
# Alternative role names used by datasets, mapped to their canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}

Costs = Mapping[str, float]
"""A mapping from state to cost."""


@dataclass(frozen=True)
class TurnRules:
    """The allowed role transitions, the allowed final roles, and the cost of each repair.

    A repair can ``merge`` a turn into the previous message, ``relabel`` its role (``label`` if the
    role is unknown), or ``insert`` empty messages. No text is dropped.
    """

    legal: Mapping[str, Sequence[str]] = field(default_factory=ALLOWED_TRANSITIONS.copy)
    final: Sequence[str] = ("assistant",)
    label: int = 1
    merge: int = 2
    insert: int = 3
    relabel: int = 4


class RepairAction(NamedTuple):
    """The repair for one turn: empty messages inserted before it, its role, and a merge flag."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    merges: bool


class RoleRepair:
    """Plans repairs for role sequences, where None represents an unknown role."""

    def __init__(self, rules: TurnRules = TurnRules()):
        self.rules = rules
        self.states = tuple(rules.legal)
        self._bridges = {state: self._shortest_paths(state) for state in self.states}
        state_role_pairs = product(self.states, [*self.states, None])
        self._moves = {pair: self._options(*pair) for pair in state_role_pairs}
        self.closing_costs = {
            s: rules.insert * len(self.closing(s)) for s in self.states
        }

    def known_role(self, name: str | None) -> str | None:
        name = (name or "").strip().lower()
        role = name if name in self.states else ROLE_ALIASES.get(name)
        return role if role in self.states and role != START_STATE else None

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty messages needed to reach a valid final state."""
        paths = self._bridges[state]
        return min((paths[end] for end in self.rules.final if end in paths), key=len)

    def costs_ahead(self, roles: Sequence[str | None], after: Costs) -> list[Costs]:
        """Return the minimum remaining cost per state, before each turn and after the last."""
        remaining_costs = [after]
        for role in reversed(roles):
            remaining_costs.append(
                {
                    state: self._best(state, role, remaining_costs[-1])[0]
                    for state in self.states
                }
            )
        return remaining_costs[::-1]

    def plan(
        self, roles: Sequence[str | None], state: str, after: Costs
    ) -> list[RepairAction]:
        """Return one action per turn, breaking cost ties by repairing as late as possible."""
        actions = []
        for role, remaining_costs in zip(roles, self.costs_ahead(roles, after)[1:]):
            actions.append(self._best(state, role, remaining_costs)[1])
            state = actions[-1].role
        return actions

    def crossing_costs(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the minimum-cost matrix for the turns, indexed by end state, then start state."""
        terminal_costs = (
            {s: 0 if s == end else math.inf for s in self.states} for end in self.states
        )
        return [
            [*map(float, self.costs_ahead(roles, after)[0].values())]
            for after in terminal_costs
        ]

    def _best(
        self, state: str, role: str | None, remaining_costs: Costs
    ) -> tuple[float, RepairAction]:
        action = min(
            self._moves[state, role],
            key=lambda action: action.cost + remaining_costs[action.role],
        )
        return action.cost + remaining_costs[action.role], action

    def _shortest_paths(self, state: str) -> dict[str, tuple[str, ...]]:
        paths, queue = {state: ()}, [state]
        for current_state in queue:
            for role in self.rules.legal[current_state]:
                if role not in paths:
                    paths[role] = (*paths[current_state], role)
                    queue.append(role)
        return paths

    def _options(self, state: str, original_role: str | None) -> list[RepairAction]:
        """Return the lowest-cost action for each next state, sorted by ascending cost."""
        rules = self.rules

        def label_cost(role: str) -> int:
            return (
                0
                if role == original_role
                else rules.relabel if original_role else rules.label
            )

        actions = [
            RepairAction(
                rules.insert * len(inserted) + label_cost(role), inserted, role, False
            )
            for previous_state, inserted in self._bridges[state].items()
            for role in rules.legal[previous_state]
        ]
        if state != START_STATE:
            actions.append(
                RepairAction(rules.merge + label_cost(state), (), state, True)
            )
        best_by_role = {}
        for action in sorted(actions, key=lambda action: action.cost):
            best_by_role.setdefault(action.role, action)
        return list(best_by_role.values())
