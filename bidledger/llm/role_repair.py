"""A state machine of valid role transitions, and the minimum-cost edits that make a role sequence conform to it.

A state is the role of the last message written, or ``START``.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

START = "start"
# The roles that may follow each state.
VALID_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
ROLES = tuple(state for state in VALID_TRANSITIONS if state != START)
UNKNOWN = "unknown"


class EditCosts(NamedTuple):
    """The cost of each edit. Assigning a role to a turn whose role is unknown costs ``guess``, not ``relabel``."""

    merge: int = 1
    insert: int = 3
    relabel: int = 4
    guess: int = 1


class Edit(NamedTuple):
    """The edit for one turn: empty messages ``inserted`` before it, its ``role``, and whether it is ``merged``."""

    inserted: tuple[str, ...]
    role: str | None
    merged: bool


class Transition(NamedTuple):
    state: str
    cost: int
    label: Any


Step = Mapping[str, Sequence[Transition]]


def build_turn_steps(costs: EditCosts) -> dict[str, Step]:
    """Build a transition table for each input role, listing each state's transitions in order of preference."""

    def build_transitions(state: str, input_role: str) -> list[Transition]:
        def relabel_cost(role: str) -> int:
            return (
                0
                if role == input_role
                else costs.guess if input_role == UNKNOWN else costs.relabel
            )

        paths = (
            _find_shortest_path(state, [role])
            for role in dict.fromkeys((input_role, "user", "assistant", *ROLES))
        )
        edits = [Edit(path[:-1], path[-1], False) for path in paths if path]
        edits += [Edit((), state, True)] if state != START else []
        edit_costs = (
            relabel_cost(e.role)
            + costs.merge * e.merged
            + costs.insert * len(e.inserted)
            for e in edits
        )
        return sorted(
            (
                Transition(edit.role, cost, edit)
                for edit, cost in zip(edits, edit_costs)
            ),
            key=lambda t: t.cost,
        )

    return {
        role: {state: build_transitions(state, role) for state in VALID_TRANSITIONS}
        for role in (*ROLES, UNKNOWN)
    }


def build_closing_step(costs: EditCosts, final_roles: Sequence[str]) -> Step:
    """Build the transitions back to ``START``, inserting the empty messages needed to end on a final role."""
    paths = {
        state: () if state in final_roles else _find_shortest_path(state, final_roles)
        for state in VALID_TRANSITIONS
    }
    edits = {state: Edit(path, None, False) for state, path in paths.items()}
    return {
        state: [Transition(START, costs.insert * len(edit.inserted), edit)]
        for state, edit in edits.items()
    }


def find_min_cost_paths(start_state: str, steps: Iterable[Step]) -> list[Transition]:
    """Find the minimum-cost path from ``start_state`` through all steps to each state (Viterbi), with its labels.

    Ties go to the path that takes a preferred transition earliest, and results are returned in that order. The
    output can therefore be used as one step of a longer search, giving the same path as an unchunked search.
    """
    best_paths = {start_state: (0, None)}
    for step in steps:
        next_paths = {}
        for state, (cost, backpointer) in best_paths.items():
            for transition in step[state]:
                if (
                    transition.state not in next_paths
                    or cost + transition.cost < next_paths[transition.state][0]
                ):
                    next_paths.pop(transition.state, None)
                    next_paths[transition.state] = (
                        cost + transition.cost,
                        (transition.label, backpointer),
                    )
        best_paths = next_paths
    return [
        Transition(state, cost, _backtrack(backpointer))
        for state, (cost, backpointer) in best_paths.items()
    ]


def _backtrack(backpointer: tuple | None) -> list:
    labels = []
    while backpointer:
        label, backpointer = backpointer
        labels.append(label)
    return labels[::-1]


def _find_shortest_path(state: str, target_roles: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest valid role sequence after ``state`` that ends on a target role, or ``()`` if none exists."""
    paths = [(role,) for role in VALID_TRANSITIONS[state]]
    for path in paths:
        if path[-1] in target_roles:
            return path
        paths += [
            (*path, role) for role in VALID_TRANSITIONS[path[-1]] if role not in path
        ]
    return ()
