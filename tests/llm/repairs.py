"""Brute-force reference implementation of conversation repair that tries every edit sequence."""

import hashlib
import re
from itertools import count, pairwise

from chaintally.llm.edit_lattice import EditCosts, TurnFeatures

NEW_ROLES = ("user", "assistant")


def enumerate_repairs(
    rows, costs, budget, index=0, initials="", cost=0, audit="", turns=()
):
    """Yield (cost, audit, turns) for every repair within the cost budget."""
    min_costs = (
        (
            costs.delete
            if row.must_go
            else min(costs.delete, costs.truncated * row.truncated)
        )
        for row in rows
    )
    if cost + sum(list(min_costs)[index:]) > budget or not re.fullmatch(
        "s?(ua)*u?", initials
    ):
        return
    if index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
        yield cost, audit, turns
    transitions = [
        ("I", 0, role[0], costs.insert, [(None, role)]) for role in NEW_ROLES
    ]
    if index < len(rows):
        transitions.append(("D", 1, "", costs.delete, []))
        if not rows[index].must_go:
            truncation_cost = costs.truncated * rows[index].truncated
            transitions.append(
                ("K", 1, rows[index].initial or "-", truncation_cost, [(index, None)])
            )
            transitions += [
                ("R", 1, role[0], costs.rerole + truncation_cost, [(index, role)])
                for role in NEW_ROLES
            ]
    for edit, consumed, initial, edit_cost, new_turns in transitions:
        next_state = (
            index + consumed,
            initials + initial,
            cost + edit_cost,
            audit + edit,
            (*turns, *new_turns),
        )
        yield from enumerate_repairs(rows, costs, budget, *next_state)


def min_cost_repair(rows, costs=EditCosts()):
    """Return the minimum-cost repair by iterative deepening on the budget, breaking ties by audit string."""
    candidates = next(
        repairs
        for budget in count()
        if (repairs := list(enumerate_repairs(rows, costs, budget)))
    )
    return min(candidates, key=lambda repair: repair[:2])


def reference_report(rows):
    """Return the defect counts, repair cost, audit string and digest for one conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages = [(role, text) for *_, role, text in sorted_rows]
    defects = []
    features = []
    for index, (role, text) in enumerate(messages):
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in messages[:index],
            "truncated": last_char not in ".!?",
        }
        defects.append(
            next((defect for defect, applies in checks.items() if applies), None)
        )
        features.append(
            TurnFeatures(
                role[:1],
                defects[-1] in ("blank", "duplicate"),
                defects[-1] == "truncated",
            )
        )
    cost, audit, turns = min_cost_repair(features)
    lines = [
        (
            f"{role}:"
            if index is None
            else f"{role or messages[index][0]}:{messages[index][1]}"
        )
        for index, role in turns
    ]
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            previous.initial + current.initial not in ("su", "ua", "au")
            for previous, current in pairwise(features)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
