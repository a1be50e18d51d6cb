"""Helpers for building Spark SQL expressions as strings.

An expression generated from a catalog can have thousands of nodes. A SQL string is sent to the JVM in
a single call, whereas the Column API would make several calls per node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def is_one_of(value: str, candidates: Collection[str]) -> str:
    """Build an `IN` predicate for `value`, or `false` if `candidates` is empty."""
    return (
        f"{value} IN ({', '.join(map(literal, sorted(candidates)))})"
        if candidates
        else "false"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def ascii_slice(text: str, start: int | str, length: int | str | None = None) -> str:
    """Build a `substring` expression for ASCII text. Slicing by byte avoids scanning every character."""
    bounds = f"{start}" if length is None else f"{start}, {length}"
    return f"CAST(substring(CAST({text} AS binary), {bounds}) AS string)"


def case_by(key: str, branches: Mapping[str, str]) -> str:
    """Build an expression that selects a branch by `key`. The result for unlisted keys is unspecified.

    Keys with identical branches share one `WHEN` clause, so the expression grows with the number of
    distinct branches rather than the number of keys.
    """
    keys_by_branch = defaultdict(list)
    for value, branch in branches.items():
        keys_by_branch[branch].append(value)
    *when_branches, else_branch = sorted(
        keys_by_branch, key=lambda branch: len(keys_by_branch[branch])
    ) or ["NULL"]
    if not when_branches:
        return else_branch
    when_clauses = " ".join(
        f"WHEN {is_one_of(key, keys_by_branch[branch])} THEN {branch}"
        for branch in when_branches
    )
    return f"CASE {when_clauses} ELSE {else_branch} END"


def string_array_by(key: str, arrays: Mapping[str, Sequence[str]]) -> str:
    """Select a string array by `key`, branching per position so that identical elements share an expression."""
    lengths = {value: len(items) for value, items in arrays.items()}
    element_exprs = [
        case_by(
            key,
            {
                value: items[index] if index < len(items) else "NULL"
                for value, items in arrays.items()
            },
        )
        for index in range(max(lengths.values(), default=0))
    ]
    if not element_exprs:
        return "CAST(array() AS array<string>)"
    padded_array = f"array({', '.join(element_exprs)})"
    if len(set(lengths.values())) == 1:
        return padded_array
    return f"slice({padded_array}, 1, {case_by(key, {value: str(n) for value, n in lengths.items()})})"
