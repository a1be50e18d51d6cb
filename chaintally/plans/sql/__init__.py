"""Single-node DuckDB SQL reference implementations of the exact plans.

`<plan>.sql` expects each input table to be registered as a view of the same name. The queries favour
clear correctness over performance and share no code with the Spark plans, which are tested against
them. `shared/` contains CTEs used by multiple queries.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(plan_name: str) -> str:
    """Build a self-contained query for a plan, prepending the shared CTEs it needs in dependency order."""
    shared_ctes = {
        path.stem: path.read_text() for path in sorted(_SQL_DIR.glob("shared/*.sql"))
    }
    query = (_SQL_DIR / f"{plan_name}.sql").read_text()

    def find_referenced_ctes(sql: str) -> list[str]:
        return [
            name for name in shared_ctes if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
        ]

    dependencies = {}
    pending = find_referenced_ctes(query)
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = find_referenced_ctes(shared_ctes[cte_name])
        pending.extend(
            name for name in dependencies[cte_name] if name not in dependencies
        )
    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if definitions else query
