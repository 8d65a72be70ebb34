"""Reference implementations of the queries in DuckDB SQL, which the tests use to compute expected results.

Each file in ``sql`` contains one statement and is named after its result. A statement can reference the feeds and
other statements by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all statements by name, inlining each one's dependencies as CTEs so that it is self-contained."""
    sql_by_name = {
        file.stem: file.read_text()
        for folder in (_SQL_FOLDER, *extra_folders)
        for file in folder.glob("*.sql")
    }
    direct_deps = {
        name: sorted(
            sql_by_name.keys() & set(_TABLE_NAME_PATTERN.findall(sql)) - {name}
        )
        for name, sql in sql_by_name.items()
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        return {name: direct_deps[name]} | {
            node: deps
            for dep in direct_deps[name]
            for node, deps in build_dependency_graph(dep).items()
        }

    def build_query(name: str) -> str:
        ctes = [
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in TopologicalSorter(
                build_dependency_graph(name)
            ).static_order()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
