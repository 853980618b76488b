"""Independent DuckDB SQL reference queries that the tests use to verify the Spark results.

Each package stores them in its sql folder, one file per result. A file may select from any other by name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_spec_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    roots = [Path(__file__).parent, *extra_roots]
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_spec_sql(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Build a self-contained query over the source tables for the named spec, with its dependencies as CTEs."""
    files = find_spec_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
