"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are brute-force queries for small data, and the tests compare each job with the
statement of the same name. A file's ``-- uses:`` line lists the statements it reads as tables.
``{{name}}`` inlines a statement as a subquery, so it sees any input tables the file has redefined.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_INLINE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str, sql_dirs: Sequence[Path] = (SQL_DIR,)) -> bool:
    return any((sql_dir / f"{name}.sql").exists() for sql_dir in sql_dirs)


def build_query(name: str, sql_dirs: Sequence[Path] = (SQL_DIR,)) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = (sql_dir / f"{cte_name}.sql" for sql_dir in sql_dirs)
        sql = next(path for path in paths if path.exists()).read_text(encoding="utf-8")
        for dependency in (
            " ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _INLINE_PATTERN.sub(
            lambda match: build_query(match[1], sql_dirs), sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
