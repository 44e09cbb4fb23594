"""Load the reference SQL used to cross-check the Spark queries in DuckDB.

Each ``sql/<name>.sql`` file next to the code contains one SELECT over the input tables. The statements are written for
clarity, using non-equi joins and whole-table windows, and share no logic with the Spark plans. A ``-- uses: a, b``
directive on the first line includes other statements as common table expressions (CTEs), and an ``a as b`` entry
substitutes ``a`` for ``b``. A name in braces is expanded to that statement as a subquery with its own substitutions.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")
_SUBQUERY_PATTERN = re.compile(r"\(\{([a-z_]+)\}\)")


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map statement names to their SQL files in this package and ``extra_dirs``."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Return the SQL for statement ``name``, with its dependencies included as CTEs."""
    paths = find_statement_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        source, _, alias = entry.partition(" as ")
        if (alias or source) in ctes:
            return
        sql = paths[source].read_text(encoding="utf-8")
        if uses_match := _USES_PATTERN.match(sql):
            for dependency in uses_match.group(1).split(", "):
                add_cte(dependency)
        ctes[alias or source] = _SUBQUERY_PATTERN.sub(
            lambda match: f"({load_statement(match[1], *extra_dirs)})", sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
