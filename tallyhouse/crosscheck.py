"""Reference SQL for cross-checking job results on a second engine (DuckDB).

Each statement is stored in the `sql` directory next to its job and reads the input tables by name.
Dependencies on other statements are declared in `-- uses:` lines.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def build_statement(name: str) -> str:
    """Build the SQL statement `name` with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"with {ctes}\nselect * from {name}"
