"""Reference implementations of the queries in plain DuckDB SQL. Used to verify results in tests, not built for scale.

Timestamps are timezone-naive UTC. A first line of ``-- uses: a, b`` declares other statements that are read as tables.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text()
    first_line = sql.partition("\n")[0]
    statements: dict[str, str] = {}
    if first_line.startswith(_USES_PREFIX):
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            statements |= _load_with_dependencies(dependency.strip())
    return statements | {name: sql}


def build_statement(name: str) -> str:
    """Build the named SQL statement with its dependencies as CTEs. Expects views named after the standard tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
