"""Reference implementations of the queries in DuckDB SQL over the warehouse tables.

The SQL favours readability over performance, and the tests check the Spark jobs against it. A file
may begin with `-- uses: a, b` to declare dependencies on views in `sql/shared/`.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Return a self-contained SQL statement for the named query."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(sql: str) -> str:
    """Prepend the shared views declared in the statement's `-- uses:` header as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{view_sql})"
        for view, view_sql in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that `sql` transitively depends on, in topological order."""
    header = re.match(r"-- uses: (.+)", sql)
    views = {}
    for view in header[1].split(", ") if header else ():
        view_sql = (_SQL_DIR / "shared" / f"{view}.sql").read_text(encoding="utf-8")
        views |= _resolve_view_dependencies(view_sql) | {view: view_sql}
    return views
