"""Reference SQL for the library's queries, in DuckDB's dialect.

Each ``<name>.sql`` is stored next to the code that computes the same rows at scale. It is written for clarity, with no
regard for skew or cost, and the tests compare the two results. Views shared by several statements are in this
directory.
"""

import re
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_statements(root: Path = _SHARED_VIEWS_DIR.parent) -> dict[str, str]:
    """Load every ``<name>.sql`` query under ``root``, keyed by name and with its shared views included."""
    paths = sorted(
        path
        for path in root.rglob("*.sql")
        if not path.parent.samefile(_SHARED_VIEWS_DIR)
    )
    return {path.stem: with_views(path.read_text(encoding="utf-8")) for path in paths}


def with_views(statement: str) -> str:
    """Return the statement with the shared views it depends on prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_views(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_views(statement: str) -> dict[str, str]:
    """Recursively load the shared views named on a statement's ``-- uses:`` line, in dependency order."""
    views = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            view_sql = (_SHARED_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            views |= _resolve_views(view_sql) | {name: view_sql}
    return views
