"""Reference implementations of the named queries in plain DuckDB SQL.

Each is in the ``sql`` directory next to its query, and the tests compare their results. They favour clarity over speed.
``{{name}}`` inserts another statement as a subquery; ``{{name:relation}}`` also sets that statement's ``{{input}}``.
"""

import re
import sys
import unicodedata
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::(\w+))?\}\}")


def list_statement_names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/sql/*.sql"))


@cache
def _build_ascii_folding_map() -> str:
    """Build a SQL lookup from non-ASCII code points to the ASCII part of their NFKD form, since DuckDB lacks NFKD."""
    decompositions = {
        code: unicodedata.normalize("NFKD", chr(code))
        for code in range(128, sys.maxunicode + 1)
    }
    replacements = {
        code: nfkd.encode("ascii", "ignore").decode().replace("'", "''")
        for code, nfkd in decompositions.items()
    }
    rows = ", ".join(
        f"({code}, '{text}')" for code, text in replacements.items() if text
    )
    return f"SELECT * FROM (VALUES {rows}) AS folds (code, folded)"


def render_statement(name: str, relation: str | None = None) -> str:
    """Render the statement ``name`` with its includes expanded. It expects views named after the input tables."""
    if name == "ascii_folds":
        return _build_ascii_folding_map()
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    if relation:
        template = template.replace("{{input}}", relation)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(*match.groups())}\n)", template
    )
