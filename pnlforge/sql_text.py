"""Plain-SQL statements of some jobs, kept beside the job code as ``<job>.sql``.

Each file states what its job returns in portable SQL over the landed tables
(registered as views under their table names); the tests run them on DuckDB
and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    """Every job with a SQL statement, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def expand(text: str) -> str:
    """Replace each ``{{name}}`` in ``text`` by the statement of job ``name``.

    Included statements become parenthesised subqueries, so a roll-up can be
    written over the statement it rolls up.
    """
    for match in sorted(set(re.findall(r"\{\{(\w+)\}\}", text))):
        text = text.replace("{{" + match + "}}", "(\n" + sql_for(match) + "\n)")
    return text


def sql_for(name: str) -> str:
    """The complete statement of job ``name``."""
    return expand(sql_files()[name].read_text(encoding="utf-8"))
