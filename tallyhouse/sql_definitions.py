"""Reference DuckDB SQL that defines each query's expected results for the tests.

Each package keeps its definitions in a ``sql`` folder. They reference input tables by name, and
``${name}`` expands to the statement in ``name.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load ``name.sql`` and recursively expand its placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )
