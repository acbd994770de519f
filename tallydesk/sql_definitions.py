"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition lives in the ``sql`` directory next to its query and reads the input tables by name.
They are short enough to review manually, and the tests compare the Spark results against them.
"""

import re
from functools import cache
from pathlib import Path


def load_definition(name: str) -> str:
    """Load ``<name>.sql`` and expand its references into a runnable statement."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace every ``${name}`` with that definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)


def list_definitions() -> list[str]:
    return sorted(_find_sql_files())


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
