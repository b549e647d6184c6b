"""Reference DuckDB SQL for the queries, stored in each package's ``sql`` directory.

The statements favour readability over speed and exist so that tests can compare results. They read the input
tables as views of the same names, and ``$other`` is a placeholder for the statement in ``other.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether any package contains ``name.sql``."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load ``name.sql``, recursively inlining the statements it references as subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
