"""Independent reference implementations of the queries, in DuckDB SQL over the network's tables.

The statements favour readability over scalability. ``${name}`` includes another statement.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir())


def expand_includes(text: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match.group(1))})", text
    )


def load_statement(name: str) -> str:
    """Load a statement by name, with its includes expanded."""
    return expand_includes((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
