"""Reference implementations in DuckDB SQL, used to validate the queries independently.

Each file is named after its result and reads the input tables as views of the same name.
A `{{name}}` placeholder inlines another file as a subquery.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_sql_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_statement(match[1])})", template
    )
