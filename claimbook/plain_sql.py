"""Reference implementations of the queries, in plain SQL over the raw extracts.

The statements are in the `sql` folder next to each query's code and are written for DuckDB. The library never
runs them: they are independent definitions that the tests compare the Spark jobs against. A line
`-- uses: a, b` in a statement makes the statements `a` and `b` available to it as tables.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def plain_sql(name: str) -> str:
    """Return the named SQL statement, including all of its dependencies."""
    return prepend_ctes(_load_statements()[name])


def has_plain_sql(name: str) -> bool:
    """Return whether the named SQL statement exists. Estimate, model and file size queries have none."""
    return name in _load_statements()


def prepend_ctes(statement: str) -> str:
    """Prepend the statement's dependencies as common table expressions."""
    dependencies = [
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{plain_sql(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


@cache
def _load_statements() -> dict[str, str]:
    folders = [
        package / "sql"
        for package in files(__package__).iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }
