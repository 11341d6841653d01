"""Load the reference SQL that specifies expected query results independently of the Spark code.

A file may declare dependencies in a header such as ``-- uses: topic_texts, decoded(topic_texts)``.
The listed files are prepended as common table expressions (CTEs). A dependency's argument is
substituted for ``$source`` and appended to the CTE name: ``decoded_topic_texts`` in this example.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_specification(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def load_specification(name: str) -> str:
    """Return a single DuckDB statement for ``name`` that reads views named after the input tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(statement: str) -> str:
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in dict(_resolve_dependencies(statement)).items()
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> Iterator[tuple[str, str]]:
    for line in _USES_PATTERN.findall(statement):
        for dependency in line.split(", "):
            name, _, source = dependency.removesuffix(")").partition("(")
            sql = _read_sql(name).replace("$source", source)
            yield from _resolve_dependencies(sql)
            yield (f"{name}_{source}" if source else name), sql


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
