"""DuckDB statements that restate what several reports return.

Each ``sql/<name>.sql`` file computes the result of the report of the same
name over the tables registered as views under their own names
(``accounts``, ``statement_files``, ``statement_lines``,
``file_deliveries``). They are written independently of the Spark plans and
serve as executable specifications in tests.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reports that have a reference statement."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference statement of report ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
