"""Result SQL (DuckDB dialect) stating what some reports return, over the
tables registered as views under their own names. Tests compare each report
with its statement."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()
