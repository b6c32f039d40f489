"""Reports and jobs composed from the operators.

Some reports ship with a DuckDB statement (``<report>.sql`` beside this
module) that states the same result over the stored tables; the test suite
compares each report with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what report ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
