"""DuckDB statements that state what some queries return, over the source
tables registered as views under their own names; the test suite compares
each query with its statement."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name to SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
