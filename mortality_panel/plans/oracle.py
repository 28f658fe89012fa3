"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job code in this folder holds the last steps
of a query; ``shared_steps.sql`` holds those that all start from. They read the
input tables registered as views under their names (``death_lines``,
``state_codes``, ``county_codes``, ``county_population``, ``icd_code_sets``).
The SQL is written from the job's definition, independently of the Spark
plan, so that a test comparing the two catches a mistake in either.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a reference query."""
    steps = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    shared = steps.pop("shared_steps")
    return {name: shared + own for name, own in steps.items()}
