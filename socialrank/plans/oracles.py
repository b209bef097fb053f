"""Expected-result SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the plan modules computes that query's result from the
crawl tables registered as views under their names; the tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
