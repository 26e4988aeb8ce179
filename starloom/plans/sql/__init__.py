"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name
from the raw tables ``user_purchase``, ``movie_review`` and
``chart_data``.  The files may refer to the shared relations
``accepted_purchases``, ``accepted_reviews`` and ``accepted_chart``, whose
definitions (files of the same names) are prepended as common table
expressions by ``reference_sql``.  The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
SHARED = ("accepted_purchases", "accepted_reviews", "accepted_chart")


def _read(name: str) -> str:
    """The statement of ``<name>.sql`` without its leading comment lines."""
    lines = (_HERE / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def reference_sql(name: str) -> str:
    """The self-contained SQL for ``name``."""
    body = _read(name)
    if name in SHARED:
        return body
    used = [s for s in SHARED if re.search(rf"\b{s}\b", body)]
    if not used:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read(s)}\n)" for s in used)
    if re.match(r"(?is)^\s*with\b", body):
        return f"WITH {ctes},\n" + re.sub(r"(?is)^\s*with\b", "", body, count=1)
    return f"WITH {ctes}\n{body}"
