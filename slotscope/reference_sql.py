"""DuckDB SQL that states what several jobs return, for cross-engine tests.

Each ``operators/sql/<job>.sql`` file is a plain-SQL statement of one job
over views named like the telemetry tables; shared CTEs live in
``*.cte.sql`` files and are spliced in by name; ``{query:<job>}`` inlines another job's statement as a
subquery. ``{as_of}`` is replaced by a UTC timestamp literal.
"""

from __future__ import annotations

import re
from pathlib import Path

from slotscope.functions.columns import to_instant
from slotscope.plans.context import DEFAULT_AS_OF

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def _ctes() -> dict[str, str]:
    out = {}
    for p in SQL_DIR.glob("*.cte.sql"):
        text = "\n".join(line for line in p.read_text().splitlines() if not line.startswith("--"))
        out[p.name[:-len(".cte.sql")]] = text.strip()
    return out


def render(name: str, as_of=None) -> str:
    """The SQL of job ``name`` with shared CTEs and the as-of instant filled in."""
    ts = to_instant(as_of or DEFAULT_AS_OF).strftime("%Y-%m-%d %H:%M:%S")
    text = (SQL_DIR / f"{name}.sql").read_text()
    for other in re.findall(r"\{query:([a-z_]+)\}", text):
        text = text.replace("{query:" + other + "}", render(other, as_of))
    for cte, body in _ctes().items():
        text = text.replace("{" + cte + "}", body)
    return text.replace("{as_of}", f"TIMESTAMPTZ '{ts}+00'")


def reference_queries(as_of=None) -> dict[str, str]:
    """Job name -> DuckDB SQL for every job with a SQL statement."""
    names = sorted(p.name[:-4] for p in SQL_DIR.glob("*.sql") if not p.name.endswith(".cte.sql"))
    return {n: render(n, as_of) for n in names}
