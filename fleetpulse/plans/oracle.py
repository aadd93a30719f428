"""Reference SQL (DuckDB dialect) stating what several jobs return.

The SQL files in ``plans/sql`` are independent formulations used to test
the Spark jobs: ``valid_readings``, ``enriched`` and ``alerts`` are shared
stages, and each other file computes the job of the same name over views
named like the tables.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

STAGES = ("valid_readings", "enriched", "alerts")


@cache
def sql_text(name: str) -> str:
    return resources.files("fleetpulse.plans").joinpath(f"sql/{name}.sql").read_text()


def needs(name: str) -> list[str]:
    """Other jobs a file reads as CTEs, from its ``-- needs: a, b`` line."""
    for line in sql_text(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:") :].split(",") if n.strip()]
    return []


def oracle_query(name: str) -> str:
    """Full DuckDB query for job ``name``, with the shared stages and the
    jobs it needs as CTEs."""
    parts = [*STAGES, *needs(name)]
    ctes = ",\n".join(f"{part} AS (\n{sql_text(part)}\n)" for part in parts)
    body = "\n".join(
        line for line in sql_text(name).splitlines() if not line.startswith("--")
    ).strip()
    if body[:5].upper() == "WITH ":
        # The file has CTEs of its own: continue the same WITH list.
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    files = resources.files("fleetpulse.plans").joinpath("sql").iterdir()
    names = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return [n for n in names if n not in STAGES]
