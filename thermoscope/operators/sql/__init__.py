"""DuckDB SQL stating what each query returns, used by the tests as an independent check.

Each ``<name>.sql`` file is one query over the raw tables registered as views under
their own names. A first line ``-- uses: a, b`` names shared definitions (other files
here) that are prepended as common table expressions, in that order.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _resolve(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _resolve(dep, seen)
            seen.append(dep)


def sql_for(name: str) -> str:
    """The complete SQL of ``name`` with its shared definitions inlined."""
    deps: list[str] = []
    _resolve(name, deps)
    body = "\n".join(line for line in _text(name).splitlines() if not line.startswith("-- uses:"))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have SQL (shared definitions excluded)."""
    shared = {"history", "trends", "readings", "snapshot", "records", "station_base", "live_history", "polls",
              "month_base", "monthly_scored", "point_station", "steps"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
