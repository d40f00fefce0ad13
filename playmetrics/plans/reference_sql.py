"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file holds one statement over the input tables
registered as views under their own names.  Files that start with a comma
continue the shared ``detail_ctes.sql`` prefix with further CTEs; all others are
the final SELECT after it.  Tests run them in DuckDB and compare row for row.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "detail_ctes.sql"


def _read(name: str) -> str:
    return resources.files("playmetrics.plans").joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    prefix = _read(_PREFIX).strip()
    out = {}
    for entry in resources.files("playmetrics.plans").joinpath("sql").iterdir():
        name = entry.name
        if not name.endswith(".sql") or name == _PREFIX:
            continue
        body = entry.read_text(encoding="utf-8").strip()
        if body.startswith("--standalone"):
            out[name[:-4]] = body
        elif body.startswith(","):
            out[name[:-4]] = f"{prefix}\n{body}"
        else:
            out[name[:-4]] = f"{prefix}\n{body}"
    return dict(sorted(out.items()))
