"""Reference SQL of the queries, for cross-checking the Spark jobs with another engine.

Each ``<name>.sql`` file beside a module states in plain SQL (DuckDB dialect,
input tables as views under their own names, as-of date 2024-07-01) what the
job of the same name returns. A file may build on other queries by listing
them in a first-line comment ``-- uses: a, b``; ``reference_sql`` inlines those
as common table expressions so each result is one standalone statement.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^\s*--\s*uses:\s*(.+)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(_files())


def _body(name: str) -> tuple[str, list[str]]:
    text = _files()[name].read_text()
    uses: list[str] = []
    for m in _USES.finditer(text):
        uses += [u.strip() for u in m.group(1).split(",") if u.strip()]
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return body.rstrip(";"), uses


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[1]:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The standalone SQL statement of a query, with its dependencies inlined."""
    chain: list[str] = []
    _order(name, chain)
    deps = chain[:-1]
    body, _ = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    recursive = any(re.match(r"(?is)^\s*with\s+recursive\b", _body(n)[0]) for n in chain)
    head = "WITH RECURSIVE" if recursive else "WITH"
    m = re.match(r"(?is)^\s*with(\s+recursive)?\s+", body)
    if m:
        return f"{head} {ctes},\n{body[m.end():]}"
    return f"{head} {ctes}\n{body}"
