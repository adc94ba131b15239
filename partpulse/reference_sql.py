"""Plain-SQL restatements of some jobs, kept beside their code as ``.sql`` files.

Each file states what a job returns in DuckDB-flavoured SQL over views named
after the warehouse tables (``part_clicks``, ``day_calendar``,
``refresh_requests``).  They exist to check the Spark plans against an
independent formulation.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_SETTING = re.compile(r"^-- set (\w+) = (.+)$", re.MULTILINE)


def _expand(name: str) -> str:
    text = _SETTING.sub("", _index()[name].read_text())
    return _INCLUDE.sub(lambda m: "(\n" + _expand(m.group(1)) + "\n)", text)


def _settings(name: str) -> dict[str, str]:
    """Settings of ``name`` and of every file it includes; the including file wins."""
    raw = _index()[name].read_text()
    values: dict[str, str] = {}
    for inner in _INCLUDE.findall(raw):
        values.update(_settings(inner))
    values.update(_SETTING.findall(raw))
    return values


def reference_sql(name: str, **settings: str) -> str:
    """The SQL text stored as ``<name>.sql`` somewhere in the package.

    A ``{{other}}`` marker is replaced by the text of ``other.sql`` in
    parentheses, so a report can state itself over a detector's rows.  A
    line ``-- set key = value`` fills every ``@key@`` marker; keyword
    arguments override those settings.
    """
    text = _expand(name)
    values = _settings(name)
    values.update(settings)
    for key, value in values.items():
        text = text.replace(f"@{key}@", value)
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: "(\n" + _expand(m.group(1)) + "\n)", text)
    return text


def reference_names() -> list[str]:
    """Names of all stored SQL restatements."""
    return sorted(_index())
