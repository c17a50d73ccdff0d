"""Reference SQL for the queries, written for DuckDB over the raw tables.

Each ``<query>.sql`` file states what one query returns, independently of the
Spark code, and the tests compare the two.  A file may start with a line
``-- needs: part, part`` naming shared CTE files (``_<part>.sql``) that are
placed, in order, in front of its own CTEs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [p.strip() for p in first[len("-- needs:"):].split(",") if p.strip()]
    return []


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def load(name: str) -> str:
    """The complete SQL statement of one query."""
    body = _read(name)
    parts: list[str] = []

    def add(part: str) -> None:
        for dep in _needs(_read(f"_{part}")):
            add(dep)
        if part not in parts:
            parts.append(part)

    for part in _needs(body):
        add(part)
    ctes = [_strip_comments(_read(f"_{p}")) for p in parts]
    text = _strip_comments(body)
    if not ctes:
        return text
    head = "WITH " + ",\n".join(ctes)
    if text[:4].upper() == "WITH":
        return head + ",\n" + text[4:].lstrip()
    return head + "\n" + text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
