"""Plain-SQL statements of what the batch jobs return.

Each ``sql/<job>.sql`` file states one job's result in DuckDB SQL over
views named like the tables. Tests compare every job with its statement.
Files starting with ``_`` are shared fragments, pulled in by ``{name}``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_FRAGMENTS = ("peaks", "stored", "located", "first_located", "messages", "recipients",
              "samples")


def _read(name: str) -> str:
    lines = (_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def statement(name: str) -> str:
    """The SQL of one job with its fragments expanded."""
    text = _read(name)
    for _ in range(3):
        for frag in _FRAGMENTS:
            text = text.replace("{" + frag + "}", _read("_" + frag))
    return text


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
