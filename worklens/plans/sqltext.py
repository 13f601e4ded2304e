"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each ``sql/<name>.sql`` file is the brute-force form of the job of the same name over the
input tables registered as views under their names. ``{{param}}`` marks a parameter or a
shared fragment (another file of the folder, inlined as a subquery).
"""

from __future__ import annotations

import re
from pathlib import Path

from worklens.operators.phrases import english_stop_words_from_jar

_DIR = Path(__file__).with_name("sql")
_SLOT = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def render(name: str, **params) -> str:
    """The SQL of ``name`` with parameters and fragments filled in."""
    def fill(match):
        key = match.group(1)
        if key in params:
            return str(params[key])
        if key == "stop_words":
            return sql_list(english_stop_words_from_jar())
        return "(" + render(key, **params) + ")"
    text = _SLOT.sub(fill, raw(name))
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(words))) + "]"
