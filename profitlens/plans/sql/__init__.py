"""Reference SQL for results that plain SQL can state exactly.

Each ``<name>.sql`` file computes the result of the plan function of the same
name with its default parameters, over tables registered under their stored
names. The text is ANSI-style SQL run by DuckDB in the tests, as an
independent second implementation. ``{lines}`` stands for the profit lines of
parts named with the default word, ``{report}`` for the nation-year report and
``{corrected}`` for that report after the order changes. ``{priced}`` stands for
those lines at the unit cost in force on their order's date.
"""

from __future__ import annotations

from importlib import resources

_LINES = "lines"
_REPORT = "report"
#: Subqueries that hold no others.
_PLAIN = ("corrected", "priced")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of ``name`` with the shared subqueries filled in."""
    text = _text(name)
    for shared in _PLAIN:
        text = text.replace(f"{{{shared}}}", _text(shared).strip())
    lines = _text(_LINES).strip().rstrip(";")
    report = _text(_REPORT).strip().rstrip(";").replace("{lines}", lines)
    return text.replace("{report}", report).replace("{lines}", lines)


def reference_names() -> list[str]:
    """Names that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in (_LINES, _REPORT, *_PLAIN))
