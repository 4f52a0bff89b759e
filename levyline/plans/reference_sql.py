"""Independent SQL statements of what some jobs return, for checking them.

Each ``<query>.sql`` file beside this module states a job's result in
portable SQL over the input tables registered as views by name. A file whose
first line is ``-- input: component_fact`` reads the line fact as ``fact``
(likewise ``conform_order_lines`` as ``lines``, ``flat_fact`` as ``flat``
``device_schedule`` as ``sched``, ``tax_in_backout`` as ``backout`` and
the shared ``_line_rates`` statement, each line's rates in force, as ``lr``); :func:`statement` inlines those as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent
ALIASES = {
    "component_fact": "fact",
    "conform_order_lines": "lines",
    "flat_fact": "flat",
    "device_schedule": "sched",
    "tax_in_backout": "backout",
    "_line_rates": "lr",
    "conform_device_exports": "exports",
    "sheet_resolve": "sheets_chosen",
    "_sheet_rows": "sheet_rows",
    "taxability_map": "tmap",
    "_retax": "rr",
    "audit_fact": "audit",
    "unmatched_descriptions": "unmatched",
    "product_rule_match": "prm",
    "workbook_rates": "wrates",
    "duplicate_delivery_check": "copies",
}


def names() -> list[str]:
    """Jobs with a statement; files starting with '_' are shared inputs, not jobs."""
    return sorted(p.stem for p in FOLDER.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    body = (FOLDER / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- input:"):
        return body
    inputs = [s.strip() for s in first[len("-- input:"):].split(",")]
    ctes = ", ".join(f"{ALIASES[i]} AS ({statement(i)})" for i in inputs)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS q"


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
