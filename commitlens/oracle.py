"""Reference SQL (DuckDB dialect) stated beside the queries it checks.

Each ``.sql`` file next to an operator module states what one query returns
over the stored tables, registered as views under their table names. A file
that reads one of the views defined by another file (``commitments_view``,
``commitments_view_normalized``) gets that view's SQL as a common table
expression.
"""

from __future__ import annotations

import re
from importlib import resources

VIEWS = ["commitments_view", "commitments_view_normalized"]
PACKAGES = ["commitlens.plans", "commitlens.operators"]


def read_sql_files(package: str) -> dict[str, str]:
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def with_views(text: str, views: dict[str, str]) -> str:
    """Prefix ``text`` with the view definitions it reads."""
    used = [name for name in views if re.search(rf"\b{name}\b", text)]
    if not used:
        return text
    ctes = ",\n".join(f"{name} AS (\n{views[name].strip().rstrip(';')}\n)" for name in used)
    body = re.sub(r"^\s*(--[^\n]*\n)*", "", text)
    return f"WITH {ctes}\n{body}" if not body.lstrip().upper().startswith("WITH") else f"WITH {ctes},\n{body.lstrip()[4:]}"


def all_sql(extra_packages=()) -> dict[str, str]:
    texts = {}
    for package in [*PACKAGES, *extra_packages]:
        texts.update(read_sql_files(package))
    views = {name: texts[name] for name in VIEWS if name in texts}
    return {name: (text if name in views else with_views(text, views)) for name, text in texts.items()}
