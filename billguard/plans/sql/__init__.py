"""Reference SQL (DuckDB dialect) stating what some jobs return, read over the raw tables."""

from __future__ import annotations

import re
from importlib import resources


# Building blocks a query may embed as ``{{name}}``: each becomes a parenthesized subquery.
BLOCKS = {
    "ledger": "build_ledger",
    "subscriptions": "build_subscriptions",
    "charge_events": "_charge_events",
    "all_subscriptions": "all_subscriptions",
    "active": "active_subscriptions",
    "plans": "build_plans",
    "users": "build_users",
    "methods": "build_payment_methods",
}


def load(name: str) -> str:
    """The SQL text of ``name`` with its embedded building blocks expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for token, block in BLOCKS.items():
        if "{{" + token + "}}" in text:
            text = text.replace("{{" + token + "}}", "(\n" + load(block) + "\n)")
    # ``{{q:name}}`` embeds any other query by its name.
    return re.sub(r"\{\{q:(\w+)\}\}", lambda m: "(\n" + load(m.group(1)) + "\n)", text)


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
