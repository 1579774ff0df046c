"""Reference SQL of the reports, written for DuckDB over the raw tables.

Each report has a plain SQL statement over views named ``sessions``,
``leads``, ``vk_ads`` and ``ya_ads``; tests run it in DuckDB and compare the
rows with the Spark job. Shared sub-queries live in their own files and are
pulled in by ``{{name}}`` placeholders, so each statement stays short.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete statement for ``name``, with shared sub-queries filled in."""
    return _PLACEHOLDER.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", _text(name)).strip()
