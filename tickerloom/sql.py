"""Reference SQL that defines the expected result of each query.

The statements target DuckDB and favor simplicity over scalability, giving tests an independent
implementation to compare the Spark code against. ``<package>/sql/<query>.sql`` defines a query.
Files prefixed with an underscore are shared fragments, included with a ``{{name}}`` placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_statements(*roots: Path) -> dict[str, str]:
    """Map query names to their expanded SQL, loaded from ``roots`` or, by default, this package."""
    templates = _load_sql_files(roots)
    return {
        name: _expand_fragments(name, templates)
        for name in templates
        if not name.startswith("_")
    }


def get_sql_fragment(name: str) -> str:
    """Return a shared fragment, such as the cases a model must cover, as a complete statement."""
    return _expand_fragments(name, _load_sql_files(()))


def _load_sql_files(roots: Sequence[Path]) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for root in roots or [Path(__file__).parent]
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def _expand_fragments(name: str, templates: Mapping[str, str]) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{_expand_fragments(match[1], templates)}\n)", templates[name]
    )
