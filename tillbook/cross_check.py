"""Reference DuckDB SQL for independently validating each query's results.

Statements are stored in the ``sql`` directory next to the code they validate and reference the
input tables by name. A ``{{name}}`` placeholder expands to the statement with that name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_sql(name: str) -> str:
    """Return the reference SQL for ``name`` with all placeholders expanded."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{get_sql(match[1])}", template)


def has_sql(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Estimates and fitted models have none."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
