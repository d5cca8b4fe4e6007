"""Reference SQL definitions of job outputs.

The `.sql` files next to the jobs define their expected results in DuckDB SQL, written for clarity rather than
scale. They serve as documentation, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{([\w/]+)\}")


def definition(name: str) -> str:
    """The statement in `<name>.sql`, for example `gold/daily_user_metrics`."""
    return expand_includes(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace each `${package/name}` placeholder with the referenced SQL definition."""
    return _INCLUDE.sub(lambda match: f"\n{definition(match[1])}", sql)
