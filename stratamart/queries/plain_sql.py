"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Statements refer to the extract's tables by name. `${name}` includes the statement in `name.sql`.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load `<name>.sql` and expand its includes as subqueries."""
    return expand_includes(_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
