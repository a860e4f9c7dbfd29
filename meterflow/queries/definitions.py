"""Reference DuckDB SQL for the queries, written independently of the Spark plans to test them.

Each statement is a template in ``sql/`` with two kinds of placeholder: ``{{name}}`` inlines
another file as a subquery, and ``[[text]]`` expands to a comma-separated list with one copy of
the text per measure, where ``@`` is replaced by the measure name.
"""

import re
from importlib.resources import files

from meterflow.schema import MEASURES

_SQL_DIR = files("meterflow.queries") / "sql"


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def definition(name: str) -> str:
    """Return the fully expanded SQL for ``name``, which expects the input tables as views."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    sql = re.sub(
        r"\[\[(.+?)]]",
        lambda match: ", ".join(match[1].replace("@", measure) for measure in MEASURES),
        sql,
        flags=re.DOTALL,
    )
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{definition(match[1])})", sql)
