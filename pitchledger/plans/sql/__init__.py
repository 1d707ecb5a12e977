"""Reference implementations of the plans in plain DuckDB SQL over a dataset's tables.

The statements are written for clarity, not speed. They document the expected results, and the tests compare each
plan with its statement. A ``{name}`` placeholder in a file expands to the statement of that name as a subquery.
"""

import re
from importlib import resources


def statement(name: str) -> str:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{(\w+)\}", lambda placeholder: f"(\n{statement(placeholder[1])})", sql
    )
