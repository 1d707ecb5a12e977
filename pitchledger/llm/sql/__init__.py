"""DuckDB SQL reference implementations of some corpus plans. Tests compare each plan with its reference query."""

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
