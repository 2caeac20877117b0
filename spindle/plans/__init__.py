"""End-to-end jobs. Each takes a session and the folder holding the input
tables, and returns the result as a DataFrame; jobs that publish a table
also write it to a new folder under the session's checkpoint folder (or to
``target`` when given) and return what they wrote."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over the input tables as views."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
