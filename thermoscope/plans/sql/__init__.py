"""What the jobs return, stated a second time in plain DuckDB SQL. The tests compare the two.

A statement is named after its job and reads the telemetry tables as views. It may also use the
relations in ``shared`` by their file names. Jobs with random or estimated results have none.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Each job's statement by name, complete with the shared relations that it uses."""
    folder = resources.files(__name__)
    shared = _read_sql_files(folder / "shared")
    return {
        name: _prepend_shared_ctes(text, shared)
        for name, text in _read_sql_files(folder).items()
    }


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = sorted(
        (f for f in folder.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _prepend_shared_ctes(text: str, shared: dict[str, str]) -> str:
    def used_by(sql: str) -> list[str]:
        direct = [name for name in shared if re.search(rf"\b{name}\b", sql)]
        return [needed for name in direct for needed in (*used_by(shared[name]), name)]

    names = dict.fromkeys(used_by(text))
    relations = [f"{name} AS MATERIALIZED (\n{shared[name]})" for name in names]
    return (
        "WITH " + ",\n".join(relations) + f"\nSELECT * FROM (\n{text})"
        if relations
        else text
    )
