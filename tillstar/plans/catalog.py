"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_VARIANT_PATTERN = re.compile(r"(?P<alias>\w+) = (?P<file>\w+) of (?P<rows>\w+)")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every subpackage's `queries` module, keyed by name."""
    subpackages = sorted(path.parent.name for path in _ROOT.glob("*/queries.py"))
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return any(_ROOT.glob(f"*/{name}.sql"))


def sql(name: str, landed_rows: str = "landed_rows") -> str:
    """Assemble the named SQL file and its dependencies into a single statement over the input tables.

    A file declares its dependencies in a `-- uses: a, b` line, and each one becomes a CTE.
    An entry `x = a of b` defines CTE x as the result of file a, with file b substituted for `landed_rows`.
    """
    ctes: dict[str, str] = {}

    def add_cte(file: str) -> None:
        text = next(
            _ROOT.glob(f"*/{landed_rows if file == 'landed_rows' else file}.sql")
        ).read_text(encoding="utf-8")
        for dependency in chain.from_iterable(
            line.split(", ") for line in _USES_PATTERN.findall(text)
        ):
            if variant := _VARIANT_PATTERN.fullmatch(dependency):
                ctes[variant["alias"]] = sql(variant["file"], variant["rows"])
            elif dependency not in ctes:
                add_cte(dependency)
        ctes[file] = text

    add_cte(name)
    definitions = ",\n".join(f"{alias} AS (\n{text})" for alias, text in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}\n"
