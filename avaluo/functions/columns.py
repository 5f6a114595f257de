"""Helpers for column references and literals."""

import json
from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

type ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def match_column_names(
    patterns: Iterable[str], column_names: Sequence[str]
) -> list[str]:
    """Return the distinct column names that match the glob patterns, in pattern order."""
    selected = []
    for pattern in patterns:
        matches = [
            name
            for name in column_names
            if name == pattern or fnmatchcase(name, pattern)
        ]
        if not matches:
            raise ValueError(
                f"no column matches {pattern!r}; the columns are {list(column_names)}"
            )
        selected.extend(matches)
    return list(dict.fromkeys(selected))
