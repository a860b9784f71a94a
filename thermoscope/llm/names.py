"""Column names that don't clash with those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so; letter case doesn't tell names apart."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
