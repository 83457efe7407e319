"""Helpers for referencing columns whose names contain dots, spaces or newlines, as vendor headers do."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as a literal column name."""
    return F.col(quoted(value)) if isinstance(value, str) else value
