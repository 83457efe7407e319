"""Numeric column helpers. All operators expect doubles that are finite or null."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from galeframe.functions.names import ColumnOrName, column

# A decimal with optional sign, fraction and exponent. Spark's own cast also accepts "NaN", "1d" and "0x1p3".
DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null so they do not propagate through aggregates."""
    number = column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces. Return null if it is invalid."""
    trimmed = F.trim(column(text))
    return F.when(
        trimmed.rlike(DECIMAL_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def to_finite_double(df: DataFrame, col_name: str) -> Column:
    """Convert a numeric or string column of ``df`` to a finite double, or null."""
    return (
        parse_number(col_name)
        if isinstance(df.schema[col_name].dataType, StringType)
        else finite_or_null(col_name)
    )


def clamp(value: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Clamp a value to the given bounds. Unlike ``least(greatest(...))``, this preserves nulls."""
    value = column(value)
    lower = column(lower)
    upper = column(upper)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def floor_at_zero(value: ColumnOrName) -> Column:
    """Replace negative values with zero, preserving nulls."""
    return F.when(column(value) < 0, 0.0).otherwise(column(value))


def root_mean_square(value: Column) -> Column:
    """Return the root mean square as an aggregate expression. Applied to errors, this is the RMSE."""
    return F.sqrt(F.avg(value * value))
