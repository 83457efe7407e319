"""Hyperparameters for a gradient-boosted model."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for squared-error boosting. Every field except ``max_bins`` matches a column of the plants table."""

    n_estimators: int = 420
    learning_rate: float = 0.02
    max_depth: int = 6
    min_child_weight: int = 20
    subsample: float = 0.7
    colsample_bytree: float = 0.7
    reg_lambda: float = 0.12
    reg_alpha: float = 0.5
    max_bins: int = 256

    def __post_init__(self):
        if min(self.n_estimators, self.max_depth, self.min_child_weight) < 1:
            raise ValueError(
                f"Tree count, depth and leaf weight must be at least 1: {self}"
            )
        if self.max_bins < 2:
            raise ValueError(f"A feature needs at least 2 bins: {self}")
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.subsample, self.colsample_bytree)
        ):
            raise ValueError(
                f"The learning rate and both shares must be above 0 and at most 1: {self}"
            )
        if not all(
            0 <= penalty < math.inf for penalty in (self.reg_lambda, self.reg_alpha)
        ):
            raise ValueError(f"Penalties must be finite and not negative: {self}")

    @classmethod
    def from_row(cls, row: Mapping) -> Self:
        """Build settings from the matching fields of a row, such as one from the plants table."""
        return cls(**{field.name: row[field.name] for field in fields(cls)})

    def as_columns(self) -> dict[str, Column]:
        """Return the settings as literal columns, keyed by name."""
        return {name: F.lit(value) for name, value in asdict(self).items()}


SETTING_COLUMNS = tuple(field.name for field in fields(BoostSettings))
