"""Sums that a few huge values can't end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide_sum(name: str) -> Column:
    """The sum of a BIGINT column as a decimal wide enough for any number of rows; ``try_cast`` it back."""
    return F.sum(F.col(name).cast("decimal(28,0)"))
