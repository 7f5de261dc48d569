"""Evaluating expensive per-row expressions exactly once.

Spark pushes a filter below the projection that computes the columns it
tests, copying the projected expression into the filter.  For costly
expressions such as JSON parsing this evaluates them twice (and large
copied expressions can fall out of whole-stage code generation).  Emitting
the computed fields through a one-element ``inline`` generator keeps later
filters above the point where the fields are computed; filters on columns
that pass straight through are still pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame, keep: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """``keep`` columns plus ``fields`` (aliased Columns), each evaluated once per row.

    The fields are computed in an ordinary (code-generated) projection; the
    generator only unpacks the finished struct.
    """
    packed = df.select(*keep, F.struct(*fields).alias("_settled"))
    return packed.select(*keep, F.inline(F.array(F.col("_settled"))))

