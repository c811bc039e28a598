"""Small column helpers for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Read NaN as missing: means and counts then skip it, as for NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
