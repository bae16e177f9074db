"""Samples chosen by hash, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chosen(share: float, *columns: str) -> Column:
    """True for about that share of rows, by a hash of the columns. Shares down to 1e-18 work, so a
    bounded sample of a table of any size is never empty by rounding."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2) < F.lit(int(share * (1 << 62)))
