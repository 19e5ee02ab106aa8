"""Deterministic surrogate keys and predicates over multiple key columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns joined by '|', with dates as yyyy-MM-dd."""
    return F.md5(F.concat_ws("|", *(F.col(name).cast("string") for name in columns)))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any of the conditions is true."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)
