"""Column expressions for numeric readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and ±inf are missing)."""
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def not_nan(c: str | Column) -> Column:
    """The value with NaN turned into NULL; infinities pass."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def to_finite_double(c: str | Column) -> Column:
    """Text or numbers to a finite double: unparsable, NaN and ±inf become NULL."""
    return finite(col_(c).try_cast("double"))


def is_missing(c: str | Column) -> Column:
    """NULL or NaN (infinities are present values)."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def clip(c: str | Column, lo, hi) -> Column:
    """Clamp to [lo, hi]; a NULL value stays NULL (``greatest`` alone would not)."""
    c = col_(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return F.when(c.isNotNull(), F.least(F.greatest(c, lo_c), hi_c))


def is_true(cond: Column) -> Column:
    """A condition where NULL counts as false."""
    return F.coalesce(cond, F.lit(False))
