"""Column expressions with the panel's numeric semantics.

* NaN means missing: it is turned into NULL on input and after arithmetic,
  so that comparisons, medians and means skip it.
* Division keeps the sign of an overflow: ``x / 0`` is +/-Infinity and
  ``0 / 0`` is NULL, independently of the session's ANSI setting.
* Rolling statistics use only finite values; infinities count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _pos_inf() -> Column:
    return F.lit(float("inf"))


def _neg_inf() -> Column:
    return F.lit(float("-inf"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c) -> Column:
    """NULL where the value is NaN, else the value (as double)."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def finite_or_null(c) -> Column:
    """The value when it is finite, else NULL (NaN, +/-Infinity, NULL)."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != _pos_inf()), c)


def is_finite(c) -> Column:
    c = _col(c).cast("double")
    return F.coalesce(~F.isnan(c) & (F.abs(c) != _pos_inf()), F.lit(False))


def div(a, b) -> Column:
    """a / b with x/0 = +/-Infinity, 0/0 = NULL and NaN results as NULL."""
    a = _col(a).cast("double")
    b = _col(b).cast("double")
    by_zero = F.when(a > 0, _pos_inf()).when(a < 0, _neg_inf())
    return F.when(b == 0, by_zero).otherwise(null_if_nan(a / b))


def lenient_double(c) -> Column:
    """Parse text as a decimal number, ignoring surrounding spaces.

    Anything that is not a plain decimal literal (``'abc'``, ``'--'``,
    ``''``, ``'NaN'``, ``'1,234'``) gives NULL.
    """
    s = F.trim(_col(c).cast("string"))
    plain = s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(plain, null_if_nan(s.try_cast("double")))


def coerce_double(c, dtype) -> Column:
    """Numeric conversion of a column whatever its type; NaN and unparsable
    text become NULL. Numeric types are cast, text is parsed leniently."""
    from pyspark.sql.types import StringType

    if isinstance(dtype, StringType):
        return lenient_double(c)
    return null_if_nan(_col(c).try_cast("double"))
