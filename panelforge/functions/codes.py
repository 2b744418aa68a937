"""Expressions over stock codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def market_from_code(code) -> Column:
    """Leading run of ASCII letters of a stock code, case kept, or 'unknown'.

    ``'SH000300'`` gives ``'SH'``; ``'000001.SZ'`` gives ``'unknown'``.
    """
    code = F.col(code) if isinstance(code, str) else code
    letters = F.regexp_extract(code, r"^([A-Za-z]+)", 1)
    return F.coalesce(F.nullif(letters, F.lit("")), F.lit("unknown"))


def code_without_market(code: str) -> Column:
    """The code without the letters before it, or after its last dot, that name a market."""
    return F.regexp_replace(F.col(code), r"^[A-Za-z]+|\.[A-Za-z]+$", "")
