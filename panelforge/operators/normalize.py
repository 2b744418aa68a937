"""Bring raw daily panels to the canonical column set.

Canonical panel columns: ``date`` (timestamp_ntz), ``stock_code`` (string),
``close`` and ``volume`` (double, required), ``turnover`` (double), ``market``,
``industry`` and ``size_group`` (string); any other column passes through.

Every step is a projection over the input schema: normalising a panel adds
no shuffle and launches no job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, FloatType, StringType,
                               TimestampNTZType, TimestampType)

from panelforge.functions.codes import market_from_code
from panelforge.functions.numeric import coerce_double, null_if_nan

DATE_ALIASES = ("date", "datetime", "trade_date", "time")
CODE_ALIASES = ("stock_code", "instrument", "symbol", "code", "ticker")
REQUIRED_COLUMNS = ("date", "stock_code", "close", "volume")
CATEGORY_DEFAULT = "unknown"


def strip_field_prefix(df: DataFrame) -> DataFrame:
    """Remove exactly one leading ``$`` from every column name.

    Vendor exports name fields ``$close``, ``$volume`` ...; a name that would
    collide with an existing column is an error rather than a silent
    duplicate.
    """
    names = [c[1:] if c.startswith("$") else c for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"Duplicate columns after removing '$': {dupes}")
    if names == df.columns:
        return df
    return df.toDF(*names)


def resolve_key_aliases(df: DataFrame) -> DataFrame:
    """Rename the first available alias to ``date`` / ``stock_code``.

    Matching is case-sensitive and happens only when the canonical name is
    absent.
    """
    renames = {}
    for target, aliases in (("date", DATE_ALIASES), ("stock_code", CODE_ALIASES)):
        if target in df.columns:
            continue
        for alias in aliases:
            if alias in df.columns:
                renames[alias] = target
                break
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail with the sorted list of missing required columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    return df


def read_day(c: Column, dtype, date_format: str = "yyyy-MM-dd") -> Column:
    """Day as timestamp_ntz, NULL if it can't be read. Text may be an ISO date
    or timestamp or have ``date_format``."""
    if isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, (TimestampType, DateType)):
        return c.cast("timestamp_ntz")
    text = F.trim(c.cast("string"))
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}([ T].*)?$"), text.try_cast("timestamp_ntz"))
    given = F.try_to_timestamp(text, F.lit(date_format)).cast("timestamp_ntz")
    return F.coalesce(given, iso).cast("date").cast("timestamp_ntz")


def parse_date(c: Column, dtype, date_format: str = "yyyy-MM-dd") -> Column:
    """As :func:`read_day`, but text that is neither empty nor a date fails the
    job, so that no row is lost without a word."""
    day = read_day(c, dtype, date_format)
    if not isinstance(dtype, StringType):
        return day
    unreadable = (F.length(F.trim(c)) > 0) & day.isNull()
    return F.when(unreadable, F.raise_error(F.concat(F.lit("Unreadable date: "), c))) \
        .otherwise(day)


def coerce_types(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Typed keys and measures.

    ``date`` becomes timestamp_ntz, ``stock_code`` text, and ``close``,
    ``volume`` and every floating-point column a double with NaN and unparsable
    values as NULL. Other columns, such as whole numbers, keep their type.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {
        "date": parse_date(F.col("date"), types["date"], date_format),
        "stock_code": F.col("stock_code").cast("string"),
    }
    for name, dtype in types.items():
        if name in out:
            continue
        if name in ("close", "volume") or isinstance(dtype, (FloatType, DoubleType)):
            out[name] = coerce_double(F.col(name), dtype)
    return df.withColumns(out)


def add_turnover(df: DataFrame) -> DataFrame:
    """``turnover`` from the column of that name, else ``amount``, else
    ``volume``. The source is chosen once from the schema, not per row: a
    NULL turnover beside a filled amount stays NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if "turnover" in types:
        return df.withColumn("turnover", coerce_double(F.col("turnover"), types["turnover"]))
    if "amount" in types:
        return df.withColumn("turnover", coerce_double(F.col("amount"), types["amount"]))
    return df.withColumn("turnover", F.col("volume"))


def add_market(df: DataFrame) -> DataFrame:
    """``market`` from the code's leading letters when the panel has none."""
    if "market" in df.columns:
        return df
    return df.withColumn("market", market_from_code("stock_code"))


def default_categories(df: DataFrame) -> DataFrame:
    """Constant 'unknown' for an absent ``industry`` or ``size_group``;
    NULLs in an existing column stay NULL."""
    missing = {c: F.lit(CATEGORY_DEFAULT) for c in ("industry", "size_group")
               if c not in df.columns}
    return df.withColumns(missing) if missing else df


def normalize_panel(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Canonical panel: prefix removal, key aliases, required columns, types,
    turnover fallback, market from code and defaulted categories."""
    df = strip_field_prefix(df)
    df = resolve_key_aliases(df)
    require_columns(df)
    df = coerce_types(df, date_format)
    df = add_turnover(df)
    df = add_market(df)
    return default_categories(df)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column."""
    fixes = {f.name: null_if_nan(F.col(f.name)) for f in df.schema.fields
             if f.dataType.typeName() in ("double", "float")}
    return df.withColumns(fixes) if fixes else df


def split_valid_dates(df: DataFrame, raw_date_col: str = "trade_date",
                      date_format: str = "yyyy-MM-dd"):
    """Separate rows whose date text does not parse.

    Returns ``(good, quarantine)``; ``quarantine`` keeps the raw row and a
    ``reason`` ('missing_date' or 'invalid_date').
    """
    text = F.trim(F.col(raw_date_col).cast("string"))
    parsed = read_day(F.col(raw_date_col), StringType(), date_format)
    reason = (F.when(F.col(raw_date_col).isNull() | (text == ""), F.lit("missing_date"))
              .when(parsed.isNull(), F.lit("invalid_date")))
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad
