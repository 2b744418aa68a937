"""Row filters and time splits of a feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.features import LABEL_COLUMNS, NUMERIC_FEATURES

SPLITS = ("train", "valid", "test")


def drop_incomplete(df: DataFrame, columns=NUMERIC_FEATURES + LABEL_COLUMNS) -> DataFrame:
    """Drop rows missing any model input or label; infinities stay."""
    return df.dropna(subset=list(columns))


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def check_cutoffs(train_end, valid_end):
    t, v = _ts(train_end), _ts(valid_end)
    if v < t:
        raise ValueError(f"valid_end {valid_end} is before train_end {train_end}")
    return t, v


def split_label(train_end="2021-01-01", valid_end="2022-01-01", date_col: str = "date") -> Column:
    """'train' before train_end, 'valid' up to valid_end, else 'test'.

    A boundary date belongs to the later split; a NULL date to none.
    """
    t, v = check_cutoffs(train_end, valid_end)
    d = F.col(date_col)
    t_lit = F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    v_lit = F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.when(d < t_lit, "train")
            .when(d < v_lit, "valid")
            .when(d.isNotNull(), "test"))


def split_by_time(df: DataFrame, train_end="2021-01-01", valid_end="2022-01-01",
                  date_col: str = "date"):
    """Three filtered views (train, valid, test) of one plan."""
    tagged = df.withColumn("_split", split_label(train_end, valid_end, date_col))
    return tuple(tagged.where(F.col("_split") == s).drop("_split") for s in SPLITS)


def preview(df: DataFrame, n: int = 5, order=("stock_code", "date")) -> DataFrame:
    """The n rows with the smallest key, in key order (a top-n sort: each
    partition keeps only its own n best rows before the final merge)."""
    return df.orderBy(*order).limit(n)
