"""The broker's export beside the vendor panel: do their closes agree?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.codes import code_without_market
from panelforge.functions.numeric import div, finite_or_null
from panelforge.plans.panel import vendor_panel
from panelforge.plans.prepare import normalize_broker_rows
from panelforge.session import stored
from panelforge.sources.tables import read_table

TOLERANCE = 0.01


def vendor_codes(vendor: DataFrame) -> DataFrame:
    """``code, n_codes``: how many of the vendor's stocks share a code without its
    market. There is one row per such code."""
    return (vendor.select("code", "stock_code").distinct()
            .groupBy("code").agg(F.count(F.lit(1)).alias("n_codes")))


def _status(tolerance: float) -> Column:
    gap = F.abs(F.col("broker_close") - F.col("vendor_close"))
    return (F.when(F.col("n_codes") > 1, "ambiguous")
            .when(F.col("has_row").isNull(), "no_vendor_row")
            .when(gap.isNull(), "no_price")
            .when(gap <= tolerance, "match").otherwise("mismatch"))


def reconciled_broker_prices(spark: SparkSession, data_dir: str,
                             tolerance: float = TOLERANCE) -> DataFrame:
    """Each distinct close of the broker's export with the vendor's unadjusted close
    (``close / factor``) of the same stock and day, and whether they agree.

    The broker leaves out the market that the vendor's codes carry. A broker code
    that fits several of the vendor's stocks is ``ambiguous`` and gets no price. The
    vendor panel is read once; both joins then share its codes and prices.
    """
    rows = normalize_broker_rows(read_table(spark, data_dir, "broker_panel"))[0]
    broker = rows.select("stock_code", "date", F.col("close").alias("broker_close")).distinct()
    vendor = stored(vendor_panel(spark, data_dir).select(
        code_without_market("stock_code").alias("code"), "stock_code", "date",
        finite_or_null(div("close", "factor")).alias("vendor_close")), "vendor-closes")
    codes = vendor_codes(vendor)
    prices = (vendor.join(codes.where("n_codes = 1"), "code", "left_semi")
              .select(F.col("code").alias("stock_code"), "date", "vendor_close",
                      F.lit(True).alias("has_row")))
    return (broker.join(codes.withColumnRenamed("code", "stock_code"), "stock_code", "left")
            .join(prices, ["stock_code", "date"], "left")
            .select("stock_code", "date", "broker_close", "vendor_close",
                    _status(tolerance).alias("status")))
