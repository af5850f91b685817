"""Per-symbol price extracts of the enriched tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT_COLUMNS = ("timestamp", "symbol", "close", "volume", "final_forecast")


def price_extract(enriched: DataFrame, symbol: str) -> DataFrame:
    """Rows of one symbol (exact match), five columns, nothing deduplicated or dropped."""
    return enriched.where(F.col("symbol") == F.lit(symbol)).select(*EXTRACT_COLUMNS)


def trade_extract(enriched: DataFrame, symbol: str) -> DataFrame:
    """The older extract shape: side, price and amount mapped onto stored columns.

    The enriched table records no trade side, so ``side`` is a null string unless
    the input has such a column; ``price`` is the close and ``amount`` the volume
    when the input lacks them.
    """
    cols = set(enriched.columns)
    side = F.col("side") if "side" in cols else F.lit(None).cast("string")
    price = F.col("price") if "price" in cols else F.col("close")
    amount = F.col("amount") if "amount" in cols else F.col("volume")
    return (enriched.where(F.col("symbol") == F.lit(symbol))
            .select("timestamp", "symbol", side.alias("side"), price.alias("price"), amount.alias("amount"),
                    "final_forecast"))


def replayed_rows(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (nulls equal, NaN equal), with their size."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_column)).where(F.col(count_column) > 1)


def without_copies(df: DataFrame) -> DataFrame:
    """Each row once; rows are copies if they are equal in every column (nulls equal, NaN equal)."""
    return df.distinct()


def forecast_sum_violations(enriched: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows whose forecast is neither the sum of its two parts nor the price fallback.

    Consistent rows: ``|final - (arima + resid)| <= tolerance * |final|``, or both
    parts 0.0 with the forecast equal to the close. Nulls or NaN in any of the four
    columns make a row inconsistent.
    """
    final, arima, resid, close = (F.col(c) for c in ("final_forecast", "arima_pred", "xgboost_resid", "close"))
    present = F.lit(True)
    for c in (final, arima, resid, close):
        present = present & c.isNotNull() & ~F.isnan(c)
    summed = F.abs(final - (arima + resid)) <= F.lit(tolerance) * F.abs(final)
    fallback = (arima == F.lit(0.0)) & (resid == F.lit(0.0)) & (final == close)
    consistent = present & (summed | fallback)
    return enriched.where(~F.coalesce(consistent, F.lit(False)))
