"""Price extracts of the enriched table and their quality checks.

The extract of a symbol is every enriched row of exactly that symbol with
timestamp, symbol, close, volume and final_forecast, repeats kept. Its four
declared checks: timestamp not null and unique, close not null, final_forecast
not null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import extracts as ex
from tickcast.operators import quality as qc
from tickcast.operators.ticks import filter_symbols, subscribed_symbols
from tickcast.schemas import ENRICHED_COLUMNS
from tickcast.session import run_folder
from tickcast.sources.sinks import enriched_rows, enriched_table, read_enriched, refresh_table
from tickcast.sources.tables import read_table

EXTRACT_SYMBOL = "ORBX:KTHUSD"


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "enriched_ticks")


def refresh_price_extract(spark: SparkSession, root: str, symbol: str = EXTRACT_SYMBOL) -> DataFrame:
    """The one-pair price extract as the hourly rebuild produces it."""
    return ex.price_extract(_enriched(spark, root), symbol)


def extract_quality_gate(spark: SparkSession, root: str, symbol: str = EXTRACT_SYMBOL) -> DataFrame:
    """The four declared checks on the price extract, one row per rule."""
    extract = refresh_price_extract(spark, root, symbol)
    report = qc.gate_report(extract)
    return qc.complete_report(report, extract).select("rule", "column_name", "failures", "passed")


def subscribed_extracts(enriched: DataFrame, instruments: DataFrame) -> DataFrame:
    """Extract rows of every subscribed symbol at once (a broadcast semi join)."""
    return filter_symbols(enriched, subscribed_symbols(instruments)).select(*ex.EXTRACT_COLUMNS)


def refresh_all_symbol_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The price extracts of all subscribed pairs, as one table keyed by symbol."""
    return subscribed_extracts(_enriched(spark, root), read_table(spark, root, "instruments"))


def all_extracts_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The four checks on every subscribed pair's extract, one row per (symbol, rule);
    a pair with no rows passes every rule."""
    instruments = read_table(spark, root, "instruments")
    extracts = subscribed_extracts(_enriched(spark, root), instruments)
    report = qc.gate_report(extracts, group=["symbol"])
    return qc.complete_report(report, subscribed_symbols(instruments), group=["symbol"]).select(
        "symbol", "rule", "column_name", "failures", "passed")


def trade_extract_legacy(spark: SparkSession, root: str, symbol: str = EXTRACT_SYMBOL) -> DataFrame:
    """The older extract definition (side, price, amount) mapped onto stored columns."""
    return ex.trade_extract(_enriched(spark, root), symbol)


def extract_null_violations(spark: SparkSession, root: str, symbol: str = EXTRACT_SYMBOL) -> DataFrame:
    """Extract rows breaking a not-null check, once per broken column, in one pass."""
    extract = refresh_price_extract(spark, root, symbol)
    checked = [r.column for r in qc.EXTRACT_RULES if r.rule == "not_null"]
    broken = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]), lambda c: c.isNotNull())
    return extract.select(F.explode(broken).alias("check_column"), *ex.EXTRACT_COLUMNS)


def timestamp_unique_violations(spark: SparkSession, root: str, symbol: str = EXTRACT_SYMBOL) -> DataFrame:
    """Timestamps found on more than one extract row, with their counts."""
    return qc.unique_violations(refresh_price_extract(spark, root, symbol), "timestamp")


def nonpositive_close_violations(spark: SparkSession, root: str, symbol: str = EXTRACT_SYMBOL) -> DataFrame:
    """Extract rows whose close is present but zero, negative or NaN."""
    close = F.col("close")
    return refresh_price_extract(spark, root, symbol).where(close.isNotNull() & ((close <= 0) | F.isnan(close)))


def enriched_replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows written more than once (equal in all 11 columns), with copy counts."""
    return ex.replayed_rows(_enriched(spark, root))


def forecast_sum_violations(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows whose forecast is neither the sum of its parts nor the price fallback."""
    return ex.forecast_sum_violations(_enriched(spark, root))


def repair_enriched_table(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table without the copies of rows that replayed micro-batches left, published as a new table."""
    path = run_folder(spark, "repaired")
    enriched_table(spark, path).replace(enriched_rows(ex.without_copies(_enriched(spark, root))))
    return read_enriched(spark, path)


def run_repair(spark: SparkSession, enriched_path: str) -> None:
    """Drop the copies of rows from the enriched table in place; rows that arrive meanwhile stay."""
    enriched_table(spark, enriched_path).rewrite(lambda rows: enriched_rows(ex.without_copies(rows.select(*ENRICHED_COLUMNS))))


def _refresh_checked(extract: DataFrame, target: str, report_of: Callable[[DataFrame], DataFrame], enforce: bool) -> DataFrame:
    """Write an extract, check it, and only then show it to readers. Returns the report of the checks."""
    reports = []

    def check(written: DataFrame) -> None:
        reports.append(report_of(written).cache())
        if enforce:
            qc.enforce(reports[0])

    refresh_table(extract, target, check)
    return reports[0]


def run_extract_refresh(spark: SparkSession, enriched: DataFrame, target: str,
                        symbol: str = EXTRACT_SYMBOL, enforce: bool = True) -> DataFrame:
    """The scheduled job: rebuild the extract in full and run its four checks on it.

    The previous extract stays in place if the build fails, and with ``enforce`` also if a check
    does, which raises ``QualityGateError``. Read the extract with ``sources.sinks.read_refreshed``.
    Schedule it hourly with one active run and no catch-up; the job keeps no state between runs.
    """
    report = lambda written: qc.complete_report(qc.gate_report(written), written).select(
        "rule", "column_name", "failures", "passed")
    return _refresh_checked(ex.price_extract(enriched, symbol), target, report, enforce)


def run_all_extracts_refresh(spark: SparkSession, enriched: DataFrame, instruments: DataFrame,
                             target: str, enforce: bool = True) -> DataFrame:
    """Rebuild every subscribed pair's extract, as one table, and check each; see ``run_extract_refresh``."""
    report = lambda written: qc.complete_report(
        qc.gate_report(written, group=["symbol"]), subscribed_symbols(instruments), group=["symbol"]).select(
        "symbol", "rule", "column_name", "failures", "passed")
    return _refresh_checked(subscribed_extracts(enriched, instruments), target, report, enforce)


REPAIR_ENRICHED_TABLE_SQL = "SELECT DISTINCT * FROM enriched_ticks"

# Reference SQL (DuckDB) for the extract jobs.
PRICE_EXTRACT_SQL = """
SELECT "timestamp", symbol, close, volume, final_forecast FROM enriched_ticks WHERE symbol = 'ORBX:KTHUSD'
"""
REFRESH_PRICE_EXTRACT_SQL = PRICE_EXTRACT_SQL

EXTRACT_QUALITY_GATE_SQL = f"""
WITH e AS ({PRICE_EXTRACT_SQL}),
r AS (
  SELECT 'not_null' AS rule, 'timestamp' AS column_name, (SELECT count(*) FROM e WHERE "timestamp" IS NULL) AS failures
  UNION ALL
  SELECT 'unique', 'timestamp', (SELECT count(*) FROM (SELECT "timestamp" FROM e GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'not_null', 'close', (SELECT count(*) FROM e WHERE close IS NULL)
  UNION ALL
  SELECT 'not_null', 'final_forecast', (SELECT count(*) FROM e WHERE final_forecast IS NULL)
)
SELECT rule, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

REFRESH_ALL_SYMBOL_EXTRACTS_SQL = """
SELECT "timestamp", symbol, close, volume, final_forecast FROM enriched_ticks
WHERE symbol IN (SELECT symbol FROM instruments WHERE subscribed)
"""

ALL_EXTRACTS_QUALITY_GATE_SQL = f"""
WITH s AS (SELECT DISTINCT symbol FROM instruments WHERE subscribed),
e AS ({REFRESH_ALL_SYMBOL_EXTRACTS_SQL}),
nn AS (
  SELECT s.symbol, count(*) FILTER (WHERE e.symbol IS NOT NULL AND e."timestamp" IS NULL) AS ts_null,
         count(*) FILTER (WHERE e.symbol IS NOT NULL AND e.close IS NULL) AS close_null,
         count(*) FILTER (WHERE e.symbol IS NOT NULL AND e.final_forecast IS NULL) AS ff_null
  FROM s LEFT JOIN e ON e.symbol = s.symbol GROUP BY s.symbol
),
u AS (
  SELECT symbol, count(*) AS dup FROM (SELECT symbol, "timestamp" FROM e GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1
),
r AS (
  SELECT nn.symbol, 'not_null' AS rule, 'timestamp' AS column_name, ts_null AS failures FROM nn
  UNION ALL SELECT nn.symbol, 'unique', 'timestamp', coalesce(u.dup, 0) FROM nn LEFT JOIN u ON u.symbol = nn.symbol
  UNION ALL SELECT nn.symbol, 'not_null', 'close', close_null FROM nn
  UNION ALL SELECT nn.symbol, 'not_null', 'final_forecast', ff_null FROM nn
)
SELECT symbol, rule, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

TRADE_EXTRACT_LEGACY_SQL = """
SELECT "timestamp", symbol, CAST(NULL AS VARCHAR) AS side, close AS price, volume AS amount, final_forecast
FROM enriched_ticks WHERE symbol = 'ORBX:KTHUSD'
"""

EXTRACT_NULL_VIOLATIONS_SQL = f"""
WITH e AS ({PRICE_EXTRACT_SQL})
SELECT 'timestamp' AS check_column, * FROM e WHERE "timestamp" IS NULL
UNION ALL SELECT 'close', * FROM e WHERE close IS NULL
UNION ALL SELECT 'final_forecast', * FROM e WHERE final_forecast IS NULL
"""

TIMESTAMP_UNIQUE_VIOLATIONS_SQL = f"""
SELECT "timestamp", count(*) AS cnt FROM ({PRICE_EXTRACT_SQL}) e GROUP BY 1 HAVING count(*) > 1
"""

NONPOSITIVE_CLOSE_VIOLATIONS_SQL = f"""
SELECT * FROM ({PRICE_EXTRACT_SQL}) e WHERE close IS NOT NULL AND (close <= 0 OR isnan(close))
"""

ENRICHED_REPLAYED_ROWS_SQL = """
SELECT symbol, open, high, low, close, volume, "timestamp", realized_volatility, final_forecast, arima_pred,
       xgboost_resid, count(*) AS copies
FROM enriched_ticks GROUP BY ALL HAVING count(*) > 1
"""

FORECAST_SUM_VIOLATIONS_SQL = """
SELECT * FROM enriched_ticks
WHERE NOT coalesce(
  final_forecast IS NOT NULL AND arima_pred IS NOT NULL AND xgboost_resid IS NOT NULL AND close IS NOT NULL
  AND NOT isnan(final_forecast) AND NOT isnan(arima_pred) AND NOT isnan(xgboost_resid) AND NOT isnan(close)
  AND (abs(final_forecast - (arima_pred + xgboost_resid)) <= 1e-9 * abs(final_forecast)
       OR (arima_pred = 0.0 AND xgboost_resid = 0.0 AND final_forecast = close)), false)
"""
