"""Jobs over the encoded trade log: candles, rankings, data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.time import floor_to, millis_to_timestamp, utc_date_of_millis
from tickflow.operators import archive as AR
from tickflow.operators import candles as C
from tickflow.operators import trades as TR
from tickflow.operators.candle_log import encode_candles
from tickflow.sources.tables import materialize, read_table, use_utc, work_folder

TRADE_FIELDS_FOR_CANDLES = ["symbol", "price", "quantity", "trade_time", "agg_trade_id"]


def _trades(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    log = read_table(spark, root, "trade_log").select("partition", "offset", "timestamp", "value")
    return TR.decode_trade_log(log, keep=keep or [])


def _candles(spark: SparkSession, root: str, window_ms: int) -> DataFrame:
    trades = _trades(spark, root).select(*TRADE_FIELDS_FOR_CANDLES)
    return C.candles(trades, window_ms)


def candles_10s(spark: SparkSession, root: str) -> DataFrame:
    """10-second OHLC/VWAP candles per symbol over the whole trade log."""
    return _candles(spark, root, 10 * C.SECOND_MS)


def candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles per symbol over the whole trade log."""
    return _candles(spark, root, C.MINUTE_MS)


def candles_1h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles per symbol over the whole trade log."""
    return _candles(spark, root, C.HOUR_MS)


def candles_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles per symbol and UTC date."""
    return _candles(spark, root, C.DAY_MS)


def candles_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """10-second candles whose open and close follow log order, as a stream sees trades."""
    trades = _trades(spark, root, keep=["timestamp", "partition", "offset"])
    return C.candles(
        trades, 10 * C.SECOND_MS, order_by=["timestamp", "partition", "offset"]
    )


def encode_candle_log(spark: SparkSession, root: str) -> DataFrame:
    """10-second candles serialised as candle-log JSON messages."""
    return encode_candles(candles_10s(spark, root))


def top_symbols_by_notional(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the largest traded notional per UTC day.

    The ranking window runs over the per-(day, symbol) aggregate, whose size
    is bounded by the number of symbols per day, not by the trades.
    """
    trades = _trades(spark, root).select("symbol", "price", "quantity", "trade_time")
    per_symbol = (
        trades.withColumn("day", utc_date_of_millis("trade_time"))
        .groupBy("day", "symbol")
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("notional"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
    w = Window.partitionBy("day").orderBy(F.desc("notional"), F.asc("symbol"))
    return (
        per_symbol.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("day", F.col("rank").cast("int"), "symbol", "notional", "trades")
    )


def approx_distinct_trades(
    spark: SparkSession, root: str, rsd: float = 0.005
) -> DataFrame:
    """Records and an HLL++ estimate of distinct agg_trade_id per symbol and UTC day."""
    trades = _trades(spark, root).select("symbol", "agg_trade_id", "trade_time")
    agg = (
        trades.withColumn("day", utc_date_of_millis("trade_time"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("agg_trade_id", rsd).alias("distinct_ids"),
        )
    )
    return agg.select(
        "symbol", "day", "records", F.least("distinct_ids", "records").alias("distinct_ids")
    )


def decode_trade_log(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable trade-log record as typed trade fields with rowtime."""
    return _trades(spark, root, keep=["partition", "offset"])


def trade_log_corrupt(spark: SparkSession, root: str) -> DataFrame:
    """Trade-log records whose non-null value does not decode."""
    use_utc(spark)
    log = read_table(spark, root, "trade_log").select("partition", "offset", "timestamp", "value")
    return TR.corrupt_records(log)


def repeated_trades(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate trades held by more than one decoded record."""
    trades = _trades(spark, root, keep=["timestamp", "value"])
    return TR.repeated_trades(trades.select("symbol", "agg_trade_id", "value", "timestamp"))


def late_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades that arrive after their 10-second window closed under a 5-second watermark."""
    trades = _trades(spark, root, keep=["timestamp", "partition", "offset"])
    decoded = trades.select("partition", "offset", "timestamp", "symbol", "trade_time")
    return TR.late_trades(materialize(decoded))


def archive_trades(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """The typed trade history, each trade once, after archiving the trade log; a later run adds only new trades."""
    use_utc(spark)
    path = archive or work_folder(spark, "archive_trades")
    AR.add_to_archive(read_table(spark, root, "trade_log"), path)
    return AR.read_archive(spark, path)


def missing_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades the exchange made but the log never received, as breaks in each symbol's trade ids."""
    trades = _trades(spark, root).select("symbol", "first_trade_id", "last_trade_id", "trade_time")
    return TR.missing_trade_ids(trades)


def late_window_candles(spark: SparkSession, root: str) -> DataFrame:
    """10-second candles, over all their trades, of the windows that a stream closed too early."""
    columns = ["partition", "offset", "timestamp", *TRADE_FIELDS_FOR_CANDLES]
    trades = materialize(_trades(spark, root, keep=["timestamp", "partition", "offset"]).select(*columns))
    return C.candles(TR.trades_of_late_windows(trades).select(*TRADE_FIELDS_FOR_CANDLES), 10 * C.SECOND_MS)


def symbol_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trades, volume and notional per symbol and UTC hour of day, over all days.

    Sizes capacity for the busiest symbols and hours.  One hash aggregate on
    (symbol, hour): a busy symbol spreads over its 24 hours and arrives as
    partial rows from each task.
    """
    trades = _trades(spark, root).select("symbol", "price", "quantity", "trade_time")
    hour = (F.pmod(F.col("trade_time"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")
    return trades.groupBy("symbol", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("notional"),
        F.countDistinct(
            (F.col("trade_time") - F.pmod(F.col("trade_time"), F.lit(86_400_000)))
        ).alias("days"),
    )


def taker_flow(spark: SparkSession, root: str) -> DataFrame:
    """Aggressive buying and selling per symbol and 10-second window, to see which side moved the price.

    When the buyer was the market maker, the seller took a waiting order:
    the trade is a sell.  Any other trade is a buy.
    """
    trades = _trades(spark, root).select("symbol", "quantity", "trade_time", "buyer_is_market_maker")
    start = floor_to(F.col("trade_time"), 10 * C.SECOND_MS)
    sell = F.col("buyer_is_market_maker")
    flow = trades.groupBy("symbol", start.alias("start")).agg(
        F.count_if(~sell).alias("buys"),
        F.count_if(sell).alias("sells"),
        F.sum(F.when(~sell, F.col("quantity")).otherwise(0.0)).alias("buy_volume"),
        F.sum(F.when(sell, F.col("quantity")).otherwise(0.0)).alias("sell_volume"),
    )
    both = F.col("buy_volume") + F.col("sell_volume")
    return flow.select(
        "symbol",
        millis_to_timestamp("start").alias("window_start"),
        "buys",
        "sells",
        "buy_volume",
        "sell_volume",
        F.when(both != 0, F.col("buy_volume") / both).alias("buy_share"),
    )
