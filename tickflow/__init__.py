"""tickflow: exchange-trade analytics on Apache Spark.

Captured feed frames are parsed and validated, encoded into a trade log,
aggregated into event-time OHLC/VWAP candles (one definition for batch and
Structured Streaming), upserted into a date-partitioned candle table, and
read back as chart series.  The service's own health (counters, gauges,
flush latency histograms, connection events) is analysed with the same
DataFrame operators.

Layout:

* ``tickflow.functions`` - column expressions (time, numbers, JSON checks)
  and the proto3 wire codec used inside Arrow-batched UDFs.
* ``tickflow.sources`` - table schemas, readers and writers (logs, the
  candle table, metric samples).
* ``tickflow.operators`` - ``DataFrame -> DataFrame`` transformations.
* ``tickflow.plans`` - batch jobs that read named tables under a root folder
  and compose operators.
* ``tickflow.streaming`` - Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
