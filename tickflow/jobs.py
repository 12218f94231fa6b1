"""The catalogue of jobs by name, for the command line and schedulers.

Every job is a function ``(spark, root) -> DataFrame`` over the tables
under ``root``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickflow.plans import frames, health, market, store, trades
from tickflow.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [trades, frames, market, store, health]
_STREAMS = [
    "stream_frame_status_counts",
    "ingest_frames",
    "aggregate_trade_log",
    "store_candle_log",
    "resume_candle_writer",
    "extend_trade_log",
    "stream_connection_state",
    "candle_stream_losses",
    "stream_counter_rate",
    "frames_to_store",
    "candle_delivery_latency",
]


def catalogue() -> dict[str, Job]:
    """Public jobs of the plan modules and the run-to-completion stream jobs."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "root")
            ):
                jobs[name] = fn
    for name in _STREAMS:
        jobs[name] = getattr(streams, name)
    return jobs
