"""Jobs over captured feed frames: parse, dead-letter, count, encode, candles.

Frames are classified first and deduplicated on (source, seq) afterwards,
so the shuffle that removes stored copies carries the small typed columns,
not the raw text (which can hold kilobytes of extra keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.protobuf import TRADE_COLUMNS, encode_trade_columns
from tickflow.functions.time import floor_timestamp
from tickflow.operators import candles as C
from tickflow.operators import frames as FR
from tickflow.sources.tables import read_table, use_utc

PARSED_COLUMNS = ["source", "seq", "status", *FR.TRADE_COLUMNS]


def _classified(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    use_utc(spark)
    frames = read_table(spark, root, "feed_frames").select(*keep)
    return FR.classify_frames(frames, keep=keep)


def parse_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct frame with its status and, when accepted, the ten typed trade fields."""
    classified = _classified(spark, root, ["source", "seq", "value"])
    return FR.distinct_frames(classified.select(*PARSED_COLUMNS))


def frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected frames with raw text, reason and first offending field (a dead-letter table)."""
    classified = _classified(spark, root, ["source", "seq", "value"])
    rejected = classified.where(F.col("status") == "rejected")
    return FR.distinct_frames(
        rejected.select("source", "seq", "value", "reason", "field")
    )


def frame_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frames per outcome: accepted, ignored, rejected (zero when none)."""
    classified = _classified(spark, root, ["source", "seq", "value"])
    return FR.status_counts(FR.distinct_frames(classified.select("source", "seq", "status")))


def frame_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Frames per source and UTC minute by outcome, with accepted frames per second."""
    classified = _classified(spark, root, ["source", "seq", "received_at", "value"])
    distinct = FR.distinct_frames(classified.select("source", "seq", "received_at", "status"))
    per_minute = distinct.groupBy(
        "source", floor_timestamp("received_at", 60_000_000).alias("minute")
    ).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in FR.STATUSES]
    )
    return per_minute.select(
        "source",
        "minute",
        "accepted",
        "ignored",
        "rejected",
        (F.col("accepted") / F.lit(60.0)).alias("accepted_per_s"),
    )


def _accepted_frame_trades(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """Distinct accepted frames as typed trades (plus ``extra`` frame columns)."""
    extra = extra or []
    classified = _classified(spark, root, ["source", "seq", *extra, "value"])
    accepted = FR.accepted_trades(classified).select("source", "seq", *extra, *FR.TRADE_COLUMNS)
    return FR.distinct_frames(accepted)


def encode_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted frame's trade as a proto3 ``Trade`` message: source, seq, value."""
    trades = _accepted_frame_trades(spark, root)
    return trades.select("source", "seq", encode_trade_columns(*TRADE_COLUMNS).alias("value"))


def candles_from_frames(spark: SparkSession, root: str) -> DataFrame:
    """10-second candles straight from accepted frames, symbols kept as written.

    Open and close follow (trade_time, agg_trade_id), ties broken by
    (received_at, source, seq).
    """
    trades = _accepted_frame_trades(spark, root, extra=["received_at"])
    return C.candles(
        trades,
        10 * C.SECOND_MS,
        order_by=["trade_time", "agg_trade_id", "received_at", "source", "seq"],
    )


# --- DuckDB SQL stating what each job returns (tables registered as views by name) ---

_FRAME_KEYS = ["e", "E", "s", "a", "p", "q", "f", "l", "T", "m"]


def _number_prefix_sql(s: str) -> str:
    """DuckDB expression: the strtod-style numeric prefix of text column ``s``."""
    from tickflow.functions.numbers import _DECIMAL, _HEX, _SPECIAL

    def hx(group: int) -> str:
        return f"regexp_extract({s}, '{_HEX}', {group})"

    frac = f"left({hx(3)}, 13)"
    hex_value = (
        f"(CASE WHEN {hx(1)} = '-' THEN -1.0 ELSE 1.0 END) * "
        f"(coalesce(CAST(try_cast('0x' || {hx(2)} AS UBIGINT) AS DOUBLE), 0.0) + "
        f"CASE WHEN {frac} != '' THEN CAST(try_cast('0x' || {frac} AS UBIGINT) AS DOUBLE) "
        f"/ pow(16, length({frac})) ELSE 0.0 END) * pow(2, coalesce(try_cast({hx(4)} AS DOUBLE), 0.0))"
    )
    sword = f"lower(regexp_extract({s}, '{_SPECIAL}', 2))"
    ssign = f"regexp_extract({s}, '{_SPECIAL}', 1)"
    dec = f"try_cast(regexp_extract({s}, '{_DECIMAL}', 1) AS DOUBLE)"
    return (
        f"CASE WHEN {s} IS NULL THEN NULL "
        f"WHEN {hx(2)} != '' OR {hx(3)} != '' THEN {hex_value} "
        f"WHEN {sword} = 'nan' THEN 'nan'::DOUBLE "
        f"WHEN {sword} != '' THEN CASE WHEN {ssign} = '-' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END "
        f"WHEN NOT isinf({dec}) THEN {dec} END"
    )


def _long_sql(k: str) -> str:
    return (
        f"CASE WHEN t_{k} IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(s_{k} AS BIGINT) "
        f"WHEN t_{k} = 'DOUBLE' THEN try_cast(trunc(try_cast(s_{k} AS DOUBLE)) AS BIGINT) END"
    )


def _key_col(k: str) -> str:
    # DuckDB identifiers ignore case too: name the columns by position.
    return f"k{_FRAME_KEYS.index(k)}"


_CLASSIFIED_FRAMES = (
    "WITH fr AS (SELECT DISTINCT source, seq, received_at, value FROM feed_frames),\n"
    "j AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) END AS jt FROM fr),\n"
    "k AS (SELECT source, seq, received_at, value, jt, "
    + ", ".join(
        f"CASE WHEN jt = 'OBJECT' THEN json_type(value, '$.{k}') END AS t_{_key_col(k)}, "
        f"CASE WHEN jt = 'OBJECT' THEN json_extract_string(value, '$.{k}') END AS s_{_key_col(k)}"
        for k in _FRAME_KEYS
    )
    + " FROM j),\n"
    "typed AS (SELECT source, seq, received_at, value, jt IS NULL AS invalid, "
    f"coalesce(jt = 'OBJECT' AND t_{_key_col('e')} = 'VARCHAR' AND s_{_key_col('e')} = 'aggTrade', false) AS trade, "
    f"{_long_sql(_key_col('E'))} AS v_E, "
    f"CASE WHEN t_{_key_col('s')} = 'VARCHAR' THEN s_{_key_col('s')} END AS v_s, "
    f"{_long_sql(_key_col('a'))} AS v_a, "
    f"CASE WHEN t_{_key_col('p')} = 'VARCHAR' THEN {_number_prefix_sql('s_' + _key_col('p'))} END AS v_p, "
    f"CASE WHEN t_{_key_col('q')} = 'VARCHAR' THEN {_number_prefix_sql('s_' + _key_col('q'))} END AS v_q, "
    f"{_long_sql(_key_col('f'))} AS v_f, {_long_sql(_key_col('l'))} AS v_l, {_long_sql(_key_col('T'))} AS v_T, "
    f"CASE WHEN t_{_key_col('m')} = 'BOOLEAN' THEN s_{_key_col('m')} = 'true' END AS v_m FROM k),\n"
    "b AS (SELECT *, CASE "
    + " ".join(f"WHEN v_{k} IS NULL THEN '{k}'" for k in ["E", "s", "a", "p", "q", "f", "l", "T", "m"])
    + " END AS bad FROM typed),\n"
    "classified AS (SELECT *, CASE WHEN invalid THEN 'rejected' WHEN NOT trade THEN 'ignored' "
    "WHEN bad IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS status, "
    "CASE WHEN invalid THEN 'invalid_json' WHEN trade AND bad IS NOT NULL THEN 'bad_field' END AS reason, "
    "CASE WHEN NOT invalid AND trade THEN bad END AS field FROM b)\n"
)

PARSE_FRAMES_SQL = _CLASSIFIED_FRAMES + """
SELECT source, seq, status,
       CASE WHEN status = 'accepted' THEN 'aggTrade' END AS event_type,
       CASE WHEN status = 'accepted' THEN v_E END AS event_time,
       CASE WHEN status = 'accepted' THEN v_s END AS symbol,
       CASE WHEN status = 'accepted' THEN v_a END AS agg_trade_id,
       CASE WHEN status = 'accepted' THEN v_p END AS price,
       CASE WHEN status = 'accepted' THEN v_q END AS quantity,
       CASE WHEN status = 'accepted' THEN v_f END AS first_trade_id,
       CASE WHEN status = 'accepted' THEN v_l END AS last_trade_id,
       CASE WHEN status = 'accepted' THEN v_T END AS trade_time,
       CASE WHEN status = 'accepted' THEN v_m END AS buyer_is_market_maker
FROM classified
"""

FRAME_REJECTS_SQL = _CLASSIFIED_FRAMES + """
SELECT source, seq, value, reason, field FROM classified WHERE status = 'rejected'
"""

FRAME_STATUS_COUNTS_SQL = _CLASSIFIED_FRAMES + """
SELECT s.status, count(c.status) AS frames
FROM (VALUES ('accepted'), ('ignored'), ('rejected')) s(status)
LEFT JOIN classified c ON c.status = s.status
GROUP BY s.status
"""

FRAME_THROUGHPUT_PER_MINUTE_SQL = _CLASSIFIED_FRAMES + """
SELECT source, date_trunc('minute', timezone('UTC', received_at)) AS minute,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'ignored') AS ignored,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'accepted') / 60.0 AS accepted_per_s
FROM classified GROUP BY source, minute
"""
