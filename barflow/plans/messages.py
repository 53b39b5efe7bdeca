"""Jobs over broker messages: decoding, validation, encoding and topic audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import local_offset_text, parse_offset_text
from barflow.operators import messages as M
from barflow.operators.quality import partition_progress as _partition_progress
from barflow.session import new_run_dir
from barflow.sources import topics
from barflow.sources.tables import listings_dim, read_table


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "bar_messages")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its position and typed bar fields."""
    return M.decode(_messages(spark, tables_dir))


def reject_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become bars, with the first reason that applies."""
    return M.rejects(_messages(spark, tables_dir))


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts per topic and outcome."""
    return M.outcomes(_messages(spark, tables_dir))


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, gaps and publish-time span."""
    return _partition_progress(_messages(spark, tables_dir))


def _store_with_zone(spark, tables_dir):
    return read_table(spark, tables_dir, "bar_store"), listings_dim(spark, tables_dir, "ticker", "tz")


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars encoded as keyed JSON messages, described by their decoded parts."""
    store, listings = _store_with_zone(spark, tables_dir)
    return M.describe_encoded(M.encode(store, listings))


def timestamp_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed bar's time as local offset text, and that text read back."""
    store, listings = _store_with_zone(spark, tables_dir)
    text = local_offset_text("ts", "tz")
    return (
        store.join(listings, "ticker")
        .select("ticker", "ts", text.alias("ts_text"))
        .withColumn("ts_back", parse_offset_text("ts_text"))
    )


def publish_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored bar to a new topic, then read the topic back decoded."""
    store, listings = _store_with_zone(spark, tables_dir)
    topic = topics.file_topic(new_run_dir(spark, "topic"), "bars.daily")
    topics.publish(M.encode(store, listings), topic)
    return M.decode_keyed(topics.read_topic(spark, topic))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_INSTANT = "try_strptime({x}, '%Y-%m-%d %H:%M:%S%z')"


def _local_text_sql(ts: str, tz: str) -> str:
    """``ts`` as 'yyyy-MM-dd HH:mm:ss+hh:mm' in zone ``tz``."""
    off = f"CAST((epoch(timezone({tz}, {ts})) - epoch({ts})) // 60 AS BIGINT)"
    return (
        f"strftime(timezone({tz}, {ts}), '%Y-%m-%d %H:%M:%S') "
        f"|| CASE WHEN {off} < 0 THEN '-' ELSE '+' END "
        f"|| lpad(CAST(abs({off}) // 60 AS VARCHAR), 2, '0') || ':' "
        f"|| lpad(CAST(abs({off}) % 60 AS VARCHAR), 2, '0')"
    )


PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
FROM bar_messages GROUP BY ALL
"""

TIMESTAMP_ROUNDTRIP_SQL = f"""
SELECT ticker, ts, txt AS ts_text, {_INSTANT.format(x='txt')} AS ts_back
FROM (SELECT s.ticker, s.ts, {_local_text_sql('s.ts', 'l.tz')} AS txt
      FROM bar_store s JOIN listings l USING (ticker))
"""


def _clean(x):
    return f"CASE WHEN CAST({x} AS VARCHAR) <> 'nan' THEN {x} END"


ENCODE_MESSAGES_SQL = f"""
SELECT s.ticker AS key, s.ticker, {_local_text_sql('s.ts', "coalesce(l.tz, 'UTC')")} AS timestamp,
       {_clean('s.open')} AS open, {_clean('s.high')} AS high, {_clean('s.low')} AS low,
       {_clean('s.close')} AS close, s.volume, 7 AS fields
FROM bar_store s LEFT JOIN listings l USING (ticker)
"""

PUBLISH_BARS_SQL = f"""
SELECT ticker AS key, ticker, ts AS timestamp, {_clean('open')} AS open, {_clean('high')} AS high,
       {_clean('low')} AS low, {_clean('close')} AS close, volume
FROM bar_store
"""


# Message acceptance in SQL. A bare NaN token is first rewritten to the string
# "<NaN>" (strict JSON has no NaN); fields are then tested by JSON type.
_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT')"

CLASSIFIED_MESSAGES_SQL = f"""
WITH g AS (
  SELECT topic, partition, "offset", msg_ts, value,
         regexp_replace(decode(value), '([:\\[,]\\s*)-?NaN(\\s*[,}}\\]])', '\\1"<NaN>"\\2', 'g') AS j
  FROM bar_messages),
p AS (
  SELECT *, coalesce(try(json_valid(j) AND json_type(j) = 'OBJECT'), false) AS parsed FROM g),
f AS (
  SELECT *,
         CASE WHEN parsed THEN json_type(j, '$.ticker') END AS kt,
         CASE WHEN parsed THEN json_type(j, '$.timestamp') END AS kts,
         CASE WHEN parsed THEN json_type(j, '$.open') END AS ko,
         CASE WHEN parsed THEN json_type(j, '$.high') END AS kh,
         CASE WHEN parsed THEN json_type(j, '$.low') END AS kl,
         CASE WHEN parsed THEN json_type(j, '$.close') END AS kc,
         CASE WHEN parsed THEN json_type(j, '$.volume') END AS kv
  FROM p),
v AS (
  SELECT *,
         CASE WHEN kt = 'VARCHAR' THEN json_extract_string(j, '$.ticker') END AS ticker,
         CASE WHEN kts = 'VARCHAR' THEN {_INSTANT.format(x="json_extract_string(j, '$.timestamp')")} END AS ts,
         CASE WHEN ko IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.open') AS DOUBLE) END AS open,
         CASE WHEN kh IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.high') AS DOUBLE) END AS high,
         CASE WHEN kl IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.low') AS DOUBLE) END AS low,
         CASE WHEN kc IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.close') AS DOUBLE) END AS close,
         CASE WHEN kv IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.volume') AS BIGINT)
              WHEN kv = 'DOUBLE' AND CAST(json_extract(j, '$.volume') AS DOUBLE)
                                     = floor(CAST(json_extract(j, '$.volume') AS DOUBLE))
              THEN CAST(CAST(json_extract(j, '$.volume') AS DOUBLE) AS BIGINT) END AS volume
  FROM f)
SELECT topic, partition, "offset", msg_ts, parsed, ticker, ts AS timestamp, open, high, low, close, volume,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 THEN 'empty_value'
            WHEN NOT parsed THEN 'bad_json'
            WHEN kt IS NULL THEN 'no_ticker'
            WHEN ticker IS NULL THEN 'null_ticker'
            WHEN kc IS NULL THEN 'no_close'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN (ko IS NOT NULL AND ko NOT IN {_NUMBER_TYPES} AND ko <> 'NULL'
                  AND NOT (ko = 'VARCHAR' AND json_extract_string(j, '$.open') = '<NaN>'))
              OR (kh IS NOT NULL AND kh NOT IN {_NUMBER_TYPES} AND kh <> 'NULL'
                  AND NOT (kh = 'VARCHAR' AND json_extract_string(j, '$.high') = '<NaN>'))
              OR (kl IS NOT NULL AND kl NOT IN {_NUMBER_TYPES} AND kl <> 'NULL'
                  AND NOT (kl = 'VARCHAR' AND json_extract_string(j, '$.low') = '<NaN>'))
              OR (kc NOT IN {_NUMBER_TYPES} AND kc <> 'NULL'
                  AND NOT (kc = 'VARCHAR' AND json_extract_string(j, '$.close') = '<NaN>'))
              THEN 'bad_price'
            WHEN kv IS NOT NULL AND kv <> 'NULL' AND volume IS NULL THEN 'bad_volume'
       END AS reason
FROM v
"""

DECODE_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", ticker, timestamp,
       CASE WHEN CAST(open AS VARCHAR) <> 'nan' THEN open END AS open,
       CASE WHEN CAST(high AS VARCHAR) <> 'nan' THEN high END AS high,
       CASE WHEN CAST(low AS VARCHAR) <> 'nan' THEN low END AS low,
       CASE WHEN CAST(close AS VARCHAR) <> 'nan' THEN close END AS close, volume, parsed
FROM ({CLASSIFIED_MESSAGES_SQL})
"""

REJECT_MALFORMED_SQL = f"""
SELECT topic, partition, "offset", reason FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

REJECTS_BY_REASON_SQL = f"""
SELECT topic, coalesce(reason, 'accepted') AS outcome, count(*) AS messages
FROM ({CLASSIFIED_MESSAGES_SQL}) GROUP BY ALL
"""

# Accepted messages as bars, with their position and publish time.
ACCEPTED_BARS_SQL = f"""
SELECT ticker, timestamp, open, high, low, close, volume, topic, partition, "offset", msg_ts
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NULL
"""
