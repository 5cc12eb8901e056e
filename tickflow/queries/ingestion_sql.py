"""DuckDB SQL reference implementations of the `ingestion` queries."""

from tickflow.queries.shared_sql import (
    MESSAGE_CTES,
    TICK_COLUMNS,
    json_object,
    vwap_aggregates,
    period,
    ticks,
    utc_date,
)

_RESPONSES_CTE = rf"""bodies AS (
    SELECT *, {json_object("body")} AS doc, doc -> '$."Global Quote"' AS quote FROM quote_responses
),
decoded AS (
    SELECT symbol, fetched_at, fetched_at AS timestamp,
           doc IS NULL OR coalesce(json_type(doc, '$."Global Quote"') <> 'OBJECT', false) AS broken,
           CASE WHEN json_exists(quote, '$."05. price"')
                THEN try_cast(quote ->> '$."05. price"' AS DECIMAL(18, 4)) ELSE 0 END AS price,
           CASE WHEN NOT coalesce(json_exists(quote, '$."06. volume"'), false) THEN 0
                WHEN regexp_full_match(quote ->> '$."06. volume"', '\s*[+-]?\d+\s*')
                THEN try_cast(quote ->> '$."06. volume"' AS BIGINT) END AS volume,
           CASE WHEN json_exists(quote, '$."10. change percent"')
                THEN quote ->> '$."10. change percent"' ELSE '0%' END AS change_percent
    FROM bodies
),
responses AS (
    SELECT *, CASE WHEN broken THEN 'bad_response' WHEN price IS NULL THEN 'bad_price'
                   WHEN volume IS NULL THEN 'bad_volume' END AS reason
    FROM decoded
)"""

PUBLISH_QUOTES = (
    f"WITH {_RESPONSES_CTE} SELECT {TICK_COLUMNS} FROM responses WHERE reason IS NULL"
)

QUOTE_ERRORS = f"""
WITH {_RESPONSES_CTE} SELECT symbol, fetched_at, reason FROM responses WHERE reason IS NOT NULL
"""

POLL_HEALTH = f"""
WITH {_RESPONSES_CTE}
SELECT symbol, {period("fetched_at", 60)} AS hour_start, count(*) AS polls,
       count(*) FILTER (reason IS NULL AND price > 0) AS quotes,
       count(*) FILTER (reason IS NULL AND price <= 0) AS empties, count(reason) AS errors,
       max(fetched_at) FILTER (reason IS NULL AND price > 0) AS last_quote_at
FROM responses GROUP BY symbol, hour_start
"""

QUOTES_TO_VWAP = f"""
WITH {_RESPONSES_CTE}, {ticks("reason IS NULL AND price > 0", "responses")}
SELECT day AS date, symbol, {vwap_aggregates("day_")} FROM ticks GROUP BY day, symbol
"""

REJECTED_MESSAGES = f"""
WITH {MESSAGE_CTES}
SELECT bus_partition, bus_offset, value, reason FROM checked WHERE reason IS NOT NULL
"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH documents AS (SELECT *, {json_object("value")} AS doc FROM tick_messages),
fields AS (
    SELECT enqueued_at, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM documents, json_each(doc) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY bus_partition, bus_offset, member.key)
)
SELECT {utc_date("enqueued_at")} AS date, field, json_type, count(*) AS messages,
       min(enqueued_at) AS first_seen,
       (field IN ('symbol', 'change_percent', 'timestamp') AND json_type = 'string')
       OR (field IN ('price', 'volume') AND json_type = 'number') AS expected
FROM fields GROUP BY date, field, json_type
"""

MERGE_REPLAYED_MESSAGES = f"""
WITH {MESSAGE_CTES} SELECT {TICK_COLUMNS} FROM sent EXCEPT SELECT {TICK_COLUMNS} FROM stock_prices
"""

LOAD_TEXT_TICKS = rf"""
WITH stripped AS (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM text_ticks),
typed AS (
    SELECT symbol, try_cast(price AS DECIMAL(18, 4)) AS price,
           try_cast(volume AS BIGINT) AS volume, change_percent,
           try_cast(timestamp || 'Z' AS TIMESTAMPTZ) AS timestamp
    FROM stripped
    WHERE regexp_full_match(price, '[+-]?\d+(\.\d+)?')
      AND (volume IS NULL
           OR regexp_full_match(volume, '[+-]?\d+') AND try_cast(volume AS BIGINT) IS NOT NULL)
      AND regexp_full_match(
          timestamp, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
)
SELECT {TICK_COLUMNS} FROM typed WHERE symbol IS NOT NULL AND price > 0 AND timestamp IS NOT NULL
"""

DELIVERY_FAULTS = """
WITH offsets AS (
    SELECT bus_partition, bus_offset, count(*) AS copies FROM resumed_messages GROUP BY ALL
),
holes AS (
    SELECT bus_partition, 'missing' AS fault,
           lag(bus_offset) OVER (PARTITION BY bus_partition ORDER BY bus_offset) + 1
               AS first_offset,
           bus_offset - 1 AS last_offset
    FROM offsets QUALIFY first_offset <= last_offset
),
again AS (
    SELECT *, bus_offset - row_number() OVER (PARTITION BY bus_partition ORDER BY bus_offset) AS run
    FROM offsets WHERE copies > 1
)
SELECT *, last_offset - first_offset + 1 AS messages
FROM (
    FROM holes
    UNION ALL
    SELECT bus_partition, 'repeated', min(bus_offset), max(bus_offset)
    FROM again GROUP BY bus_partition, run
)
"""
