"""DuckDB reference SQL for the `storage` queries."""

from tickflow.queries.shared_sql import CUTOFF, IS_VALID, TICK_COLUMNS, ticks

WRITE_PARTITIONED = f"""
WITH {ticks()}
SELECT day AS date, nullif(symbol, '') AS symbol, count(*) AS row_count,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       sum(volume)::BIGINT AS total_volume
FROM ticks GROUP BY day, symbol
"""

LOOKUP_TICKS = f"""
WITH {ticks()}, filed AS (SELECT * REPLACE (nullif(symbol, '') AS symbol) FROM ticks)
SELECT 'date' AS lookup, day AS date, {TICK_COLUMNS} FROM filed WHERE day = '2025-03-19'
UNION ALL
SELECT 'symbol', day, {TICK_COLUMNS} FROM filed WHERE symbol = '0482'
UNION ALL
SELECT 'both', day, {TICK_COLUMNS} FROM filed WHERE symbol = 'ZUMAQ' AND day = '2025-03-20'
"""

# Omits the free-text rejection reason.
APPEND_ENFORCED = f"""
WITH offers AS (
    SELECT 1 AS attempt, false AS accepted, count(*) AS offered_rows FROM text_ticks
    UNION ALL SELECT 2, false, count(*) FROM venue_ticks
    UNION ALL SELECT 3, true, count(*) FROM venue_ticks WHERE {IS_VALID}
)
SELECT *, (SELECT count(*) FROM stock_prices) + accepted::INT * offered_rows AS table_rows
FROM offers
"""

APPEND_EVOLVING = f"""
SELECT {TICK_COLUMNS}, NULL::VARCHAR AS venue, NULL::DOUBLE AS bid, NULL::DOUBLE AS ask
FROM stock_prices
UNION ALL
SELECT {TICK_COLUMNS}, venue, book.bid::DOUBLE, book.ask::DOUBLE FROM venue_ticks WHERE {IS_VALID}
"""

TICKS_AS_OF = f"""
SELECT {TICK_COLUMNS}, batch_id FROM stock_prices
WHERE batch_id <= (SELECT max(batch_id) FROM stock_prices WHERE loaded_at <= {CUTOFF})
"""

INGEST_AUDIT = """
SELECT batch_id, min(loaded_at) AS loaded_at, count(*) AS row_count,
       count(DISTINCT symbol) AS symbols, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp,
       (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS total_rows
FROM stock_prices GROUP BY batch_id
"""

DEDUP_TICKS = f"""
SELECT {TICK_COLUMNS}, batch_id, count(*) OVER tick AS copies,
       count(DISTINCT price) OVER tick > 1 AS conflicting
FROM stock_prices WHERE timestamp IS NOT NULL
WINDOW tick AS (PARTITION BY symbol, timestamp)
QUALIFY row_number() OVER (
    tick ORDER BY batch_id, price, volume NULLS LAST, change_percent NULLS LAST) = 1
"""
