"""DuckDB reference SQL for the `streams` queries."""

from tickflow.queries.shared_sql import (
    MOVING_AVG_COLUMNS,
    CUTOFF,
    IS_VALID,
    MESSAGE_CTES,
    SIGNALS_CTE,
    TICK_COLUMNS,
    vwap_aggregates,
    period,
    rolling,
    severity,
    ticks,
    utc_date,
    vwap_cents,
    vwap_signal,
)

_WINDOW_COLUMNS = f"{period('timestamp', 5)} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end"

STREAM_INGEST = f"WITH {MESSAGE_CTES} SELECT {TICK_COLUMNS}, day AS date FROM sent"

STREAM_INGEST_RESTART = f"""
WITH {MESSAGE_CTES}
SELECT bus_partition, bus_offset,
       CASE WHEN enqueued_at < TIMESTAMPTZ '2025-04-02 13:35:00+00' THEN 1 ELSE 2 END AS run,
       {TICK_COLUMNS}
FROM sent
"""

STREAM_QUARANTINE = f"""
WITH {MESSAGE_CTES}
SELECT bus_partition, bus_offset, enqueued_at, value, {utc_date("enqueued_at")} AS date, reason
FROM checked WHERE reason IS NOT NULL
"""

INGEST_RECONCILIATION = f"""
WITH {MESSAGE_CTES}
SELECT bus_partition, count(*) AS messages, count(*) - count(reason) AS stored,
       count(reason) AS quarantined, 0::BIGINT AS lost, 0::BIGINT AS repeated
FROM checked GROUP BY bus_partition
"""

STREAM_DEDUP = f"WITH {MESSAGE_CTES} SELECT DISTINCT {TICK_COLUMNS} FROM sent"

STREAM_WINDOW_BARS = f"""
WITH {MESSAGE_CTES}, placed AS (SELECT *, {_WINDOW_COLUMNS} FROM sent)
SELECT symbol, window_start, window_end, {vwap_aggregates()}
FROM placed WHERE window_end <= (SELECT max(timestamp) FROM sent) - INTERVAL 10 MINUTE
GROUP BY symbol, window_start, window_end
"""

STREAM_LATE_BARS = f"""
WITH {ticks("timestamp IS NOT NULL")},
placed AS (
    SELECT *, {_WINDOW_COLUMNS},
           CASE WHEN window_end + INTERVAL 10 MINUTE
                     <= (SELECT max(timestamp) FROM ticks WHERE loaded_at <= {CUTOFF}) THEN 1
                WHEN window_end + INTERVAL 10 MINUTE <= (SELECT max(timestamp) FROM ticks) THEN 2
           END AS delivery
    FROM ticks
)
SELECT symbol, window_start, window_end, {vwap_aggregates()}, delivery
FROM placed WHERE delivery = 2 OR delivery = 1 AND loaded_at <= {CUTOFF}
GROUP BY symbol, window_start, window_end, delivery
"""

STREAM_LATEST_PRICES = f"""
WITH {MESSAGE_CTES}
SELECT {TICK_COLUMNS} FROM sent
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY timestamp DESC, u DESC, volume DESC NULLS LAST, change_percent DESC NULLS LAST) = 1
"""

STREAM_DAILY_VWAP = f"""
WITH {MESSAGE_CTES} SELECT day AS date, symbol, {vwap_aggregates("day_")} FROM sent GROUP BY day, symbol
"""

STREAM_PRIOR_VWAP_SIGNALS = f"""
WITH {MESSAGE_CTES}, {ticks("timestamp IS NOT NULL")},
last_days AS (
    SELECT symbol, day AS vwap_date, {vwap_cents()} AS cents
    FROM ticks GROUP BY symbol, day HAVING sum(volume) <> 0
    QUALIFY day = max(day) OVER (PARTITION BY symbol)
)
SELECT bus_partition, bus_offset, symbol, timestamp, price::DOUBLE AS price, vwap_date,
       cents::DOUBLE / 100 AS vwap, {vwap_signal("cents")} AS signal
FROM sent LEFT JOIN last_days USING (symbol)
"""

STREAM_SPIKE_ALERTS = f"""
WITH {ticks(IS_VALID)}, {rolling(order="PARTITION BY symbol ORDER BY batch_id, timestamp, u, id")}
SELECT symbol, batch_id, timestamp, price::DOUBLE AS price, c5::DOUBLE / 100 AS rolling_avg,
       deviation_pct, {severity("deviation_pct")} AS spike_severity
FROM rolling WHERE deviation_pct > 1
"""

STREAM_CROSSOVERS = f"""
WITH {ticks(IS_VALID)},
in_date AS (
    SELECT * FROM ticks
    QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY symbol ORDER BY batch_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
{rolling("in_date")}, {SIGNALS_CTE}
SELECT symbol, batch_id, timestamp, price::DOUBLE AS price, {MOVING_AVG_COLUMNS}, signal FROM signals
"""

STREAM_PARTITIONED_INGEST = f"""
WITH {MESSAGE_CTES}
SELECT day AS date, nullif(symbol, '') AS symbol, count(*) AS row_count,
       count(*) FILTER (enqueued_at >= TIMESTAMPTZ '2025-04-02 13:35:00+00') AS backlog_rows,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       sum(price)::DOUBLE AS price_sum, sum(volume)::BIGINT AS total_volume
FROM sent GROUP BY 1, 2
"""

STREAM_LATE_TICKS = f"""
WITH arrivals AS (
    SELECT symbol, timestamp, epoch_us({period("timestamp", 5)}) + 300000000 AS window_end,
           CASE WHEN loaded_at <= {CUTOFF} THEN 1 ELSE 2 END AS delivery
    FROM stock_prices WHERE timestamp IS NOT NULL
),
judged AS (
    SELECT *, delivery = 2 AND window_end <= (
        SELECT epoch_us(max(timestamp)) - 600000000 FROM arrivals WHERE delivery = 1
    ) AS is_late
    FROM arrivals
)
SELECT delivery, count(*) AS ticks, count(*) FILTER (is_late) AS late_ticks,
       count(DISTINCT (symbol, window_end)) FILTER (is_late) AS late_bars
FROM judged GROUP BY delivery
"""
