"""DuckDB SQL fragments shared by the `_sql` modules.

The reference SQL favors clarity over speed: one simple window per symbol, self-joins, and prices
as 128-bit integers scaled by 10,000 (`u`). Input tables must be registered as same-named views.
"""

CUTOFF = "TIMESTAMPTZ '2025-03-18 13:35:00+00'"
HOLDOUT_START = "TIMESTAMPTZ '2025-03-24 00:00:00+00'"
IS_VALID = "symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0"
IS_VALID_CHANGE_PERCENT = (
    r"regexp_full_match(change_percent, '[+-]?[0-9]+(\.[0-9]+)?%')"
)
TICK_COLUMNS = "symbol, price::DOUBLE AS price, volume, change_percent, timestamp"
TICK_WINDOW_SPEC = "PARTITION BY symbol ORDER BY timestamp NULLS FIRST, u, id"


def rounded_division(dividend: str, divisor: str) -> str:
    """Build SQL for integer division rounded half away from zero; null if the divisor is 0."""
    n = f"({dividend})::HUGEINT"
    d = f"nullif(({divisor})::HUGEINT, 0)"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def percent(numerator: str, denominator: str, scale: int) -> str:
    return f"({rounded_division(f'({numerator}) * {10 ** (scale + 2)}', denominator)}::DOUBLE / {10**scale})"


def utc_date(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def period(timestamp: str, minutes: int | str) -> str:
    return f"timezone('UTC', time_bucket(to_minutes({minutes}), timezone('UTC', {timestamp})))"


def vwap_cents(where: str = "true", over: str = "") -> str:
    agg_clauses = f"FILTER ({where}) {over}"
    return rounded_division(
        f"sum(u * volume) {agg_clauses}", f"sum(volume) {agg_clauses} * 100"
    )


def vwap_aggregates(prefix: str = "") -> str:
    return f"""{vwap_cents()}::DOUBLE / 100 AS vwap,
       sum(volume)::BIGINT AS total_volume, count(*) AS trade_count,
       {rounded_division("min(u)", "100")}::DOUBLE / 100 AS {prefix}low,
       {rounded_division("max(u)", "100")}::DOUBLE / 100 AS {prefix}high"""


def vwap_signal(cents: str) -> str:
    return (
        f"CASE sign(u - {cents} * 100) WHEN 1 THEN 'EXPENSIVE' WHEN -1 THEN 'CHEAP'"
        " WHEN 0 THEN 'FAIR' END"
    )


def severity(deviation: str) -> str:
    return (
        f"CASE WHEN {deviation} > 3 THEN 'HIGH' WHEN {deviation} > 2 THEN 'MEDIUM'"
        f" WHEN {deviation} > 1 THEN 'LOW' ELSE 'NORMAL' END"
    )


def ticks(
    where: str = "true", source: str = "stock_prices", name: str = "ticks"
) -> str:
    """Build a CTE that adds the scaled price `u`, the UTC `day` and a tie-breaker `id`."""
    return f"""{name} AS MATERIALIZED (
    SELECT *, (price::DECIMAL(38, 4) * 10000)::HUGEINT AS u, {utc_date("timestamp")} AS day,
           row_number() OVER () AS id
    FROM {source} WHERE {where}
)"""


def rolling(
    source: str = "ticks", name: str = "rolling", order: str = TICK_WINDOW_SPEC
) -> str:
    """Build a CTE that adds row number `n`, `prev_u`, moving averages in cents and deviation."""

    def moving_avg(window_size: int) -> str:
        frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
        return f"{rounded_division(f'sum(u) {frame}', f'count(*) {frame} * 100')} AS c{window_size}"

    return f"""{name} AS MATERIALIZED (
    SELECT *, {percent("abs(u - c5 * 100)", "c5 * 100", 4)} AS deviation_pct
    FROM (
        SELECT *, row_number() OVER w AS n, lag(u) OVER w AS prev_u, {moving_avg(3)}, {moving_avg(5)}, {moving_avg(7)}
        FROM {source} WINDOW w AS ({order})
    )
)"""


SIGNALS_CTE = """signals AS (
    SELECT *, CASE WHEN c3 > c7 THEN 'BUY' ELSE 'SELL' END AS signal
    FROM rolling WHERE c3 <> c7
    QUALIFY (c3 > c7) <> lag(c3 > c7) OVER (PARTITION BY symbol ORDER BY n)
)"""

MOVING_AVG_COLUMNS = "c3::DOUBLE / 100 AS ma_3, c7::DOUBLE / 100 AS ma_7"


def json_object(text: str) -> str:
    """Build SQL that nulls out all but strict JSON objects. DuckDB alone accepts NaN and `,}`."""
    without_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[}}\]]')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} AND regexp_matches({text}, '^\\s*\\{{')"
        f" THEN {text} END"
    )


def _has_type(field: str, *types: str) -> str:
    allowed = ", ".join(f"'{name}'" for name in ("NULL", *types))
    return f"coalesce(json_type(doc, '$.{field}'), 'NULL') IN ({allowed})"


_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"

MESSAGE_CTES = rf"""documents AS (SELECT *, {json_object("value")} AS doc FROM tick_messages),
decoded AS (
    SELECT *, doc ->> 'symbol' AS symbol, try_cast(doc ->> 'price' AS DECIMAL(18, 4)) AS price,
           try_cast(doc ->> 'volume' AS BIGINT) AS volume,
           doc ->> 'change_percent' AS change_percent,
           CASE WHEN regexp_full_match(doc ->> 'timestamp', '{_ISO_TIMESTAMP_PATTERN}')
                THEN try_cast((doc ->> 'timestamp') || 'Z' AS TIMESTAMPTZ)
                WHEN regexp_full_match(doc ->> 'timestamp', '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)')
                THEN try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM documents
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT ({_has_type("symbol", "VARCHAR")} AND {_has_type("change_percent", "VARCHAR")}
                  AND {_has_type("timestamp", "VARCHAR")}
                  AND {_has_type("price", "BIGINT", "UBIGINT", "DOUBLE")}
                  AND {_has_type("volume", "BIGINT", "UBIGINT")}
                  AND (volume IS NULL) = ((doc ->> 'volume') IS NULL)) THEN 'wrong_type'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN price IS NULL OR price <= 0 THEN 'bad_price'
        WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM decoded
),
{ticks("reason IS NULL", "checked", "sent")}"""
