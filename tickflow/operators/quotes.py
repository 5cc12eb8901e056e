"""Parsing of quote service responses into tick events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_json,
    ifnull,
    isnotnull,
    isnull,
    lit,
    when,
)

from tickflow.functions.exact import parse_price
from tickflow.functions.strict_json import (
    WHITESPACE_PATTERN,
    get_nested_members,
    member,
    get_json_text,
    with_json_members,
)
from tickflow.functions.utc import MICROS_PER_HOUR, period_start
from tickflow.plans.fence import with_pushdown_barrier
from tickflow.schemas import TICK_COLUMNS

# Response keys for the quote object and its price, volume and change fields.
QUOTE_KEY = "Global Quote"
PRICE_KEY = "05. price"
VOLUME_KEY = "06. volume"
CHANGE_KEY = "10. change percent"
# Default values for keys missing from the response.
DEFAULT_PRICE = "0"
DEFAULT_VOLUME = "0"
DEFAULT_CHANGE = "0%"

_FIELDS = {
    "price": (PRICE_KEY, DEFAULT_PRICE),
    "volume": (VOLUME_KEY, DEFAULT_VOLUME),
    "change_percent": (CHANGE_KEY, DEFAULT_CHANGE),
}
# Fast path: nearly all responses hold only a quote of short strings, which Spark parses directly.
_STRING_PATTERN = (
    rf'{WHITESPACE_PATTERN}"[^"\\\x00-\x1f]{{0,200}}+"{WHITESPACE_PATTERN}'
)
_FAST_PATH_PATTERN = (
    rf'\A{WHITESPACE_PATTERN}\{{{WHITESPACE_PATTERN}"{QUOTE_KEY}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}'
    rf"\{{{_STRING_PATTERN}:{_STRING_PATTERN}(?:,{_STRING_PATTERN}:{_STRING_PATTERN})*+\}}{WHITESPACE_PATTERN}\}}{WHITESPACE_PATTERN}\z"
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a tick event with a rejection `reason`, which is null if valid.

    The event uses the requested symbol and the poll time. A missing quote or key falls back to its
    default, so a throttling notice becomes an event with price 0, which ingestion drops. A price or
    volume that is present but null or unparseable is an error. The change field never causes an
    error: a non-scalar value, such as an object or array, becomes null.
    """
    body = col("body")
    is_fast_path = col("is_plain")
    fields_ddl = ", ".join(f"`{key}`: string" for key, _ in _FIELDS.values())
    fast_path_quote = from_json(
        when(is_fast_path, body), f"`{QUOTE_KEY}` struct<{fields_ddl}>"
    )[QUOTE_KEY]
    flagged = responses.withColumn(
        "is_plain", ifnull(body.rlike(_FAST_PATH_PATTERN), lit(False))
    )
    quote_members = get_nested_members(col("quote"))
    extracted = (
        with_json_members(flagged, when(~is_fast_path, body), nested=True)
        .withColumns(
            {"plain": fast_path_quote, "quote": member(col("members"), QUOTE_KEY)}
        )
        .withColumns(
            {name: member(quote_members, key) for name, (key, _) in _FIELDS.items()}
        )
    )

    def get_field_text(name: str) -> Column:
        key, default = _FIELDS[name]
        fallback = ifnull(col("plain")[key], lit(default))
        return (
            when(isnotnull(name), get_json_text(col(name)))
            .otherwise(fallback)
            .alias(name)
        )

    is_malformed = ~is_fast_path & (
        isnull("members") | (isnotnull("quote") & quote_members.isNull())
    )
    typed = extracted.select(
        "symbol",
        *map(get_field_text, _FIELDS),
        col("fetched_at").alias("timestamp"),
        is_malformed.alias("is_broken"),
    ).withColumns(
        {"price": parse_price("price"), "volume": col("volume").try_cast("long")}
    )
    reason = expr(
        """CASE WHEN is_broken THEN 'bad_response' WHEN price IS NULL THEN 'bad_price'
                WHEN volume IS NULL THEN 'bad_volume' END AS reason"""
    )
    return with_pushdown_barrier(
        typed.select(*TICK_COLUMNS, reason), *TICK_COLUMNS, "reason"
    )


def select_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the tick events from valid responses."""
    return parsed.filter(isnull("reason")).select(*TICK_COLUMNS)


def quote_errors(parsed: DataFrame) -> DataFrame:
    """Return invalid responses with the first matching rejection reason."""
    return parsed.filter(isnotnull("reason")).select(
        "symbol", col("timestamp").alias("fetched_at"), "reason"
    )


def poll_health(parsed: DataFrame) -> DataFrame:
    """Count polls per symbol and hour by outcome: quote, response without a price, or error."""
    is_valid = isnull("reason")
    has_quote = is_valid & (col("price") > 0)
    return parsed.groupBy(
        "symbol", period_start("timestamp", MICROS_PER_HOUR).alias("hour_start")
    ).agg(
        count("*").alias("polls"),
        count_if(has_quote).alias("quotes"),
        count_if(is_valid & ~has_quote).alias("empties"),
        count("reason").alias("errors"),
        F.max(when(has_quote, col("timestamp"))).alias("last_quote_at"),
    )
