"""Classify URLs with allow/block rules, falling back to a character-level model.

All steps are DataFrame operations on deduplicated URLs.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    ifnull,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from tickflow.llm.rows import join_results, alias_columns
from tickflow.llm.url_model import MarkovClassifier, calibrate
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Hosts are hashed into folds; one is held out of a preliminary fit and used for calibration.
_CALIBRATION_FOLDS = 5
_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the lowercased `host` after the first `://` and the `path`, each empty if missing."""
    host, path = (
        regexp_extract(ifnull(url, lit("")), _HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for `filter_urls` from a short list of (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1).select(inline(rows.cast(schema)))


def label_by_keywords(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Weakly label each `url` as `rejected` if it contains a keyword with no adjacent letters.

    All other URLs are labelled accepted, so unlisted spellings in `pages` are learnt as acceptable.
    """
    pattern = rf"(?<![a-z])(?:{'|'.join(map(re.escape, keywords)) or '(?!)'})(?![a-z])"
    return pages.select(
        "url", _lower_ascii(col("url")).rlike(pattern).alias("rejected")
    )


def _compute_calibrated_scores(
    urls: DataFrame, labelled: DataFrame, order: int, min_count: int
) -> tuple[DataFrame, Column]:
    """Fit on all examples and return each URL's `ratio` and a calibrated probability expression.

    Calibration uses held-out hosts because most hosts being scored are unseen in training.
    """

    def fit_classifier(examples: DataFrame) -> MarkovClassifier:
        has_both_classes = examples.select("rejected").distinct().count() == 2
        return MarkovClassifier.fit(
            examples if has_both_classes else examples.limit(0), order, min_count
        )

    host = parse_url_parts(col("url"))["host"]
    is_held_out = pmod(xxhash64(host), lit(_CALIBRATION_FOLDS)) == 0
    held_out = labelled.filter(is_held_out)
    held_out_scores = fit_classifier(labelled.filter(~is_held_out)).score(
        held_out.select("url").distinct()
    )
    probability = calibrate(held_out.join(held_out_scores, "url"))
    return materialize(fit_classifier(labelled).score(urls), "url-scores"), probability


def _find_longest_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `rejected` flag for each URL that has a match."""
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        _lower_ascii(col("host")).alias("domain"),
        ifnull("path", lit("")).alias("prefix"),
        (col("verdict") == BLOCK).alias("rejected"),
    )
    valid_rules = lookup_table(valid_rules.distinct(), "url-rules")
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = (
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    domains = array_distinct(array(*suffixes))
    rule = concat("domain", "prefix")
    priority = struct(length(rule).alias("size"), "rejected", rule.alias("rule"))
    return (
        urls.select("url", "path", explode(domains).alias("domain"))
        .join(valid_rules, "domain")
        .filter(col("path").startswith(col("prefix")))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.rejected")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    examples: DataFrame | None = None,
    order: int = 4,
    min_count: int = 3,
    threshold: float = 0.5,
    learn_from_rules: bool = True,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, `rule`, `block_probability` and `verdict`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest match takes precedence, and block rules win ties. Rules without
    a host or a known verdict are ignored, and a null path matches every path.

    Unmatched URLs are blocked if their probability exceeds `threshold`. The models are trained on
    `examples` (`url`, `rejected`), using contexts of up to `order` characters that occur at least
    `min_count` times. With `learn_from_rules`, rule-matched URLs are also used for training. This
    works well for site lists, but with a few broad rules the models overfit to the rule text. The
    probability is 0.5 unless the training data has both classes. Null URLs are treated as empty
    strings, and duplicate URLs count once.
    """
    url = ifnull("url", lit(""))
    urls = (
        pages.select(url.alias("url"))
        .distinct()
        .select("url", *alias_columns(parse_url_parts(col("url"))))
    )
    urls = materialize(urls, "urls")
    rule_matches = materialize(_find_longest_matching_rules(urls, rules), "ruled-urls")
    labelled = rule_matches.select("url", "rejected").filter(lit(learn_from_rules))
    if examples is not None:
        labelled = labelled.union(
            examples.select("url", "rejected").dropna()
        ).distinct()
        labelled = materialize(labelled, "url-examples")
    scores, probability = _compute_calibrated_scores(urls, labelled, order, min_count)

    scored_urls = urls.join(scores, "url").join(rule_matches, "url", "left")
    is_blocked = coalesce("rejected", probability > threshold)
    result_columns = {name: col(name) for name in ("host", "path", "rule")} | {
        "block_probability": probability,
        "verdict": when(is_blocked, BLOCK).otherwise(ALLOW),
    }
    return join_results(
        pages, {"url": url}, lookup_table(scored_urls, "judged-urls"), result_columns
    )
