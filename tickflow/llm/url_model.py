"""Score URLs by the likelihood ratio of two character language models, using DataFrame operations.

Each is a variable-order Markov model with Witten-Bell smoothing: a character's probability given a
context is interpolated with the lower-order estimate, whose weight grows with the number of distinct
characters seen after that context. Rare contexts are pruned, so the order depends on the data.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    try_divide,
    var_pop,
)

from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

CLASSES = ("accepted", "rejected")
# URL start and end markers, and the alphabet size used to smooth the lowest-order context.
_START, _END, _ALPHABET = "\x02", "\x03", 256
# Log-likelihoods are summed as fixed-point integers so that the total is order-independent.
_FIXED_POINT_SCALE = 10**6
# Near-constant scores would otherwise make the calibration slope unbounded.
_MIN_VARIANCE = 1e-3


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Emit a `gram` for each `url` character and the end marker, with `order` characters of context."""
    # Indexing a character requires a scan, so extract all n-grams in a single pass.
    padded = concat(lit(_START * order), lower("url"), lit(_END))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return urls.withColumn("gram", explode_outer(ngrams))


@dataclass(frozen=True)
class MarkovClassifier:
    """A URL classifier holding per-class n-gram counts and the contexts retained after pruning."""

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, order: int, min_count: int) -> Self:
        """Fit the classifier by counting n-grams in all (`url`, `rejected`) rows."""
        by_ngram = _explode_ngrams(examples.select("url", "rejected"), order).groupBy(
            "gram"
        )
        max_order_counts = by_ngram.agg(
            count_if(~col("rejected")).alias("accepted"),
            count_if("rejected").alias("rejected"),
        )
        suffixes = array(*(right("gram", lit(size + 1)) for size in range(order + 1)))
        ngrams = materialize(
            max_order_counts.withColumn("gram", explode(suffixes))
            .groupBy("gram")
            .agg(*(F.sum(label).alias(label) for label in CLASSES)),
            "url-grams",
        )
        contexts = (
            ngrams.groupBy(left("gram", length("gram") - 1).alias("context"))
            .agg(
                *(F.sum(label).alias(f"{label}_seen") for label in CLASSES),
                *(
                    count_if(col(label) > 0).alias(f"{label}_kinds")
                    for label in CLASSES
                ),
            )
            .filter(col("accepted_seen") + col("rejected_seen") >= min_count)
        )
        return cls(order, ngrams, materialize(contexts, "url-contexts"))

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the rejected/accepted log-likelihood ratio of each n-gram's last character.

        Expects distinct, highest-order n-grams.
        """
        context_sizes = explode(sequence(lit(0), lit(self.order)))
        suffix = right("longest", col("size") + 1)
        ngram_stats = (
            ngrams.select(col("gram").alias("longest"), context_sizes.alias("size"))
            .withColumns({"gram": suffix, "context": left(suffix, "size")})
            .join(self.contexts, "context", "left")
            .join(self.grams, "gram", "left")
            .fillna(0)
        )
        stat_columns = [
            f"{label}{stat}" for label in CLASSES for stat in ("", "_seen", "_kinds")
        ]
        stats_by_order = sort_array(collect_list(struct("size", *stat_columns))).alias(
            "steps"
        )

        def probability(label: str) -> Column:
            def interpolate(lower_order_prob: Column, stats: Column) -> Column:
                context_count = stats[f"{label}_seen"]
                distinct_count = stats[f"{label}_kinds"]
                smoothed = try_divide(
                    stats[label] + distinct_count * lower_order_prob,
                    context_count + distinct_count,
                )
                return coalesce(smoothed, lower_order_prob)

            return aggregate("steps", lit(1 / _ALPHABET), interpolate)

        log_ratio = F.round(
            log(probability("rejected") / probability("accepted")) * _FIXED_POINT_SCALE
        )
        return (
            ngram_stats.groupBy(col("longest").alias("gram"))
            .agg(stats_by_order)
            .select("gram", log_ratio.cast("long").alias("units"))
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Return the mean per-character log-likelihood `ratio` for each distinct `url`."""
        ngrams = _explode_ngrams(urls.select("url"), self.order)
        log_ratios = lookup_table(
            self._log_ratios(ngrams.select("gram").distinct()), "url-ratios"
        )
        mean = F.sum("units") / count("*") / _FIXED_POINT_SCALE
        return ngrams.join(log_ratios, "gram").groupBy("url").agg(mean.alias("ratio"))


def calibrate(scored: DataFrame) -> Column:
    """Fit the probability of rejection given `ratio` from (`ratio`, `rejected`) rows.

    Uses the logistic curve implied by two normal distributions with equal variance and equal class
    priors. If a class is missing, or the rejected class does not have the higher mean, the raw
    ratio is used as the log-odds.
    """
    aggregates = count("*"), avg("ratio"), var_pop("ratio")
    by_class = (
        scored.groupBy("rejected")
        .agg(*aggregates)
        .toDF("rejected", "rows", "mean", "spread")
    )
    class_stats = sorted(by_class.collect())
    log_odds = col("ratio")
    if len(class_stats) == 2 and class_stats[1].mean > class_stats[0].mean:
        accepted, rejected = class_stats
        variance = sum(c.rows * c.spread for c in class_stats) / (
            accepted.rows + rejected.rows
        )
        slope = (rejected.mean - accepted.mean) / max(variance, _MIN_VARIANCE)
        log_odds = round(slope, 6) * (
            log_odds - round((accepted.mean + rejected.mean) / 2, 6)
        )
    return 1 / (1 + exp(-log_odds))
