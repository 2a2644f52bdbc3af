"""URL filtering by host and path rules, falling back to two character-level language models when no rule matches.

One Markov model is trained on accepted URLs and one on rejected URLs. A URL's score is its per-character log-likelihood
ratio, which is calibrated to a probability on held-out URLs. Everything runs as DataFrame operations, and the models
are stored as DataFrames, so neither the rules nor the n-gram counts have to fit in memory.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    left,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from featurekiln.functions.values import as_column, fill_null
from featurekiln.llm.corpus import sanitize_text, temp_column_name, with_struct_fields
from featurekiln.operators.frames import materialize, ensure_parallelism

CLASSES = ("accepted", "rejected")
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
START, END = "\x02", "\x03"
# Uniform prior probability of a character, used as the base case for smoothing.
UNSEEN_CHAR_PROBABILITY = 1 / 256
CALIBRATION_FOLDS = 5
MIN_VARIANCE = 1e-4
MAX_STD_DEVIATIONS = 2


def _lower_ascii(text: Column | str) -> Column:
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _lower_ascii(regexp_extract(sanitize_text(url), HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, excluding the query string and fragment."""
    return regexp_extract(sanitize_text(url), HOST_AND_PATH, 2)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the matching ``rule`` and ``rejected`` flag for each distinct ``url``; both are null if no rule matches.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence; ties prefer block over allow, then the longer host.
    """
    rules = rules.filter(
        col("host").isNotNull() & col("verdict").isin("allow", "block")
    ).select(
        _lower_ascii("host").alias("rule_host"),
        fill_null("path", "").alias("rule_path"),
        (col("verdict") == "block").alias("rejected"),
    )
    max_depth = rules.agg(F.max(size(split("rule_host", r"\.")))).first()[0] or 1
    parsed_urls = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    domains = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_depth + 1)])
    )
    join_condition = (col("domain") == col("rule_host")) & col("path").startswith(
        col("rule_path")
    )
    rule = concat("rule_host", "rule_path")
    priority = struct(
        F.length(rule), "rejected", F.length("rule_host"), rule.alias("rule")
    )
    matched = parsed_urls.select("url", "path", explode(domains).alias("domain")).join(
        rules, join_condition, "left"
    )
    return (
        matched.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.rejected")
    )


def _explode_char_windows(order: int) -> Column:
    """Explode ``url`` into one row per character and end marker, each with its ``order`` preceding characters."""
    padded = concat(lit(START * order), _lower_ascii("url"), lit(END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("window")


def _explode_suffixes(order: int) -> Column:
    """Explode ``window`` into one row per suffix: its last character with 0 to ``order`` characters of context."""
    return explode(
        array(*[right("window", lit(n + 1)) for n in range(order + 1)])
    ).alias("gram")


def _context() -> Column:
    return left("gram", F.length("gram") - 1).alias("context")


def _interpolate(name: str) -> Column:
    """Apply Witten-Bell smoothing: contexts with more distinct next characters give the lower order more weight."""
    total, n_distinct, backoff = (
        col(f"{name}_{suffix}") for suffix in ("total", "kinds", "shorter")
    )
    return (
        when(
            total > 0,
            (fill_null(name, 0) + n_distinct * backoff) / (total + n_distinct),
        )
        .otherwise(backoff)
        .alias(name)
    )


@dataclass(frozen=True)
class UrlModels:
    """Context and n-gram counts for the Markov models of accepted and rejected URLs."""

    order: int
    contexts: DataFrame
    grams: DataFrame

    @classmethod
    def fit(
        cls, labelled: DataFrame, order: int = 4, min_context_count: int = 3
    ) -> UrlModels:
        """Fit on all rows of ``url`` and ``rejected``. Rare contexts are pruned, so the order varies with the data."""
        window_counts = (
            labelled.select("rejected", _explode_char_windows(order))
            .groupBy("window")
            .agg(
                count_if(~col("rejected")).alias("accepted"),
                count_if("rejected").alias("rejected"),
            )
        )
        suffixes = window_counts.select(*CLASSES, _explode_suffixes(order))
        grams = materialize(
            suffixes.groupBy("gram").agg(*[F.sum(name).alias(name) for name in CLASSES])
        )
        contexts = grams.groupBy(_context()).agg(
            *[F.sum(name).alias(f"{name}_total") for name in CLASSES],
            *[count_if(col(name) > 0).alias(f"{name}_kinds") for name in CLASSES],
        )
        is_frequent = col("accepted_total") + col("rejected_total") >= min_context_count
        return cls(order, materialize(contexts.filter(is_frequent)), grams)

    def _with_log_ratios(self, window_counts: DataFrame) -> DataFrame:
        """Add each window's log-likelihood ratio, smoothing each distinct suffix once from the next shorter suffix.

        Distinct suffixes that share a context or a shorter suffix differ in one character. This limits skew: the rows
        per join key are bounded by the alphabet size, regardless of how many windows share a suffix.
        """
        suffixes = (
            window_counts.select("count", _explode_suffixes(self.order))
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
        )
        with_contexts = suffixes.select("*", _context()).join(
            self.contexts, "context", "left"
        )
        gram_stats = materialize(with_contexts.join(self.grams, "gram", "left"))
        backoff_cols = [f"{name}_shorter" for name in CLASSES]
        level = gram_stats.filter(F.length("gram") == 1).withColumns(
            dict.fromkeys(backoff_cols, lit(UNSEEN_CHAR_PROBABILITY))
        )
        for length in range(2, self.order + 2):
            backoff_probs = level.select("gram", *map(_interpolate, CLASSES)).toDF(
                "ending", *backoff_cols
            )
            next_level = gram_stats.filter(F.length("gram") == length).withColumn(
                "ending", substr("gram", lit(2))
            )
            level = next_level.join(backoff_probs, "ending")
        log_ratio = log(_interpolate("rejected") / _interpolate("accepted")).alias(
            "log_ratio"
        )
        return level.select(col("gram").alias("window"), "count", log_ratio)

    def score(self, urls: DataFrame, broadcast_windows: int = 20_000) -> DataFrame:
        """Add a ``score`` to the distinct URLs; it is positive if the URL is more likely under the rejected model.

        Each distinct window is smoothed once. The ``broadcast_windows`` most frequent ones use a broadcast join, and
        only the rest are shuffled, so no shuffled window accounts for more than ``1 / broadcast_windows`` of all rows.
        """
        # Key by hash: repeating the full URL on every character's row would be quadratic in the URL length.
        keyed = urls.withColumn("key", unhex(md5("url")))
        windows = keyed.select("key", _explode_char_windows(self.order))
        log_ratios = materialize(
            self._with_log_ratios(windows.groupBy("window").count())
        )
        frequent = broadcast(
            log_ratios.orderBy(desc("count"), "window").limit(broadcast_windows)
        )
        rare = windows.join(frequent, "window", "anti").join(log_ratios, "window")
        # Cast to decimal so the result does not depend on summation order.
        mean = avg(col("log_ratio").cast("decimal(14, 10)")).cast("double")
        scores = (
            windows.join(frequent, "window")
            .unionByName(rare)
            .groupBy("key")
            .agg(mean.alias("score"))
        )
        return keyed.join(scores, "key").drop("key")


@dataclass(frozen=True)
class Calibration:
    """A linear mapping from score to log odds of rejection, with a lower bound on typical rejected-URL scores."""

    slope: float
    intercept: float
    lowest_usual: float

    @classmethod
    def fit(cls, held_out: DataFrame) -> Calibration | None:
        """Fit a normal distribution to the ``score`` of each class, using a pooled variance.

        Return None if a class is missing or the rejected mean does not exceed the accepted mean.
        """
        class_stats = (
            held_out.groupBy("rejected")
            .agg(count("*"), avg("score"), var_pop("score"))
            .collect()
        )
        if len(class_stats) < len(CLASSES):
            return None
        (_, n_accepted, accepted_mean, accepted_var), (
            _,
            n_rejected,
            rejected_mean,
            rejected_var,
        ) = sorted(class_stats)
        pooled_var = max(
            (n_accepted * accepted_var + n_rejected * rejected_var)
            / (n_accepted + n_rejected),
            MIN_VARIANCE,
        )
        slope = (rejected_mean - accepted_mean) / pooled_var
        intercept = (
            math.log(n_rejected / n_accepted)
            - slope * (accepted_mean + rejected_mean) / 2
        )
        return (
            cls(
                slope,
                intercept,
                rejected_mean - MAX_STD_DEVIATIONS * math.sqrt(rejected_var),
            )
            if slope > 0
            else None
        )

    def probability(self, score: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * score + self.intercept)))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    order: int = 4,
    min_probability: float = 0.9,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``score`` and ``block_probability``.

    A matching rule determines the verdict. Distinct URLs matched by rules also serve as labelled data: 80% for training
    and 20% for calibration. An unmatched URL is blocked if its probability is at least ``min_probability`` and its score
    is typical of rejected URLs, so out-of-distribution URLs are allowed. If the rules label too few examples of either
    class to calibrate, the probability is null and unmatched URLs are allowed.

    A null URL is treated as empty. Without ``://``, host and path are empty. Duplicate URLs are counted once and get the
    same result. Empty input returns no rows.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    keyed = pages.withColumn(key_col, sanitize_text(url))
    urls = ensure_parallelism(
        materialize(match_rules(keyed.select(col(key_col).alias("url")), rules))
    )

    labelled = urls.filter(col("rejected").isNotNull())
    is_held_out = pmod(xxhash64("url"), CALIBRATION_FOLDS) == 0
    scored = materialize(
        UrlModels.fit(labelled.filter(~is_held_out), order).score(urls)
    )
    calibration = Calibration.fit(
        scored.filter(col("rejected").isNotNull() & is_held_out)
    )

    probability = lit(None).cast("double")
    is_blocked = col("rejected")
    if calibration:
        probability = calibration.probability(col("score"))
        is_predicted_rejected = (probability >= min_probability) & (
            col("score") >= calibration.lowest_usual
        )
        is_blocked = coalesce(is_blocked, is_predicted_rejected)
    fields = struct(
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        when(is_blocked, "block").otherwise("allow").alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )
    joined = keyed.join(
        scored.select(col("url").alias(key_col), fields.alias(result_col)), key_col
    )
    return with_struct_fields(joined, col(result_col)).drop(key_col, result_col)
