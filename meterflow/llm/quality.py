"""Rule-based document quality filtering and host-level blocking.

Each host's failure rate is shrunk towards a beta prior fitted across all hosts (empirical Bayes).
A few bad documents therefore do not block a small host, while the estimate for a large host stays
close to its observed rate.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterflow.functions.vectors import bind_once
from meterflow.llm.columns import WHITE_SPACE, text_or_empty, words
from meterflow.llm.skew import join_skewed_lookup
from meterflow.workspace import materialize

WINDOW_WORDS = 8
# Clamp the prior strength to 2-1000 pseudo-documents, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the smoothed failure rate above which a host is blocked."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_capital_share: float = 0.6
    max_host_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        n_words = col("n_words")
        word_chars = col("word_chars")
        min_length, max_length = self.mean_word_length
        allowed_dup_lines = greatest(self.max_dup_line_share * col("n_lines"), lit(1))
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": col("n_dup_lines") > allowed_dup_lines,
            "word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
            "capitals": col("n_capitals") > self.max_capital_share * word_chars,
        }


class BetaPrior(NamedTuple):
    """Pseudo-counts of failing (``alpha``) and passing (``beta``) documents added to every host."""

    alpha: float
    beta: float


def _repeated_window_coverage(tokens: Column, starts: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make the duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                *(get(sorted_ngrams, i + offset)["phrase"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind_once(
        bind_once(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )


def count_repeated_words(tokens: Column) -> Column:
    """Count the words that belong to an 8-gram occurring more than once.

    If all n-gram hashes are distinct there are no duplicates, so the sort is skipped.
    """
    n_windows = size(tokens) - WINDOW_WORDS + 1
    starts = sequence(lit(0), n_windows - 1)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(_repeated_window_coverage(tokens, starts))
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Blank lines are not counted."""

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_counts(tokens, lines)
        ),
    )


def extract_host(origin: Column) -> Column:
    """Extract a URL's lower-cased host without ``www.``; a plain name is treated as a host."""
    host = regexp_extract(
        origin, r"^(?:[\w+.-]+://)?(?:[^/?#@]*@)?(?i:www\.)?([^/:?#]*)", 1
    )
    return coalesce(lower(host), lit(""))


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``n_failed`` and ``n_docs`` using the method of moments.

    Only variance in excess of binomial sampling noise is attributed to differences between hosts.
    """
    n_hosts, n_docs, n_failed, weighted_sq_rates, sum_sq_docs = hosts_df.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_failed, 2) / n_docs)",
        "sum(pow(n_docs, 2))",
    ).first()
    if not n_hosts:
        return BetaPrior(1.0, 1.0)
    mean = n_failed / n_docs
    bernoulli_var = mean * (1 - mean)
    excess_ss = weighted_sq_rates - n_docs * mean**2 - bernoulli_var * (n_hosts - 1)
    max_excess_ss = bernoulli_var * (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    strength = (
        min(max(max_excess_ss / excess_ss - 1, min_strength), max_strength)
        if excess_ss > 1e-9
        else max_strength
    )
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, smoothed ``host_rate`` and ``host_blocked`` per host."""
    hosts_df = materialize(
        checked_df.groupBy("host").agg(
            count("*").alias("n_docs"),
            count_if(col("failed_rules") != "").alias("n_failed"),
        )
    )
    has_host = col("host") != ""
    prior = fit_prior(hosts_df.filter(has_host))
    smoothed_rate = F.round(
        (col("n_failed") + prior.alpha) / (col("n_docs") + sum(prior)), 9
    )
    is_blocked = has_host & (smoothed_rate > rules.max_host_rate)
    return hosts_df.withColumns(
        {"host_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def evaluate_quality(
    docs_df: DataFrame, origin_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text counts, ``failed_rules`` and the host status for each input row.

    ``origin_col`` names a column of URLs or source names. A document is ``kept`` if it passes every
    rule and its host is not blocked. Null text is treated as empty and fails ``too_short``.
    Documents without an origin get the host ``""``, which is never blocked. Duplicate rows each
    count towards their host, null IDs are passed through, other columns are ignored, and empty
    input produces empty output.
    """
    counts_df = docs_df.select(
        "doc_id",
        extract_host(col(origin_col)).alias("host"),
        text_counts(text_or_empty()).alias("n"),
    ).select("doc_id", "host", "n.*")
    failed_rules = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.failures().items())
    )
    checked_df = materialize(counts_df).withColumn("failed_rules", failed_rules)
    joined_df = join_skewed_lookup(
        checked_df, evaluate_hosts(checked_df, rules), "host"
    )
    is_kept = (col("failed_rules") == "") & ~col("host_blocked")
    return joined_df.select(
        *checked_df.columns, "host_rate", "host_blocked", is_kept.alias("kept")
    )
