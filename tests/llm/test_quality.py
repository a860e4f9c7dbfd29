import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import skew
from meterflow.llm.quality import fit_prior, evaluate_quality
from meterflow.operators import hot_keys
from tests.llm.support import documents, prose, collect_sorted

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_quality_counts(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "😀# ", "\x0b", "b\xa0c\r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    texts += ["x " * 8, "x " * 9, prose(1, 20_000) + " " + prose(1, 9)]
    counts_df = evaluate_quality(documents(spark, list(enumerate(texts)))).select(
        *COUNT_COLUMNS
    )
    assert collect_sorted(counts_df) == [
        (i, *brute_force_quality_counts(text)) for i, text in enumerate(texts)
    ]


def test_fit_prior_recovers_beta_parameters_of_host_failure_rates(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5000)
    hosts = pa.table(
        {
            "n_docs": doc_counts,
            "n_failed": rng.binomial(doc_counts, rng.beta(2, 8, 5000)),
        }
    )
    assert fit_prior(spark.createDataFrame(hosts)) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("broadcast", [True, False])
def test_blocks_all_documents_of_low_quality_host_unless_host_is_small(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(skew, "fits_broadcast", lambda table: broadcast)
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 7)
    counts_by_source = {
        "https://WWW.Spam.example/a?b": (40, 36),
        "tiny.example": (3, 2),
        None: (9, 8),
    }
    counts_by_source |= {f"site{i}.example": (30, i % 4) for i in range(20)}
    rows = [
        (i, "too short" if i < n_failed else prose(i), "aa", source)
        for source, (n_docs, n_failed) in counts_by_source.items()
        for i in range(n_docs)
    ]
    quality_rows = evaluate_quality(documents(spark, rows)).collect()
    assert len(quality_rows) == len(rows)
    assert {row.host for row in quality_rows if row.host_blocked} == {"spam.example"}
    dropped_valid_doc_hosts = [
        row.host for row in quality_rows if not row.kept and not row.failed_rules
    ]
    assert dropped_valid_doc_hosts == ["spam.example"] * 4


def test_failed_rules_reports_each_violated_rule(spark):
    # Synthetic text, deliberately corrupted to trigger each rule.
    cases = {
        "": prose(1),
        "too_short": prose(1, 19),
        "repetitive": f"{prose(1)} {prose(1, 20)}",
        "symbols": prose(1).replace(" ", "### "),
        "repeated_lines": prose(1) + "\nclick here" * 3,
        "word_length": " ".join(prose(seed, 4).replace(" ", "") for seed in range(30)),
        "capitals": prose(1).upper(),
    }
    quality_df = evaluate_quality(documents(spark, list(enumerate(cases.values()))))
    assert collect_sorted(quality_df.select("doc_id", "failed_rules")) == list(
        enumerate(cases)
    )


def test_handles_edge_case_and_empty_tables(awkward, empty):
    quality_df = evaluate_quality(awkward)
    assert quality_df.count() == awkward.count()
    assert collect_sorted(
        quality_df.filter("doc_id = 1").select(*COUNT_COLUMNS, "kept")
    ) == [(1, 0, 0, 0, 0, 0, False)]
    assert evaluate_quality(empty).isEmpty()
