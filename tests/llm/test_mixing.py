from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from meterflow.llm import skew
from meterflow.llm.mixing import MixConfig, allocate_quotas, mix_documents
from meterflow.operators import hot_keys
from tests.llm.support import documents, prose, collect_sorted

RECIPE = MixConfig({"lang": {"aa": 1, "bb": 1, "cc": 0}, "source": {"web": 3}})


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        (80, [30, 10, 30, 10, 0]),
        (200, [50, 50, 75, 25, 0]),
        (601, [50, 100, 338, 113, 0]),
        (10_000, [50, 100, 1000, 1000, 0]),
        (0, [0, 0, 0, 0, 0]),
    ],
    ids=[
        "plenty",
        "sibling_steps_in",
        "other_branch_steps_in",
        "all_there_is",
        "nothing",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    paths = [["aa", "web"], ["aa", "books"], ["bb", "web"], ["bb", None], ["cc", "web"]]
    supplies = [50, 100, 1000, 1000, 1000]
    leaves = spark.createDataFrame(
        zip(paths, supplies), "path array<string>, supply bigint"
    )
    rows = allocate_quotas(
        leaves.coalesce(1).cache(), replace(RECIPE, tokens=tokens)
    ).collect()
    quotas = {tuple(row.path): row.quota for row in rows}
    assert [quotas[tuple(path)] for path in paths] == expected


@pytest.mark.parametrize("tokens", [7, 29_999, 250_001])
def test_budget_is_allocated_exactly_across_many_siblings(spark, tokens):
    leaves = spark.range(30_000).selectExpr(
        "array(if(id = 29, 'web', string(id))) AS path", "1 + id % 30 AS supply"
    )
    rows = allocate_quotas(
        leaves, MixConfig({"source": {"web": 3}}, tokens=tokens)
    ).collect()
    quotas, supplies = np.array([(row.quota, row.supply) for row in rows]).T
    weights = np.array([3 if row.path == ["web"] else 1 for row in rows])
    low, high = 0.0, 30.0
    for _ in range(60):
        level = (low + high) / 2
        is_under_budget = np.minimum(supplies, level * weights).sum() < tokens
        low, high = (level, high) if is_under_budget else (low, level)
    assert quotas.sum() == tokens and (quotas <= supplies).all()
    assert np.abs(quotas - np.minimum(supplies, level * weights)).max() < 1


def test_each_leaf_samples_a_prefix_of_its_seeded_order_up_to_quota(spark):
    rows = [
        (i, prose(i, 9 + i % 7), "aa" if i < 40 else "bb", "web") for i in range(600)
    ]
    docs = documents(spark, rows)
    config = replace(RECIPE, tokens=2600, max_epochs=4)
    sampled = mix_documents(docs, config).orderBy("epoch", "draw").collect()
    full_mix = mix_documents(docs.repartition(3), replace(config, tokens=10**6))
    full_rows = full_mix.orderBy("epoch", "draw").collect()
    assert Counter(row.doc_id for row in full_rows) == dict.fromkeys(range(600), 4)
    for lang, epochs in (("aa", {0, 1, 2}), ("bb", {0})):
        lang_rows = [row for row in sampled if row.lang == lang]
        full_order = [(row.doc_id, row.epoch) for row in full_rows if row.lang == lang]
        assert [(row.doc_id, row.epoch) for row in lang_rows] == full_order[
            : len(lang_rows)
        ]
        assert sum(row.tokens_taken for row in lang_rows) == 1300
        assert all(row.tokens_taken == row.n_tokens for row in lang_rows[:-1])
        assert {row.epoch for row in lang_rows} == epochs
    reseeded = mix_documents(docs, replace(config, seed=1)).collect()
    assert {row.doc_id for row in reseeded} != {row.doc_id for row in sampled}


def test_duplicate_rows_split_remaining_quota(spark):
    sampled = mix_documents(
        documents(spark, [(1, "same")] * 4), replace(RECIPE, tokens=10), tokens=lit(5)
    )
    assert [row.tokens_taken for row in sampled.collect()] == [3] * 4


def test_handles_edge_cases_and_empty_input(awkward, empty):
    assert mix_documents(awkward, RECIPE).count() == awkward.count()
    assert mix_documents(empty, RECIPE).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"lang": {"aa": -1}})


def test_mix_is_unchanged_when_plan_is_too_large_to_broadcast(spark, monkeypatch):
    rows = [
        (i, prose(i, 9), "aa", ("web", "web", "books", None)[i % 4]) for i in range(60)
    ]
    docs = documents(spark, rows + rows[:1] * 30)
    config = MixConfig({"source": {"web": 1, "books": 2}}, share=1.2, max_epochs=3)
    broadcast_result = collect_sorted(mix_documents(docs, config))
    monkeypatch.setattr(skew, "fits_broadcast", lambda table: False)
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 7)
    assert (
        broadcast_result
        and collect_sorted(mix_documents(docs, config)) == broadcast_result
    )
