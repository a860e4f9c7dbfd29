import duckdb
import pytest

from meterflow.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from meterflow.llm.definitions import BENCHMARK_CONTAINMENT_SQL
from tests.llm.support import documents, apply_random_edits, prose, collect_sorted


def make_benchmark(spark, texts):
    return documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id AS item_id", "text"
    )


def shingles(text: str) -> set:
    words = text.replace(".", " ").split()
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize(
    "search", [ContaminationConfig(), ContaminationConfig(percent=50, block_bytes=9000)]
)
def test_find_contamination_matches_brute_force(spark, search):
    items = [prose(seed, 5 + seed**2 // 5) for seed in range(40)]
    texts = [
        f"{prose(1000 + i, 20 * i)} {apply_random_edits(items[i % 40], i % 6, i)} {prose(i + 99)}"
        for i in range(150)
    ]
    item_sets = list(map(shingles, items))
    doc_sets = list(map(shingles, texts))
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(doc_sets)
        for item_id, item_shingles in enumerate(item_sets)
        if 100 * len(doc_shingles & item_shingles)
        >= search.percent * len(item_shingles)
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert 30 < len(expected) < 140
    actual = find_contamination(docs, make_benchmark(spark, items), search)
    assert collect_sorted(actual.drop("containment")) == expected


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = make_benchmark(
        spark, ["Which way is the große Straße, then?", "the end", "", None]
    )
    docs = documents(
        spark, [(1, "so “WHICH way\nis—the GROSSE** STRASSE then”"), (2, "the end")]
    )
    actual = find_contamination(docs, items.union(items))
    assert collect_sorted(actual) == [(1, 0, 3, 3, 1.0), (2, 1, 1, 1, 1.0)]


def test_short_items_match_as_whole_word_sequences(spark):
    # Synthetic benchmark questions, and synthetic documents with exact or near matches.
    question = "小明有三个苹果，吃了一个，还剩几个？"
    short_items = ["Zorblat", "red fox", question, "Who built the mill?"]
    items = make_benchmark(spark, [*short_items, prose(1), "?!"])
    texts = [
        f"{prose(2)} WHO built\nthe mill, {prose(1)} red fox, red fox",
        "zorblat",
        f"题目：{question}答案是两个。",
        "zorblats, fox red, who built the old mill, red",
        "fox who built the",
        "?!",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    matches = [(0, 1, 1), (0, 3, 1), (0, 4, 56), (1, 0, 1), (2, 2, 1)]
    expected = [(doc_id, item_id, n, n, 1.0) for doc_id, item_id, n in matches]
    assert collect_sorted(find_contamination(docs, items)) == expected
    assert (
        collect_sorted(
            find_contamination(docs, items, ContaminationConfig(block_bytes=200))
        )
        == expected
    )
    assert collect_sorted(decontaminate(docs, items).select("doc_id")) == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        connection.register("benchmark", items.toArrow())
        assert sorted(connection.sql(BENCHMARK_CONTAINMENT_SQL).fetchall()) == expected


def test_handles_edge_cases_and_empty_input(spark, awkward, empty):
    items = make_benchmark(spark, [prose(5), prose(7, 100_000)[-139:]])
    actual = find_contamination(awkward, items).select("doc_id", "item_id")
    assert collect_sorted(actual) == [(5, 0), (7, 1), (None, 0)]
    assert decontaminate(awkward, items).columns == awkward.columns
    assert decontaminate(awkward, items).count() == awkward.count() - 3
    assert find_contamination(awkward, items.limit(0)).isEmpty()
    assert find_contamination(empty, items).isEmpty()
