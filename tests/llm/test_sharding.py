import random
from collections import Counter, defaultdict

import pyarrow as pa

import corpus_pipeline
from meterflow.llm.sharding import (
    _with_shuffle_key,
    assign_shards,
    link_exact_duplicates,
    sort_by_shard,
    link_passage_groups,
    link_shared_passages,
)
from meterflow.llm.skew import hash_range_bucket
from meterflow.operators import hot_keys
from tests.llm.support import documents, prose, collect_sorted


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_small_groups_are_colocated_and_oversized_group_is_split(spark):
    texts = (
        ["hot"] * 200
        + [f"copy {i % 30}" for i in range(90)]
        + [str(i) for i in range(313)]
    )
    docs = documents(spark, list(enumerate(texts)))
    rows = sort_by_shard(assign_shards(docs, link_exact_duplicates(docs), 8)).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    assert (
        len({(row.text, row.shard) for row in rows if row.text.startswith("copy")})
        == 30
    )


def test_splitting_hot_keys_does_not_change_shard_assignment(spark, monkeypatch):
    texts = (
        ["hot"] * 100
        + [f"copy {i % 10}" for i in range(80)]
        + [str(i) for i in range(120)]
    )
    docs = documents(spark, list(enumerate(texts)))
    expected = collect_sorted(
        assign_shards(docs, link_exact_duplicates(docs), 4, passes=2)
    )
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 5)
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 3)
    assert (
        collect_sorted(assign_shards(docs, link_exact_duplicates(docs), 4, passes=2))
        == expected
    )


def test_skewed_doc_ids_are_spread_across_range_buckets(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 5)
    docs = documents(
        spark, [(doc_id, None) for doc_id in [None, 7] * 100 + list(range(50))]
    )
    nodes = docs.selectExpr("doc_id", "monotonically_increasing_id() AS node")
    assert (
        max(
            Counter(
                collect_sorted(
                    _with_shuffle_key(nodes, 0).select(hash_range_bucket("draw"))
                )
            ).values()
        )
        <= 5
    )
    rows = assign_shards(docs, link_exact_duplicates(docs), 4).collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    assert Counter(row[:4] for row in rows) == Counter(collect_sorted(docs))


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (i, i // 10 * 10 + rng.randrange(10)) for i in range(400) for _ in range(3)
    ]
    links = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    docs = documents(spark, [(i, "") for i in range(400)])

    def count_cut_edges(passes: int) -> int:
        rows = assign_shards(docs, links, 4, passes).collect()
        assert_shards_balanced_and_contiguous(rows, 4)
        shard_by_doc_id = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges)

    assert count_cut_edges(3) < 0.5 * count_cut_edges(0)


def test_documents_are_linked_by_their_longest_line(spark):
    texts = ["hi\na long quote", "a long quote\nbye", "hi\nsomething else", None, None]
    links = link_shared_passages(documents(spark, list(enumerate(texts))))
    assert collect_sorted(links) == [(0, 0), (1, 0)]


def make_text_containing(passage: str, seed: int) -> str:
    """Return a text that embeds ``passage`` in a line other than its longest."""
    line = f"{prose(1000 + seed, seed % 23)} {passage} {prose(2000 + seed, seed % 7)}"
    return "\n".join([line, prose(3000 + seed, 120)][:: 1 if seed % 3 else -1])


def test_shared_passages_over_fifty_words_are_linked_at_any_position(spark):
    single_line_texts = [make_text_containing(prose(i, 51), i) for i in range(100)]
    multiline_texts = [
        make_text_containing(prose(i, 51).upper().replace(" ", "\n", 9), 100 + i)
        for i in range(100)
    ]
    short_passage_texts = [
        make_text_containing(prose(i, 31), 200 + i) for i in range(100)
    ]
    links = link_shared_passages(
        documents(
            spark,
            list(enumerate(single_line_texts + multiline_texts + short_passage_texts)),
        )
    )
    assert collect_sorted(links) == [(i, i % 100) for i in range(200)]


def test_links_every_document_for_each_shared_passage(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 5)
    common, rare = prose(1, 51), prose(2, 51)
    texts = [
        rare,
        *(make_text_containing(common, i) for i in range(60)),
        f"{common} {rare}",
    ]
    links = collect_sorted(
        link_shared_passages(documents(spark, list(enumerate(texts))))
    )
    assert {doc_id for doc_id, first_id in links if first_id == 0} == {0, 61}
    assert {doc_id for doc_id, first_id in links if first_id == 1} == set(range(1, 62))


def test_transitive_passage_links_form_one_group_unless_it_exceeds_shard_size(spark):
    doc_ids = [*range(4), *range(10, 15)]
    docs = documents(
        spark, [(i, f"{prose(i, 51)} {prose(i + 1, 51)}") for i in doc_ids]
    )
    links = collect_sorted(link_passage_groups(docs, 2).filter("doc_id != first"))
    assert links == [(1, 0), (2, 0), (3, 0), (11, 10), (12, 11), (13, 12), (14, 13)]


def test_documents_sharing_a_passage_are_colocated(spark):
    texts = [
        make_text_containing(prose(i % 10 if i < 30 else i, 51), i) for i in range(640)
    ]
    sharded_df = corpus_pipeline.lay_out_shards(
        spark, documents(spark, list(enumerate(texts))), ""
    )
    assert (
        len(
            {
                (row.doc_id % 10, row.shard)
                for row in sharded_df.collect()
                if row.doc_id < 30
            }
        )
        == 10
    )


def test_link_shared_passages_handles_edge_case_and_empty_tables(awkward, empty):
    assert collect_sorted(link_shared_passages(awkward)) == [
        (4, 4),
        (5, 5),
        (6, 4),
        (None, 5),
    ]
    assert link_shared_passages(empty).isEmpty()


def test_assign_shards_handles_edge_case_and_empty_tables(awkward, empty):
    rows = assign_shards(awkward, link_exact_duplicates(awkward), 3).collect()
    assert_shards_balanced_and_contiguous(rows, 3)
    assert Counter(row[:4] for row in rows) == Counter(
        row[:4] for row in awkward.collect()
    )
    assert len({row.shard for row in rows if row.doc_id in (4, 6)}) == 1
    assert assign_shards(empty, link_exact_duplicates(empty), 3).isEmpty()
