"""Tests for the predefined corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from meterflow.llm import definitions, queries, recipes
from tests.llm.support import (
    documents,
    apply_random_edits,
    prose,
    collect_sorted,
    with_conflicting_columns,
)
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.llm.test_token_files import get_reference_token_ids, vocabulary
from tests.support.compare import assert_same_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return queries.read_corpus(spark, data_dir).orderBy("doc_id").collect()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, definitions.BENCHMARK_CONTAINMENT_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.host_quality, definitions.TEXT_COUNTS_SQL),
        (queries.repeated_lines, definitions.FIRST_OCCURRENCE_LINES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_page_texts_extracts_article_text(spark, data_dir):
    def extract_article(page: str) -> str:
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", fragment)).split())
            for fragment in fragments
        )
        return "\n\n".join(filter(None, blocks))

    pages = collect_sorted(
        queries.read_corpus(spark, data_dir, "pages").select("page_id", "html")
    )
    actual = collect_sorted(
        queries.page_texts(spark, data_dir).select("page_id", "text")
    )
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, data_dir, sample
):
    rows = queries.document_languages(spark, data_dir).orderBy("doc_id").collect()
    assert [r.held_out for r in rows] == [
        zlib.crc32(b"%d" % doc.doc_id) % 4 == 2 for doc in sample
    ]
    assert (
        np.mean([r.lang_pred == doc.lang for r, doc in zip(rows, sample) if r.held_out])
        > 0.98
    )
    assert not any(row.rejected for row, doc in zip(rows, sample) if doc.n_chars > 300)


def test_personal_data_lists_detected_spans(spark, tmp_path):
    # Synthetic contact details.
    docs = documents(spark, [(1, "10.0.0.1 a@b.co, call (415) 555-0132"), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    certain_spans = "email:9:15,ip:0:8"
    assert collect_sorted(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(certain_spans.encode()).hexdigest(),
            f"{certain_spans},phone:22:36",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_token_checksums_match_reference_tokenizer(spark, data_dir, sample):
    token_ids = get_reference_token_ids([doc.text for doc in sample], vocabulary())
    expected = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    assert [
        row[3] for row in collect_sorted(queries.token_blocks(spark, data_dir))
    ] == expected


def run_pipeline(spark, input_dir, docs):
    docs.write.parquet(str(input_dir / "documents.parquet"))
    benchmark_df = documents(spark, [(0, prose(-2000, 30))]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return corpus_pipeline.run(spark, str(input_dir))


def test_pipeline_applies_every_stage(spark, tmp_path, awkward):
    large_source_rows = [(i, prose(i, 2000), "aa", "web") for i in range(100, 200)]
    small_source_rows = [(i, prose(i, 200), "aa", "src1") for i in range(200, 210)]
    near_duplicate = apply_random_edits(prose(200, 200), 1, 1)
    contaminated = f"{prose(9)} {prose(-2000, 30)}"
    rows_to_drop = [
        (300 + i, text, "aa", "src1")
        for i, text in enumerate(("123", near_duplicate, contaminated))
    ]
    docs = with_conflicting_columns(
        documents(spark, large_source_rows + small_source_rows + rows_to_drop)
    )
    result_df = run_pipeline(
        spark, tmp_path, docs.union(awkward.filter("NOT doc_id <=> 7"))
    )
    assert result_df.columns == [*docs.drop("Shard", "slot").columns, "shard", "slot"]
    rows = result_df.collect()
    assert_shards_balanced_and_contiguous(rows, recipes.NUM_SHARDS)
    assert {row.doc_id for row in rows if row.source == "src1"} == set(range(200, 210))
    assert 75 <= sum(row.doc_id in range(100, 200) for row in rows) <= 85
    assert len({row.text for row in rows}) == len(rows)
    assert {(row.epoch, row.score, row["a.b"]) for row in rows} == {("extra",) * 3}


def test_pipeline_handles_empty_table(spark, tmp_path, empty):
    assert run_pipeline(spark, tmp_path, empty).isEmpty()
