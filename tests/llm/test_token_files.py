import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterflow.llm import pfor, tokenizing
from meterflow.llm.token_files import TokenFile, read_tokens, write_tokens
from tests.llm.support import edge_case_rows, documents, sort_rows, prose


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(texts: list, tokenizer_path: str) -> list[list[int]]:
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [[*encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


@settings(deadline=None)
@given(
    st.integers(0, 1000), st.integers(0, 32), st.integers(0, 32), st.integers(1, 100)
)
def test_blocks_round_trip(size, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(size)
    bits = np.where(rng.random(size) < 0.07, outlier_bits, typical_bits)
    values = rng.integers(2**bits).astype(np.uint32)
    blocks = pfor.encode(values, percentile)
    assert np.array_equal(
        pfor.decode(blocks.values.tobytes(), blocks.offsets[:-1])[:size], values
    )


def test_outlier_does_not_increase_block_bit_width():
    values = (1_000_000 + np.arange(256) % 8).astype(np.uint32)
    values[17] = 2**32 - 1
    header_bytes = 7
    packed_bytes = 256 * 3 // 8
    exception_bytes = 1 + 4
    assert (
        len(pfor.encode(values).values) == header_bytes + packed_bytes + exception_bytes
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 20)
    rng = np.random.default_rng(1)
    encoder = tokenizing.Encoder(vocabulary(name))
    fragments = [
        *"ab ÉΣİ'sß  \t\n\x0b\x1c\x85\xa0.,7😀\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
    ]
    for extra_fragment in ("", "~", ""):
        texts = [
            None,
            *(
                "".join(rng.choice([*fragments, extra_fragment], size))
                for size in range(150)
            ),
        ]
        token_ids = encoder.encode(pa.array(texts), 2)
        assert [
            token_ids.row(i).tolist() for i in range(151)
        ] == get_reference_token_ids(texts, vocabulary(name))


def read_token_ids(spark, output_dir) -> list[tuple]:
    rows = read_tokens(spark, str(output_dir)).orderBy("start").collect()
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_round_trip_orders_by_doc_id_and_ignores_orphan_files(spark, tmp_path):
    texts = [prose(i, i % 50) for i in range(300)]
    output_dir = tmp_path / "a corpus"
    docs = documents(spark, list(enumerate(texts))[::-1])
    write_tokens(docs, str(output_dir), vocabulary(), 2, file_bytes=4000)
    assert len(list(output_dir.glob("tokens/*.pfor"))) > 4
    orphan_file = output_dir / "tokens" / "000000-0000-lost.pfor"
    orphan_file.write_bytes(b"what a lost executor had written")
    assert read_token_ids(spark, output_dir) == list(
        enumerate(get_reference_token_ids(texts, vocabulary()))
    )
    with pytest.raises(ValueError, match="not a complete"), pa.OSFile(
        str(orphan_file)
    ) as source:
        TokenFile(source)


def test_duplicate_rows_are_spread_across_write_tasks(spark, tmp_path):
    duplicates_df = spark.range(0, 8000, 1, 8).selectExpr(
        "7L AS doc_id", "'the same text' AS text"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(duplicates_df, str(tmp_path), vocabulary(), 2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("tokens/*.pfor"))) >= 4
    assert (
        read_token_ids(spark, tmp_path)
        == [(7, *get_reference_token_ids(["the same text"], vocabulary()))] * 8000
    )


def test_handles_edge_case_and_empty_tables(spark, tmp_path, awkward, empty):
    write_tokens(awkward, str(tmp_path / "awkward"), vocabulary(), 2)
    doc_ids, texts, *_ = zip(*edge_case_rows())
    expected = sort_rows(zip(doc_ids, get_reference_token_ids(texts, vocabulary())))
    actual = read_token_ids(spark, tmp_path / "awkward")
    assert sort_rows(actual) == expected and [row[0] for row in actual] == [
        row[0] for row in expected
    ]
    write_tokens(empty, str(tmp_path / "empty"), vocabulary(), 2)
    assert read_token_ids(spark, tmp_path / "empty") == []
