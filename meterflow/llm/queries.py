"""Corpus operators exposed as ``(spark, data_dir)`` queries over a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from meterflow.llm import recipes
from meterflow.llm.columns import text_or_empty
from meterflow.llm.decontamination import find_contamination
from meterflow.llm.extraction import extract_main_text, fit_extractor
from meterflow.llm.language import fit_language_model, identify_languages
from meterflow.llm.line_dedup import dedup_lines
from meterflow.llm.mixing import mix_documents
from meterflow.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from meterflow.llm.page_examples import generate_labelled_pages
from meterflow.llm.personal_data import find_personal_data, fit_span_model
from meterflow.llm.quality import QualityRules, evaluate_quality
from meterflow.llm.sharding import assign_shards, link_exact_duplicates
from meterflow.llm.span_candidates import SPAN_KINDS
from meterflow.llm.span_examples import generate_labelled_examples
from meterflow.llm.token_files import read_tokens, write_tokens
from meterflow.workspace import new_temp_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    model = fit_extractor(generate_labelled_pages(spark))
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"), model)
    return texts_df.select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with exact containment scores."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark_df)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% word-bigram similarity."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(width=2)
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind, then start."""
    spans_by_kind = concat(*(_filter_spans_by_kind(spans, kind) for kind in SPAN_KINDS))
    entries = transform(
        spans_by_kind, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return concat_ws(",", entries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of those flagged ``certain``."""
    model = fit_span_model(generate_labelled_examples(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(
        read_corpus(spark, data_dir).select("doc_id", "text"), model
    ).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(certain_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in SPAN_KINDS[:4]
        ),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and results; ``base_failed`` means too short or too repetitive."""
    failure_conditions = QualityRules().failures()
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (failure_conditions["too_short"] | failure_conditions["repetitive"]).alias(
            "base_failed"
        ),
        *("kept", "failed_rules", "host", "host_rate", "host_blocked"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix."""
    docs_df = read_corpus(spark, data_dir).withColumn("domain", recipes.source_domain())
    return mix_documents(docs_df, recipes.TRAINING_MIX).select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "draw",
        "n_tokens",
        "tokens_taken",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating duplicates and balancing row counts."""
    docs_df = read_corpus(spark, data_dir)
    entries_df = docs_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded_df = assign_shards(
        entries_df, link_exact_duplicates(docs_df), recipes.NUM_SHARDS
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs_df = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, returning each document's line counts and a hash of the remaining text."""
    deduped_df = dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_blocks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], recipes.TOKENIZER_FILE
    )
    output_dir = new_temp_path(spark, "tokens")
    write_tokens(
        read_corpus(spark, data_dir), output_dir, vocab_path, recipes.END_OF_DOCUMENT_ID
    )
    tokens_df = read_tokens(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
