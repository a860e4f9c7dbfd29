"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input schema. See each operator's docstring for how it handles
nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import recipes
from meterflow.llm.columns import pack_row, unpack_row
from meterflow.llm.decontamination import decontaminate
from meterflow.llm.language import drop_unidentified, fit_language_model
from meterflow.llm.mixing import mix_documents
from meterflow.llm.near_duplicates import drop_near_duplicates
from meterflow.llm.queries import read_corpus
from meterflow.llm.sharding import assign_shards, sort_by_shard, link_passage_groups
from meterflow.workspace import materialize, scratch


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as texts with no letters.

    The language ID model is fitted on the documents' own labels.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains, languages and sources towards their target weights."""
    domain = recipes.source_domain().alias("domain")
    packed_docs = docs.select(pack_row(), "doc_id", "text", domain, "lang", "source")
    return unpack_row(mix_documents(packed_docs, recipes.SINGLE_EPOCH_MIX))


def lay_out_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, and sort by those columns.

    Documents that share a passage of over 50 words, or their longest line, go to the same shard
    where shard balance allows. This reduces leakage when a shard is held out.
    """
    links = link_passage_groups(docs, recipes.NUM_SHARDS)
    return sort_by_shard(assign_shards(docs, links, recipes.NUM_SHARDS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", lay_out_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
