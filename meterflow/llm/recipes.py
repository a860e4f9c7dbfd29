"""Configuration for the built-in queries and the corpus pipeline."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from meterflow.llm.mixing import MixConfig

NUM_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Curated sources by domain. All other sources map to the "web" domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}

TRAINING_MIX = MixConfig(
    weights={
        "domain": {"web": 5, "books": 2, "news": 2, "science": 1},
        "lang": {"en": 4, "de": 2, "fr": 2, "es": 2},
        "source": {},
    },
    max_epochs=2,
)
"""Token budget equal to the corpus size; underrepresented groups are upsampled up to two epochs."""

SINGLE_EPOCH_MIX = replace(TRAINING_MIX, share=0.8, max_epochs=1)
"""The same weights for a corpus that must stay duplicate-free: large groups are downsampled."""


def source_domain() -> Column:
    cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    return coalesce(*cases, lit("web"))
