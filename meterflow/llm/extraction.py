"""Extract the main text of web pages with a graphical model over their DOM trees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from meterflow.llm.arrays import iter_text_chunks
from meterflow.llm.columns import pack_row, unpack_row
from meterflow.llm.dom import DomForest
from meterflow.llm.tree_model import TreeModel, fit_tree_model, derive_node_states

SAMPLE_PAGES = 1000
BLOCK_SEPARATOR = "\n\n"

_PAGES_PER_STEP = 40


def fit_extractor(labelled_df: DataFrame, max_pages: int = SAMPLE_PAGES) -> TreeModel:
    """Train the extraction model on at most ``max_pages`` rows of ``html`` and ``main_text``.

    A text block is labelled as content if it matches a blank-line-separated block of ``main_text``.
    """
    valid_df = labelled_df.select("html", "main_text").dropna()
    sample = valid_df.orderBy(xxhash64("html", "main_text")).take(max_pages)
    if not sample:
        raise ValueError("There is no labelled page to learn from.")
    batches = []
    for start in range(0, len(sample), _PAGES_PER_STEP):
        pages, main_texts = zip(*sample[start : start + _PAGES_PER_STEP])
        content_blocks = [
            {" ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)}
            for text in main_texts
        ]
        forest = DomForest(pages)
        is_content = np.array(
            [
                text in content_blocks[page]
                for text, page in zip(forest.texts, forest.page)
            ]
        )
        batches.append(
            (forest, derive_node_states(forest, is_content & forest.has_role("text")))
        )
    return fit_tree_model(batches)


def predict_main_texts(pages: list[str | None], model: TreeModel) -> list[str]:
    """Return each page's main text by joining the blocks with a content probability above 0.5."""
    forest = DomForest(pages)
    content_blocks = [[] for _ in pages]
    for node in np.flatnonzero(
        forest.has_role("text") & (model.content_chances(forest) > 0.5)
    ):
        content_blocks[forest.page[node]].append(forest.texts[node])
    return [BLOCK_SEPARATOR.join(blocks) for blocks in content_blocks]


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``text`` (the full ``html`` page's text with boilerplate removed) and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are joined in document order with a blank line. Missing end tags are inferred and a
    truncated tag is dropped. Null pages and pages without content produce an empty string. Rows are
    processed independently, without a shuffle, and empty input produces empty output.
    """

    @arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        texts = [
            text
            for chunk in iter_text_chunks(html)
            for text in predict_main_texts(chunk.to_pylist(), model)
        ]
        return pa.array(texts, pa.string())

    extracted_df = pages_df.select(pack_row(), extract_text("html").alias("text"))
    return unpack_row(
        extracted_df.withColumn("n_chars", length("text").cast("long")),
        "text",
        "n_chars",
    )
