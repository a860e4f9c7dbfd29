"""PII detection and redaction: patterns generate candidate spans and boosted trees classify them.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are
flagged ``certain`` and always reported. The model uses format and context features to detect
ambiguous cases, such as national phone numbers, mistyped card numbers and access tokens. Detection
and redaction run as a single SQL projection, without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    explode_outer,
    expr,
    format_string,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from meterflow.functions.vectors import bind_once
from meterflow.llm.boosting import BoostedTrees, fit_trees
from meterflow.llm.columns import pack_row, prefix_scan, text_or_empty, unpack_row
from meterflow.llm.span_candidates import SPAN_KINDS, candidates

SAMPLE_ROWS = 20_000

_CANDIDATE_THRESHOLDS = sorted(
    np.arange(0.1, 0.95, 0.05).round(2).tolist(), key=lambda x: abs(x - 0.5)
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


@dataclass(frozen=True)
class SpanModel:
    """Span classifier that accepts candidates scoring at or above the threshold for their kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def _matches_labelled_span(span: Column) -> Column:
    """Check that the row's candidate has the kind of ``span`` and an IoU with it of 0.8 or more."""
    intersection = least(span["end"], "end") - greatest(span["start"], "start")
    union = greatest(span["end"], "end") - least(span["start"], "start")
    return (span["kind"] == col("kind")) & (5 * intersection >= 4 * union)


def _choose_threshold(
    probabilities: np.ndarray, labels: np.ndarray, weights: np.ndarray, miss_cost: float
):
    def compute_cost(threshold: float) -> float:
        predicted = probabilities >= threshold
        return (
            miss_cost * weights[labels & ~predicted].sum()
            + weights[~labels & predicted].sum()
        )

    return min(_CANDIDATE_THRESHOLDS, key=compute_cost)


def fit_span_model(
    labelled_df: DataFrame, sample_rows: int = SAMPLE_ROWS, miss_cost: float = 3.0
) -> SpanModel:
    """Train on rows of ``text`` and all its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    At most ``sample_rows`` distinct feature rows are used. Candidates from a quarter of the texts
    are held out to calibrate the probabilities and tune the threshold for each kind. ``miss_cost``
    is the cost of a false negative relative to a false positive.
    """
    holdout_col = (pmod(xxhash64("text"), 4) == 0).alias("spared")
    candidates_df = labelled_df.select(
        holdout_col, "spans", inline_outer(candidates(text_or_empty()))
    )
    label = coalesce(exists("spans", _matches_labelled_span), lit(False)).alias("label")
    grouped = candidates_df.filter("kind IS NOT NULL").groupBy(
        "features", label, "spared", "kind"
    )
    sample = (
        grouped.count()
        .orderBy(xxhash64("features", "label", "spared"))
        .take(sample_rows)
    )
    if len({(row.label, row.spared) for row in sample}) < 4:
        raise ValueError(
            "Fitting and calibrating each need both true and false candidates."
        )
    features, labels, is_holdout, kinds, counts = map(np.array, zip(*sample))

    trees = fit_trees(features[~is_holdout], labels[~is_holdout], counts[~is_holdout])
    trees = trees.calibrated(
        features[is_holdout], labels[is_holdout], counts[is_holdout]
    )
    probabilities = trees.probabilities(features)
    thresholds = {
        kind: _choose_threshold(
            probabilities, labels, counts * (is_holdout & (kinds == kind)), miss_cost
        )
        for kind in SPAN_KINDS
    }
    return SpanModel(trees, thresholds)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _select_spans(model: SpanModel) -> Column:
    """Return the spans in the ``proposed`` column that the model accepts, enclosing spans first."""
    thresholds_sql = ", ".join(
        f"'{kind}', {threshold!r}D" for kind, threshold in model.thresholds.items()
    )
    accepted = expr(f"""filter(
            transform(proposed, own -> struct(
                own.start AS start, -own.end AS inner, NOT own.certain AS doubtful,
                own.kind AS kind, own.end AS end, own.certain AS certain,
                if(own.certain, 1D, {model.trees.sql("own.features")}) AS score)),
            own -> own.score >= map({thresholds_sql})[own.kind])""")
    fields = ("kind", "start", "end", "certain", "score")
    sorted_spans = transform(
        sort_array(accepted),
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )

    def drop_nested(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["certain"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return bind_once(
        sorted_spans,
        lambda spans: bind_once(
            _running_max_end(spans), lambda max_ends: drop_nested(spans, max_ends)
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def build_redacted(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, render_segment),
            slice_text(array_max(max_ends), length(text)),
        )

    utf32 = encode(make_valid_utf8(text), "UTF-32")
    redacted = bind_once(
        utf32,
        lambda utf32: bind_once(
            _running_max_end(spans), lambda max_ends: build_redacted(utf32, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` of each full text and a ``redacted`` copy with e.g. ``[EMAIL]``.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``certain``
    and ``score``. Spans are sorted by start, then by descending length. A span that is not
    ``certain`` is dropped if another span contains it; overlapping spans are replaced by the first
    span's placeholder. Null text has no spans and stays null. Rows are processed independently,
    and empty input produces empty output.
    """
    candidates_df = docs_df.select(
        pack_row(), candidates(text_or_empty()).alias("proposed")
    )
    # Use a generator so the optimiser does not re-evaluate the detection for every reference to it.
    spans_df = candidates_df.select(
        "row", explode_outer(array(_select_spans(model))).alias("spans")
    )
    redacted_df = spans_df.withColumn(
        "redacted", _redact_spans(col("row.text"), col("spans"))
    )
    return unpack_row(redacted_df, "spans", "redacted")
