"""Language identification with averaged hashed subword embeddings and a linear softmax.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). The model is
trained on a bounded sample on the driver, then applied to full texts on the executors.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    isnotnull,
    lit,
    octet_length,
    row_number,
    try_element_at,
    xxhash64,
)

from meterflow.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    iter_text_chunks,
    ragged_from_binary,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from meterflow.llm.columns import pack_row, unpack_row
from meterflow.llm.shipping import broadcast_with_code
from meterflow.operators.offsets import exclusive_running_sum

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 18
_SUBWORD_BYTES = (2, 3, 4)
_SPAN_WORDS = 2 ** np.arange(7)
_LABEL_NOISE = np.geomspace(0.001, 0.5, 10)[:, None]
_AUTO_ACCEPT_CONFIDENCE = 0.9
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings for the language model.

    The sample is stratified equally by language. It has at most ``sample_rows`` documents and
    ``sample_bytes`` of text, plus one document per language. A fifth of it is held out, and short
    spans from that split calibrate the confidence threshold to the target ``precision``. The
    threshold is lowered if it would reject more than the ``max_rejected`` fraction of those spans.
    """

    sample_rows: int = 4000
    sample_bytes: int = 4 * 2**20
    dimensions: int = 16
    steps: int = 500
    batch_size: int = 48
    learning_rate: float = 1.0
    precision: float = 0.999
    max_rejected: float = 0.02
    seed: int = 0


def _extract_subwords(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the hashed byte n-grams of each space-padded word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "
    )
    raw = ragged_from_binary(normalized)
    letter_bytes = np.frombuffer(
        raw.values.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    words, vocabulary = split_words(
        Ragged(letter_bytes, raw.offsets).to_binary().view(pa.string())
    )

    padding = " " * max(_SUBWORD_BYTES)
    padded = ragged_from_binary(
        pc.binary_join_element_wise(" ", vocabulary, padding, "")
    )
    sizes = padded.lengths() - len(padding)
    counts = np.where(sizes > 1, sizes, 0)
    data = padded.values.tobytes() + bytes(8)
    windows = np.ndarray(len(padded.values), "<u8", data, strides=(1,))
    masks = np.array([2 ** (8 * size) - 1 for size in _SUBWORD_BYTES], np.uint64)
    ngrams = (
        windows[concat_ranges(padded.offsets[:-1], counts)] & masks[:, None]
    ).T.ravel()
    buckets = (ngrams * GOLDEN_RATIO_64 >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    return words, Ragged(buckets, lengths_to_offsets(counts * len(masks)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """A linear language classifier with calibrated confidence scores.

    Logits are scaled by ``sharpness * subwords ** growth``, since longer texts give more reliable
    predictions. A text is rejected if its confidence or its familiarity (the fraction of its
    subwords seen in training) is below the calibrated minimum. The familiarity check catches
    languages that the model was not trained on.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_confidence: float = 0.0
    min_familiarity: float = 0.0

    def evidence(self, words: Ragged, subwords: Ragged) -> tuple[np.ndarray, ...]:
        """Return the mean-embedding logits, subword count and familiarity of each text."""
        counts = np.maximum(words.sums(subwords.lengths()[words.values]), 1)

        def mean_pool(table: np.ndarray) -> np.ndarray:
            return (
                words.sums(subwords.sums(table[subwords.values])[words.values]) / counts
            )

        hidden = np.stack(
            [mean_pool(dimension) for dimension in self.embeddings], axis=1
        )
        return hidden @ self.output, counts, mean_pool(self.seen)

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * (self.sharpness * counts**self.growth)[:, None])

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        logits, counts, familiarity = self.evidence(*_extract_subwords(texts))
        probs = self.probabilities(logits, counts)
        langs = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(has_letter & self.seen.any(), probs.max(axis=1), 0).round(6)
        is_accepted = (
            has_letter
            & (scores >= self.min_confidence)
            & (familiarity >= self.min_familiarity)
        )
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores, ~is_accepted],
            ["lang_pred", "score", "rejected"],
        )


class _SpanSampler:
    """Samples spans of 1 to 64 words from the selected documents, uniformly across languages."""

    def __init__(
        self, words: Ragged, labels: np.ndarray, doc_mask: np.ndarray, seed: int
    ):
        doc_indices = np.flatnonzero(doc_mask)[
            np.argsort(labels[doc_mask], kind="stable")
        ]
        self._words = words.take(doc_indices).values
        self._random = np.random.default_rng(seed)
        self._offsets = lengths_to_offsets(
            np.bincount(labels[doc_indices], words.lengths()[doc_indices]).astype(int)
        )

    def draw(self, count: int) -> tuple[Ragged, np.ndarray]:
        labels = self._random.integers(len(self._offsets) - 1, size=count)
        lang_starts = self._offsets[labels]
        lang_ends = self._offsets[labels + 1]
        starts = self._random.integers(lang_starts, lang_ends)
        lengths = np.minimum(
            self._random.choice(_SPAN_WORDS, count), lang_ends - starts
        )
        return (
            Ragged(
                self._words[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
            labels,
        )


def _run_sgd(
    model: LanguageModel,
    sampler: _SpanSampler,
    subwords: Ragged,
    config: TrainingConfig,
) -> None:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    for step in range(config.steps):
        words, labels = sampler.draw(config.batch_size)
        ngrams = subwords.take(words.values)
        bags = Ragged(ngrams.values, ngrams.offsets[words.offsets])
        counts = np.maximum(bags.lengths(), 1)
        hidden = (
            np.stack([bags.sums(table[bags.values]) for table in model.embeddings])
            / counts
        )
        error = np.eye(len(model.languages))[labels] - _softmax(hidden.T @ model.output)
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for table, update in zip(
            model.embeddings, learning_rate * model.output @ error.T / counts
        ):
            np.add.at(
                table,
                bags.values,
                np.repeat(update.astype(table.dtype), bags.lengths()),
            )
        model.output += learning_rate * hidden @ error / len(labels)
        model.seen[bags.values] = True


def _calibrate(
    model: LanguageModel,
    sampler: _SpanSampler,
    subwords: Ragged,
    config: TrainingConfig,
) -> None:
    """Fit the logit scaling jointly with a label noise rate, then set the rejection thresholds.

    Documents may quote other languages, and such spans should not lower the model's confidence.
    """
    words, labels = sampler.draw(4000)
    logits, counts, familiarity = model.evidence(words, subwords)

    def loss(params: tuple[float, float]) -> float:
        model.sharpness, model.growth = params
        label_probs = model.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        noisy_probs = (1 - _LABEL_NOISE) * label_probs + _LABEL_NOISE / len(
            model.languages
        )
        return -np.log(noisy_probs).mean(axis=1).max()

    param_grid = product(2 ** np.arange(-5, 3, 0.5), (0, 0.125, 0.25, 0.375, 0.5))
    model.sharpness, model.growth = min(param_grid, key=loss)
    scores_desc = np.sort(model.probabilities(logits, counts).max(axis=1))[::-1]
    n_at_precision = np.sum(np.cumsum(scores_desc - config.precision) >= 0)
    n_accepted = max(n_at_precision, round((1 - config.max_rejected) * len(labels)), 1)
    model.min_confidence = min(scores_desc[n_accepted - 1], _AUTO_ACCEPT_CONFIDENCE)
    model.min_familiarity = np.quantile(familiarity, 0.05) / 2


def _collect_training_sample(
    labelled_docs: DataFrame, config: TrainingConfig
) -> pa.Table:
    eligible = labelled_docs.filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        "text",
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    lang_counts = eligible.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    n_languages = max(len(lang_counts), 1)
    quota = -(-config.sample_rows // n_languages)
    # Downsample by hash first so that only slightly more than the quota is shuffled and sorted.
    fractions = create_map(
        *(lit(x) for lang, n in lang_counts for x in (lang, (1.2 * quota + 30) / n))
    )
    downsampled = eligible.filter(
        col("draw") / 2.0**64 + 0.5 <= try_element_at(fractions, "lang")
    )
    ranked = (downsampled if lang_counts else eligible).withColumns(
        {
            "rank": row_number().over(Window.partitionBy("lang").orderBy("draw")),
            "before": exclusive_running_sum(octet_length("text"), ["lang"], "draw"),
        }
    )
    within_limits = (col("rank") <= quota) & (
        col("before") < config.sample_bytes / n_languages
    )
    return (
        ranked.filter(within_limits)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )


def _fit_on_sample(sample: pa.Table, config: TrainingConfig) -> LanguageModel:
    n_buckets = 2**_BUCKET_BITS
    seen_mask = np.zeros(n_buckets, bool)
    if not len(sample):
        return LanguageModel(
            [UNDETERMINED], np.zeros((1, n_buckets)), np.zeros((1, 1)), seen_mask
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words, subwords = _extract_subwords(sample["text"].combine_chunks())
    shape = (config.dimensions, len(languages))
    output = np.random.default_rng(config.seed).normal(size=shape)
    embeddings = np.zeros((config.dimensions, n_buckets), np.float32)
    model = LanguageModel(languages.tolist(), embeddings, output, seen_mask)

    holdout_mask = sample["rank"].to_numpy() % 5 == 0
    _run_sgd(
        model, _SpanSampler(words, labels, ~holdout_mask, config.seed), subwords, config
    )
    if len(languages) < config.dimensions:
        # Both layers are linear, so their product gives the same logits with fewer lookups.
        model.embeddings = (model.output.T @ model.embeddings).astype(np.float32)
        model.output = np.eye(len(languages))
    # Treat a label that disagrees with the full-text prediction as wrong, and so unusable for spans.
    trusted_mask = holdout_mask & (
        model.evidence(words, subwords)[0].argmax(axis=1) == labels
    )
    calibration_mask = trusted_mask | ~np.isin(labels, labels[trusted_mask])
    _calibrate(
        model,
        _SpanSampler(words, labels, calibration_mask, config.seed),
        subwords,
        config,
    )
    return model


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and a ``text`` that contains a letter.

    If there are no such rows, the model predicts ``und`` with score 0 and rejects only texts
    without letters.
    """
    model = _fit_on_sample(_collect_training_sample(labelled_docs, config), config)
    # Arrow would otherwise retain the freed memory, many times the sample size, for all later jobs.
    pa.default_memory_pool().release_unused()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` and ``rejected``, based only on the full text.

    Null texts and texts without letters get ``und`` with score 0 and are rejected. Rows are
    classified independently, and ties go to the first language in sort order. Empty input gives
    empty output.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(chunk)
                for chunk in iter_text_chunks(texts, 2**21)
            ]
        )

    predictions = docs.select(pack_row(), predict_udf("text").alias("found")).select(
        "row", "found.*"
    )
    return unpack_row(predictions, "lang_pred", "score", "rejected")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    predictions = identify_languages(docs.select(pack_row(), "text"), model)
    return unpack_row(predictions.filter("NOT rejected"))
