from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm.language import (
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import documents, prose, collect_sorted

LANGUAGES = ("aa", "bb")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(i, lang=LANGUAGES[i % 2]), LANGUAGES[i % 2]) for i in range(200)]
    return fit_language_model(
        documents(spark, rows), TrainingConfig(sample_rows=60, steps=150)
    )


def predict_languages(model, texts: list) -> list[dict]:
    return model.predict(pa.array(texts, pa.string())).to_pylist()


def test_predicts_language_of_held_out_texts(model):
    expected = LANGUAGES * 50
    predictions = predict_languages(
        model, [prose(-i - 500, 8, lang).upper() for i, lang in enumerate(expected)]
    )
    assert tuple(pred["lang_pred"] for pred in predictions) == expected
    assert not any(pred["rejected"] for pred in predictions)


def test_prediction_uses_full_text(model):
    [prediction] = predict_languages(
        model, [f"{prose(1, 2000, 'aa')} {prose(2, 30_000, 'bb')}"]
    )
    assert prediction["lang_pred"] == "bb"


def test_rejects_unknown_language(model):
    [prediction] = predict_languages(model, [prose(1, lang="cc")])
    assert prediction["rejected"] and prediction["lang_pred"] in LANGUAGES


def test_label_noise_does_not_cause_false_rejections(spark):
    labels = [LANGUAGES[(i + (i >= 400)) % 2] for i in range(450)]
    rows = [
        (i, prose(i, lang=LANGUAGES[i % 2]), label) for i, label in enumerate(labels)
    ]
    model = fit_language_model(documents(spark, rows), TrainingConfig(steps=150))
    predictions = predict_languages(
        model, [prose(i, lang=LANGUAGES[i % 2]) for i in range(500, 600)]
    )
    assert all(pred["score"] > 0.95 and not pred["rejected"] for pred in predictions)


def test_scores_are_calibrated_on_short_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1").collect()
    cases = [(word, row.lang) for row in held_out for word in row.text.split()[30:40]]
    predictions = pa.Table.from_pylist(
        predict_languages(model, [word for word, _ in cases])
    )
    correct = predictions["lang_pred"].to_numpy() == [lang for _, lang in cases]
    accepted = ~predictions["rejected"].to_numpy()
    assert predictions["score"].to_numpy().mean() == pytest.approx(
        correct.mean(), abs=0.06
    )
    assert (
        correct[accepted].mean() > max(correct.mean(), 0.9) and np.mean(accepted) > 0.6
    )


def test_handles_edge_cases_and_empty_input(model, awkward, empty):
    undetermined = identify_languages(awkward, model).filter("lang_pred = 'und'")
    actual = collect_sorted(undetermined.select("doc_id", "score", "rejected"))
    assert actual == [(doc_id, 0.0, True) for doc_id in (-9, 1, 2, 3, None)]
    identified = drop_unidentified(awkward, model)
    assert (identified.columns, identified.count()) == (awkward.columns, 8)
    assert identify_languages(empty, model).isEmpty()
    assert drop_unidentified(awkward, fit_language_model(empty)).count() == 9


def test_fit_releases_arrow_memory_after_freeing_sample(spark, monkeypatch):
    labelled = documents(spark, [(i, prose(i, lang="aa"), "aa") for i in range(20)])
    pool = pa.default_memory_pool()
    bytes_at_release = []
    spy_pool = SimpleNamespace(
        release_unused=lambda: bytes_at_release.append(pool.bytes_allocated())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: spy_pool)
    bytes_before = pool.bytes_allocated()
    fit_language_model(labelled, TrainingConfig(steps=5))
    assert len(bytes_at_release) == 1 and bytes_at_release[0] <= bytes_before
