"""All addresses, numbers and credentials in this file are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm.boosting import fit_trees
from meterflow.llm.personal_data import find_personal_data, fit_span_model
from meterflow.llm.span_examples import generate_labelled_examples
from tests.llm.support import documents


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_labelled_examples(spark))


def run_pii_detection(spark, model, texts: list) -> list:
    rows = find_personal_data(documents(spark, list(enumerate(texts))), model).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_certain_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [*" .-+(@_aé😀\n", "1.", "25", "007.", "300", "a@b.c"]
    fragments += ["4111 1111 1111 1111", "+49 30 1", "1.2.3"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    seen_kinds = set()
    for text, row in zip(texts, run_pii_detection(spark, model, texts)):
        expected = {
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        }
        assert {span[:3] for span in row.spans if span.certain} == expected
        seen_kinds |= {span[0] for span in expected}
    assert seen_kinds == set(REFERENCE_RULES)


def test_ambiguous_spans_are_classified_by_format_and_context(spark, model):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    pii_cases = {
        "😀 Ask zoë.b@mail.example.org or 10.0.0.7.": "😀 Ask [EMAIL] or [IP].",
        "You can ring (415) 555-0132 tonight": "You can ring [PHONE] tonight",
        "Our phone is 4155550132 now": "Our phone is [PHONE] now",
        "dial +1 (017) 555-7713 soon": "dial [PHONE] soon",
        "+1 (843) 555-7672 170.106.47.218 then": "[PHONE] [IP] then",
        "it was 9807915762804491 indeed": "it was [CARD] indeed",
        "SSN: 078-05-1120": "SSN: [NATIONAL_ID]",
        "ask jo [at] example [dot] com please": "ask [EMAIL] please",
        "Send it to DE89 3704 0044 0532 0130 00 today": "Send it to [IBAN] today",
        f'set TOKEN = "{secret.upper()}"!! first': 'set TOKEN = "[SECRET]"!! first',
    }
    non_pii_texts = [
        "Your order 9807915762804491 has shipped",
        f"fixed in commit {secret} upstream",
        "On 2024-03-15 at 12:30:45 some 1 250 000 people ran version 4.0.",
        "Between 1990-2005 it rose by 3.141592 to 4155550132 units",
    ]
    expected = pii_cases | dict(zip(non_pii_texts, non_pii_texts))
    assert [
        row.redacted for row in run_pii_detection(spark, model, list(expected))
    ] == list(expected.values())


def test_held_out_examples_have_high_recall_and_few_false_positives(spark, model):
    examples = generate_labelled_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples, model).collect()
    assert (
        np.mean(
            [tuple(r.truth[0]) in {s[:3] for s in r.spans} for r in rows if r.truth]
        )
        > 0.95
    )
    assert np.mean([bool(row.spans) for row in rows if not row.truth]) < 0.03


def test_detection_scales_to_long_runs_and_many_spans(spark, model):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
        "é 10.0.0.1 " * 10_000,
    ]
    rows = run_pii_detection(spark, model, texts)
    assert [sum(span.certain for span in row.spans) for row in rows] == [
        0,
        0,
        1,
        10_000,
    ]
    assert rows[3].redacted == "é [IP] " * 10_000


def test_tree_probabilities_match_in_sql_and_numpy(spark):
    features = np.random.default_rng(1).integers(0, 6, (300, 3)).astype(float)
    counts = np.ones(300)
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = fit_trees(features, labels, counts).calibrated(features, labels, counts)
    scored_df = spark.createDataFrame(pa.table({"x": features.tolist()})).selectExpr(
        trees.sql("x")
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        trees.probabilities(features)
    )
    assert np.array_equal(trees.probabilities(features) > 0.5, labels)


def test_handles_edge_case_and_empty_tables_without_python_udfs_or_shuffle(
    model, awkward, empty
):
    result_df = find_personal_data(awkward, model)
    assert [(row.spans, row.redacted == row.text) for row in result_df.collect()] == [
        ([], True)
    ] * 14
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
    assert find_personal_data(empty, model).isEmpty()
