import math
import random

import pytest

from meterflow.llm.line_dedup import dedup_batch, dedup_lines
from meterflow.llm.line_runs import LineRunStore
from meterflow.operators import hot_keys
from tests.llm.support import (
    edge_case_rows,
    documents,
    sort_rows,
    prose,
    collect_sorted,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_dedup_lines(rows: list[tuple]) -> list[tuple]:
    first_doc_by_line, result = {}, []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return sort_rows(result)


def generate_corpus(size: int) -> list[tuple]:
    rng = random.Random(size)
    lines = [prose(seed, 3) for seed in range(size)]
    lines += [
        "",
        "123456789",
        "1234567890",
        " 123456789\t",
        "Élan Vital X\r",
        "élan vital x",
    ] * 3
    lines += ["\x0bÉLAN VITAL X", "SHARED line here ", "shared line here", "😀" * 9] * 3
    return [
        (i, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for i in range(size)
    ]


def test_batched_dedup_matches_single_pass(spark):
    rows = generate_corpus(200)
    assert collect_sorted(
        dedup_lines(documents(spark, rows[::-1])).select(*RESULT_COLUMNS)
    ) == brute_force_dedup_lines(rows)


def test_runs_are_compacted_and_batch_replay_is_idempotent(spark, tmp_path):
    rows = generate_corpus(50)
    runs_dir = str(tmp_path / "the runs")

    def process_batch(batch_id: int) -> list[tuple]:
        docs = documents(spark, rows[10 * batch_id : 10 * batch_id + 10])
        run_store = LineRunStore(spark, runs_dir, fanout=2, buckets=2)
        return collect_sorted(
            dedup_batch(docs, run_store, batch_id).select(*RESULT_COLUMNS)
        )

    (tmp_path / "the runs" / "level0-batches0-0-buckets2-unfinished").mkdir(
        parents=True
    )
    results = [process_batch(batch_id) for batch_id in range(5)]
    assert sum(results, []) == brute_force_dedup_lines(rows)
    assert [run[:3] for run in LineRunStore(spark, runs_dir).live()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert process_batch(1) == results[1]
    with pytest.raises(ValueError, match="next batch is number 5"):
        process_batch(7)


def test_join_with_stored_runs_shuffles_only_the_batch(spark, tmp_path, monkeypatch):
    run_store = LineRunStore(spark, str(tmp_path))
    original_write = LineRunStore._write
    plans = []

    def spy_write(self, rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        original_write(self, rows, *args)

    monkeypatch.setattr(LineRunStore, "_write", spy_write)
    for batch_id in range(3):
        dedup_batch(
            documents(spark, [(batch_id, prose(batch_id))]), run_store, batch_id
        )
    assert (plans[-1].count("SortMergeJoin"), plans[-1].count("Exchange")) == (2, 1)


@pytest.mark.usefixtures("fixed_partitions")
def test_hot_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 5)
    rows = (
        generate_corpus(30)
        + [(7, f"{prose(1)}\n{prose(2)}"), (None, f"{prose(2)}\n{prose(3)}")] * 40
    )
    result = dedup_lines(documents(spark, rows).repartition(8), batches=1)
    rows_with_partition = collect_sorted(
        result.selectExpr(*RESULT_COLUMNS, "spark_partition_id()")
    )
    assert [row[:-1] for row in rows_with_partition] == brute_force_dedup_lines(rows)
    assert len({row[-1] for row in rows_with_partition if row[0] is None}) > 1


def test_handles_edge_cases_and_empty_input(awkward, empty):
    assert collect_sorted(
        dedup_lines(awkward, batches=2).select(*RESULT_COLUMNS)
    ) == brute_force_dedup_lines(edge_case_rows())
    assert dedup_lines(empty).isEmpty()
