import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import hyperminhash
from meterflow.llm.arrays import Ragged, concat_ragged
from meterflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from meterflow.operators import hot_keys
from meterflow.workspace import materialize
from tests.llm.support import (
    documents,
    apply_random_edits,
    sort_rows,
    prose,
    collect_sorted,
)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(texts: list[str], width: int) -> list[tuple]:
    sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component == high else component for component in component_ids
            ]
    return [
        (i, len(sets[i]), component, component == i)
        for i, component in enumerate(component_ids)
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x00\xa0😀", max_size=40), min_size=2),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts, width):
    hashed = concat_ragged(
        SimilarityConfig(width).sets(pa.array(["skipped", *texts], pa.string())[1:])
    )
    sets = [shingles(text, width) for text in texts]
    assert hashed.lengths().tolist() == [len(shingle_set) for shingle_set in sets]
    assert len(np.intersect1d(hashed.row(0), hashed.row(1))) == len(sets[0] & sets[1])


def get_signature_matches(size: int, n_shared: int, n_pairs: int) -> np.ndarray:
    values = np.random.default_rng(size).integers(
        2**64, size=(2, n_pairs, size), dtype=np.uint64
    )
    values[1, :, :n_shared] = values[0, :, :n_shared]
    offsets = size * np.arange(n_pairs + 1)
    left, right = (
        hyperminhash.compute_sketches(Ragged(side.ravel(), offsets)) for side in values
    )
    return left == right


@pytest.mark.parametrize("size", [9, 180, 4500])
def test_pairs_at_threshold_share_lsh_band_and_exceed_jaccard_lower_bound(size):
    matches = get_signature_matches(size, size * 8 // 9, 300)
    band_width = hyperminhash.choose_band_width(0.8)
    estimates = hyperminhash.estimate_jaccard(
        matches.mean(axis=1), size, np.full(300, size)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.min() > hyperminhash.estimate_lower_bound(0.8)
    assert (
        matches[:, : 256 // band_width * band_width]
        .reshape(300, -1, band_width)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("size", [20, 1500])
def test_collision_rate_matches_observed_rate_for_disjoint_sets(size):
    [expected] = hyperminhash.collision_rate(size, np.array([size]))
    assert get_signature_matches(size, 0, 2000).mean() == pytest.approx(
        expected, rel=0.3
    )


def test_groups_match_brute_force_when_clusters_span_many_tiles(spark):
    variants = [
        apply_random_edits(prose(1, 100), seed % 9, seed) for seed in range(220)
    ]
    sliding_windows = [
        " ".join(prose(2, 400).split()[i : i + 100]) for i in range(0, 300, 10)
    ]
    shared_prefix = [f"{prose(3, 75)} {prose(seed, 25)}" for seed in range(100, 180)]
    letters = "a b c d e f".split()
    edge_cases = [
        " ".join(letters),
        " ".join(letters[:5]),
        "ONE",
        "one",
        "É x",
        "é x",
        "",
        " ",
        None,
    ]
    texts = [*shared_prefix, *variants, *sliding_windows, *edge_cases]
    docs = documents(spark, list(enumerate(texts)))
    actual = find_near_duplicate_groups(docs, SimilarityConfig(width=2), tile_rows=16)
    assert collect_sorted(actual) == brute_force_near_duplicates(texts, 2)


def test_groups_match_brute_force_when_hot_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 7)
    variants = [apply_random_edits(prose(1, 100), seed % 4, seed) for seed in range(60)]
    texts = [*variants, *[prose(2)] * 60, *[None] * 30, *map(prose, range(3, 30))]
    docs = documents(spark, list(enumerate(texts))).repartition(8, "doc_id")
    assert collect_sorted(
        find_near_duplicate_groups(docs, tile_rows=16)
    ) == brute_force_near_duplicates(texts, 5)


def test_edge_case_rows_are_grouped_by_text(awkward):
    actual = collect_sorted(
        find_near_duplicate_groups(awkward).select("doc_id", "component_id")
    )
    self_assigned = [
        (doc_id, doc_id) for doc_id in (-9, 1, 2, 3, 4, 4, 5, 5, 7, 8, None, None)
    ]
    assert actual == sort_rows([*self_assigned, (6, 4), (None, 5)])


def test_dedup_keeps_one_unchanged_row_per_group(awkward):
    deduplicated = drop_near_duplicates(awkward)
    assert deduplicated.columns == awkward.columns
    ids = [doc_id for (doc_id,) in collect_sorted(deduplicated.select("doc_id"))]
    assert ids == [-9, 1, 2, 3, 4, 5, 5, 7, 8, None, None]


def test_dedup_shuffles_texts_once_with_hot_keys(spark, monkeypatch, capsys):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 7)
    unique_rows = [(i, prose(i)) for i in range(20)]
    docs = documents(spark, unique_rows + unique_rows[:1] * 50 + [(99, prose(1))] * 50)
    deduplicated = drop_near_duplicates(materialize(docs.repartition(8)))
    assert [row[:2] for row in collect_sorted(deduplicated)] == unique_rows
    deduplicated.explain()
    final_plan = capsys.readouterr().out.rpartition("\n+- == Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[row#", final_plan)
