"""NumPy kernels for logic that SQL cannot express. Each processes one group of bounded size."""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPSILON = 1e-12


def find_change_points(
    values: np.ndarray, min_length: int, max_sse_ratio: float, min_shift: float
) -> list:
    """Return the start index of each segment found by binary segmentation, including 0.

    A segment is split where the two sides' sum of squared errors (SSE) is lowest, provided that it
    is below ``max_sse_ratio`` of the segment's own SSE and the two means differ by more than
    ``min_shift`` of the larger one.
    """
    starts, segments = [0], [(0, len(values))]
    while segments:
        start, end = segments.pop()
        n_left = np.arange(min_length, end - start - min_length + 1)
        if not n_left.size:
            continue
        n_right = end - start - n_left
        mean = values[start:end].mean()
        deviations = values[start:end] - mean
        total_sse = deviations @ deviations
        cusum = deviations.cumsum()[n_left - 1]
        split_sse = total_sse - cusum**2 / n_left - cusum**2 / n_right
        best = np.argmax(split_sse <= split_sse.min() + total_sse * _EPSILON)
        left_mean = mean + cusum[best] / n_left[best]
        right_mean = mean - cusum[best] / n_right[best]
        threshold = min_shift * max(abs(left_mean), abs(right_mean)) * (1 + _EPSILON)
        if (
            split_sse[best] < total_sse * (max_sse_ratio - _EPSILON)
            and abs(left_mean - right_mean) > threshold
        ):
            split = start + int(n_left[best])
            starts.append(split)
            segments += [(start, split), (split, end)]
    return sorted(starts)


def _compute_moments(
    chunk: pd.DataFrame, centres: np.ndarray, n_meters: int
) -> np.ndarray:
    """Sum 1, x, y, xx, yy and xy over a chunk's shared buckets for each left x and right y."""
    buckets, columns = np.unique(
        np.concatenate(chunk["buckets"].to_list()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(chunk)), chunk["buckets"].map(len))
    members, is_left, is_right = (
        chunk[name].to_numpy() for name in ("member", "is_left", "is_right")
    )
    centred = np.concatenate(chunk["values"].to_list()) - centres[members[rows]]
    powers = np.zeros((3, len(chunk), len(buckets)))
    moments = np.zeros((6, n_meters, n_meters))
    powers[:, rows, columns] = [centred**power for power in range(3)]
    for moment, (x, y) in zip(
        moments, ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1))
    ):
        moment[np.ix_(members[is_left], members[is_right])] = (
            powers[x, is_left] @ powers[y, is_right].T
        )
    return moments


def _link_correlated_meters(
    chunks: Iterable[pd.DataFrame], min_overlap: int, threshold: float
) -> pd.DataFrame:
    meters = pd.Index([], object)
    centres = np.zeros(0)
    moments = np.zeros((6, 0, 0))
    for chunk in chunks:
        new_meters = chunk[~chunk["meter_id"].isin(meters)]
        meters = pd.Index([*meters, *new_meters["meter_id"]], object)
        centres = np.append(
            centres, [np.median(values) for values in new_meters["values"]]
        )
        indexed_chunk = chunk.assign(member=meters.get_indexer(chunk["meter_id"]))
        moments = np.pad(moments, [(0, 0), (0, len(new_meters)), (0, len(new_meters))])
        moments += _compute_moments(indexed_chunk, centres, len(meters))

    counts = moments[0]
    sums = moments[1:3]
    squares = moments[3:5]
    products = moments[5]
    variances = counts * squares - sums**2
    variances[variances <= counts * squares * _EPSILON] = np.nan
    correlation = (counts * products - sums.prod(axis=0)) / np.sqrt(
        variances.prod(axis=0)
    )
    adjacency = (counts >= min_overlap) & (correlation >= threshold)
    adjacency = adjacency | adjacency.T

    members = np.arange(len(meters))
    roots, next_roots = None, members
    while not np.array_equal(roots, next_roots):
        roots = next_roots
        next_roots = roots[
            np.minimum(roots, np.where(adjacency, roots, len(roots)).min(axis=1))
        ]
    meter_ids = meters.to_numpy()
    is_non_root = roots != members
    return pd.DataFrame(
        {"meter_id": meter_ids[is_non_root], "linked_id": meter_ids[roots[is_non_root]]}
    )


def find_correlation_links(
    batches: Iterable[pd.DataFrame], min_overlap: int, threshold: float
) -> Iterator[pd.DataFrame]:
    """Link each meter in a ``block`` to the root of its connected component of correlated series.

    Rows must be sorted by block and time ``chunk``; each holds one meter's ``buckets`` and
    ``values``. Left meters are compared with right meters on the buckets they share. Only one chunk
    is in memory at a time, and a block yields fewer links than it has meters, however many pairs
    are correlated.
    """
    groups = (group for batch in batches for group in batch.groupby(["block", "chunk"]))
    for _, block in groupby(groups, lambda group: group[0][0]):
        by_chunk = groupby(block, lambda group: group[0])
        chunks = (pd.concat([rows for _, rows in parts]) for _, parts in by_chunk)
        yield _link_correlated_meters(chunks, min_overlap, threshold)


def find_nearest_neighbours(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's top ``k`` candidates by cosine similarity of unit ``shape`` vectors."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("meter_id")
    query_ids = queries["meter_id"].to_numpy()
    candidate_ids = candidates["meter_id"].to_numpy()
    # Unlike matmul, einsum gives identical vectors identical scores regardless of their position.
    similarities = np.einsum(
        "ih,jh->ij", np.stack(queries["shape"]), np.stack(candidates["shape"])
    )
    top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
    matches = {
        "meter_id": query_ids.repeat(top_k.shape[1]),
        "peer_id": candidate_ids[top_k].ravel(),
        "similarity": np.take_along_axis(similarities, top_k, axis=1).ravel(),
    }
    return pd.DataFrame(matches)
