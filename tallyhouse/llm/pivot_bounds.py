"""Per-task numerical routines for pivot search: region and row score bounds, and scoring in bound order."""

from dataclasses import dataclass, replace
from heapq import nsmallest
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_SCORE = np.iinfo(np.int64).min

# Up to this squared norm, no partial sum of an inner product can overflow int64.
_MAX_SQUARED_NORM = 0.999 * 2**63
_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
# Bounds are float32; this relative tolerance is well above their rounding error.
_ROUNDING_TOLERANCE = 1e-5
# Queries are processed in batches small enough for their bounds to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 16
_COMPONENTS_PER_BATCH = 1 << 18


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding the rows to the same width."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def may_overflow_int64(vectors: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose norm is large enough that their scores may overflow int64."""
    with np.errstate(over="ignore"):
        return np.square(vectors, dtype=float).sum(axis=1) >= _MAX_SQUARED_NORM


def _distances_to(pivot: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        vectors - np.pad(pivot, (0, vectors.shape[1] - len(pivot))), axis=1
    )


def farthest_first_traversal(sample: np.ndarray, count: int) -> np.ndarray:
    """The origin, and then again and again the vector that is farthest from all chosen so far."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.inf
    for _ in range(min(count - 1, len(sample))):
        min_distances = np.minimum(min_distances, _distances_to(pivots[-1], sample))
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([_distances_to(pivot, vectors) for pivot in pivots])


def nearest_centres(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        (np.square(centres).sum(axis=1) / 2 - points @ centres.T)
        .argmin(axis=1)
        .astype(np.int32)
    )


def _half_squared_norms(distances: np.ndarray) -> np.ndarray:
    """Return each point's |x|^2 / 2 term of the score bound, plus a rounding margin. Pivot 0 is the origin."""
    squares = np.square(distances, dtype=float)
    return (
        squares[:, 0] / 2 + _ROUNDING_TOLERANCE * (squares[:, 0] + squares.max(axis=1))
    ).astype(distances.dtype)


@dataclass(frozen=True)
class Regions:
    """Non-empty regions: their ids (`numbers`), `sizes`, and `nearest` and `farthest` distance to each pivot."""

    numbers: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def within_reach(
        self, distances: np.ndarray, min_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Return, for each query, the ids of the regions in which a row could meet its minimum score."""
        region_terms = _half_squared_norms(self.farthest)
        region_ids = []
        for query_distances, query_term, min_score in zip(
            distances, _half_squared_norms(distances), min_scores
        ):
            lower_bounds = np.maximum(
                self.nearest - query_distances, query_distances - self.farthest
            ).max(axis=1, initial=0)
            # A bound that overflows to NaN must not prune the region.
            region_ids.append(
                self.numbers[
                    ~(query_term + region_terms - lower_bounds**2 / 2 < min_score)
                ]
            )
        return region_ids


@dataclass(frozen=True)
class Points:
    """Rows of a pivot table as NumPy arrays."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Points":
        return cls(
            table["vec_id"].to_numpy(),
            to_padded_matrix(table["vector"]),
            to_padded_matrix(table["distances"]),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "Points":
        return Points(self.ids[rows], self.vectors[rows], self.distances[rows])

    def squared_norms(self) -> np.ndarray:
        return np.square(self.vectors, dtype=float).sum(axis=1)

    def narrowed(self, dtype: type) -> "Points":
        return replace(
            self,
            vectors=self.vectors.astype(dtype),
            distances=self.distances.astype(np.float32),
        )


def _select_exact_dtype(*point_sets: Points) -> type:
    """Return the fastest dtype that represents every component and every partial sum of a score exactly.

    By the Cauchy-Schwarz inequality, none of these integers exceeds the largest squared norm.
    """
    max_squared_norm = max(
        points.squared_norms().max(initial=0) for points in point_sets
    )
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if max_squared_norm < 2 ** np.finfo(dtype).nmant
        ),
        np.int64,
    )


def best_in_tile(
    queries: Points, candidates: Points, k: int, min_scores: np.ndarray | int = NO_SCORE
) -> tuple[pa.Table, int]:
    """Return each query's top k candidates that meet its minimum score, and the number of pairs scored.

    Candidates that may overflow int64 are ranked separately and can add up to k more hits. A score below the
    int64 range is returned as null.
    """
    min_scores = np.broadcast_to(min_scores, queries.ids.shape)
    is_large_query = may_overflow_int64(queries.vectors)
    is_large_candidate = may_overflow_int64(candidates.vectors)
    hits, scored_counts = zip(
        _top_k_with_pruning(
            queries[~is_large_query],
            candidates[~is_large_candidate],
            k,
            min_scores[~is_large_query],
        ),
        _top_k_with_big_integers(
            queries[~is_large_query],
            candidates[is_large_candidate],
            k,
            min_scores[~is_large_query],
        ),
        _top_k_with_big_integers(
            queries[is_large_query], candidates, k, min_scores[is_large_query]
        ),
    )
    return pa.concat_tables(hits).combine_chunks(), sum(scored_counts)


def _top_k_with_big_integers(
    queries: Points, candidates: Points, k: int, min_scores: np.ndarray
) -> tuple[pa.Table, int]:
    """Find the top k by scoring every pair with arbitrary-precision integers.

    A score above the int64 range raises immediately, because the query's best score must then overflow too.
    """
    hits = []
    if len(queries.ids) and len(candidates.ids):
        width = min(queries.vectors.shape[1], candidates.vectors.shape[1])
        to_python_int = np.frompyfunc(int, 1, 1)
        candidate_vectors = to_python_int(candidates.vectors[:, :width])
        for query_id, vector, min_score in zip(
            queries.ids.tolist(), queries.vectors, min_scores.tolist()
        ):
            pairs = zip(
                -(candidate_vectors @ to_python_int(vector[:width])),
                candidates.ids.tolist(),
            )
            for negated_score, vec_id in nsmallest(
                k, (pair for pair in pairs if pair[1] != query_id)
            ):
                if (score := -negated_score) >= 2**63:
                    raise OverflowError(
                        f"the score of vectors {query_id} and {vec_id} does not fit a long"
                    )
                if max(score, NO_SCORE) >= min_score:
                    hits.append(
                        {
                            "query_id": query_id,
                            "vec_id": vec_id,
                            "score": None if score < NO_SCORE else score,
                        }
                    )
    return pa.Table.from_pylist(hits, _HITS_SCHEMA), len(queries.ids) * len(
        candidates.ids
    )


def _top_k_with_pruning(
    queries: Points, candidates: Points, k: int, min_scores: np.ndarray
) -> tuple[pa.Table, int]:
    hits, num_scored = [np.empty((3, 0), np.int64)], 0
    if len(candidates.ids):
        dtype = _select_exact_dtype(queries, candidates)
        queries = queries.narrowed(dtype)
        candidates = candidates.narrowed(dtype)
        distances_by_pivot = np.ascontiguousarray(candidates.distances.T)
        candidate_terms = _half_squared_norms(candidates.distances)
        batch_size = ceil(_PAIRS_PER_BATCH / len(candidates.ids))
        for start in range(0, len(queries.ids), batch_size):
            batch = queries[start : start + batch_size]
            batch_min_scores = min_scores[start : start + batch_size]
            upper_bounds = (
                _half_squared_norms(batch.distances)[:, None]
                + candidate_terms
                - _distance_lower_bounds(batch.distances, distances_by_pivot) ** 2 / 2
            )
            scores = _score_in_bound_order(
                batch, candidates, upper_bounds, batch_min_scores, k
            )
            num_scored += np.count_nonzero(scores != NO_SCORE)
            hits.append(
                _select_top_k(scores, batch.ids, candidates.ids, batch_min_scores, k)
            )
    return (
        pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"]),
        num_scored,
    )


def _distance_lower_bounds(
    query_distances: np.ndarray, distances_by_pivot: np.ndarray
) -> np.ndarray:
    """Return the tightest lower bound, over all pivots, on the distance of each query-candidate pair."""
    lower_bounds = np.zeros(
        (len(query_distances), distances_by_pivot.shape[1]), distances_by_pivot.dtype
    )
    diff = np.empty_like(lower_bounds)
    for to_queries, to_candidates in zip(query_distances.T, distances_by_pivot):
        np.subtract(to_queries[:, None], to_candidates, out=diff)
        np.maximum(lower_bounds, np.abs(diff, out=diff), out=lower_bounds)
    return lower_bounds


def _score_in_bound_order(
    queries: Points,
    candidates: Points,
    upper_bounds: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a query-by-candidate score matrix, filled in descending order of upper bound.

    A query stops early once its next bound is below its minimum score or its k-th best score.
    """
    width = min(queries.vectors.shape[1], candidates.vectors.shape[1])
    order = np.argsort(-upper_bounds, axis=1)
    scores = np.full(upper_bounds.shape, NO_SCORE)
    top_scores = min_scores[:, None].repeat(k, axis=1)
    active, offset = np.arange(len(upper_bounds)), 0
    while offset < order.shape[1]:
        active = active[
            upper_bounds[active, order[active, offset]] >= top_scores[active, 0]
        ]
        if not len(active):
            break
        step = min(
            k + offset,
            ceil(
                _COMPONENTS_PER_BATCH
                / len(active)
                / max(candidates.vectors.shape[1], 1)
            ),
        )
        batch_indices = order[active, offset : offset + step]
        batch_vectors = candidates.vectors.take(batch_indices, axis=0)[..., :width]
        batch_scores = (batch_vectors @ queries.vectors[active, :width, None])[
            ..., 0
        ].astype(np.int64)
        batch_scores[candidates.ids[batch_indices] == queries.ids[active, None]] = (
            NO_SCORE
        )
        scores[active[:, None], batch_indices] = batch_scores
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], batch_scores]), -k, axis=1
        )[:, -k:]
        offset += step
    return scores


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the query ids, candidate ids and scores of each query's top k hits that meet its minimum score."""
    kth_index = -min(k, scores.shape[1])
    kth_scores = np.maximum(
        np.partition(scores, kth_index, axis=1)[:, kth_index], NO_SCORE + 1
    )
    rows, columns = np.nonzero(scores >= np.maximum(kth_scores, min_scores)[:, None])
    columns = columns[
        np.lexsort((candidate_ids[columns], -scores[rows, columns], rows))
    ]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return np.stack([query_ids[rows], candidate_ids[columns], scores[rows, columns]])[
        :, in_top_k
    ]
