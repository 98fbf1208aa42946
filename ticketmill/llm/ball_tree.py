"""Exact maximum inner product search within one shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Bounds are computed in floating point and widened by this relative tolerance so that rounding never prunes a tie.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """Tree node whose points lie within `radius` of `centre`. Leaves have `rows`, internal nodes two `children`."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    children: tuple["Ball", ...] = ()

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "Ball":
        """Build a tree by median splits along the axis between two distant points, balanced even with duplicates."""
        centre = points[rows].mean(axis=0)
        centred = points[rows] - centre
        distances = np.linalg.norm(centred, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_rows:
            return cls(centre, radius, rows)
        directions = centred - centred[distances.argmax()]
        halves = np.array_split(
            rows[
                np.argsort(
                    centred @ directions[np.linalg.norm(directions, axis=1).argmax()]
                )
            ],
            2,
        )
        return cls(
            centre,
            radius,
            children=tuple(cls.around(points, half, leaf_rows) for half in halves),
        )


class Search:
    """A block of queries that walk a shard's tree together. Points, queries and scores are whole numbers.

    `floors` holds each query's k-th best score so far, from this shard or others. A query skips every ball whose
    upper bound is below its floor, and the ball with the highest mean bound is opened first.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.floors = floors.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0
        self._floats = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._floats, axis=1)

    def run(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int, skip_own_id: bool
    ) -> None:
        """Store each query's top k in `self.scores` and `self.ids`.

        Ties go to the smaller id, and unused slots hold `NO_SCORE`.
        """
        max_magnitude = self._norms.max() * np.linalg.norm(points, axis=1).max()
        if max_magnitude >= 2.0**63:
            raise OverflowError(
                "the inner products may not fit into 64 bits; scale the vectors down"
            )
        # float64 multiplication is much faster, and is exact up to 2^53.
        query_matrix = self._floats if max_magnitude < 2.0**52 else self.queries
        heap, tiebreaker = [], count()

        def push_node(node: Ball, active: np.ndarray) -> None:
            bounds = (
                self._floats[active] @ node.centre + self._norms[active] * node.radius
            )
            mask = bounds >= self.floors[active]
            if mask.any():
                heapq.heappush(
                    heap,
                    (
                        -bounds[mask].mean(),
                        next(tiebreaker),
                        node,
                        active[mask],
                        bounds[mask],
                    ),
                )

        push_node(
            Ball.around(points, np.arange(len(points)), leaf_rows),
            np.arange(len(self.queries), dtype=np.int32),
        )
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= self.floors[active]]
            for child in node.children:
                push_node(child, active)
            if not node.children:
                scores = (
                    query_matrix[active]
                    @ points[node.rows].T.astype(query_matrix.dtype)
                ).astype(np.int64)
                if skip_own_id:
                    scores[self.query_ids[active, None] == ids[node.rows]] = NO_SCORE
                self._admit(active, ids[node.rows], scores)

    def _admit(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_scored += scores.size
        k = self.scores.shape[1]
        rows, columns = np.nonzero(scores >= self.floors[active, None])
        improved = np.unique(active[rows])
        query_indices = np.concatenate([np.repeat(improved, k), active[rows]])
        all_scores = np.concatenate(
            [self.scores[improved].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[improved].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], improved)[:, None] + np.arange(k)
        ]
        self.scores[improved], self.ids[improved] = all_scores[top_k], all_ids[top_k]
        self.floors[improved] = np.maximum(
            self.floors[improved], self.scores[improved, -1]
        )
