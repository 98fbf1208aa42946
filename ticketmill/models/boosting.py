"""Gradient-boosted trees with squared loss, fitted on the weighted pool. Any number of ensembles share their jobs.

As in MLlib, the first tree keeps its full weight and the learning rate shrinks the later ones. Numeric inputs go in as
they are; where one has more than `MAX_SPLIT_POINTS` values, the points are spaced by the examples' weight.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, desc, expr, xxhash64

from ticketmill.functions.metrics import deterministic_sum
from ticketmill.functions.sql import double, listed, named_columns
from ticketmill.models.mllib import repartition_deterministically
from ticketmill.models.parameters import BOOSTING, LEARNING_RATE, TreeParameters
from ticketmill.models.pool import Pool
from ticketmill.models.trees import Bins, Cells, Trees, grow
from ticketmill.schema import CATEGORICAL_COLUMNS, require_columns
from ticketmill.session import materialize, observe_metrics, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SPLIT_POINTS = 255
TREES_PER_CHECKPOINT = 10
CELLS_PER_BLOCK = 1_000

_ROOT = np.array([0])


@dataclass(frozen=True)
class BoostedTrees:
    """Predicts a `mean` plus what the tree of each of the `rounds` adds. There is no mean without any example."""

    bins: Bins
    mean: float | None
    max_depth: int
    n_trees: int
    rounds: Sequence[Trees]

    @property
    def importances(self) -> dict[str, float]:
        """Each input's share of what the splits gained."""
        if not self.rounds:
            return {}
        return self.bins.shares(
            *map(
                np.concatenate, zip(*((tree.split, tree.gain) for tree in self.rounds))
            )
        )

    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        """Add the prediction to rows of one tag each. Unknown categories set no indicator."""
        require_columns(rows, self.bins.inputs, "the model's input")
        if not self.rounds:
            return rows.selectExpr("*", f"{double(self.mean)} AS {output}")
        mean = self.mean
        steps = partial(_tree_contributions, self.bins, self.rounds, self.max_depth)

        @arrow_udf("double")
        def predicted(*columns: pa.Array) -> pa.Array:
            return pa.array(mean + sum(steps(columns)))

        return rows.select("*", predicted(*self.bins.inputs).alias(output))

    def errors_by_round(self, pool_rows: DataFrame) -> list[float | None]:
        """The mean squared error on the examples of some pool rows after each tree; None if there are none."""
        if not self.rounds:
            return [None] * self.n_trees
        mean = self.mean
        steps = partial(_tree_contributions, self.bins, self.rounds, self.max_depth)

        def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                n, label, spread = (
                    rows[name].to_numpy() for name in ("n", "label", "spread")
                )
                errors = label - mean - np.cumsum(list(steps(rows.columns)), axis=0)
                sums = (errors**2 * n).sum(axis=1) + spread.sum()
                yield pa.record_batch(
                    {
                        "at": np.arange(len(sums)),
                        "squares": sums,
                        "n": np.full(len(sums), n.sum()),
                    }
                )

        inputs = pool_rows.select(*self.bins.inputs, "n", "label", "spread")
        parts = inputs.mapInArrow(squares, "at long, squares double, n long")
        by_round = dict(
            parts.groupBy("at").agg(expr("sum(squares) / sum(n)")).collect()
        )
        return [
            by_round.get(min(at, len(self.rounds) - 1)) for at in range(self.n_trees)
        ]


def fit_boosted_ensembles(
    pool: Pool, fits: Sequence[tuple[int | None, int, int]], n_trees: int
) -> list[BoostedTrees]:
    """An ensemble for each of the `fits`: a fold to leave out or None, a `max_depth` and a `min_leaf`.

    Fewer trees would be the first of these same ones. Once no tree can split, all later ones would add nothing.
    """
    folds = list(dict.fromkeys(fold for fold, _, _ in fits))
    weights = ["n" if fold is None else f"IF(fold = {fold}, 0, n)" for fold in folds]
    sides, depths, min_leaves = np.array(
        [(folds.index(fold), *limits) for fold, *limits in fits]
    ).T
    points = [
        {name: _find_split_points(pool.rows, name, weight) for name in pool.numbers}
        for weight in weights
    ]
    all_points = {
        name: sorted({point for own in points for point in own[name]})
        for name in pool.numbers
    }
    bins = Bins(pool.splittable(min_leaves.min()), all_points)
    sums = (
        f"{deterministic_sum(f'{n} * label')} - sum({n}) * {double(pool.mean)}"
        for n in weights
    )
    statistics = named_columns(
        weights=f"array({listed(f'sum({n})' for n in weights)})",
        sums=f"array({listed(sums)})",
    )
    examples = {f"side_{side}": f"sum(weights[{side}])" for side in range(len(folds))}
    watched, totals = observe_metrics(
        pool.rows.groupBy(*bins.inputs).agg(*statistics), size="count(*)", **examples
    )
    table, sizes, rounds = materialize(watched), totals(), []
    if pool.examples:
        cells = repartition_deterministically(table, sizes["size"]).rdd.mapPartitions(
            partial(_build_cell_blocks, bins, sides)
        )
        splits = np.array([bins.splits_at(own) for own in points])[sides]
        rounds = _run_boosting_rounds(cells, bins, depths, min_leaves, splits, n_trees)
    return [
        (
            BoostedTrees(
                bins,
                pool.mean,
                depths[at],
                n_trees,
                [trees.only(at) for trees in rounds],
            )
            if sizes[f"side_{side}"]
            else BoostedTrees(bins, None, depths[at], n_trees, [])
        )
        for at, side in enumerate(sides.tolist())
    ]


def fit_boosting(pool: Pool, parameters: TreeParameters = BOOSTING) -> BoostedTrees:
    """Boost trees on the whole pool."""
    return fit_boosted_ensembles(
        pool, [(None, parameters.max_depth, parameters.min_leaf)], parameters.n_trees
    )[0]


def _step_size(round_no: int) -> float:
    """Trees after the first fit the loss's gradient, which is twice the residual."""
    return LEARNING_RATE / 2 if round_no else 1.0


def _tree_contributions(
    bins: Bins, rounds: Sequence[Trees], depth: int, columns: Sequence[pa.Array]
) -> Iterator[np.ndarray]:
    """What each tree adds to the prediction of each row."""
    codes = bins.of(columns)
    for round_no, tree in enumerate(rounds):
        yield _step_size(round_no) * tree.value[
            tree.reached(bins, codes, _ROOT, depth)[0]
        ]


def _find_split_points(pool_rows: DataFrame, number: str, weight: str) -> list[float]:
    """The midpoints between a number's values, or those nearest to even steps of the examples' weight.

    As in MLlib, they are placed among at most the square of as many values as there are bins; here the commonest.
    """
    values = (
        pool_rows.groupBy(number)
        .agg(*named_columns(n=f"sum({weight})"))
        .filter("n > 0")
    )
    counts = sorted(
        values.orderBy(desc("n"), xxhash64(number)).take((MAX_SPLIT_POINTS + 1) ** 2)
    )
    stride = sum(n for _, n in counts) / (MAX_SPLIT_POINTS + 1)
    below = 0
    points = []
    for (lower, n_lower), (upper, n_upper) in pairwise(counts):
        below += n_lower
        if len(counts) <= MAX_SPLIT_POINTS + 1 or below + n_upper / 2 > stride * (
            len(points) + 1
        ):
            points.append((lower + upper) / 2)
    return points


def _build_cell_blocks(
    bins: Bins, sides: np.ndarray, rows: Iterator[Row]
) -> Iterator[Cells]:
    for block in batched(rows, CELLS_PER_BLOCK):
        *inputs, weights, sums = zip(*block)
        weights = np.array(weights).T[sides]
        yield bins.of(inputs), weights.astype(
            np.min_scalar_type(weights.max())
        ), np.array(sums).T[sides]


def _run_boosting_rounds(
    cells: RDD,
    bins: Bins,
    depths: np.ndarray,
    min_leaves: np.ndarray,
    splits: np.ndarray,
    n_trees: int,
) -> list[Trees]:
    rounds, cached = [], []
    try:
        for round_no in range(n_trees):
            cached.append(cells.persist(StorageLevel.MEMORY_AND_DISK))
            if round_no % TREES_PER_CHECKPOINT == 0:
                cells.checkpoint()
            rounds.append(grow(cells, bins, depths, min_leaves, splits))
            if round_no:
                cached.pop(0).unpersist()
            if not rounds[-1].split.any():
                break
            cells = cells.map(
                partial(_update_gradients, bins, rounds[-1], depths, round_no)
            )
    finally:
        for used in cached:
            used.unpersist()
    return rounds


def _update_gradients(
    bins: Bins, trees: Trees, depths: np.ndarray, round_no: int, cells: Cells
) -> Cells:
    codes, weights, sums = cells
    fitted = np.empty_like(sums)
    for depth in np.unique(depths):
        roots = np.flatnonzero(depths == depth)
        fitted[roots] = trees.value.take(trees.reached(bins, codes, roots, depth))
    return (
        codes,
        weights,
        (sums if round_no else 2 * sums) - 2 * _step_size(round_no) * weights * fitted,
    )
