"""Random forests over tag, district and province, fitted on bootstrap samples of individual examples.

A single pass draws each example's bootstrap weight for every tree and aggregates examples with identical features.
Trees are then grown from those aggregates without rescanning the examples.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from ticketmill.functions.sql import double, listed, named_columns
from ticketmill.models.parameters import FOREST, SEED, Grid, TreeParameters
from ticketmill.models.pool import Pool
from ticketmill.models.terms import Leaf, EnsembleScorer, constant_leaf
from ticketmill.models.trees import Bins, Cells, Trees, grow
from ticketmill.operators.lookup import Lookup
from ticketmill.schema import CATEGORICAL_COLUMNS, require_columns
from ticketmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Each group of this many trees is sampled with its own seed, so a smaller forest is a prefix of a larger one.
TREES_PER_GROUP = 100
EXAMPLES_PER_TASK = 250_000
# Up to about this many examples with identical features share a task. Larger groups are salted across several tasks.
EXAMPLES_PER_SALT = 20_000
ROWS_PER_BLOCK = 2_000


@dataclass
class Forest:
    """A random forest as stored in the registry. Leaves reference indicators by name, so no encoder is needed.

    `input_columns` lists the indicator features that were available for splitting.
    """

    input_columns: list[str]
    leaves: list[Leaf]
    importances: dict[str, float] = field(default_factory=dict)
    _terms: EnsembleScorer | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def predict(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Add a column of predicted hours. Expects one tag per row; unseen categories are encoded as all zeros."""
        require_columns(df, CATEGORICAL_COLUMNS, "the forest's input")
        self._terms = self._terms or EnsembleScorer(df.sparkSession, self.leaves)
        return self._terms.leaf_mean(df, output)


def fit_forest(
    pool: Pool,
    parameters: TreeParameters = FOREST,
    only: Callable[[str], bool] | None = None,
) -> Forest:
    """Fit a random forest on the whole pool, optionally filtering the indicator features with the `only` predicate.

    Every split considers all selected indicators, and each leaf needs a bootstrap weight of at least `min_leaf`.
    """
    bins = Bins(list(filter(only, pool.splittable(parameters.min_leaf))))
    n_trees = parameters.n_trees
    if not bins.indicators:
        return Forest([], [constant_leaf(pool.mean)])
    with _bootstrap_samples(pool, bins, n_trees) as cells:
        trees = grow(
            cells,
            bins,
            np.full(n_trees, parameters.max_depth),
            np.full(n_trees, parameters.min_leaf),
        )
    is_internal = trees.split > 0
    normalised_gains = (
        trees.gain[is_internal]
        / np.bincount(trees.tree, trees.gain)[trees.tree[is_internal]]
    )
    importances = bins.shares(trees.split[is_internal], normalised_gains)
    return Forest(
        bins.indicators, _extract_leaves(trees, bins, n_trees, pool.mean), importances
    )


def evaluate_forest_grid(
    pool: Pool, grid: Grid, pool_rows: DataFrame
) -> dict[TreeParameters, float]:
    """Return the MSE that `fit_forest` would score on `pool_rows` per grid candidate, or {} without examples."""
    if not pool.examples:
        return {}
    bins = Bins(pool.splittable(min(grid.min_leaf)))
    roots = np.arange(max(grid.n_trees))
    mean = pool.mean
    depths = grid.max_depth
    forest_sizes = grid.n_trees
    with _bootstrap_samples(pool, bins, len(roots)) as cells:
        max_depths = np.full(len(roots), max(depths))
        forests = {
            min_leaf: grow(cells, bins, max_depths, np.full(len(roots), min_leaf))
            for min_leaf in grid.min_leaf
        }

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(offset, ROWS_PER_BLOCK)
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BLOCK)
        )
        for block in blocks:
            codes = bins.of(block.columns)
            n, label, spread = (
                block[name].to_numpy() for name in ("n", "label", "spread")
            )
            for (min_leaf, trees), depth in product(forests.items(), depths):
                predictions = trees.value[trees.reached(bins, codes, roots, depth)]
                for size in forest_sizes:
                    sse = (
                        spread
                        + n * (label - mean - predictions[:size].mean(axis=0)) ** 2
                    ).sum()
                    yield pa.record_batch(
                        {
                            "candidate": [[depth, min_leaf, size]],
                            "squares": [sse],
                            "n": [n.sum()],
                        }
                    )

    inputs = pool_rows.select(*CATEGORICAL_COLUMNS, "n", "label", "spread")
    partial_sums = inputs.mapInArrow(
        sum_squared_errors, "candidate array<long>, squares double, n long"
    )
    mse_rows = (
        partial_sums.groupBy("candidate").agg(expr("sum(squares) / sum(n)")).collect()
    )
    return {TreeParameters(*candidate): mse for candidate, mse in mse_rows}


@contextmanager
def _bootstrap_samples(pool: Pool, bins: Bins, n_trees: int) -> Iterator[RDD]:
    """Yield a cached RDD of aggregated bootstrap samples for all trees.

    Sampling is reproducible because the examples' partitioning and sort order depend only on their values.
    """
    key_expr = f"xxhash64({listed(CATEGORICAL_COLUMNS)})"
    salt_counts = pool.rows.groupBy(*named_columns(key=key_expr)).agg(
        *named_columns(n_salts=f"ceil(sum(n) / {EXAMPLES_PER_SALT})")
    )
    salted = Lookup.of(salt_counts.filter("n_salts > 1")).attach(
        pool.source, key_expr, n_salts="n_salts"
    )
    salt = expr("pmod(xxhash64(ticket_id, duration), nvl(n_salts, 1))")
    repartitioned = salted.repartition(
        max(2, math.ceil(pool.examples / EXAMPLES_PER_TASK)), *CATEGORICAL_COLUMNS, salt
    )
    ordered = repartitioned.sortWithinPartitions(*CATEGORICAL_COLUMNS, "duration")
    centred = ordered.selectExpr(
        *CATEGORICAL_COLUMNS, f"duration - {double(pool.mean)} AS label"
    )
    blocks = centred.mapInArrow(
        partial(_pack_blocks, bins), "codes binary, labels binary"
    )
    cells = blocks.rdd.mapPartitionsWithIndex(
        partial(_draw_poisson_samples, bins, n_trees)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cells
    finally:
        cells.unpersist()


def _pack_blocks(
    bins: Bins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the bin codes and labels of every `ROWS_PER_BLOCK` examples into one row, regardless of batch size."""

    def serialize_block(codes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"codes": [codes.tobytes()], "labels": [labels.tobytes()]}
        )

    codes, labels = np.empty((len(bins.inputs), 0), np.int32), np.empty(0)
    for batch in batches:
        codes, labels = np.hstack([codes, bins.of(batch.columns)]), np.append(
            labels, np.asarray(batch["label"])
        )
        while len(labels) >= ROWS_PER_BLOCK:
            yield serialize_block(codes[:, :ROWS_PER_BLOCK], labels[:ROWS_PER_BLOCK])
            codes, labels = codes[:, ROWS_PER_BLOCK:], labels[ROWS_PER_BLOCK:]
    if len(labels):
        yield serialize_block(codes, labels)


def _draw_poisson_samples(
    bins: Bins, n_trees: int, partition: int, blocks: Iterator[Row]
) -> Iterator[Cells]:
    """Draw a Poisson bootstrap weight per example and tree, then aggregate consecutive examples with equal bins."""
    rngs = [
        np.random.default_rng([SEED, first_tree, partition])
        for first_tree in range(0, n_trees, TREES_PER_GROUP)
    ]
    pending, n_pending = [], 0
    for block in blocks:
        labels = np.frombuffer(block.labels)
        codes = np.frombuffer(block.codes, np.int32).reshape(-1, len(labels))
        run_starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        draws = np.hstack(
            [rng.poisson(size=(len(labels), TREES_PER_GROUP)) for rng in rngs]
        )[:, :n_trees]
        weights, sums = (
            np.add.reduceat(values, run_starts).T
            for values in (draws, draws * labels[:, None])
        )
        pending.append((codes[:, run_starts], weights.astype(np.int32), sums))
        n_pending += len(run_starts)
        if n_pending >= ROWS_PER_BLOCK:
            yield _concat_blocks(pending)
            pending, n_pending = [], 0
    if pending:
        yield _concat_blocks(pending)


def _concat_blocks(blocks: list[Cells]) -> Cells:
    return tuple(np.ascontiguousarray(np.hstack(parts)) for parts in zip(*blocks))


def _extract_leaves(trees: Trees, bins: Bins, n_trees: int, mean: float) -> list[Leaf]:
    def collect_leaves(node: int, ones: list[str], zeros: list[str]) -> list[Leaf]:
        if not trees.split[node]:
            value = mean + float(trees.value[node])
            return [
                {
                    "tree_no": int(trees.tree[node]),
                    "ones": ones,
                    "zeros": zeros,
                    "leaf_value": value,
                }
            ]
        name = bins.names[trees.split[node]]
        left = trees.left[node]
        return collect_leaves(left, ones, [*zeros, name]) + collect_leaves(
            left + 1, [*ones, name], zeros
        )

    return [leaf for root in range(n_trees) for leaf in collect_leaves(root, [], [])]
