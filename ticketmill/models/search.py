"""Hyperparameter grid search for tree ensembles, using cross-validation grouped by ticket."""

import statistics
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

from ticketmill.models.boosting import fit_boosted_ensembles
from ticketmill.models.forest import evaluate_forest_grid
from ticketmill.models.parameters import Grid, TreeParameters
from ticketmill.models.pool import FOLDS, Pool
from ticketmill.session import run_concurrently

FoldError = tuple[TreeParameters, float | None]


@dataclass(frozen=True)
class Search:
    """Mean cross-validation MSE per candidate. Empty folds are skipped; the MSE is None if no fold can be scored."""

    cv_mse: dict[TreeParameters, float | None]

    @classmethod
    def of(cls, grid: Grid, fold_errors: Iterable[FoldError]) -> "Search":
        """Average each candidate's errors across folds."""
        fold_mses = defaultdict(list)
        for candidate, mse in fold_errors:
            if mse is not None:
                fold_mses[candidate].append(mse)
        return cls(
            {
                params: (
                    statistics.fmean(fold_mses[params]) if fold_mses[params] else None
                )
                for params in grid.candidates
            }
        )

    @property
    def best(self) -> TreeParameters:
        """The candidate with the lowest MSE. Ties are broken in favour of smaller parameter values."""
        return min(
            self.cv_mse,
            key=lambda candidate: (self.cv_mse[candidate] or 0.0, candidate),
        )


def search_forest(pool: Pool, grid: Grid = Grid()) -> Search:
    """Cross-validate `fit_forest` models over the grid. Forests of different sizes and depths share trees."""

    def evaluate_fold(fold: int) -> Iterable[FoldError]:
        return evaluate_forest_grid(
            pool.without_fold(fold), grid, pool.fold_rows(fold)
        ).items()

    errors_by_fold = run_concurrently(
        pool.rows.sparkSession, *(partial(evaluate_fold, fold) for fold in range(FOLDS))
    )
    return Search.of(grid, chain.from_iterable(errors_by_fold))


def search_boosting(pool: Pool, grid: Grid = Grid()) -> Search:
    """Cross-validate `fit_boosting` models over the grid. Smaller ensembles are prefixes of the largest one."""
    fit_configs = list(product(range(FOLDS), grid.max_depth, grid.min_leaf))
    models = fit_boosted_ensembles(pool, fit_configs, max(grid.n_trees))
    scoring_tasks = (
        partial(model.errors_by_round, pool.fold_rows(fold))
        for model, (fold, _, _) in zip(models, fit_configs)
    )
    fold_errors = (
        (TreeParameters(depth, min_leaf, n_trees), round_errors[n_trees - 1])
        for (_, depth, min_leaf), round_errors in zip(
            fit_configs, run_concurrently(pool.rows.sparkSession, *scoring_tasks)
        )
        for n_trees in grid.n_trees
    )
    return Search.of(grid, fold_errors)
