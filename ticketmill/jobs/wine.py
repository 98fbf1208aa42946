"""Train and tune the elastic net model that predicts wine quality from laboratory samples."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from ticketmill.models.evaluation import Metrics, evaluate
from ticketmill.models.home import ModelHome
from ticketmill.models.linear import LinearModel, Moments, Penalty, cross_validate
from ticketmill.models.pool import FOLDS
from ticketmill.models.registry import WINE_NAME
from ticketmill.models.runs import TIE_TOLERANCE, Run
from ticketmill.operators.ordinals import contiguous_fold_expr
from ticketmill.operators.splits import train_test_split
from ticketmill.session import materialize
from ticketmill.sources.tables import OutcomePartitionedTable
from ticketmill.sources.wine import (
    WINE_FEATURES,
    WINE_FIELDS,
    WINE_LABEL,
    validate_wine_lines,
)

log = logging.getLogger(__name__)

# Test set fraction and random seed for the train/test split.
TEST_SHARE = 0.25
SPLIT_SEED = 40

PENALTY_GRID = tuple(
    Penalty(alpha, l1_ratio)
    for alpha, l1_ratio in product((0.1, 0.5, 1.0), (0.1, 0.5, 0.9))
)


@dataclass(frozen=True)
class PenaltySearchResult:
    """Cross-validation MSE per penalty, the best penalty (first on ties), and its model refitted on all samples."""

    cv_mse: dict[Penalty, float]
    best: Penalty
    model: LinearModel


def train_wine_model(
    lines_df: DataFrame,
    home: ModelHome,
    run_date: date,
    penalty: Penalty = Penalty(),
    name: str = WINE_NAME,
) -> tuple[DataFrame, Metrics]:
    """Fit an elastic net on 75% of the samples, record the run and publish the model.

    Returns the scored samples and the metrics. Invalid lines are quarantined in `<home>/inputs/<name>`.
    """
    validated = OutcomePartitionedTable(home.spark, home.inputs_path(name)).replace(
        validate_wine_lines(lines_df)
    )
    split = train_test_split(validated.clean(), "line_id", TEST_SHARE, SPLIT_SEED)
    moments = Moments.of(split.train, WINE_FIELDS)
    model = (
        moments.fit(penalty) if moments else LinearModel(list(WINE_FEATURES), None, [])
    )
    scored_df = model.predict(split.rows)
    metrics = evaluate(scored_df, WINE_LABEL, moments.means[-1] if moments else None)
    log.info("%s: %s", penalty, metrics)
    home.release(
        Run(name, run_date, asdict(penalty), metrics), model if moments else None
    )
    return scored_df, metrics


def publish_wine_models(
    samples_df: DataFrame,
    home: ModelHome,
    run_date: date,
    penalties: Sequence[Penalty],
    name: str = WINE_NAME,
) -> list[Run]:
    """For each penalty, fit on all samples, record a run and publish a model version. Scans the data only once."""
    moments = Moments.of(samples_df, WINE_FIELDS)
    runs = []
    for penalty in penalties if moments else ():
        model = moments.fit(penalty)
        runs.append(
            Run(
                name,
                run_date,
                asdict(penalty),
                {"train_rmse": math.sqrt(moments.mse(model))},
            )
        )
        home.release(runs[-1], model)
    return runs


def tune_wine_model(
    samples_df: DataFrame,
    home: ModelHome,
    run_date: date,
    penalties: Sequence[Penalty] = PENALTY_GRID,
    name: str = WINE_NAME,
) -> PenaltySearchResult | None:
    """Cross-validate the penalties over contiguous folds, record the best one and publish its refitted model.

    Returns None without publishing if there are fewer samples than folds.
    """
    samples_df = materialize(samples_df)
    fold_moments = Moments.by_group(
        samples_df, WINE_FIELDS, contiguous_fold_expr(samples_df, "line_id", FOLDS)
    )
    if len(fold_moments) < FOLDS:
        return None
    cv_mse = {penalty: cross_validate(fold_moments, penalty) for penalty in penalties}
    best_penalty = next(
        penalty
        for penalty, mse in cv_mse.items()
        if mse <= min(cv_mse.values()) * (1 + TIE_TOLERANCE)
    )
    log.info("best of %d penalties: %s", len(cv_mse), best_penalty)
    model = Moments.merged(list(fold_moments.values())).fit(best_penalty)
    home.release(
        Run(name, run_date, asdict(best_penalty), {"cv_mse": cv_mse[best_penalty]}),
        model,
    )
    return PenaltySearchResult(cv_mse, best_penalty, model)
