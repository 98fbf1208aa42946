"""Elastic net regression. Fits the weights and intercept that minimise

    mean squared error / 2 + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w^2) / 2

without standardising the features or the label.
"""

import logging
import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.sql import double, listed, named_columns
from ticketmill.functions.text import indicator
from ticketmill.models.mllib import with_indicator_vector
from ticketmill.models.pool import Pool
from ticketmill.operators.lookup import Lookup
from ticketmill.schema import CATEGORICAL_COLUMNS, require_columns
from ticketmill.session import create_local_dataframe

log = logging.getLogger(__name__)

MAX_SWEEPS = 1_000
MAX_ITERATIONS = 20_000
TOLERANCE = 1e-13
RIDGE_ROW_WEIGHT = 1e-10


@dataclass(frozen=True)
class Penalty:
    """Elastic net regularisation strength (`alpha`) and L1 mixing ratio (`l1_ratio`)."""

    alpha: float = 0.5
    l1_ratio: float = 0.5

    def __post_init__(self):
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                f"alpha must not be negative and l1_ratio must lie in [0, 1]: {self}"
            )

    @property
    def l1(self) -> float:
        return self.alpha * self.l1_ratio

    @property
    def l2(self) -> float:
        return self.alpha * (1 - self.l1_ratio)


@dataclass(frozen=True)
class LinearModel:
    """A linear model as stored in the registry. Predicts null if the intercept or any weight is missing."""

    input_columns: list[str]
    intercept: float | None
    weights: list[float | None]

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column, matching model inputs to columns by name."""
        require_columns(df, self.input_columns, "the model's input")
        products = [
            f"{double(weight)} * `{name}`"
            for name, weight in zip(self.input_columns, self.weights)
        ]
        intercept = (
            self.intercept if len(self.weights) == len(self.input_columns) else None
        )
        return df.selectExpr(
            "*", f"{' + '.join([double(intercept), *products])} AS {output_col}"
        )

    def predict_from_categories(
        self, df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Add a prediction column for a model fitted on one-hot indicators. Unseen categories contribute 0."""
        terms = (
            {"key": name, "weight": weight}
            for name, weight in zip(self.input_columns, self.weights)
        )
        weight_lookup = Lookup.of(
            create_local_dataframe(df.sparkSession, terms, "key string, weight double")
        )
        for column in CATEGORICAL_COLUMNS:
            df = weight_lookup.attach(df, indicator(column), **{f"_{column}": "weight"})
        weight_sum = " + ".join(
            f"coalesce(_{column}, 0)" for column in CATEGORICAL_COLUMNS
        )
        scored_df = df.selectExpr(
            "*", f"{double(self.intercept)} + {weight_sum} AS {output_col}"
        )
        return scored_df.drop(*(f"_{column}" for column in CATEGORICAL_COLUMNS))


@dataclass(frozen=True)
class Moments:
    """The count, means and population covariances of numeric columns. The last column is the label.

    These are sufficient statistics for fitting and evaluating a linear model, so cross-validation needs only one pass.
    """

    columns: Sequence[str]
    n: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def by_group(
        cls, df: DataFrame, columns: Sequence[str], group_expr: str
    ) -> dict[object, "Moments"]:
        """Compute the moments for each value of `group_expr`, such as a fold or a train/test split."""
        quoted = [f"`{column}`" for column in columns]
        exploded_df = df.selectExpr(
            *quoted,
            f"{group_expr} AS _group",
            f"posexplode(array({listed(quoted)})) AS (_row, _x)",
        )
        covariances = (
            f"array({listed(f'covar_pop(_x, {column})' for column in quoted)})"
        )
        stats_df = exploded_df.groupBy("_group", "_row").agg(
            *named_columns(n="count(*)", mean="avg(_x)", covariances=covariances)
        )
        groups = {}
        for row in sorted(stats_df.collect()):
            groups.setdefault(row["_group"], []).append(row)
        return {
            key: cls(
                columns,
                rows[0].n,
                np.array([x.mean for x in rows]),
                np.array([x.covariances for x in rows]),
            )
            for key, rows in groups.items()
        }

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments | None":
        """Compute the moments over all rows, or return None if `df` is empty."""
        return cls.by_group(df, columns, "'all'").get("all")

    @classmethod
    def merged(cls, groups: Sequence["Moments"]) -> "Moments":
        """Merge the moments of several groups."""
        counts = [group.n for group in groups]
        means = np.average([group.means for group in groups], axis=0, weights=counts)
        second_moments = [
            group.covariances + np.outer(group.means - means, group.means - means)
            for group in groups
        ]
        return cls(
            groups[0].columns,
            sum(counts),
            means,
            np.average(second_moments, axis=0, weights=counts),
        )

    def fit(self, penalty: Penalty) -> LinearModel:
        """Fit an elastic net from these moments."""
        hessian = self.covariances[:-1, :-1] + penalty.l2 * np.eye(
            len(self.columns) - 1
        )
        weights = _solve_elastic_net(hessian, self.covariances[:-1, -1], penalty.l1)
        return LinearModel(
            list(self.columns[:-1]),
            float(self.means[-1] - self.means[:-1] @ weights),
            weights.tolist(),
        )

    def mse(self, model: LinearModel) -> float:
        """Return the model's mean squared error on the rows summarised by these moments."""
        residual_coefs = np.array([*model.weights, -1.0])
        return float(
            max(residual_coefs @ self.covariances @ residual_coefs, 0.0)
            + (model.intercept + residual_coefs @ self.means) ** 2
        )


def _solve_elastic_net(
    hessian: np.ndarray, cov_xy: np.ndarray, l1: float
) -> np.ndarray:
    """Return the weights that minimise `w @ hessian @ w / 2 - cov_xy @ w + l1 * sum(|w|)`.

    Coordinate descent (Friedman, Hastie and Tibshirani, 2010) finds the signs of the weights, but converges slowly
    on correlated features. Each sweep is therefore followed by a direct solve on the active set.
    """
    weights = np.zeros(len(cov_xy))
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in np.flatnonzero(hessian.diagonal() > 0):
            partial_residual_cov = (
                cov_xy[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
            )
            weights[j] = (
                partial_residual_cov - np.clip(partial_residual_cov, -l1, l1)
            ) / hessian[j, j]
        if np.allclose(weights, previous_weights, rtol=1e-9, atol=TOLERANCE):
            return weights
        weights = _solve_for_signs(hessian, cov_xy, l1, weights)
    log.warning(
        "the elastic net has not settled; are some inputs copies of each other, and is l1_ratio 1?"
    )
    return weights


def _solve_for_signs(
    hessian: np.ndarray, cov_xy: np.ndarray, l1: float, weights: np.ndarray
) -> np.ndarray:
    """Optimise the non-zero weights with their signs fixed. A weight that reaches 0 leaves the active set."""
    signs = np.sign(weights)
    step = np.zeros(len(weights))
    active = np.flatnonzero(signs)
    step[active] = np.linalg.lstsq(
        hessian[np.ix_(active, active)],
        (cov_xy - l1 * signs - hessian @ weights)[active],
    )[0]
    zero_crossings = [
        (-weights[j] / step[j], j) for j in np.flatnonzero((weights + step) * signs < 0)
    ]
    if not zero_crossings:
        return weights + step
    step_size, j = min(zero_crossings)
    weights = weights + step_size * step
    weights[j] = 0.0
    return _solve_for_signs(hessian, cov_xy, l1, weights)


def cross_validate(folds: Mapping[object, Moments], penalty: Penalty) -> float:
    """Return the unweighted mean of the per-fold MSEs, scoring each fold with a model fitted on the others."""
    return statistics.fmean(
        held_out.mse(
            Moments.merged(
                [moments for other_fold, moments in folds.items() if other_fold != fold]
            ).fit(penalty)
        )
        for fold, held_out in folds.items()
    )


def fit_on_indicators(pool: Pool, penalty: Penalty = Penalty()) -> LinearModel:
    """Fit one weight per tag, district and province, using the same MLlib solver for any number of features.

    The model includes only the indicators that could have a non-zero weight.
    """
    variance = pool.rows.selectExpr(
        f"sum(n * pow(label - {double(pool.mean)}, 2)) / sum(n)"
    ).first()[0]
    if not pool.examples or variance <= (TOLERANCE * pool.mean) ** 2:
        return LinearModel([], pool.mean, [])
    # The square root bounds a weight's loss gradient, so rare indicators whose bound is below the L1 penalty stay at 0.
    feature_names = pool.indicators(
        f"sqrt({double(variance / pool.examples)} * n_examples) >= {double(penalty.l1)}"
    )
    if not feature_names:
        return LinearModel([], pool.mean, [])
    train_df = with_indicator_vector(pool.rows, feature_names).selectExpr(
        "features", f"label - {double(pool.mean)} AS label", "n"
    )
    lasso = LinearRegression(
        weightCol="n",
        regParam=penalty.l1,
        elasticNetParam=1.0,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = lasso.fit(
        train_df.union(
            _ridge_rows(
                train_df.sparkSession, len(feature_names), penalty.l2 * pool.examples
            )
        )
    )
    return LinearModel(
        feature_names,
        pool.mean + model.intercept,
        model.coefficients.toArray().tolist(),
    )


def _ridge_rows(spark: SparkSession, n_features: int, l2_strength: float) -> DataFrame:
    """Build two synthetic rows per feature, whose squared errors sum to `l2_strength` times its squared weight.

    This augmentation reduces an elastic net to a lasso (Zou and Hastie, 2005), and the sample weights are too small to
    affect the intercept. MLlib's own L2 term depends on the label's standard deviation, and slows convergence
    when some indicators are rare.
    """
    scale = math.sqrt(l2_strength / (2 * RIDGE_ROW_WEIGHT))
    indices_df = spark.range(n_features, numPartitions=1).withMetadata(
        "id", {"ml_attr": {"type": "nominal", "num_vals": n_features}}
    )
    unit_vectors_df = (
        OneHotEncoder(inputCol="id", outputCol="unit", dropLast=False)
        .fit(indices_df)
        .transform(indices_df)
    )
    positive_df, negative_df = (
        ElementwiseProduct(
            scalingVec=[value] * n_features, inputCol="unit", outputCol="features"
        ).transform(unit_vectors_df)
        for value in (scale, -scale)
    )
    return positive_df.union(negative_df).selectExpr(
        "features", "0D AS label", f"{double(RIDGE_ROW_WEIGHT)} AS n"
    )
