"""Pre-aggregated training examples.

Squared error depends only on the count, mean and variance of the labels for each combination of feature values. The
features here are a few categories and small counts, so one aggregation reduces the examples to a much smaller table.
Boosting, the linear model and fold evaluation all read that table; only bootstrap sampling needs individual examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticketmill.functions.metrics import deterministic_sum
from ticketmill.functions.sql import named_columns
from ticketmill.operators.encoding import count_categories
from ticketmill.operators.splits import draw
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import materialize, observe_metrics

FOLDS = 5
# Assigns all examples of a ticket to the same fold, independently of any train/test split.
TICKET_FOLD = f"CAST(pmod({draw(0, repr('fold'), 'ticket_id')}, {FOLDS}) AS INT)"
# For fits that don't cross-validate.
SINGLE_FOLD = "0"


@dataclass(frozen=True)
class Pool:
    """Training examples (`source`) and their aggregates (`rows`), grouped by categories, `numbers` and `fold`.

    For each group, `n` is the example count, `label` the mean duration and `spread` the sum of squared deviations.
    """

    source: DataFrame
    rows: DataFrame
    numbers: Sequence[str]
    examples: int
    mean: float | None

    @classmethod
    def of(
        cls,
        examples_df: DataFrame,
        numeric_cols: Sequence[str] = (),
        fold: str = TICKET_FOLD,
    ) -> "Pool":
        """Aggregate the examples. Labels are independent of row order, so ties between splits break deterministically."""
        source_df = examples_df.selectExpr(
            "ticket_id",
            *CATEGORICAL_COLUMNS,
            *numeric_cols,
            "duration",
            f"{fold} AS fold",
        )
        aggregates = named_columns(
            n="count(*)",
            label=f"{deterministic_sum('duration')} / count(*)",
            spread="var_pop(duration) * count(*)",
        )
        return cls._measure(
            source_df,
            source_df.groupBy(*CATEGORICAL_COLUMNS, *numeric_cols, "fold").agg(
                *aggregates
            ),
            numeric_cols,
        )

    @classmethod
    def _measure(
        cls, source_df: DataFrame, aggregated_df: DataFrame, numeric_cols: Sequence[str]
    ) -> "Pool":
        observed_df, get_metrics = observe_metrics(
            aggregated_df,
            examples="coalesce(sum(n), 0)",
            mean=f"{deterministic_sum('n * label')} / sum(n)",
        )
        return cls(source_df, materialize(observed_df), numeric_cols, **get_metrics())

    @property
    def vocabulary(self) -> DataFrame:
        """The `feature_name` and `n_examples` of each indicator. Categories are free text, so cardinality is unbounded."""
        return count_categories(self.rows, "n")

    def indicators(self, condition: str) -> list[str]:
        """Return the feature names of the vocabulary rows matching `condition`, in encoding order."""
        return [
            row.feature_name
            for row in sorted(self.vocabulary.filter(condition).collect())
        ]

    def splittable(self, min_leaf: int) -> list[str]:
        """Return the indicators that leave at least `min_leaf` examples on each side of a split."""
        return self.indicators(
            f"n_examples BETWEEN {min_leaf} AND {self.examples - min_leaf}"
        )

    def fold_rows(self, fold: int) -> DataFrame:
        """Return the aggregated rows in `fold`."""
        return self.rows.filter(f"fold = {fold}")

    def without_fold(self, fold: int) -> "Pool":
        """Return a pool that excludes `fold`."""
        return self._measure(
            self.source.filter(f"fold <> {fold}"),
            self.rows.filter(f"fold <> {fold}"),
            self.numbers,
        )


def pooled_mse(prediction_expr: str) -> str:
    """Return a SQL aggregate over pool rows that computes the mean squared error of the underlying examples."""
    return f"sum(spread + n * pow(label - ({prediction_expr}), 2)) / sum(n)"
