"""Feature selection based on the feature importances of a tree ensemble."""

import statistics
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticketmill.functions.sql import double
from ticketmill.functions.text import indicator
from ticketmill.models.pool import Pool
from ticketmill.operators.lookup import Lookup
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import create_local_dataframe


@dataclass(frozen=True)
class Selection:
    """Selects features with at least median importance. If most are unused, the median is 0 and all are selected."""

    features: DataFrame
    importances: Mapping[str, float]
    median: float

    @classmethod
    def of(cls, pool: Pool, importances: Mapping[str, float]) -> "Selection":
        """Select from all pool features. Those missing from `importances` count as 0 and aren't collected to the driver."""
        numeric_df = create_local_dataframe(
            pool.rows.sparkSession,
            ({"name": name} for name in pool.numbers),
            "name string",
        )
        features_df = pool.vocabulary.select("feature_name").union(numeric_df)
        return cls(
            features_df,
            importances,
            median_importance(importances, features_df.count()),
        )

    def keeps(self, feature_name: str) -> bool:
        """Return whether the feature is selected."""
        return self.importances.get(feature_name, 0.0) >= self.median

    def table(self) -> DataFrame:
        """Return each `feature_name` with its `importance` and `selected` flag."""
        rows = (
            {"feature_name": name, "importance": value}
            for name, value in self.importances.items()
        )
        importances_df = create_local_dataframe(
            self.features.sparkSession, rows, "feature_name string, importance double"
        )
        joined_df = self.features.join(importances_df, "feature_name", "left").fillna(
            0.0, "importance"
        )
        return joined_df.selectExpr(
            "*", f"importance >= {double(self.median)} AS selected"
        )

    def with_kept_flags(self, df: DataFrame) -> DataFrame:
        """Add `type_kept`, `district_kept` and `province_kept`, which flag whether the row's indicators are selected."""
        selection_lookup = Lookup.of(
            self.table().withColumnRenamed("feature_name", "key")
        )
        for column in CATEGORICAL_COLUMNS:
            df = selection_lookup.attach(
                df, indicator(column), **{f"{column}_kept": "selected"}
            )
        return df.fillna(False, [f"{column}_kept" for column in CATEGORICAL_COLUMNS])


def median_importance(importances: Mapping[str, float], n_features: int) -> float:
    """Return the median importance over `n_features` features, treating those missing from `importances` as 0."""
    importance_by_rank = dict(enumerate(sorted(importances.values(), reverse=True)))
    return statistics.fmean(
        importance_by_rank.get(rank, 0.0)
        for rank in ((n_features - 1) // 2, n_features // 2)
    )
