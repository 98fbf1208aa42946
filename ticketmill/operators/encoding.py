"""One-hot encoding and scaling, fitted on one DataFrame and applied to another."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame

from ticketmill.functions.sql import double, listed, column_name_at, named_columns
from ticketmill.functions.text import indicator
from ticketmill.operators.lookup import Lookup
from ticketmill.operators.ordinals import with_row_number
from ticketmill.schema import CATEGORICAL_COLUMNS


def count_categories(examples_df: DataFrame, weight_expr: str = "1L") -> DataFrame:
    """Return one row per distinct tag, district and province, with its feature name and example count."""
    categories_df = examples_df.selectExpr(
        f"{weight_expr} AS weight",
        f"posexplode(array({listed(CATEGORICAL_COLUMNS)})) AS (column_no, category)",
    )
    column_name = column_name_at(CATEGORICAL_COLUMNS, "column_no")
    return categories_df.groupBy("column_no", "category").agg(
        *named_columns(
            column_name=column_name,
            feature_name=f"concat({column_name}, '_', category)",
            n_examples="sum(weight)",
        )
    )


def learn_vocabulary(examples_df: DataFrame) -> DataFrame:
    """Assign each category a `feature_index`: tags, then districts, then provinces, each in code point order.

    Categories are free text with unbounded cardinality, so the vocabulary is indexed as a DataFrame.
    """
    indexed_df, _ = with_row_number(
        count_categories(examples_df), ["column_no", "category"], "position"
    )
    return indexed_df.selectExpr(
        "column_name",
        "category",
        "feature_name",
        "CAST(position AS INT) AS feature_index",
        "n_examples",
    )


def encode(df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add the feature indices of each row's three active indicators, and `n_indicators`.

    This is the sparse form of a one-hot matrix. Out-of-vocabulary values get a null index.
    """
    index_lookup = Lookup.of(
        vocabulary_df.selectExpr("feature_name AS key", "feature_index"),
        n_indicators="count(*)",
    )
    for column in CATEGORICAL_COLUMNS:
        df = index_lookup.attach(
            df, indicator(column), **{f"{column}_index": "feature_index"}
        )
    return df.selectExpr("*", f"{index_lookup.totals['n_indicators']} AS n_indicators")


def with_feature_vector(
    encoded_df: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a sparse `features` vector for MLlib estimators: the indicators in index order, then `numeric_cols`.

    The input must be the data the encoding was fitted on, so that every index occurs and none is null.
    """
    index_ranges = encoded_df.selectExpr(
        *(
            f"array(min({name}_index), max({name}_index))"
            for name in CATEGORICAL_COLUMNS
        )
    ).first()
    index_cols, vector_cols = (
        [f"_{name}_{suffix}" for name in CATEGORICAL_COLUMNS]
        for suffix in ("place", "vector")
    )
    for name, index_col, (min_index, max_index) in zip(
        CATEGORICAL_COLUMNS, index_cols, index_ranges
    ):
        # Provide the cardinality as metadata so the encoder doesn't need an extra pass over the data.
        metadata = {
            "ml_attr": {
                "type": "nominal",
                "num_vals": (max_index or 0) - (min_index or 0) + 1,
            }
        }
        encoded_df = encoded_df.selectExpr(
            "*", f"{name}_index - {min_index or 0} AS {index_col}"
        ).withMetadata(index_col, metadata)
    stages = [
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
        VectorAssembler(inputCols=[*vector_cols, *numeric_cols], outputCol="features"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(encoded_df)
        .transform(encoded_df)
        .drop(*index_cols, *vector_cols)
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises a column using its mean and population standard deviation."""

    column: str
    mean: float
    deviation: float

    @classmethod
    def learn(cls, df: DataFrame, column: str) -> "Scaler":
        """Fit a scaler on `column`. A constant column is centred but not scaled."""
        min_value, max_value, mean, stddev = df.selectExpr(
            f"min({column})",
            f"max({column})",
            f"avg({column})",
            f"stddev_pop({column})",
        ).first()
        if min_value == max_value:
            return cls(column, min_value or 0.0, 1.0)
        return cls(column, mean, stddev or 1.0)

    def apply(self, df: DataFrame, output_col: str = "scaled") -> DataFrame:
        """Add the scaled values as `output_col`."""
        return df.selectExpr(
            "*",
            f"({self.column} - {double(self.mean)}) / {double(self.deviation)} AS {output_col}",
        )
