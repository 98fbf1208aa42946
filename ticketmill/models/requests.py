"""Validation and scoring of JSON requests with a linear model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ticketmill.functions.sql import double
from ticketmill.models.linear import LinearModel
from ticketmill.sources.json_bodies import parse_scoring_requests


def score_requests(requests_df: DataFrame, model: LinearModel) -> DataFrame:
    """Validate each request against the model signature, matching columns by name, and score the valid ones.

    Adds `status` (`malformed`, `duplicate_column`, `missing_column` or `ok`); `missing_columns`, `n_extra` and
    `n_rows` (null for malformed requests); and `predictions` (one per data row, null unless the status is `ok`).
    """
    signature = lit(model.input_columns).cast("array<string>")
    weights = lit(model.weights).cast("array<double>")
    products = "zip_with(positions, weights, (position, weight) -> weight * get(line, position))"
    predictions = f"transform(data, line -> aggregate({products}, {double(model.intercept)}, (sum, x) -> sum + x))"
    return (
        parse_scoring_requests(requests_df)
        .withColumns({"signature": signature, "weights": weights})
        .selectExpr(
            "*",
            "sort_array(array_except(signature, columns)) AS lacking",
            "transform(signature, name -> CAST(array_position(columns, name) AS INT) - 1) AS positions",
        )
        .selectExpr(
            "*",
            """CASE WHEN columns IS NULL THEN 'malformed'
                    WHEN size(array_distinct(columns)) < size(columns) THEN 'duplicate_column'
                    WHEN size(lacking) > 0 THEN 'missing_column'
                    ELSE 'ok' END AS status""",
        )
        .selectExpr(
            *requests_df.columns,
            "status",
            "array_join(lacking, ',') AS missing_columns",
            "array_size(array_except(columns, signature)) AS n_extra",
            "array_size(data) AS n_rows",
            f"IF(status = 'ok', {predictions}, NULL) AS predictions",
        )
    )
