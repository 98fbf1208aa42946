"""Summary statistics by group, with exact or approximate quantiles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ticketmill.functions.sql import double, listed, named_columns
from ticketmill.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe_exactly(
    rows: DataFrame, group: str, value: str, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute `n`, `mean`, sample `stddev`, `min_value`, linearly interpolated quantiles and `max_value` per group.

    Spark's `percentile` holds all of a group's values in one task. Instead, this computes value counts,
    range-partitions them, and ranks values within each partition, offset by the sizes of the preceding partitions.
    Null values and null groups are excluded.
    """
    values = rows.select(*named_columns(_group=group, value=value)).filter(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy("_group", "value").agg(
        *named_columns(copies="count(*)")
    )
    partitioned = materialize(
        value_counts.repartitionByRange("_group", "value").selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )
    partition_stats = (
        partitioned.groupBy("_group", "slice")
        .agg(*named_columns(size="sum(copies)", total="sum(copies * value)"))
        .selectExpr(
            "_group",
            "slice",
            "sum(size) OVER (PARTITION BY _group ORDER BY slice) - size AS below",
            "sum(size) OVER (PARTITION BY _group) AS n",
            "sum(total) OVER (PARTITION BY _group) / sum(size) OVER (PARTITION BY _group) AS center",
        )
    )
    ranked = partitioned.join(partition_stats, ["_group", "slice"]).selectExpr(
        "*",
        "below + sum(copies) OVER (PARTITION BY _group, slice ORDER BY value) AS reached",
    )
    statistics = named_columns(
        mean="min(center)",
        stddev="sqrt(try_divide(sum(copies * pow(value - center, 2)), n - 1))",
        min_value="min(value)",
        **{
            name: _interpolated_quantile(probability)
            for name, probability in quantiles.items()
        },
        max_value="max(value)",
    )
    return (
        ranked.groupBy("_group", "n")
        .agg(*statistics)
        .withColumnRenamed("_group", group)
    )


def _interpolated_quantile(probability: float) -> str:
    position = f"({double(probability)} * (n - 1))"
    lower = f"min(IF(reached > floor({position}), value, NULL))"
    upper = f"min(IF(reached > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def describe_approximately(
    rows: DataFrame,
    group: str,
    value: str,
    quantiles: Mapping[str, float] = QUARTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the `describe_exactly` columns in one pass. Quantile rank error is at most about `n / accuracy`."""
    percentiles_expr = f"percentile_approx({value}, array({listed(map(double, quantiles.values()))}), {accuracy})"
    statistics = named_columns(
        n=f"count({value})",
        mean=f"avg({value})",
        stddev=f"stddev_samp({value})",
        min_value=f"min({value})",
        **{
            name: f"{percentiles_expr}[{position}]"
            for position, name in enumerate(quantiles)
        },
        max_value=f"max({value})",
    )
    return rows.groupBy(group).agg(*statistics)
