"""MLlib helpers for encoding examples as feature vectors and extracting leaves from fitted forests."""

import math
import re
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from ticketmill.functions.sql import listed
from ticketmill.functions.text import indicator
from ticketmill.models.terms import Leaf
from ticketmill.schema import CATEGORICAL_COLUMNS

ROWS_IN_FIRST_TASK = 2_000
MAX_ROWS_IN_TASK = 250_000

_BRANCH_PATTERN = re.compile(
    r"(?P<indent> *)(?:If|Else) \(feature (?P<feature>\d+) (?P<test>in|not in) \{(?P<value>[^}]+)"
)
_LEAF_PATTERN = re.compile(r" *Predict: (?P<value>\S+)")
_TREE_PATTERN = re.compile(r" *Tree (?P<number>\d+) ")


def with_indicator_vector(
    df: DataFrame, feature_names: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Add a sparse binary vector with one entry per feature name. Out-of-vocabulary values are ignored."""
    encoder = CountVectorizerModel.from_vocabulary(
        list(feature_names), "_indicators", output_col, binary=True
    )
    encoded_df = encoder.transform(
        df.selectExpr(
            "*", f"array({listed(map(indicator, CATEGORICAL_COLUMNS))}) AS _indicators"
        )
    )
    # Mark the features as binary. Otherwise trees find split candidates by sampling, which misses rare indicators.
    attributes = {
        "num_attrs": len(feature_names),
        "attrs": {"binary": [{"idx": index} for index in range(len(feature_names))]},
    }
    return encoded_df.drop("_indicators").withMetadata(
        output_col, {"ml_attr": attributes}
    )


def repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by all columns, because sampling and rounding depend on partitioning and row order.

    Every task sends statistics for all nodes of all trees, so the partition count grows with the square root of the
    row count until partitions would no longer fit in memory.
    """
    n_partitions = math.ceil(
        max(2, math.sqrt(n_rows / ROWS_IN_FIRST_TASK), n_rows / MAX_ROWS_IN_TASK)
    )
    return df.repartition(n_partitions, *df.columns).sortWithinPartitions(*df.columns)


def parse_leaves(
    model: RandomForestRegressionModel, feature_names: Sequence[str]
) -> list[Leaf]:
    """Parse the leaves of a forest fitted on the indicators in `feature_names`.

    `toDebugString` is the only way MLlib exposes a whole ensemble to Python.
    """
    leaves, path, tree_no = [], [], 0
    for line in model.toDebugString.splitlines():
        if tree := _TREE_PATTERN.match(line):
            tree_no, path = int(tree["number"]), []
        elif branch := _BRANCH_PATTERN.match(line):
            depth, is_set = len(branch["indent"]), (float(branch["value"]) == 1) == (
                branch["test"] == "in"
            )
            path = [split for split in path if split[0] < depth] + [
                (depth, feature_names[int(branch["feature"])], is_set)
            ]
        elif leaf := _LEAF_PATTERN.match(line):
            ones, zeros = (
                [name for _, name, is_set in path if is_set == expected]
                for expected in (True, False)
            )
            leaves.append(
                {
                    "tree_no": tree_no,
                    "ones": ones,
                    "zeros": zeros,
                    "leaf_value": float(leaf["value"]),
                }
            )
    return leaves
