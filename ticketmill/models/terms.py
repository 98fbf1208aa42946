"""Tree ensemble scoring with equi-joins, at a cost independent of the number of trees.

A leaf for "flood tickets outside the North" adds `value * flood * (1 - North)` to a prediction, which expands to
`value * flood - value * flood * North`. A row has one active indicator per column, so expanding a leaf gives only
terms with at most one indicator per column. Summing over all leaves reduces an ensemble to a table of weights for
single values, pairs and triples, and each row looks up only its few active terms.

A term's join key is the XOR of its indicators' 64-bit hashes. Even with 10,000 terms and a billion distinct inputs,
the probability that any input matches a wrong term through a hash collision is less than one in a million.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.sql import double, listed, named_columns
from ticketmill.functions.text import indicator
from ticketmill.operators.lookup import Lookup
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import create_local_dataframe
from ticketmill.sources.dataset import LEAF_SCHEMA

Leaf = Mapping[str, Any]

_CONSTANT_KEY = "0L"


def constant_leaf(value: float | None) -> Leaf:
    """Return the single leaf of a tree with no splits, which matches every row."""
    return {"tree_no": 0, "ones": [], "zeros": [], "leaf_value": value}


def leaf_terms(leaves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand leaves into terms for each ensemble, as identified by the `by` columns.

    Summed over a row's active term keys, `total` gives the sum of its matching leaf values and `matches` gives
    the number of matching leaves.
    """
    expanded_df = leaves.selectExpr(
        *by,
        "leaf_value",
        "coalesce(ones, array()) AS ones",
        "array_distinct(coalesce(zeros, array())) AS zeros",
    ).filter(
        "leaf_value IS NOT NULL AND NOT isnan(leaf_value) AND forall(ones, name -> name IS NOT NULL)"
    )
    for column in CATEGORICAL_COLUMNS:
        factors = f"concat(array(string(NULL)), filter(zeros, name -> startswith(name, '{column}_')))"
        expanded_df = expanded_df.selectExpr("*", f"explode({factors}) AS {column}")
    negated = f"array_compact(array({listed(CATEGORICAL_COLUMNS)}))"
    signed_terms_df = expanded_df.selectExpr(
        *by,
        "leaf_value",
        f"aggregate(array_union(ones, {negated}), {_CONSTANT_KEY}, (key, name) -> key ^ xxhash64(name)) AS key",
        f"1 - 2 * (size({negated}) % 2) AS sign",
    )
    return signed_terms_df.groupBy(*by, "key").agg(
        *named_columns(total="sum(sign * leaf_value)", matches="sum(sign)")
    )


def _with_hash_columns(df: DataFrame) -> DataFrame:
    hashes = (
        f"nvl2({column}, xxhash64({indicator(column)}), NULL) AS _{column}_hash"
        for column in CATEGORICAL_COLUMNS
    )
    return df.selectExpr("*", *hashes)


def _term_keys() -> list[str]:
    """Return SQL expressions for the join keys of a row's active non-constant terms. Requires the hash columns."""
    subsets = (
        subset
        for size in range(1, len(CATEGORICAL_COLUMNS) + 1)
        for subset in combinations(CATEGORICAL_COLUMNS, size)
    )
    return [
        f"({' ^ '.join(f'_{column}_hash' for column in subset)})" for subset in subsets
    ]


class EnsembleScorer:
    """Scores a batch or streaming DataFrame with one ensemble in the JVM, in a single pass and without a shuffle."""

    def __init__(self, spark: SparkSession, leaves: Sequence[Leaf]):
        self._lookup = Lookup.of(
            leaf_terms(create_local_dataframe(spark, leaves, LEAF_SCHEMA)),
            total=f"coalesce(sum(IF(key = {_CONSTANT_KEY}, total, 0)), 0)",
            matches=f"coalesce(sum(IF(key = {_CONSTANT_KEY}, matches, 0)), 0)",
        )

    def leaf_mean(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean value of each row's matching leaves, or null if no leaf matches."""
        return self._with_sums(df).selectExpr(
            *_quote_columns(df), f"try_divide(_total, _matches) AS {output_col}"
        )

    def _with_sums(self, df: DataFrame) -> DataFrame:
        total_exprs = [double(self._lookup.totals["total"])]
        match_exprs = [str(self._lookup.totals["matches"])]
        df = _with_hash_columns(df)
        for index, join_key in enumerate(_term_keys()):
            df = self._lookup.attach(
                df,
                join_key,
                **{f"_total{index}": "total", f"_matches{index}": "matches"},
            )
            total_exprs.append(f"coalesce(_total{index}, 0)")
            match_exprs.append(f"coalesce(_matches{index}, 0)")
        return df.select(
            "*",
            *named_columns(
                _total=" + ".join(total_exprs), _matches=" + ".join(match_exprs)
            ),
        )


def _quote_columns(df: DataFrame) -> list[str]:
    return [f"`{column}`" for column in df.columns]


def predict_with_each_version(df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return one row per input row and forest version that has leaves, adding `version_no` and `predicted`.

    The forests are not collected to the driver, and only distinct category combinations are scored.
    """
    terms_df = leaf_terms(
        versions_df.selectExpr("version_no", "inline(leaves)"), by=["version_no"]
    )
    category_key = f"array({listed(CATEGORICAL_COLUMNS)})"
    active_terms_df = _with_hash_columns(
        df.select(*CATEGORICAL_COLUMNS).distinct()
    ).selectExpr(
        f"{category_key} AS key",
        f"explode(array({listed([_CONSTANT_KEY, *_term_keys()])})) AS term",
    )
    predictions_df = (
        Lookup.of(terms_df)
        .attach(
            active_terms_df,
            "term",
            version_no="version_no",
            total="total",
            matches="matches",
        )
        .filter("version_no IS NOT NULL")
        .groupBy("key", "version_no")
        .agg(*named_columns(predicted="try_divide(sum(total), sum(matches))"))
    )
    return Lookup.of(predictions_df).attach(
        df, category_key, version_no="version_no", predicted="predicted"
    )
