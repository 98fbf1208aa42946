"""Mix data sources to target weights using hierarchical token budgets, in pure Spark SQL.

A token budget is allocated top-down through a hierarchy, such as domain, language, source. Each node splits its
budget among its children by weight. A child's shortfall is redistributed to its siblings, and only their combined
shortfall goes to the parent's siblings. Each leaf is then sampled in seeded epochs until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    try_element_at,
)

from ticketmill.functions.sql import named_columns
from ticketmill.operators.lookup import Lookup
from ticketmill.session import stage

# Number of additional bits of a leaf's cutoff hash resolved by each aggregation pass.
BITS_PER_PASS = 8


@dataclass(frozen=True)
class Tier:
    """One level of the hierarchy: a SQL expression for a document's branch name, and weights keyed by that name.

    Weights are relative to the siblings present in the data. Unlisted and null names get `default_weight`.
    A branch with weight 0 is never sampled.
    """

    branch: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        entries = chain.from_iterable(
            (lit(key), lit(float(weight))) for key, weight in self.weights.items()
        )
        weights = create_map(*entries).cast("map<string, double>")
        return coalesce(try_element_at(weights, name), lit(float(self.default_weight)))


@dataclass(frozen=True)
class Mixture:
    """Sampling config: target `total_tokens` if set, else `corpus_share` of all tokens, up to `max_epochs` per leaf.

    `tokens` is a SQL expression for a document's token count, by default its word count plus one end token.
    """

    tiers: Sequence[Tier]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 1
    tokens: str = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+') + 1"


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per leaf with its `path` of branch names, `n_docs`, `n_tokens` and token `budget`."""
    return _compute_budgets(_stage_token_counts(docs, mixture, id_column), mixture)


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    epoch_column: str = "epoch",
) -> DataFrame:
    """Sample `docs`, returning each row once per epoch that includes it, with a zero-based `epoch_column`.

    Each epoch is ordered by a hash of seed, epoch and id. A leaf contributes the shortest prefix of its epochs that
    reaches its budget, so texts are never truncated and it overshoots by less than one document. If the budget
    exceeds the capacity of the whole hierarchy, everything is sampled `max_epochs` times.

    Every document counts as at least one token, even if its text is null or empty. Null is a valid branch name.
    Rows in a leaf with the same id, including null, are sampled together. Other columns pass through, but an
    existing `epoch_column` is replaced. Empty input produces an empty result.

    Only ids and token counts are shuffled: each leaf's prefix is reduced to a cutoff hash used to filter documents.
    """
    token_counts = _stage_token_counts(docs, mixture, id_column)
    epoch_cols = named_columns(
        key="path", full_epochs="budget DIV n_tokens", remainder="budget % n_tokens"
    )
    leaves = Lookup.of(
        _compute_budgets(token_counts, mixture).select("n_docs", *epoch_cols),
        most_docs="nvl(max(n_docs), 0)",
    )
    hash_expr = f"xxhash64({mixture.seed}, full_epochs, id)"
    candidates = leaves.attach(
        token_counts, "path", full_epochs="full_epochs", remainder="remainder"
    ).filter("remainder > 0")
    cutoffs = _find_sampling_cutoffs(
        candidates.withColumn("draw", expr(hash_expr)), leaves.totals["most_docs"]
    )
    sampling_plan = Lookup.of(leaves.table.join(cutoffs, "key", "left"))
    rows = docs.select(
        struct("*").alias("row"), col(id_column).alias("id"), _build_leaf_path(mixture)
    )
    with_cutoffs = sampling_plan.attach(
        rows, "path", full_epochs="full_epochs", last_draw="last_draw"
    )
    epoch_counts = with_cutoffs.selectExpr(
        "row", f"full_epochs + IF({hash_expr} <= last_draw, 1, 0) AS times"
    ).filter("times > 0")
    sampled = epoch_counts.selectExpr(
        "row", "explode(sequence(0, int(times) - 1)) AS epoch"
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(epoch_column).columns
    ]
    return sampled.select(*passthrough_cols, col("epoch").alias(epoch_column))


def _build_leaf_path(mixture: Mixture) -> Column:
    return array(*(expr(tier.branch).cast("string") for tier in mixture.tiers)).alias(
        "path"
    )


def _stage_token_counts(docs: DataFrame, mixture: Mixture, id_column: str) -> DataFrame:
    token_count = greatest(expr(mixture.tokens).cast("long"), lit(1))
    return stage(
        docs.select(
            col(id_column).alias("id"),
            _build_leaf_path(mixture),
            token_count.alias("n_tokens"),
        ),
        "sizes",
    )


def _compute_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    leaves = stage(
        token_counts.groupBy("path").agg(
            *named_columns(n_docs="count(*)", n_tokens="sum(n_tokens)")
        ),
        "leaves",
    )
    weights = [
        tier.weight_of(col("path")[depth]) for depth, tier in enumerate(mixture.tiers)
    ]
    eligible_leaves = leaves.filter(array_min(array(*weights)) > 0)
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = mixture.corpus_share * (
            leaves.agg(F.sum("n_tokens")).first()[0] or 0
        )
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg((F.sum("n_tokens") * float(mixture.max_epochs)).alias("supply"))
        children = nodes.select(
            "*", weight.alias("weight"), F.slice("path", 1, depth).alias("parent")
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                children.withColumn("budget", lit(float(total_budget)))
            )
        else:
            budgets = _allocate_sibling_budgets(
                children.join(budgets.withColumnRenamed("path", "parent"), "parent")
            )
    return leaves.join(budgets, "path", "left").withColumn(
        "budget", expr("bigint(round(coalesce(budget, 0)))")
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: siblings get equal tokens per unit weight, capped at their supply.

    Siblings saturate in order of supply per unit weight. For each sibling, assuming all preceding ones are
    saturated gives a candidate level for the rest. The highest candidate is the final level.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        expr("supply / weight"), "path"
    )
    preceding_supply = F.sum("supply").over(
        sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        expr("supply / weight").desc(), desc("path")
    )
    level = (col("budget") - coalesce(preceding_supply, lit(0))) / F.sum("weight").over(
        reverse_window
    )
    allocation = F.max("level").over(Window.partitionBy("parent")) * col("weight")
    return children.withColumn("level", level).select(
        "path", least("supply", allocation).alias("budget")
    )


def _find_sampling_cutoffs(candidates: DataFrame, most_docs: int) -> DataFrame:
    """Return the cutoff hash of each leaf's final, partial epoch as `key, last_draw`.

    Sum tokens over progressively narrower hash buckets to find the one that reaches the remainder, until even the
    largest leaf's bucket holds only a few hundred documents. This bounds each task's sort regardless of leaf size.
    """
    for prefix_bits in range(BITS_PER_PASS, most_docs.bit_length(), BITS_PER_PASS):
        bucketed = candidates.withColumn(
            "range_no", shiftright("draw", 64 - prefix_bits)
        )
        cutoff_buckets = Lookup.of(_find_cutoff_step(bucketed, "range_no"))
        with_cutoffs = cutoff_buckets.attach(
            bucketed.drop("remainder"),
            "path",
            last_range="range_no",
            remainder="remainder",
        )
        candidates = with_cutoffs.filter("range_no = last_range").drop("last_range")
    return _find_cutoff_step(candidates, "draw").selectExpr("key", "draw AS last_draw")


def _find_cutoff_step(token_counts: DataFrame, step_column: str) -> DataFrame:
    """Per leaf, find the step where cumulative tokens reach `remainder`, and the tokens still needed at its start."""
    step_totals = token_counts.groupBy("path", "remainder", step_column).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = (
        f"sum(n_tokens) OVER (PARTITION BY path ORDER BY {step_column}) - n_tokens"
    )
    remainders = step_totals.selectExpr(
        "path AS key",
        step_column,
        "n_tokens",
        f"remainder - ({preceding_tokens}) AS remainder",
    )
    return remainders.filter("remainder BETWEEN 1 AND n_tokens").drop("n_tokens")
