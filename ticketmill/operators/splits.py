"""Reproducible random splits of exact size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, when

from ticketmill.functions.sql import listed
from ticketmill.operators.ordinals import with_row_number
from ticketmill.session import materialize

# Number of bits of the cutoff hash resolved by each histogram pass.
BITS_PER_PASS = 10
# Stop refining once the bucket containing the cutoff has at most this many candidate keys.
MAX_FINALISTS = 10_000


@dataclass(frozen=True)
class Split:
    """Rows with a `split` column of `train` or `test`, and the distinct key count of each set.

    `side` is the expression for that column and can be applied to other DataFrames with the same keys.
    """

    rows: DataFrame
    train_keys: int
    test_keys: int
    side: Column

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def draw(seed: int, *columns: str) -> str:
    """Build a SQL expression for a pseudo-random 64-bit hash that depends only on the seed and column values."""
    return f"xxhash64({seed}L, {listed(columns)})"


def train_test_split(
    df: DataFrame, key: str = "ticket_id", share: float = 0.3, seed: int = 2023
) -> Split:
    """Assign exactly `share` of the distinct keys, rounded up, to the test set, keeping each key's rows together.

    The keys with the smallest hashes are held out. Hash histograms locate the cutoff, and each row is then
    compared with it, so the input is never sorted or joined and the result is independent of partitioning.
    """
    keys = df.selectExpr(f"{draw(seed, key)} AS draw", f"{key} AS key").distinct()
    shift = 64 - BITS_PER_PASS
    histogram = _histogram(keys, shift)
    n_keys = sum(size for _, size in histogram)
    n_test_keys = math.ceil(Fraction(str(share)) * n_keys)
    is_test = lit(False)
    if n_test_keys:
        cutoff = _key_at_rank(keys, n_test_keys, histogram, shift)
        key_hash = expr(draw(seed, key))
        is_test = (key_hash < cutoff.draw) | (
            (key_hash == cutoff.draw) & (col(key) <= cutoff.key)
        )
    split_expr = when(is_test, "test").otherwise("train")
    return Split(
        df.withColumn("split", split_expr),
        n_keys - n_test_keys,
        n_test_keys,
        split_expr,
    )


def _histogram(keys: DataFrame, shift: int) -> list[Row]:
    return sorted(keys.groupBy(expr(f"shiftright(draw, {shift})")).count().collect())


def _key_at_rank(keys: DataFrame, rank: int, histogram: list[Row], shift: int) -> Row:
    """Return the row of `keys` with the `rank`-th smallest hash (1-based)."""
    for bucket, size in histogram:
        if rank <= size:
            candidates = keys.filter(f"shiftright(draw, {shift}) = {bucket}")
            break
        rank -= size
    if size <= MAX_FINALISTS or shift == 0:
        return candidates.orderBy("draw", "key").take(rank)[-1]
    candidates = materialize(candidates)
    shift = max(shift - BITS_PER_PASS, 0)
    return _key_at_rank(candidates, rank, _histogram(candidates, shift), shift)


def with_validation_batches(
    df: DataFrame,
    keys: Sequence[str],
    validation_fraction: float = 0.1,
    batch_size: int = 32,
    seed: int | None = 31,
) -> DataFrame:
    """Shuffle the rows, hold out the first `validation_fraction`, rounded down, and batch both sets.

    Adds `shuffle_pos`, `split` (`valid` or `train`) and `batch_no`. Without a seed the rows stay in key order.
    """
    order_by = keys if seed is None else [draw(seed, *keys), *keys]
    numbered, total = with_row_number(df, order_by, "shuffle_pos")
    n_validation = math.floor(Fraction(str(validation_fraction)) * total)
    return numbered.selectExpr(
        "*",
        f"IF(shuffle_pos < {n_validation}, 'valid', 'train') AS split",
        f"IF(shuffle_pos < {n_validation}, shuffle_pos, shuffle_pos - {n_validation}) DIV {batch_size} AS batch_no",
    )
