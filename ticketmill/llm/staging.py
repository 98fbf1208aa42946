"""Staged intermediate tables with known row counts, and skew-resistant joins against them."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from ticketmill.operators.lookup import MAX_BROADCAST_BYTES, ROW_OVERHEAD_BYTES
from ticketmill.session import stage, temporary_setting

ROWS_PER_SALT = 4096
MAX_SALTS = 1 << 16
# Caps the broadcast list of hot keys. A key cut from the list accounts for less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 1 << 17


@dataclass(frozen=True)
class Counted:
    """A staged table and its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, purpose: str) -> "Counted":
        """Stage `df` and read its row count from the file footers."""
        staged = stage(df, purpose)
        return cls(staged, staged.count())

    def join_side(self, row_bytes: int) -> DataFrame:
        """Return the table, with a broadcast hint if it is small enough at `row_bytes` per row. For unskewed join keys."""
        return broadcast(self.rows) if self._is_small(row_bytes) else self.rows

    def join_skewed(
        self,
        df: DataFrame,
        on: list[str],
        row_bytes: int,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join a possibly skewed `df` to this table. Broadcast the table if it is small, otherwise use `salted_join`."""
        if self._is_small(row_bytes):
            return df.join(broadcast(self.rows), on, how)
        return salted_join(df, self.rows, on, spread_by, how)

    def _is_small(self, row_bytes: int) -> bool:
        return self.count * (row_bytes + ROW_OVERHEAD_BYTES) <= MAX_BROADCAST_BYTES


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes shuffle files when a query ends, rather than on garbage collection."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def find_broadcast_threshold(histogram: DataFrame, max_keys: int) -> int:
    """Return the smallest count exceeded by at most `max_keys` keys, given a histogram of (count, number of keys) rows."""
    total_keys = 0
    for count, n_keys in sorted(histogram.collect(), reverse=True):
        total_keys += n_keys
        if total_keys > max_keys:
            return count
    return 0


def salted_join(
    left: DataFrame, right: DataFrame, on: list[str], spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `left` (including null) to distribute them across tasks.

    A counting pass gives each key one salt per `ROWS_PER_SALT` rows, and a row's salt comes from hashing the
    `spread_by` column. Only the rows of `right` with a hot key are replicated, so `right` may be as large as `left`.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    n_salts = expr(f"least(ceil(count(*) / {ROWS_PER_SALT}), {MAX_SALTS}) AS _n_salts")
    hot_keys = left.groupBy(key_hash).agg(n_salts).filter("_n_salts > 1")
    keys_to_salt = stage(
        hot_keys.orderBy(desc("_n_salts")).limit(MAX_SALTED_KEYS), "frequent-keys"
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = (
            df.select("*", key_hash)
            .join(broadcast(keys_to_salt), "_key_hash", "left")
            .fillna(1, ["_n_salts"])
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_key_hash, _n_salts)", f"{salt_expr} AS _salt"
        )

    salted_left = with_salt(left, f"pmod(xxhash64({spread_by}), _n_salts)")
    replicated_right = with_salt(right, "explode(sequence(0, _n_salts - 1))")
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")
