"""Join a large DataFrame with skewed keys, such as province, to a lookup table that is usually small."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ticketmill.functions.sql import listed, named_columns
from ticketmill.session import materialize, observe_metrics

MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64
SALTS = 64


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a `key` column and an estimated size.

    Tables up to `MAX_BROADCAST_BYTES` are broadcast. Larger ones use a salted join, which spreads
    the rows of each key over `SALTS` shuffle partitions.
    """

    table: DataFrame
    totals: dict[str, Any]

    @classmethod
    def of(cls, table: DataFrame, **aggregates: str) -> "Lookup":
        """Materialize `table`, collecting its size and any `aggregates` into `totals` in the same pass."""
        size_expr = f"coalesce(sum(octet_length(to_json(struct({listed(table.columns)}))) + {ROW_OVERHEAD_BYTES}L), 0)"
        observed, get_metrics = observe_metrics(
            table, size_bytes=size_expr, **aggregates
        )
        return cls(materialize(observed), get_metrics())

    @property
    def is_broadcast(self) -> bool:
        """Whether `attach` uses a broadcast join, which preserves the input's partitioning and row order."""
        return self.totals["size_bytes"] <= MAX_BROADCAST_BYTES

    def attach(self, df: DataFrame, key: str, **columns: str) -> DataFrame:
        """Left-join on the expression `key`. `columns` maps new column names to expressions over the lookup table."""
        lookup = self.table.select(*named_columns(_lookup_key="key", **columns))
        join_condition = f"{key} = _lookup_key"
        if self.is_broadcast:
            return df.join(broadcast(lookup), expr(join_condition), "left").drop(
                "_lookup_key"
            )
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {SALTS - 1})) AS _copy"
        )
        salted = df.selectExpr("*", f"pmod(hash(*), {SALTS}) AS _salt")
        joined = salted.join(
            replicated.hint("merge"),
            expr(f"{join_condition} AND _salt = _copy"),
            "left",
        )
        return joined.drop("_lookup_key", "_salt", "_copy")
