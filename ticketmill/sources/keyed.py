"""A merge-on-read table whose upsert cost scales with the size of the change rather than the table."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.keys import normalise_key
from ticketmill.functions.sql import all_of, listed, named_columns
from ticketmill.session import temporary_setting
from ticketmill.sources.files import TemporaryFolder
from ticketmill.sources.tables import Table, TableVersion

# Change sets are merged into one when their count exceeds this limit.
MAX_CHANGE_SETS = 32
# Compaction is triggered when the change sets exceed both this fraction of the snapshot size and one bucket.
MAX_CHANGE_SHARE = 0.25
BUCKET_BYTES = 512 << 20
# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class KeyedTable(Table):
    """A base snapshot plus subsequent change sets. A change set replaces all earlier rows with the same keys.

    Reads anti-join the snapshot against the changed keys. Large snapshots are bucketed by key, so the join never
    shuffles them, regardless of how many keys have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        loose_keys: bool = False,
    ):
        """Open the table. With `loose_keys`, key matching ignores case, accents and trailing spaces.

        The setting is fixed at table creation. When enabled, each normalised key is stored in an extra column,
        and `self.keys` refers to those columns.
        """
        super().__init__(spark, path)
        self.loose_keys = self.notes.get("loose_keys", loose_keys)
        self._plain_forms = {
            f"loose_{key}": normalise_key(key) for key in keys if self.loose_keys
        }
        self.keys = list(self._plain_forms or keys)

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add any normalised key columns missing from `df`."""
        missing_keys = {
            name: expr
            for name, expr in self._plain_forms.items()
            if name not in df.columns
        }
        return df.select("*", *named_columns(**missing_keys)) if missing_keys else df

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current version, or version `as_of` if given."""
        version = self.version if as_of is None else self.version_at(as_of)
        snapshot_df = self._snapshot(version)
        if not version.changes:
            return snapshot_df
        unchanged_df = self._match(
            snapshot_df, self._change_sets(version.changes), "left_anti"
        )
        return unchanged_df.unionByName(self._rows_left_by(version.changes))

    @contextmanager
    def merged(self) -> Iterator[DataFrame]:
        """Yield the current rows, materialized if needed so that repeated reads apply the change sets only once."""
        df = self.read()
        if not self.version.changes:
            yield df
            return
        with TemporaryFolder(self.spark, "merged") as folder:
            df.write.parquet(f"{folder.path}/rows")
            yield self.spark.read.schema(df.schema).parquet(f"{folder.path}/rows")

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`. If the snapshot is bucketed, only the `keys` side is shuffled."""
        return self._match(self.read(), self.with_keys(keys), "left_semi")

    def replace(
        self, df: DataFrame, expected_bytes: int | None = None, **notes: Any
    ) -> Self:
        """Overwrite the table with `df`, choosing the bucket count from the data size.

        Without `expected_bytes`, the data is written once to measure its size, then rewritten if it needs bucketing.
        """
        df = self.with_keys(df)
        snapshot = self._stage_snapshot(df, expected_bytes or 0)
        if expected_bytes is None and self._buckets_for(
            actual_bytes := self._size_of(snapshot["parts"])
        ):
            snapshot = self._stage_snapshot(
                self._scan(snapshot["parts"], df.schema), actual_bytes
            )
        return self._publish(
            "replace", notes | {"loose_keys": self.loose_keys}, **snapshot
        )

    def upsert(
        self, changes: DataFrame, delete_if: str = "false", **notes: Any
    ) -> Self:
        """Upsert `changes` by key. Rows matching `delete_if` are treated as deletes."""
        if not self.exists:
            return self.replace(changes.filter(f"NOT ({delete_if})"), **notes)
        change_set_df = self.with_keys(changes).selectExpr(
            *self._schema(self.version).names,
            f"{delete_if} AS _deleted",
            f"{self.version.number + 1}L AS _version",
        )
        self._publish(
            "upsert", notes, changes=[*self.version.changes, self._stage(change_set_df)]
        )
        return self._tidy()

    def compact(self) -> Self:
        """Merge the change sets into a new snapshot without changing the table's contents."""
        return self._publish(
            "compact", {}, **self._stage_snapshot(self.read(), self.size_bytes())
        )

    def changed_since(self, number: int) -> tuple[DataFrame, DataFrame]:
        """Return the (before, after) rows for the keys written since version `number`."""
        versions = [
            self.version_at(n) for n in range(number + 1, self.version.number + 1)
        ]
        if any(version.operation == "replace" for version in versions):
            return self.read(as_of=number), self.read()
        parts = [
            version.changes[-1] for version in versions if version.operation == "upsert"
        ]
        return self._match(
            self.read(as_of=number), self._change_sets(parts), "left_semi"
        ), self._rows_left_by(parts)

    def _tidy(self) -> Self:
        """Compact or merge change sets as needed, keeping reads cheap without frequently rewriting a large snapshot."""
        snapshot_parts = self.version.parts
        change_parts = self.version.changes
        changed_bytes = self._size_of(change_parts)
        if (
            changed_bytes > BUCKET_BYTES
            and changed_bytes > MAX_CHANGE_SHARE * self._size_of(snapshot_parts)
        ):
            return self.compact()
        if len(change_parts) <= MAX_CHANGE_SETS:
            return self
        # Bucket the snapshot now if its size was underestimated when it was written.
        if not self.version.buckets and self._buckets_for(
            self._size_of(snapshot_parts)
        ):
            return self.compact()
        return self._publish(
            "merge", {}, changes=[self._stage(self._last_changes(change_parts))]
        )

    def _change_sets(self, parts: list[str]) -> DataFrame:
        return self._scan(
            parts,
            self._schema(self.version)
            .add("_deleted", "boolean")
            .add("_version", "long"),
        )

    def _match(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str,
        only_later: bool = False,
    ) -> DataFrame:
        """Semi- or anti-join on the table keys. With `only_later`, match only `right_df` rows from a later version."""
        join_columns = {
            f"_key_{position}": key for position, key in enumerate(self.keys)
        }
        conditions = [f"{key} = {alias}" for alias, key in join_columns.items()]
        if only_later:
            join_columns["_later_version"] = "_version"
            conditions.append("_later_version > _version")
        return left_df.join(
            right_df.select(*named_columns(**join_columns)),
            F.expr(all_of(conditions)),
            how,
        )

    def _last_changes(self, parts: list[str]) -> DataFrame:
        """Return the latest changes for each key across the given change sets, including deletes."""
        changes_df = self._change_sets(parts)
        return (
            self._match(changes_df, changes_df, "left_anti", only_later=True)
            if len(parts) > 1
            else changes_df
        )

    def _rows_left_by(self, parts: list[str]) -> DataFrame:
        return (
            self._last_changes(parts)
            .filter("NOT _deleted")
            .drop("_deleted", "_version")
        )

    def _buckets_for(self, size_bytes: int) -> int:
        """Return the bucket count for `size_bytes`, or 0 if the table is too small for two buckets."""
        buckets = min(size_bytes // BUCKET_BYTES, MAX_BUCKETS)
        return 0 if buckets < 2 else buckets

    def _stage_snapshot(self, df: DataFrame, expected_bytes: int) -> dict[str, Any]:
        buckets = self._buckets_for(expected_bytes)
        part = self._stage_bucketed(df, buckets) if buckets else self._stage(df)
        return {
            "schema": df.schema.jsonValue(),
            "parts": [part],
            "changes": [],
            "buckets": buckets,
        }

    def _stage_bucketed(self, df: DataFrame, buckets: int) -> str:
        part = self._new_part()
        writer = (
            df.repartition(buckets, *self.keys)
            .write.bucketBy(buckets, *self.keys)
            .sortBy(*self.keys)
        )
        # Match shuffle partitions to the bucket count so Spark skips the second shuffle for data just grouped by key.
        with temporary_setting(
            df.sparkSession, _SHUFFLE_PARTITIONS, buckets
        ), self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, format="parquet", path=self._location(part))
        return part

    def _snapshot(self, version: TableVersion) -> DataFrame:
        schema = self._schema(version)
        if not version.buckets:
            return self._scan(version.parts, schema)
        (part,) = version.parts
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                    CLUSTERED BY ({listed(self.keys)}) INTO {version.buckets} BUCKETS LOCATION :folder""",
                args={"folder": self._location(part)},
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for a temporary external table, and drop the table on exit.

        Spark only tracks bucketing in its catalog. Dropping the entry deletes no files, and DataFrames created
        from it remain valid.
        """
        table_name = f"ticketmill_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
