"""Versioned tables with atomic commits.

Plain Parquet has no transactions: an overwrite that fails partway has already deleted the old data. Instead, each
write is staged in a new folder under `data/` and committed by a manifest file under `_versions/`. Readers use the
latest manifest. Nothing is deleted, so concurrent reads and earlier versions remain valid.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.schema import CLEAN
from ticketmill.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from ticketmill.sources.files import Folder

# Consecutive appends below this size are compacted once there are more than `MAX_SMALL_PARTS` of them.
SMALL_PART_BYTES = 64 << 20
MAX_SMALL_PARTS = 32


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. Version 0 means the table doesn't exist yet.

    `notes` holds metadata that must be committed atomically with the data, such as which extracts have been loaded.
    It carries over to later versions.
    """

    number: int = 0
    operation: str = ""
    schema: dict[str, Any] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    buckets: int = 0
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A Parquet table, pinned to the version this instance opened or last committed.

    Only one writer at a time is supported. Writing through a stale instance raises FileExistsError.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        manifest = self._folder.last_name("_versions/*.json")
        self.version = (
            self.version_at(int(manifest.removesuffix(".json")))
            if manifest
            else TableVersion()
        )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self.version.notes

    def version_at(self, version_number: int) -> TableVersion:
        """Load the manifest of the given version."""
        return TableVersion(
            **json.loads(self._folder.read_text(_version_file(version_number)))
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(self.version.parts, self._schema(self.version))

    def replace(self, df: DataFrame, **notes: Any) -> Self:
        """Overwrite the table with `df`."""
        return self._publish(
            "replace", notes, schema=df.schema.jsonValue(), parts=[self._stage(df)]
        )

    def append(self, df: DataFrame, **notes: Any) -> Self:
        """Append `df` to an unpartitioned table."""
        if not self.exists:
            return self.replace(df, **notes)
        parts = self.version.parts
        recent = parts[-MAX_SMALL_PARTS:]
        if len(recent) == MAX_SMALL_PARTS and all(
            self._size_of([part]) < SMALL_PART_BYTES for part in recent
        ):
            parts = parts[:-MAX_SMALL_PARTS]
            df = self._scan(recent, self._schema(self.version)).unionByName(df)
        return self._publish("append", notes, parts=[*parts, self._stage(df)])

    def annotate(self, **notes: Any) -> Self:
        """Commit a metadata-only version with the given notes."""
        return self._publish("annotate", notes)

    def locations(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [
            self._location(part) for part in self.version.parts + self.version.changes
        ]

    def unused_locations(self) -> list[str]:
        """Return the folders left by earlier versions and uncommitted writes, for retention cleanup."""
        return sorted(
            set(map(self._location, self._folder.names("data/*")))
            - set(self.locations())
        )

    def size_bytes(self) -> int:
        """Return the total size of the current version's files."""
        return self._size_of(self.version.parts + self.version.changes)

    def _size_of(self, parts: list[str]) -> int:
        return sum(self._folder.size_of(f"data/{part}") for part in parts)

    def _location(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _schema(self, version: TableVersion) -> StructType:
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return StructType.fromJson(version.schema)

    def _new_part(self) -> str:
        return f"v{self.version.number + 1}_{uuid.uuid4().hex[:12]}"

    def _stage(self, df: DataFrame) -> str:
        part = self._new_part()
        df.write.parquet(self._location(part), partitionBy=self._partition_by)
        return part

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._location, parts))

    def _publish(self, operation: str, notes: dict[str, Any], **updates: Any) -> Self:
        manifest = asdict(self.version) | updates
        manifest |= {
            "number": self.version.number + 1,
            "operation": operation,
            "notes": self.notes | notes,
        }
        self._folder.create_text(
            _version_file(manifest["number"]), json.dumps(manifest)
        )
        self.version = TableVersion(**manifest)
        return self


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


class CsvTable(Table):
    """A table stored as UTF-8 CSV files with a header. Empty strings are read back as null."""

    def _stage(self, df: DataFrame) -> str:
        part = self._new_part()
        df.write.options(**WRITE_OPTIONS).csv(self._location(part))
        return part

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**READ_OPTIONS, mode="FAILFAST")
        return reader.csv(list(map(self._location, parts)))


class OutcomePartitionedTable(Table):
    """Validated rows partitioned by `outcome`, so clean and quarantined rows are written in a single pass."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="outcome")

    def clean(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.read().filter(f"outcome = '{CLEAN}'").drop("outcome")

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, with their `reason`."""
        return (
            self.read()
            .filter(f"outcome <> '{CLEAN}'")
            .withColumnRenamed("outcome", "reason")
        )


class DatePartitionedTable(Table):
    """A table whose writes are partitioned by a date column to allow partition pruning."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        super().__init__(spark, path, partition_by="day")
        self._day = f"nvl(string({date_column}), 'unknown') AS day"

    def days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates in `df`, without listing or opening files in other partitions."""
        dates = ",".join(
            row.day for row in df.selectExpr(self._day).distinct().collect()
        )
        partitions = []
        for part in self.version.parts:
            partitions += (
                f"{part}/{name}"
                for name in self._folder.names(f"data/{part}/day={{{dates}}}")
            )
        return self._scan(partitions, self._schema(self.version))

    def _stage(self, df: DataFrame) -> str:
        return super()._stage(df.selectExpr("*", self._day))

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(self._location, parts), recursiveFileLookup=True
        )
