"""The landing zone for the feed's CSV exports.

    <landing>/dump/*.csv                                full export
    <landing>/extracts/extract_date=YYYY-MM-DD/*.csv    daily incremental extracts

Every file starts with a header. Files are split across tasks, and columns are resolved by name. A file with a missing
column or a record with the wrong field count doesn't fail the read. It produces a row with a non-`clean` `outcome`,
the original text in `raw` and a null `ticket_id`, so downstream jobs can't mistake it for a ticket.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ticketmill.schema import CLEAN, FILE_POSITION_COLUMNS, TICKET_FIELDS
from ticketmill.sources.csv_files import read_csv_files
from ticketmill.sources.csv_format import WRITE_OPTIONS
from ticketmill.sources.files import Folder

_DATE_PARTITION_PREFIX = "extract_date="
_NULL_ROW_ID = "CAST(NULL AS BIGINT) AS row_id"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# By default, file streams skip files modified over a week before the newest one, which could miss restored backups.
_MAX_FILE_AGE = "36500d"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Landing:
    """A landing folder whose files contain `row_id`, increasing in delivery order, followed by the 16 fields.

    If `numbered` is false, files contain only the 16 fields, and delivery order is by file name and line.
    `row_id` is then null, so ordering falls back to `file_id` and `record_no`.
    """

    def __init__(self, spark: SparkSession, path: str, numbered: bool = True):
        self.spark = spark
        self.numbered = numbered
        self._dump = f"{path}/dump"
        self._extracts = f"{path}/extracts"
        self._header = ["row_id", *TICKET_FIELDS] if numbered else list(TICKET_FIELDS)

    def land_dump(self, df: DataFrame) -> None:
        """Write the full export."""
        df.select(*self._header).write.options(**WRITE_OPTIONS).csv(self._dump)

    def land_extracts(self, df: DataFrame) -> None:
        """Append rows partitioned by `extract_date`. Large partitions are split across tasks and files."""
        writer = (
            df.select("extract_date", *self._header)
            .hint("rebalance", "extract_date")
            .write.mode("append")
        )
        writer.partitionBy("extract_date").options(**WRITE_OPTIONS).csv(self._extracts)

    def extract_sizes(self, dates: Iterable[str] | None = None) -> dict[str, int]:
        """Return the partition size in bytes for each ISO date (default: all). Late-arriving files change the size."""
        folder = Folder(self.spark, self._extracts)
        if dates is None:
            dates = (
                name.removeprefix(_DATE_PARTITION_PREFIX)
                for name in folder.names(f"{_DATE_PARTITION_PREFIX}*")
            )
        return {
            date: folder.size_of(f"{_DATE_PARTITION_PREFIX}{date}") for date in dates
        }

    def read_dump(self) -> DataFrame:
        """Read the full export with a null `extract_date`, so it sorts before every extract."""
        return self._read([self._dump]).selectExpr(
            "*", "CAST(NULL AS DATE) AS extract_date"
        )

    def read_extracts(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the extracts for the given ISO dates (default: all)."""
        return self._read_dated(
            [
                f"{self._extracts}/{_DATE_PARTITION_PREFIX}{date}"
                for date in self.extract_sizes(dates)
            ]
        )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read specific extract files, given paths from `stream_files`."""
        return self._read_dated(
            [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        )

    def read_well_formed(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read extracts like `read_extracts`, dropping malformed rows and the error-reporting columns."""
        valid_df = (
            self.read_extracts(dates)
            .filter(f"outcome = '{CLEAN}'")
            .drop("raw", "outcome")
        )
        return valid_df.drop(*FILE_POSITION_COLUMNS) if self.numbered else valid_df

    def stream_files(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream the `path` of every existing and new extract file without opening the files."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        partition_glob = f"{self._extracts}/{_DATE_PARTITION_PREFIX}*"
        return reader.load(
            partition_glob, recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        ).select("path")

    def _read_dated(self, paths: list[str]) -> DataFrame:
        date_expr = (
            f"date(left(substring_index(file_id, '/{_DATE_PARTITION_PREFIX}', -1), 10))"
        )
        return self._read(paths).selectExpr("*", f"{date_expr} AS extract_date")

    def _read(self, paths: list[str]) -> DataFrame:
        if self.numbered:
            return read_csv_files(
                self.spark, paths, self._header, whole_numbers=["row_id"]
            )
        return read_csv_files(self.spark, paths).selectExpr("*", _NULL_ROW_ID)
