"""Parallel splitting of multiline CSV files into records.

Spark reads a multiline file in a single task, because a task that starts mid-file can't know whether it is inside
quotes. Here a first pass computes each block's end state for both possible start states. Chaining these transitions
across the file gives each block's actual start state, and a second pass joins its lines into records. Only records at
block boundaries are shuffled.

A quote opens a value only at the start of a field. Inside it, a doubled quote is literal and a lone quote closes it.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketmill.functions.sql import named_columns
from ticketmill.operators.lookup import Lookup
from ticketmill.session import register_pickle_by_value, stage, temporary_setting

register_pickle_by_value(__name__)

# Far larger than any storable ticket; guards against records with an unclosed quote.
MAX_RECORD_BYTES = 64 << 20

_IN_QUOTES = '(?:[^"]|"")*'
_UNQUOTED_TEXT = '(?:[^",][^,]*)?'
_UP_TO_OPEN_QUOTE = f'(?:(?:"{_IN_QUOTES}")?{_UNQUOTED_TEXT},)*"'
# Match lines that end inside quotes when they start outside or inside quotes, respectively.
_OPENS_QUOTE = f"^{_UP_TO_OPEN_QUOTE}{_IN_QUOTES}$"
_QUOTE_STAYS_OPEN = (
    f'^(?:{_IN_QUOTES}"{_UNQUOTED_TEXT},{_UP_TO_OPEN_QUOTE})?{_IN_QUOTES}$'
)

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_FRAGMENTS_SCHEMA = (
    "file_id string, block long, record_no long, whole binary, edge binary"
)
_BLOCK_KEY = "struct(file_id, block)"
_FILE_WINDOW = "OVER (PARTITION BY file_id ORDER BY block)"


def assemble_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return every non-blank `record` with its `file_id` and an increasing `record_no`, and each file's first record.

    `lines_df` must come directly from `spark.read.text` with a line feed as `lineSep`. A record larger than
    `MAX_RECORD_BYTES` is truncated to its first line, leaving its quote unclosed. Results don't depend on block size.
    """
    block_lines_df = lines_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
        "binary(value) AS line",
    )
    spark = lines_df.sparkSession
    # Both passes must use the same file splits, even if executors are added or removed in between.
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    with temporary_setting(spark, _MIN_PARTITIONS_KEY, min_partitions):
        with_states_df = _with_start_states(
            block_lines_df,
            Lookup.of(_compute_block_start_states(block_lines_df.filter("is_split"))),
        )
        fragments_df = stage(
            with_states_df.mapInArrow(_reassemble_records, _FRAGMENTS_SCHEMA),
            "csv-records",
        )
    boundary_df = _finalize_records(
        _merge_boundary_fragments(fragments_df.filter("edge IS NOT NULL"))
    )
    interior_df = _finalize_records(
        fragments_df.filter("whole IS NOT NULL").selectExpr(
            "file_id", "record_no", "string(whole) AS text"
        )
    )
    first_records_df = boundary_df.groupBy("file_id").agg(
        *named_columns(record_no="min(record_no)", record="min_by(record, record_no)")
    )
    return interior_df.union(boundary_df), first_records_df


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute `starts_open` and `records_before` per block `key`, chaining states as in `_quote_states_after_lines`."""
    schema = (
        "file_id string, block long, ends_open array<boolean>, n_records array<long>"
    )
    reset_state = "IF(ends_open[0] = ends_open[1], int(ends_open[0]) + flips, NULL)"
    return (
        lines_df.mapInArrow(_scan_both_start_states, schema)
        .selectExpr(
            "*", f"count_if(ends_open[0] AND NOT ends_open[1]) {_FILE_WINDOW} AS flips"
        )
        .selectExpr(
            "*",
            f"(nvl(last({reset_state}, true) {_FILE_WINDOW}, 0) + flips) % 2 = 1 AS open_after",
        )
        .selectExpr("*", f"lag(open_after, 1, false) {_FILE_WINDOW} AS starts_open")
        .selectExpr("*", "n_records[int(starts_open)] AS n")
        .selectExpr(
            f"{_BLOCK_KEY} AS key",
            "starts_open",
            f"sum(n) {_FILE_WINDOW} - n AS records_before",
        )
    )


def _with_start_states(lines_df: DataFrame, start_states: Lookup) -> DataFrame:
    """Join each line to its block's start state, keeping the lines of a block together and in order."""
    numbered_df = lines_df.selectExpr("*", "monotonically_increasing_id() AS serial")
    joined_df = start_states.attach(
        numbered_df,
        _BLOCK_KEY,
        starts_open="starts_open",
        records_before="records_before",
    )
    if start_states.is_broadcast:
        return joined_df.drop("serial")
    return joined_df.repartition("file_id", "block").sortWithinPartitions(
        "file_id", "block", "serial"
    )


def _merge_boundary_fragments(fragments_df: DataFrame) -> DataFrame:
    """Concatenate each record's fragments, first truncating oversized records to limit the group size."""
    record_key = "struct(file_id, record_no)"
    sizes_df = fragments_df.groupBy(*named_columns(key=record_key)).agg(
        *named_columns(size="sum(length(edge) + 1) - 1", first="min(block)")
    )
    flagged_df = Lookup.of(sizes_df.filter(f"size > {MAX_RECORD_BYTES}")).attach(
        fragments_df, record_key, only_block="first"
    )
    text = (
        r"IF(only_block IS NULL, string(edge), substring_index(string(edge), '\n', 1))"
    )
    merged_text = rf"array_join(sort_array(collect_list(struct(block, {text} AS text))).text, '\n')"
    return (
        flagged_df.filter("block = nvl(only_block, block)")
        .groupBy("file_id", "record_no")
        .agg(*named_columns(text=merged_text))
    )


def _finalize_records(df: DataFrame) -> DataFrame:
    truncated = rf"IF(octet_length(text) > {MAX_RECORD_BYTES}, substring_index(text, '\n', 1), text) AS text"
    record = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    non_blank_df = df.filter(r"text NOT IN ('', '\r')")
    return non_blank_df.selectExpr("file_id", "record_no", truncated).selectExpr(
        "file_id", "record_no", record
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group a partition's lines by block, keyed by file and block offset."""

    def split_batches_by_block() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            files, blocks = batch["file_id"], batch["block"]
            is_new_block = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(blocks[1:], blocks[:-1]),
            )
            for start, end in pairwise(
                [
                    0,
                    *(pc.indices_nonzero(is_new_block).to_numpy() + 1).tolist(),
                    len(batch),
                ]
            ):
                yield (files[start].as_py(), blocks[start].as_py()), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_batches_by_block(), itemgetter(0))
    )


def _quote_states_after_lines(lines: pa.Array, starts_open: np.ndarray) -> np.ndarray:
    """Return whether a quote is open after each line, for each start state in `starts_open`.

    A line either preserves the state, flips it, or resets it to a fixed value. The current state is therefore the
    value set by the last reset, flipped once for each flipping line since.
    """
    opens, stays_open = (
        np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in (_OPENS_QUOTE, _QUOTE_STAYS_OPEN)
    )
    flips = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset >= 0, (opens + flips)[last_reset], starts_open[:, None])
        + flips
    ) % 2 == 1


def _scan_both_start_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file_id, block), block_batches in _iter_blocks(batches):
        is_open = np.array([False, True])
        n_records = np.zeros(2, np.int64)
        for batch in block_batches:
            states = _quote_states_after_lines(batch["line"], is_open)
            is_open = states[:, -1]
            n_records = n_records + (~states).sum(axis=1)
        summary = {
            "file_id": file_id,
            "block": block,
            "ends_open": is_open.tolist(),
            "n_records": n_records.tolist(),
        }
        yield pa.RecordBatch.from_pylist([summary])


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's records in `whole`. The first and last may be fragments or a header, so they go in `edge`.

    A block that spans several batches is treated as several blocks, numbered consecutively from its offset.
    """
    for (_, block), block_batches in _iter_blocks(batches):
        for sub_block, batch in enumerate(block_batches, block):
            if sub_block == block:
                is_open = bool(batch["starts_open"][0].as_py())
                record_no = batch["records_before"][0].as_py() or 0
            lines = batch["line"].cast(pa.binary())
            (states,) = _quote_states_after_lines(lines, np.array([is_open]))
            offsets = np.concatenate(
                [[0], np.flatnonzero(~states[:-1]) + 1, [len(lines)]]
            )
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
            is_boundary = np.zeros(len(records), bool)
            is_boundary[
                [0, np.argmin(pc.is_in(records, pa.array([b"", b"\r"]))), -1]
            ] = True
            yield pa.record_batch(
                {
                    "file_id": batch["file_id"][: len(records)],
                    "block": np.full(len(records), sub_block),
                    "record_no": record_no + np.arange(len(records)),
                    "whole": pc.if_else(is_boundary, None, records),
                    "edge": pc.if_else(is_boundary, records, None),
                }
            )
            is_open = states[-1]
            record_no = record_no + np.count_nonzero(~states)
