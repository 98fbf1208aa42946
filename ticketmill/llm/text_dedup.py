"""Near-duplicate text detection: SetSketch LSH banding, estimated Jaccard filtering, then exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, to_json

from ticketmill.functions.sql import listed, named_columns
from ticketmill.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    find_run_offsets,
)
from ticketmill.llm.components import connected_components
from ticketmill.llm.linking import PairPredicate, link_within_groups
from ticketmill.llm.setsketch import estimate_jaccard, sketch_sets
from ticketmill.llm.staging import Counted
from ticketmill.llm.words import shingle_sets
from ticketmill.session import stage

REGISTER_BYTES = 2
SHINGLES_PER_ROW = 1000


@dataclass(frozen=True)
class TextDedupConfig:
    """Deduplication settings. Texts match if their shingle sets' Jaccard similarity is at least `percent` / 100.

    With the defaults, the false negative rate of banding and sketch filtering is below 1 in 100,000 for a pair
    exactly at the threshold, and below 1 in 10 million for a pair at 0.8. `slice_rows` only affects task size.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_registers: int = 4
    screen_deviations: float = 5.0
    slice_rows: int = 1000

    @property
    def n_registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def lowest_estimate(self) -> float:
        """The minimum Jaccard estimate for a candidate: `screen_deviations` standard errors below the threshold."""
        threshold = self.percent / 100
        return threshold - self.screen_deviations * math.sqrt(
            threshold * (1 - threshold) / self.n_registers
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: TextDedupConfig = TextDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Null texts and texts without
    words never match. Rows with a null id never match either; they are kept with a null component. Rows with
    duplicate ids remain separate rows in the same component. Other columns are ignored, and empty input returns an
    empty result.

    Only candidate texts are compared exactly, and pairs are only materialized within tasks; see `linking`.
    """
    sketches, components = _find_components(docs, rule, id_column, text_column)
    joined = sketches.join(components.join_side(16), "id", "left")
    component = coalesce("component_id", "id")
    return joined.select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: TextDedupConfig = TextDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` marks as kept, with all their columns.

    If several rows share a kept id, keep the one whose text sorts first.
    """
    sketches, components = _find_components(docs, rule, id_column, text_column)
    dropped_ids = components.rows.where("id != component_id").selectExpr(
        "id", "true AS dropped"
    )
    duplicate_ids = (
        sketches.groupBy("id")
        .count()
        .where("count > 1")
        .selectExpr("id", "false AS dropped")
    )
    drop_flags = (
        dropped_ids.union(duplicate_ids)
        .groupBy("id")
        .agg(F.max("dropped").alias("dropped"))
    )
    affected = Counted.of(drop_flags, "duplicates").join_side(16)
    unaffected = docs.join(affected, docs[id_column] == affected["id"], "left_anti")
    if affected.where("NOT dropped").isEmpty():
        return unaffected
    duplicate_rows = docs.join(
        affected,
        (docs[id_column] == affected["id"]) & ~affected["dropped"],
        "left_semi",
    )
    first_row = min_by(struct("*"), struct(text_column, to_json(struct("*"))))
    return unaffected.union(
        duplicate_rows.groupBy(id_column)
        .agg(first_row)
        .toDF("id", "row")
        .select("row.*")
    )


def _find_components(
    docs: DataFrame, rule: TextDedupConfig, id_column: str, text_column: str
) -> tuple[DataFrame, Counted]:
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )
    sketches = stage(
        texts.mapInArrow(
            partial(_sketch_documents, rule),
            "id long, n_shingles long, registers binary",
        ),
        "sketches",
    )
    valid = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    candidate_edges = link_within_groups(
        _find_candidate_buckets(valid, rule),
        valid,
        partial(_make_sketch_predicate, rule),
        rule.slice_rows,
    )
    clusters = connected_components(candidate_edges).join(valid, "id")
    members = clusters.selectExpr(
        "component_id AS group",
        "id",
        f"greatest(n_shingles, {SHINGLES_PER_ROW}) AS weight",
    )
    verified_edges = link_within_groups(
        members.dropDuplicates(["id"]),
        texts,
        partial(_make_exact_predicate, rule),
        rule.slice_rows * SHINGLES_PER_ROW,
    )
    return sketches, Counted.of(connected_components(verified_edges), "components")


def _sketch_documents(
    rule: TextDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], rule.shingle_words)
        registers = pa.array(
            [row.tobytes() for row in sketch_sets(shingles, offsets, rule.n_registers)],
            pa.binary(),
        )
        yield pa.record_batch(
            {"id": batch["id"], "n_shingles": np.diff(offsets), "registers": registers}
        )


def _find_candidate_buckets(sketches: DataFrame, rule: TextDedupConfig) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, deduplicating buckets with identical members."""
    band_bytes = rule.band_registers * REGISTER_BYTES
    band_hashes = listed(
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(rule.bands)
    )
    banded = sketches.selectExpr("id", f"explode(array({band_hashes})) AS group")
    bucket_stats = banded.groupBy("group").agg(
        *named_columns(
            is_shared="min(id) < max(id)",
            members="xxhash64(count(*), min(id), max(id), bit_xor(xxhash64(id)))",
        )
    )
    distinct_buckets = (
        bucket_stats.where("is_shared")
        .groupBy("members")
        .agg(F.min("group").alias("group"))
    )
    candidate_buckets = Counted.of(distinct_buckets.select("group"), "buckets")
    members = candidate_buckets.join_skewed(
        banded, ["group"], row_bytes=8, spread_by="id"
    )
    return members.distinct().selectExpr("group", "id", "1L AS weight")


def _make_sketch_predicate(
    rule: TextDedupConfig, rows: pa.RecordBatch
) -> PairPredicate:
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2").reshape(
        len(rows), -1
    )
    sizes = rows["n_shingles"].to_numpy()

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = 100 * np.minimum(sizes[left], sizes[right]) >= rule.percent * np.maximum(
            sizes[left], sizes[right]
        )
        left, right = left[mask], right[mask]
        estimates = estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        mask[mask] = estimates >= rule.lowest_estimate
        return mask

    return is_candidate


def _make_exact_predicate(rule: TextDedupConfig, rows: pa.RecordBatch) -> PairPredicate:
    """Build the exact Jaccard predicate. Shingles unique to one row count towards set sizes but never intersect."""
    shingles, offsets = shingle_sets(rows["text"], rule.shingle_words)
    codes, uniques = pd.factorize(shingles)
    is_shared = np.bincount(codes)[codes] > 1
    shared_codes = codes[is_shared]
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    sizes = np.diff(offsets)
    n_shared = np.diff(shared_offsets)
    in_left = np.zeros(len(uniques), np.int32)

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (overlap > 0) & (
            100 * overlap >= rule.percent * (sizes[left] + sizes[right] - overlap)
        )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        candidates = np.flatnonzero(
            meets_threshold(np.minimum(n_shared[left], n_shared[right]), left, right)
        )
        for start, end in pairwise(find_run_offsets(left[candidates])):
            pairs = candidates[start:end]
            left_row = left[pairs[0]]
            right_rows = right[pairs]
            left_codes = shared_codes[
                shared_offsets[left_row] : shared_offsets[left_row + 1]
            ]
            in_left[left_codes] = 1
            matches = in_left[
                shared_codes[
                    concat_ranges(shared_offsets[right_rows], n_shared[right_rows])
                ]
            ]
            overlap[pairs] = np.add.reduceat(
                matches, lengths_to_offsets(n_shared[right_rows])[:-1]
            )
            in_left[left_codes] = 0
        return meets_threshold(overlap, left, right)

    return is_similar
