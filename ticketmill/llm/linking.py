"""Link similar members within groups of any size, without materialising all pairs.

A group that is too large for one task is hash-partitioned into slices. A few anchor members are replicated to
every slice, so the slices of a large group of duplicates connect through them at linear cost. Members left
outside the group's largest component are then compared with all others, one pair of slices at a time. As a
result, every pair in a group is either compared or already connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ticketmill.functions.sql import named_columns
from ticketmill.llm.arrays import offsets_to_row_indices, find_run_offsets
from ticketmill.llm.components import label_components
from ticketmill.llm.staging import Counted
from ticketmill.operators.lookup import Lookup
from ticketmill.session import stage

# Tests pairs of row indices for similarity. A `PairPredicateFactory` builds one for a given record batch.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]

ANCHORS = 12
MEMBER_BYTES = 24
TILE_BATCH_BYTES = 1 << 20


def in_tiles(df: DataFrame, inner_condition: str) -> DataFrame:
    """Assign each row of a group a `slice` by hashing `id`, and replicate it to each `tile` (slice pair) it is in.

    Rows matching `inner_condition` go to `n_inner` slices, which are not paired with each other. The rest go to
    `n_outer` slices, which are paired with every slice, including themselves.
    """
    slice_expr = f"IF({inner_condition}, n_outer + pmod(xxhash64(id), n_inner), pmod(xxhash64(id), n_outer)) AS slice"
    sliced_df = df.selectExpr(
        "*",
        slice_expr,
        f"IF({inner_condition}, n_outer, n_outer + n_inner) AS n_partners",
    )
    paired_df = sliced_df.filter("n_partners > 0").selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) AS partner"
    )
    tile_expr = (
        "shiftleft(least(slice, partner), 32) + greatest(slice, partner) AS tile"
    )
    return paired_df.selectExpr(
        "* EXCEPT (n_inner, n_outer, n_partners, partner)", tile_expr
    )


def map_tiles(
    tiles_df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *sort_columns: Column,
) -> DataFrame:
    """Apply `batch_fn` to each `group` and `tile`, sorted by `sort_columns`. Small tiles are batched into one call."""
    sorted_df = tiles_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", *sort_columns
    )
    return sorted_df.mapInArrow(
        lambda batches: map(batch_fn, _rebatch_by_tile(batches)), schema
    )


def find_tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile in a `map_tiles` batch, followed by the end offset of the last tile."""
    return find_run_offsets(batch["group"].to_numpy(), batch["tile"].to_numpy())


def link_within_groups(
    members_df: DataFrame,
    items_df: DataFrame,
    predicate_factory: PairPredicateFactory,
    slice_weight: int,
) -> DataFrame:
    """Return edges `id, other` with the same connected components as the full set of similar pairs within groups.

    `members_df` has columns `group`, `id` and `weight`; `slice_weight` is the target total weight per slice.
    `items_df` is keyed by `id` and has the columns that `predicate_factory` reads.
    """
    counted_members = Counted.of(members_df, "members")
    group_sizes_df = counted_members.rows.groupBy(col("group").alias("key")).agg(
        *named_columns(
            size="count(*)",
            n_slices=f"least(ceil(sum(weight) / {slice_weight}), ceil(count(*) / 2))",
        )
    )
    large_groups = Lookup.of(group_sizes_df.filter("n_slices > 1"), n_groups="count(*)")
    joined_df = large_groups.attach(
        items_df.join(counted_members.join_side(MEMBER_BYTES), "id"),
        "group",
        size="size",
        n_slices="n_slices",
    ).fillna(1, ["size", "n_slices"])
    slice_expr = "pmod(xxhash64(id), n_slices)"
    slices_df = joined_df.withColumn(
        "leads", expr(f"pmod(xxhash64(id, group), size) < {ANCHORS}")
    ).selectExpr(
        "* EXCEPT (size)",
        "id AS root",
        f"explode(IF(leads, sequence(0, n_slices - 1), array({slice_expr}))) AS tile",
    )
    connected_df = stage(
        _connect_tiles(
            slices_df, predicate_factory, "group", "tile", "n_slices", "weight"
        ),
        "slices",
    )
    edges_df = connected_df.selectExpr("id", "root AS other")
    if not large_groups.totals["n_groups"]:
        return edges_df
    split_members_df = connected_df.filter(
        f"n_slices > 1 AND tile = {slice_expr}"
    ).select("group", "id", "root", "weight")
    return edges_df.union(
        _link_remaining_members(
            split_members_df, items_df, predicate_factory, slice_weight
        )
    )


def _link_remaining_members(
    members_df: DataFrame,
    items_df: DataFrame,
    predicate_factory: PairPredicateFactory,
    slice_weight: int,
) -> DataFrame:
    """Compare members outside their group's largest known component (by weight) with all members of the group."""
    components_df = members_df.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    largest_components_df = components_df.groupBy(col("group").alias("key")).agg(
        *named_columns(
            core="max_by(root, struct(weight, root))",
            n_outer=f"ceil((sum(weight) - max(weight)) / {slice_weight})",
            n_inner=f"ceil(max(weight) / {slice_weight})",
        )
    )
    pending_groups = Lookup.of(largest_components_df.filter("n_outer > 0"))
    enriched_df = pending_groups.attach(
        members_df, "group", core="core", n_outer="n_outer", n_inner="n_inner"
    )
    pending_df = enriched_df.filter("core IS NOT NULL").selectExpr(
        "* EXCEPT (core, weight)", "root = core AS leads"
    )
    joined_df = items_df.join(
        Counted.of(pending_df, "stragglers").join_side(2 * MEMBER_BYTES), "id"
    )
    return _connect_tiles(in_tiles(joined_df, "leads"), predicate_factory).selectExpr(
        "id", "root AS other"
    )


def _connect_tiles(
    tiles_df: DataFrame,
    predicate_factory: PairPredicateFactory,
    *passthrough_columns: str,
) -> DataFrame:
    """Find the connected components of each tile and set `root` to the id of the component's first row.

    Rows of a tile that share a `root` in the input are treated as already connected.
    """

    def assign_roots(batch: pa.RecordBatch) -> pa.RecordBatch:
        roots = _find_tile_components(
            find_tile_offsets(batch), batch["root"].to_numpy(), predicate_factory(batch)
        )
        return batch.select(["id", *passthrough_columns]).append_column(
            "root", batch["id"].take(roots)
        )

    schema = ", ".join(
        f"`{name}` long" for name in ("id", *passthrough_columns, "root")
    )
    return map_tiles(tiles_df, assign_roots, schema, desc("leads"), col("id"))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, packing small tiles into batches of about `TILE_BATCH_BYTES`."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        tile_starts = find_tile_offsets(rows)[:-1]
        batch_starts = tile_starts[
            find_run_offsets(
                tile_starts * (rows.nbytes // len(rows)) // TILE_BATCH_BYTES
            )[:-1]
        ]
        yield from (
            rows[start:end] for start, end in zip(batch_starts, batch_starts[1:])
        )
        carryover = [rows[batch_starts[-1] :]]
    yield from carryover


def _find_tile_components(
    offsets: np.ndarray, known_roots: np.ndarray, is_similar: PairPredicate
) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component within the tile.

    Most tiles are resolved by comparisons against their first row alone.
    """
    tile_indices = offsets_to_row_indices(offsets)
    sort_order = np.lexsort((known_roots, tile_indices))
    run_offsets = find_run_offsets(known_roots[sort_order], tile_indices)
    roots = np.empty_like(sort_order)
    roots[sort_order] = sort_order[run_offsets[offsets_to_row_indices(run_offsets)]]
    tile_starts = offsets[tile_indices]
    candidates = np.flatnonzero(roots != tile_starts)
    matches = candidates[is_similar(tile_starts[candidates], candidates)]
    roots = label_components(len(roots), tile_starts[matches], roots[matches])[roots]
    for tile in np.unique(
        tile_indices[(roots != tile_starts) & (np.diff(offsets) > 2)[tile_indices]]
    ):
        _merge_tile_components(
            roots[offsets[tile] : offsets[tile + 1]], offsets[tile], is_similar
        )
    return roots


def _merge_tile_components(
    roots: np.ndarray, tile_start: int, is_similar: PairPredicate
) -> None:
    """Merge one tile's `roots` in place, comparing pending rows outside the largest component until none remain."""
    pending = np.arange(1, len(roots))
    while len(
        outside_largest := pending[
            roots[pending]
            != tile_start + np.bincount(roots[pending] - tile_start).argmax()
        ]
    ):
        row = outside_largest[0]
        pending = pending[pending != row]
        candidates = pending[roots[pending] != roots[row]]
        matches = candidates[
            is_similar(
                np.full(len(candidates), tile_start + row), tile_start + candidates
            )
        ]
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
