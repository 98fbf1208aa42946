"""Near-duplicate vector detection: retrieve candidates with learned binary codes, then verify on the full vectors."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ticketmill.functions.sql import named_columns
from ticketmill.llm.components import connected_components, label_components
from ticketmill.llm.linking import in_tiles, map_tiles, find_tile_offsets
from ticketmill.llm.quantisation import (
    HammingIndex,
    fit_index,
    hamming_distances,
    compute_bucket_keys,
)
from ticketmill.llm.staging import Counted
from ticketmill.llm.vectors import is_finite, to_list_array, to_matrix, normalise_rows
from ticketmill.operators.lookup import Lookup
from ticketmill.session import stage

ROUNDING = 1e-9
_CANDIDATE_SCHEMA = "row_no long, group long, tile long, slice long"
_LINKED_SCHEMA = "id long, other long, n_links long"


@dataclass(frozen=True)
class VectorDedupConfig:
    """Settings for vector deduplication.

    Two vectors are linked if the index retrieves the pair and their cosine similarity is at least `min_cosine`.

    The index is fitted on at most `sample_rows` distinct vectors, sampled by a seeded hash, then applied to all
    vectors. `recall` is the fraction of pairs it retrieves at exactly the threshold. The key length targets buckets of
    about `bucket_rows` rows. Larger buckets are still searched in full, two slices of `slice_rows` rows at a time.
    """

    min_cosine: float = 0.9
    recall: float = 0.98
    sample_rows: int = 4096
    bucket_rows: int = 128
    slice_rows: int = 512
    seed: int = 1


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    config: VectorDedupConfig = VectorDedupConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, `n_links`, `component_id` (the smallest id in its component) and `kept`.

    Vectors that are null, empty, all zeros or contain a null or non-finite element are never linked. Neither are rows
    with a null id, which are kept with a null `component_id`. Shorter vectors are zero-padded. Duplicate rows are
    linked to each other. Other columns are ignored, and empty input gives an empty result.

    Identical vectors are indexed once, and a large cluster of very similar vectors takes linear time. The hash tables
    store 32-byte signatures; a full vector is shuffled only to tiles in which it has a candidate. Pairs are
    materialised only within tasks, which emit link counts and a spanning forest.
    """
    vector = col(vector_column)
    is_valid = (
        col(id_column).isNotNull()
        & is_finite(vector)
        & exists(vector, lambda value: value != 0)
    )
    hashed_df = vectors_df.select(
        col(id_column).cast("long").alias("id"),
        vector.alias("vector"),
        when(is_valid, struct(xxhash64(vector), xxhash64(lit(1), vector))).alias(
            "content"
        ),
    )
    grouped = hashed_df.filter("content IS NOT NULL").groupBy("content")
    distinct_df = stage(
        grouped.agg(
            *named_columns(id="min(id)", copies="count(*)", vector="first(vector)")
        ),
        "vectors",
    )
    links_df = stage(_link_similar_vectors(distinct_df, config), "vector-links")
    components_df = (
        distinct_df.join(
            links_df.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(connected_components(links_df), "id", "left")
        .selectExpr(
            "content",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, id) AS first",
        )
    )
    component_id = coalesce("first", "id")
    joined_df = Counted.of(components_df, "classes").join_skewed(
        hashed_df, ["content"], row_bytes=48, spread_by="id", how="left"
    )
    return joined_df.select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _link_similar_vectors(
    distinct_df: DataFrame, config: VectorDedupConfig
) -> DataFrame:
    """Return a link count and a representative id for each vector, per tile or clique in which it is linked."""
    n_vectors, n_dims = distinct_df.selectExpr("count(*)", "max(size(vector))").first()
    if not n_vectors:
        return distinct_df.selectExpr("id", "id AS other", "copies AS n_links")
    sample_df = (
        distinct_df.orderBy(xxhash64("content", lit(config.seed)))
        .limit(config.sample_rows)
        .select("vector")
    )
    key_bits = max(0, math.ceil(math.log2(n_vectors / config.bucket_rows)))
    unit_vectors = normalise_rows(to_matrix(sample_df.toArrow()["vector"], n_dims))
    index = fit_index(
        unit_vectors, key_bits, config.min_cosine, config.recall, config.seed
    )
    # Ids are not necessarily unique, so add a surrogate key to the staged rows.
    numbered_df = distinct_df.select(
        "*",
        monotonically_increasing_id().alias("row_no"),
        _encode_vectors(index).alias("codes"),
    )
    encoded_df = stage(
        numbered_df.select("row_no", "id", "copies", "vector", "codes.*"), "codes"
    )
    members = Counted.of(_find_clique_members(encoded_df, config), "cliques")
    clique_sizes = Lookup.of(
        members.rows.groupBy(col("clique").alias("key")).agg(
            F.sum("copies").alias("total")
        )
    )
    clique_links_df = clique_sizes.attach(
        members.rows, "clique", total="total"
    ).selectExpr("id", "clique", "total - copies")
    labelled_df = encoded_df.join(
        members.join_side(32).select("row_no", "clique"), "row_no", "left"
    )
    candidates = Counted.of(
        _candidates(_assign_tiles(labelled_df, config.slice_rows), index), "candidates"
    )
    candidates_df = labelled_df.join(candidates.join_side(40), "row_no").drop(
        "row_no", "signature"
    )
    return map_tiles(
        candidates_df, lambda batch: _rerank(batch, config.min_cosine), _LINKED_SCHEMA
    ).union(clique_links_df)


def _find_clique_members(encoded_df: DataFrame, config: VectorDedupConfig) -> DataFrame:
    """Find a `clique` in each oversized bucket of the first hash table.

    A clique consists of the vectors within half the threshold angle of a pivot. By the triangle inequality they are
    all linked to each other, so pairwise comparison can be skipped.
    """

    @arrow_udf("double")
    def cosine(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        left, right = np.split(
            normalise_rows(to_matrix(pa.concat_arrays([vectors, pivots]))), 2
        )
        return pa.array(np.sum(left * right, axis=1))

    buckets_df = encoded_df.groupBy(expr("keys[0] AS key")).agg(
        *named_columns(
            size="count(*)", pivot="min_by(struct(id, vector), xxhash64(id, vector))"
        )
    )
    joined_df = Lookup.of(buckets_df.filter(col("size") > config.slice_rows)).attach(
        encoded_df, "keys[0]", pivot="pivot"
    )
    is_near = (
        cosine("vector", coalesce("pivot.vector", "vector"))
        > math.sqrt((1 + config.min_cosine) / 2) + ROUNDING
    )
    return (
        joined_df.filter("pivot IS NOT NULL")
        .filter(is_near)
        .selectExpr("row_no", "id", "copies", "pivot.id AS clique")
    )


def _assign_tiles(encoded_df: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate each signature to its tiles in every bucket.

    Slices of a bucket's largest clique are not paired with each other. A bucket's `group` packs the hash table number
    into the upper 32 bits and the bucket key into the lower 32 bits.
    """
    entries_df = encoded_df.selectExpr(
        "*", "posexplode(keys) AS (table_no, code)"
    ).selectExpr(
        "row_no AS id",
        "clique",
        "signature",
        "shiftleft(bigint(table_no), 32) + code AS group",
    )
    sizes_df = entries_df.groupBy(col("group").alias("key"), "clique").agg(
        count("*").alias("size")
    )
    clique_size = "nvl2(clique, size, 0)"
    slice_aggs = {
        "core": f"max_by(clique, struct({clique_size}, clique))",
        "n_inner": f"ceil(max({clique_size}) / {slice_rows})",
        "n_outer": f"ceil((sum(size) - max({clique_size})) / {slice_rows})",
    }
    split_buckets = Lookup.of(
        sizes_df.groupBy("key")
        .agg(*named_columns(**slice_aggs))
        .filter("n_inner + n_outer > 1")
    )
    joined_df = split_buckets.attach(
        entries_df, "group", core="core", n_inner="n_inner", n_outer="n_outer"
    )
    tiles = in_tiles(joined_df.fillna({"n_inner": 0, "n_outer": 1}), "clique = core")
    return tiles.drop("core").withColumnRenamed("id", "row_no")


def _encode_vectors(index: HammingIndex) -> Column:
    @arrow_udf("struct<keys: array<int>, signature: array<long>>")
    def compute_codes(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(to_matrix(vectors, len(index.mean)))
        fields = [
            to_list_array(index.keys(unit_vectors)),
            to_list_array(index.signatures(unit_vectors)),
        ]
        return pa.StructArray.from_arrays(fields, ["keys", "signature"])

    return compute_codes("vector")


def _candidates(tiles: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the rows in each tile that have a neighbour within the Hamming radius.

    Pairs whose signatures show that they share a bucket key in an earlier hash table are skipped.
    """
    key_bits = index.key_bits
    n_tables = index.n_tables
    radius = index.radius

    def filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures = to_matrix(batch["signature"])
        is_candidate = np.zeros(len(batch), bool)
        signature_keys = compute_bucket_keys(
            np.unpackbits(signatures.view(np.uint8), axis=1), key_bits, n_tables
        )

        def are_similar(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return (
                hamming_distances(signatures[first, None], signatures[second]) <= radius
            )

        for tile_rows, left, right in _find_candidate_pairs(
            batch, signature_keys, are_similar
        ):
            is_candidate[tile_rows[left]] = is_candidate[tile_rows[right]] = True
        return batch.select(["row_no", "group", "tile", "slice"]).filter(is_candidate)

    return map_tiles(tiles, filter_candidates, _CANDIDATE_SCHEMA)


def _rerank(batch: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Verify each tile's candidates by cosine similarity, and reduce the links to counts and a spanning forest."""
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    unit_vectors = normalise_rows(to_matrix(batch["vector"]))
    root_ids, n_links = ids.copy(), np.zeros_like(ids)

    def are_similar(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return unit_vectors[first] @ unit_vectors[second].T >= min_cosine

    for tile_rows, left, right in _find_candidate_pairs(
        batch, to_matrix(batch["keys"]), are_similar
    ):
        np.add.at(n_links, tile_rows[left], copies[tile_rows[right]])
        np.add.at(n_links, tile_rows[right], copies[tile_rows[left]])
        root_ids[tile_rows] = ids[
            tile_rows[label_components(len(tile_rows), left, right)]
        ]
    return pa.record_batch({"id": ids, "other": root_ids, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch,
    keys: np.ndarray,
    are_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row indices and the tile-relative indices of its similar pairs.

    A tile compares its two slices, or a single slice with itself. Pairs that share a clique, or a bucket key in an
    earlier hash table, are skipped.
    """
    groups, tiles, slices = (
        batch[name].to_numpy() for name in ("group", "tile", "slice")
    )
    cliques = batch["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    for start, end in pairwise(find_tile_offsets(batch)):
        first_slice, second_slice = divmod(tiles[start], 1 << 32)
        first, second = (
            start + np.flatnonzero(slices[start:end] == idx)
            for idx in (first_slice, second_slice)
        )
        first_idx, second_idx = np.divmod(
            np.flatnonzero(are_similar(first, second)), len(second)
        )
        left, right = first[first_idx], second[second_idx]
        is_same_clique = (cliques[left] == cliques[right]) & (cliques[left] >= 0)
        is_new = (
            ~is_same_clique & (left < right)
            if first_slice == second_slice
            else ~is_same_clique
        )
        for earlier_keys in keys.T[: groups[start] >> 32]:
            if not is_new.any():
                break
            left, right = left[is_new], right[is_new]
            is_new = earlier_keys[left] != earlier_keys[right]
        if is_new.any():
            yield np.arange(start, end), left[is_new] - start, right[is_new] - start
