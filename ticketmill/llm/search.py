"""Exact top-k search by inner product, for any number of queries and candidates."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    transform,
    when,
)

from ticketmill.llm.ball_tree import NO_SCORE, Search
from ticketmill.llm.staging import Counted
from ticketmill.llm.vectors import is_finite, to_matrix
from ticketmill.session import stage

WAVE_GROWTH = 16
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))


@dataclass(frozen=True)
class ShardingConfig:
    """Target numbers of candidates and queries per task, and the maximum leaf size. Does not affect results."""

    shard_rows: int = 16_384
    block_rows: int = 16_384
    leaf_rows: int = 64


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    return when(
        is_finite(vector),
        transform(vector, lambda value: floor(value.cast("double") * scale)),
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, 1-based `rank`, the candidate id and `score`.

    Vectors must contain integers (see `to_fixed_point`), so scores are exact; ties go to the smaller id. Rows with a
    null id, vector or component are dropped, and shorter vectors are treated as zero-padded. Rows are deduplicated by
    id, keeping the smallest vector. Other columns are ignored. The result is empty if either input is empty.

    Query blocks search the shards in waves of increasing size. After each wave, a query's k-th best score becomes
    the pruning threshold for its remaining shards, which return only candidates that score at least as high.
    """
    query_vectors, candidate_vectors = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    n_shards = max(1, math.ceil(candidate_vectors.count / sharding.shard_rows))
    top_k = query_vectors.rows.selectExpr(
        "id AS query_id", "0 AS rank", "id", "id AS score"
    ).limit(0)
    wave_start = 0
    while wave_start < n_shards:
        wave_end = min(n_shards, max(1, wave_start * WAVE_GROWTH))
        n_blocks = max(
            1,
            math.ceil(
                query_vectors.count
                * (wave_end - wave_start)
                / n_shards
                / sharding.block_rows
            ),
        )
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        query_steps = query_vectors.rows.join(thresholds, "id", "left").withColumn(
            "step", explode(sequence(lit(wave_start), lit(wave_end - 1)))
        )
        query_blocks = query_steps.selectExpr(
            "* EXCEPT (step)",
            f"(pmod(xxhash64(id), {n_shards}) + step) % {n_shards} AS shard",
            f"int(pmod(xxhash64(id, 1), {n_blocks})) AS block",
        )
        shards = candidate_vectors.rows.selectExpr(
            "*",
            f"pmod(xxhash64(id), {n_shards}) AS shard",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
        )
        matches = _search_shards(
            query_blocks, shards, k, skip_own_id, sharding.leaf_rows
        ).unionByName(top_k.drop("rank"))
        rank = expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)")
        top_k = stage(
            matches.withColumn("rank", rank).filter(col("rank") <= k), "best-so-far"
        )
        wave_start = wave_end
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _prepare_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> Counted:
    rows = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    if rows.schema["vector"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_column} must hold whole numbers")
    valid_rows = rows.filter(col("id").isNotNull() & is_finite(col("vector")))
    return Counted.of(
        valid_rows.groupBy("id").agg(
            F.min("vector").cast("array<long>").alias("vector")
        ),
        "vectors",
    )


def _search_shards(
    query_blocks: DataFrame,
    shards: DataFrame,
    k: int,
    skip_own_id: bool,
    leaf_rows: int,
) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _RESULT_SCHEMA.empty_table()
        queries = to_matrix(block["vector"])
        points = to_matrix(shard["vector"])
        n_dims = min(queries.shape[1], points.shape[1])
        search = Search(
            block["id"].to_numpy(),
            queries[:, :n_dims],
            block["floor"].fill_null(NO_SCORE).to_numpy(),
            k,
        )
        search.run(shard["id"].to_numpy(), points[:, :n_dims], leaf_rows, skip_own_id)
        has_score = search.scores != NO_SCORE
        query_ids = np.repeat(search.query_ids, has_score.sum(axis=1))
        return pa.table(
            [query_ids, search.ids[has_score], search.scores[has_score]],
            schema=_RESULT_SCHEMA,
        )

    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        shards.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, "query_id long, id long, score long")
