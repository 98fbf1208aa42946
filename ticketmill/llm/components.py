"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from ticketmill.llm.arrays import mix64
from ticketmill.llm.staging import Counted

EDGES_PER_BATCH = 1 << 20
PAIR_BYTES = 16


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its component, given edges `left[i]`-`right[i]`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(
    edges_df: DataFrame, portion_links: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return `id, component_id` for every node that `edges_df` (`id, other`) connects to another node.

    `component_id` is the smallest id in the component.

    The graph is reduced by local contraction (based on Łącki, Mirrokni and Włodarczyk, 2018). Each task finds local
    components in batches of `portion_links` edges, and each node is relabelled with the first node, in a random order,
    in any of its local components. Each round removes a constant fraction of the nodes, even from a long chain.
    Labels are chosen by aggregation, so node degree is unbounded. Once the remaining edges fit in one batch, a single
    task computes their components.
    """
    label_history = []
    edges = _deduplicate_edges(edges_df)
    while edges.count > portion_links:
        contract = partial(_contract_edges, len(label_history), portion_links)
        local_labels_df = edges.rows.mapInArrow(
            contract, "id long, name long, place long"
        )
        labels = Counted.of(
            local_labels_df.groupBy("id").agg(min_by("name", "place").alias("name")),
            "contraction",
        )
        label_history.append(labels)
        edges = _deduplicate_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges.rows, labels), labels
            )
        )
    components_df = edges.rows.repartition(1).mapInArrow(
        _compute_local_components, "id long, component_id long"
    )
    if not label_history:
        return components_df
    final_labels = Counted.of(components_df.toDF("id", "name"), "components")
    for labels in reversed(label_history):
        propagated_df = _relabel_and_reverse_edges(
            labels.rows.selectExpr("name AS id", "id AS other"), final_labels
        )
        final_labels = Counted.of(propagated_df.toDF("id", "name"), "components")
    min_ids = Counted.of(
        final_labels.rows.groupBy("name").agg(F.min("id").alias("component_id")),
        "smallest-ids",
    )
    return min_ids.join_skewed(
        final_labels.rows, ["name"], PAIR_BYTES, spread_by="id"
    ).drop("name")


def _deduplicate_edges(edges_df: DataFrame) -> Counted:
    canonical_df = edges_df.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    return Counted.of(canonical_df.distinct(), "links")


def _relabel_and_reverse_edges(edges_df: DataFrame, labels: Counted) -> DataFrame:
    """Replace each edge's `id` with its new label, if it has one, and swap the endpoints."""
    joined_df = labels.join_skewed(
        edges_df, ["id"], PAIR_BYTES, spread_by="other", how="left"
    )
    return joined_df.selectExpr("other AS id", "coalesce(name, id) AS other")


def _contract_edges(
    seed: int, portion_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each node in each edge batch, yield its local component's lowest-hash node (`name`) and hash (`place`)."""
    for endpoints in _batch_edges(batches, portion_links):
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        unique_hashes, first_indices, nodes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ids = endpoints[first_indices]
        roots = label_components(len(unique_hashes), nodes[::2], nodes[1::2])
        yield pa.record_batch(
            {"id": ids, "name": ids[roots], "place": unique_hashes[roots]}
        )


def _batch_edges(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield up to `batch_size` edges at a time as a flat array of interleaved endpoints."""
    pending = np.empty(0, np.int64)
    for batch in batches:
        pending = np.append(pending, np.column_stack([batch["id"], batch["other"]]))
        while len(pending) > 2 * batch_size:
            endpoints, pending = np.split(pending, [2 * batch_size])
            yield endpoints
    if len(pending):
        yield pending


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["id"], batch["other"]]) for batch in batches]
    if endpoints:
        ids, nodes = np.unique(np.concatenate(endpoints).ravel(), return_inverse=True)
        yield pa.record_batch(
            {
                "id": ids,
                "component_id": ids[
                    label_components(len(ids), nodes[::2], nodes[1::2])
                ],
            }
        )
