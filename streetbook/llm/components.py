"""Connected components of a document graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetbook.llm.execution import Workspace, map_batches
from streetbook.operators.graph import connected_groups

# A task needs a few tens of megabytes of memory for this many edges.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    num_edges: int,
    workspace: Workspace,
    max_task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id, component_id`` for each vertex of the edges ``a, b``, labelled by the smallest reachable id.

    If ``num_edges`` is at most ``max_task_edges``, a single task is used because it is faster. Larger graphs are
    contracted with joins.
    """
    if num_edges <= max_task_edges:
        return workspace.save(
            map_batches(
                edges.coalesce(1),
                _label_components,
                "doc_id bigint, component_id bigint",
            )
        )
    components = connected_groups(edges.selectExpr("a AS old_code", "b AS new_code"))
    return workspace.save(
        components.selectExpr("code AS doc_id", "group_code AS component_id")
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_batches:
        return
    ids, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parents = np.arange(len(ids))
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"doc_id": ids, "component_id": ids[parents]})
