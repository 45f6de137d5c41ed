"""Approximate nearest neighbour search by inner product, using a kd-tree of low-dimensional projections.

The top of the tree is fitted on a bounded sample and partitions the space into cells. Each vector is stored in a block
within its cell, and each block builds its own subtree. Queries probe the cells in rounds, nearest first, and track
their ``k``-th best score so that each round can skip the cells pruned by the stopping criterion.
Query batches and vector blocks, both of bounded size, are matched with an equi-join on the cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from streetbook.llm.arrays import (
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)
from streetbook.llm.execution import Workspace, map_batches
from streetbook.llm.kdtree import KdTree, box_distances, required_depth
from streetbook.llm.projections import (
    VectorBlock,
    Projection,
    QueryBatch,
    chi_square_quantile,
    rank_bands,
)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLE_ROWS_PER_CELL = 8
_PROBE_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. A true neighbour is found with a probability of at least ``confidence``."""

    k: int = 20
    projections: int = 8
    confidence: float = 0.99
    # Approximate maximum number of projected vectors used to fit the top of the tree, sampled by a hash of their ids.
    sample_rows: int = 131_072
    block_rows: int = 4096
    block_queries: int = 512
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's top ``k`` corpus rows by inner product. Both inputs have columns ``vec_id, embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. A query
    never matches a row with its own id. Null ids, and vectors that are null, empty, zero or have a null or non-finite
    component, are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored.
    """
    spark = corpus.sparkSession
    with Workspace(spark) as workspace:
        corpus, queries = workspace.save(_clean_vectors(corpus)), workspace.save(
            _clean_vectors(queries)
        )
        norm_expr = "aggregate(vector, 0D, (length, x) -> hypot(length, x))"
        num_rows, max_norm, dim = corpus.selectExpr(
            "count(*)", f"max({norm_expr})", "max(size(vector))"
        ).first()
        top_k = spark.sql(
            "SELECT 0L AS query_id, 0 AS rank, 0L AS vec_id, 0D AS score LIMIT 0"
        )
        if not num_rows:
            return top_k
        dim = max(dim, queries.selectExpr("max(size(vector))").first()[0] or 0)
        matrix = np.random.default_rng(config.seed).standard_normal(
            (dim + 1, config.projections)
        )
        projection = Projection(
            matrix, max_norm, chi_square_quantile(config.projections, config.confidence)
        )
        tree = _fit_tree(corpus, num_rows, projection, config)
        blocks = workspace.save(
            _build_blocks(corpus, num_rows, tree, projection, config)
        )
        queries = _assign_cells(queries, tree, projection)
        for rank_band in rank_bands(1 << tree.depth, _PROBE_GROWTH_FACTOR):
            thresholds = top_k.filter(f"rank = {config.k}").selectExpr(
                "query_id AS vec_id", "score AS bar"
            )
            probes = _route_queries(
                queries.join(thresholds, "vec_id", "left"),
                rank_band,
                tree,
                projection,
                config,
            )
            matches = _probe_cells(probes, blocks, projection, config).unionByName(
                top_k.drop("rank")
            )
            rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
            top_k = workspace.save(
                matches.selectExpr("query_id", rank, "vec_id", "score").filter(
                    f"rank <= {config.k}"
                )
            )
        return workspace.keep(top_k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return (
        vectors.filter(f"vec_id IS NOT NULL AND {is_valid}")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.ListArray, projection: Projection) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), len(projection.matrix) - 1))
    matrix[
        offsets_to_row_indices(offsets),
        concat_ranges(np.zeros(len(vectors), int), np.diff(offsets)),
    ] = values.to_numpy()
    return matrix


def _project_with_jitter(batch: pa.RecordBatch, projection: Projection) -> np.ndarray:
    """Project vectors and add jitter, far smaller than any search radius, so that the tree can split duplicates."""
    jitter = splitmix64(batch["vec_id"].to_numpy().view(np.uint64)) / 2.0**64 * 1e-7
    return projection.of_rows(_to_matrix(batch["vector"], projection)) + jitter[:, None]


def _fit_tree(
    corpus: DataFrame, num_rows: int, projection: Projection, config: SearchConfig
) -> KdTree:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"point": list(_project_with_jitter(batch, projection))})
            for batch in batches
        )

    depth = min(
        required_depth(num_rows, config.block_rows),
        required_depth(config.sample_rows, _SAMPLE_ROWS_PER_CELL),
    )
    sample = corpus.filter(f"pmod(xxhash64(vec_id), {num_rows}) < {config.sample_rows}")
    points = map_batches(sample, project, "point array<double>").toArrow()["point"]
    return KdTree.fit(
        points.combine_chunks().flatten().to_numpy().reshape(-1, config.projections),
        depth,
    )


def _assign_cells(
    vectors: DataFrame, tree: KdTree, projection: Projection
) -> DataFrame:
    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "cell", pa.array(tree.leaves(_project_with_jitter(batch, projection)))
            )
            for batch in batches
        )

    return map_batches(
        vectors, add_cell_column, "vec_id bigint, vector array<double>, cell bigint"
    )


def _build_blocks(
    corpus: DataFrame,
    num_rows: int,
    tree: KdTree,
    projection: Projection,
    config: SearchConfig,
) -> DataFrame:
    def build_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        vectors = _to_matrix(group["vector"].combine_chunks(), projection)
        block = VectorBlock.build(group["vec_id"].to_numpy(), vectors, projection)
        return pa.table(
            {"cell": group["cell"][:1], "block": [[field.tobytes() for field in block]]}
        )

    # Split each cell into several blocks when the sample size limits the tree depth and leaves the cells too large.
    blocks_per_cell = -(-num_rows // (config.block_rows << tree.depth))
    grouped = _assign_cells(corpus, tree, projection).groupBy(
        "cell", expr(f"pmod(xxhash64(vec_id), {blocks_per_cell})")
    )
    return grouped.applyInArrow(build_block, "cell bigint, block array<binary>")


def _route_queries(
    queries: DataFrame,
    rank_band: tuple[int, int],
    tree: KdTree,
    projection: Projection,
    config: SearchConfig,
) -> DataFrame:
    """Route queries to unpruned cells ranked by distance within ``rank_band``, with one row per cell and batch."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boxes = tree.boxes(config.projections)
        batch_size = config.block_queries
        for batch in (
            source.slice(start, batch_size)
            for source in batches
            for start in range(0, len(source), batch_size)
        ):
            vectors = _to_matrix(batch["vector"], projection)
            thresholds = batch["bar"].fill_null(-np.inf).to_numpy()
            query_batch = QueryBatch(batch["vec_id"].to_numpy(), vectors, thresholds)
            query_points, max_scores = projection.of_queries(vectors)
            distances = box_distances(query_points, *boxes)
            ranks = distances.argsort(axis=1, kind="stable").argsort(axis=1)
            probe_mask = (
                (rank_band[0] <= ranks)
                & (ranks < rank_band[1])
                & (distances <= projection.reach(thresholds, max_scores)[:, None])
            )
            for cell in np.flatnonzero(probe_mask.any(axis=0)):
                yield pa.record_batch(
                    {
                        "cell": [cell],
                        "queries": [
                            [
                                field[probe_mask[:, cell]].tobytes()
                                for field in query_batch
                            ]
                        ],
                    }
                )

    # Queries in the same cell tend to probe the same cells, so batch them to avoid reading a block once per query.
    queries_by_cell = queries.hint("rebalance", "cell").sortWithinPartitions("cell")
    return map_batches(queries_by_cell, route, "cell bigint, queries array<binary>")


def _probe_cells(
    probes: DataFrame, blocks: DataFrame, projection: Projection, config: SearchConfig
) -> DataFrame:
    def deserialize(buffers: pa.ListScalar, last_dtype: type) -> tuple[np.ndarray, ...]:
        ids, vectors, last_field = map(
            np.frombuffer, buffers.as_py(), (np.int64, float, last_dtype)
        )
        return ids, vectors.reshape(len(ids), -1), last_field

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, queries in zip(batch["block"], batch["queries"]):
                query_batch = QueryBatch(*deserialize(queries, float))
                yield pa.record_batch(
                    VectorBlock(*deserialize(block, np.int64)).search(
                        query_batch, projection, config.k
                    )
                )

    return map_batches(probes.join(blocks, "cell"), search_blocks, _MATCH_SCHEMA)
