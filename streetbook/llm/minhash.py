"""Near-duplicate detection with MinHash LSH, using one star graph of candidate edges per bucket.

Documents with identical shingle sets are collapsed to one representative. Each bucket member is compared, on the full
shingle sets, only with the bucket's hub, so a bucket of ``n`` documents costs ``n - 1`` comparisons. Two members may
be similar to each other but not to the hub, so members of buckets that still span several components go through an
exact search on their rarest shingles (prefix filtering) to find cross-component edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from streetbook.llm.arrays import flatten_lists, list_array
from streetbook.llm.components import MAX_EDGES_PER_TASK, connected_components
from streetbook.llm.execution import TEXT, Workspace, map_batches, map_texts
from streetbook.llm.signatures import band_keys, shingle_sets, compute_signatures
from streetbook.llm.words import is_similar
from streetbook.operators.relational import aggregate, semi_join, lookup


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters. With the defaults, a pair at the threshold shares no bucket with probability 2e-5."""

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_bins: int = 5
    task_links: int = MAX_EDGES_PER_TASK


def find_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows whose shingle sets have a Jaccard similarity of at least ``settings.percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether that is the row's own id) for each row. Null texts and texts without words match nothing. Rows with a null
    id are kept and have no component. Rows sharing an id are treated as one document, and all of them are returned.
    Other columns are ignored.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    with Workspace(docs.sparkSession) as workspace:
        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
        )
        sketches = workspace.save(
            map_texts(texts, partial(_sketch_batch, settings=settings), schema)
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = workspace.save(
            aggregate(
                valid_sketches,
                ["digest"],
                doc_id="min(doc_id)",
                buckets="any_value(buckets)",
            )
        )
        components = _cluster_representatives(
            representatives, texts, settings, workspace
        )
        canonical_ids = lookup(
            representatives.drop("buckets"), components, ["doc_id"]
        ).selectExpr("digest", "coalesce(component_id, doc_id) AS leader")
        labelled_docs = lookup(
            sketches.drop("buckets"), canonical_ids, ["digest"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(leader < doc_id, leader, doc_id) AS component_id",
        )
        return workspace.keep(
            labelled_docs.selectExpr("*", "doc_id <=> component_id AS kept")
        )


def deduplicate_documents(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Remove the near-duplicates identified by :func:`find_duplicate_groups`, preserving all columns."""
    # The duplicate list grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    duplicates = (
        find_duplicate_groups(docs, settings).filter("NOT kept").hint("shuffle_hash")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _cluster_representatives(
    representatives: DataFrame,
    texts: DataFrame,
    settings: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``doc_id, component_id`` for the representatives that have at least one edge."""
    doc_buckets = representatives.selectExpr("doc_id", "explode(buckets) AS bucket")
    bucket_sizes = aggregate(doc_buckets, ["bucket"], crowd="count(*)").filter(
        "crowd > 1"
    )
    # The document with the most bucket collisions is closest to the group's original, so it makes the best hub.
    members = workspace.save(
        lookup(doc_buckets, bucket_sizes, ["bucket"], "inner").selectExpr(
            "*", "sum(crowd) OVER (PARTITION BY doc_id) AS mates"
        )
    )
    candidate_texts = semi_join(texts, members.select("doc_id").distinct(), ["doc_id"])
    schema = "doc_id bigint, shingles array<bigint>"
    doc_shingles = workspace.save(
        map_texts(candidate_texts, partial(_shingle_batch, settings=settings), schema)
    )

    hubs = aggregate(members, ["bucket"], hub="min(struct(-mates, doc_id)).doc_id")
    hub_pairs = (
        lookup(members, hubs, ["bucket"])
        .filter("doc_id != hub")
        .selectExpr("doc_id AS a", "hub AS b")
    )
    edges, edge_count = workspace.save_counted(
        _verify_pairs(hub_pairs, doc_shingles, settings)
    )
    components = connected_components(edges, edge_count, workspace, settings.task_links)

    unresolved, unresolved_count = workspace.save_counted(
        doc_shingles.join(_unresolved_bucket_members(members, components), "doc_id")
    )
    if not unresolved_count:
        return components
    candidate_pairs = _cross_component_pairs(
        workspace.save(_prefix_shingles(unresolved, settings.percent))
    )
    cross_edges, cross_edge_count = workspace.save_counted(
        _verify_pairs(candidate_pairs, unresolved, settings)
    )
    if not cross_edge_count:
        return components
    return connected_components(
        edges.union(cross_edges),
        edge_count + cross_edge_count,
        workspace,
        settings.task_links,
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id, mates, component_id`` for members of buckets that may contain a missed cross-component edge.

    Buckets of two are skipped, since their only pair has already been compared.
    """
    labelled_members = lookup(
        members.filter("crowd > 2"), components, ["doc_id"]
    ).selectExpr(
        "bucket", "doc_id", "mates", "coalesce(component_id, doc_id) AS component_id"
    )
    unresolved_buckets = aggregate(
        labelled_members, ["bucket"], divided="min(component_id) < max(component_id)"
    ).filter("divided")
    return (
        lookup(labelled_members, unresolved_buckets, ["bucket"], "inner")
        .select("doc_id", "mates", "component_id")
        .distinct()
    )


def _prefix_shingles(doc_shingles: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the shingles that could be the rarest one a set shares with a similar set in another component.

    Only that shingle and more frequent ones can be shared, so ``room`` is an upper bound on the other set's size, and
    frequent shingles from common passages are pruned (prefix filtering; Xiao et al., 2008). ``stray`` flags documents
    outside the component of the best-connected document that contains the shingle.
    """
    postings = doc_shingles.selectExpr(
        "* EXCEPT (shingles)",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_stats = aggregate(
        postings,
        ["shingle"],
        holders="count(*)",
        spans="min(component_id) < max(component_id)",
        main="max(struct(mates, component_id)).component_id",
    )
    max_overlap_expr = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, shingle DESC)"
    )
    bounded_postings = lookup(
        postings.drop("mates"), shingle_stats.filter("spans"), ["shingle"], "inner"
    ).selectExpr(
        *("shingle", "doc_id", "component_id", "size", "component_id != main AS stray"),
        f"{100 + threshold_percent}L * {max_overlap_expr} DIV {threshold_percent} - size AS room",
    )
    return bounded_postings.filter(f"100 * room >= {threshold_percent} * size")


def _cross_component_pairs(prefixes: DataFrame) -> DataFrame:
    """Return cross-component pairs ``a, b`` that share a prefix shingle and satisfy each other's size bounds.

    Documents that cannot form any pair are pruned first, using per-shingle minimum sizes and maximum size bounds.
    """
    shingle_bounds = aggregate(
        prefixes,
        ["shingle"],
        least_size="min(IF(size <= room, size, NULL))",
        most_room="max(IF(size <= room, room, NULL))",
        stray_size="min(IF(stray, size, NULL))",
        stray_room="max(IF(stray, least(size, room), NULL))",
    ).filter("least_size IS NOT NULL AND stray_size IS NOT NULL")
    bounded_prefixes = lookup(prefixes, shingle_bounds, ["shingle"], "inner")
    smaller_docs = bounded_prefixes.filter(
        "size <= room AND (stray OR (size <= stray_room AND stray_size <= room))"
    )
    larger_docs = bounded_prefixes.filter(
        "least_size <= least(size, room) AND size <= most_room"
    ).selectExpr(
        "shingle",
        "component_id AS other",
        "doc_id AS b",
        "size AS b_size",
        "room AS b_room",
    )
    # Join to the distinct components first to avoid a quadratic self-join within one large component.
    doc_component_pairs = lookup(
        smaller_docs,
        larger_docs.select("shingle", "other").distinct(),
        ["shingle"],
        "inner",
    )
    return (
        lookup(
            doc_component_pairs.filter("other != component_id"),
            larger_docs,
            ["shingle", "other"],
            "inner",
        )
        .filter("size <= least(b_size, b_room) AND b_size <= room")
        .selectExpr("least(doc_id, b) AS a", "greatest(doc_id, b) AS b")
    )


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the distinct pairs ``a, b`` whose full shingle sets meet the Jaccard threshold."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_shingles = (_rows(batch["a_shingles"]), _rows(batch["b_shingles"]))
            yield batch.select(["a", "b"]).filter(
                [is_similar(a, b, settings.percent) for a, b in zip(*pair_shingles)]
            )

    pairs = pairs.distinct()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            doc_shingles.selectExpr(
                f"doc_id AS {side}", f"shingles AS {side}_shingles"
            ),
            [side],
            "inner",
        )
    return map_batches(pairs, filter_similar_pairs, "a bigint, b bigint")


def _rows(shingle_lists: pa.ListArray) -> list[np.ndarray]:
    hashes, offsets = flatten_lists(shingle_lists)
    return np.split(hashes.to_numpy().view(np.uint64), offsets[1:-1])


def _sketch_batch(batch: pa.RecordBatch, settings: MinHashConfig) -> dict:
    hashes, offsets = shingle_sets(batch["text"], settings.shingle_words)
    buckets = band_keys(
        compute_signatures(hashes, offsets, settings.bands * settings.band_bins),
        settings.bands,
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ],
        "buckets": list_array(
            buckets.ravel(), np.arange(len(offsets)) * settings.bands
        ),
    }


def _shingle_batch(batch: pa.RecordBatch, settings: MinHashConfig) -> dict:
    hashes, offsets = shingle_sets(batch["text"], settings.shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "shingles": list_array(hashes.view(np.int64), offsets),
    }
