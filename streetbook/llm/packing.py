"""Cost-balanced packing of token ids into training sequences.

Attention doesn't cross document boundaries, so a piece of ``n`` tokens costs ``n + n**2 / attention_parity``. Pieces
are hash-partitioned into shards of bounded size. Each shard allocates the minimum number of sequences and assigns each
piece, longest first, to the lowest-cost sequence with enough space. A piece that fits in no sequence is split across
the remaining space, so a shard wastes less than one sequence and all sequences have a similar training cost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from streetbook.llm import bpe
from streetbook.llm.execution import ship_library
from streetbook.llm.vocabulary import Vocabulary

_ID_BYTES = 4
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, cost double, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity, cost model and shard size for packing."""

    capacity: int = 4096
    # The length at which attention costs as much as the rest of the model: 12 times the hidden size (1,024 here).
    attention_parity: int = 12_288
    # Average number of pieces per shard. A task balances one shard at a time.
    shard_pieces: int = 4096

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a piece, in tokens."""
        return length + length * length / self.attention_parity


class Placement(NamedTuple):
    """A slice of ``length`` tokens, starting at index ``skipped`` of a piece, placed at ``offset`` in a sequence."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Encode each row of ``doc_id, text``, append ``eos_id`` and :func:`pack` the result.

    A null or empty text yields only ``eos_id``. The shard count is estimated from byte sizes so texts are encoded once.
    """
    max_pieces_expr = (
        f"sum(1 + coalesce(octet_length(string(text)), 0) DIV {config.capacity})"
    )
    num_shards = (
        1 + (docs.selectExpr(max_pieces_expr).first()[0] or 0) // config.shard_pieces
    )
    encoded = bpe.encode(docs, vocabulary, as_bytes=True)
    with_eos = encoded.withColumn(
        "ids", concat("ids", lit(eos_id.to_bytes(_ID_BYTES, "little")))
    )
    return pack(with_eos, num_shards, config)


def pack(
    encoded: DataFrame, num_shards: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack rows of ``doc_id, ids`` in a single shuffle. Token ids are little-endian 32-bit integers.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, ``cost`` and ``ids``. Every token is in exactly one piece, and offsets have no gaps.
    Pieces of equal length are ordered by ``doc_id`` and ``start``, so the result doesn't depend on partitioning.
    Rows without ids are dropped; duplicate rows and null ``doc_id`` are packed normally. Other columns are ignored.
    """

    def pack_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        lengths = pc.binary_length(pieces["ids"]).to_numpy() // _ID_BYTES
        placements = list(place_pieces(lengths.tolist(), config))
        piece, piece_offset, length, sequence, offset = np.array(placements).T
        ids = pieces["ids"].to_pylist()
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(piece),
                "start": pieces["start"].to_numpy()[piece] + piece_offset,
                "length": length,
                "doc_tokens": pieces["doc_tokens"].take(piece),
                "sequence_id": sequence * num_shards + pieces["shard"][0].as_py(),
                "offset": offset,
                "cost": config.cost(length),
                "ids": [
                    ids[p.piece][
                        p.skipped * _ID_BYTES : (p.skipped + p.length) * _ID_BYTES
                    ]
                    for p in placements
                ],
            }
        )

    ship_library(encoded.sparkSession)
    starts_expr = (
        f"IF(doc_tokens > 0, sequence(0L, doc_tokens - 1, {config.capacity}L), array())"
    )
    return (
        encoded.selectExpr(
            "bigint(doc_id) AS doc_id",
            "ids",
            f"length(ids) DIV {_ID_BYTES} AS doc_tokens",
        )
        .selectExpr("*", f"explode({starts_expr}) AS start")
        .withColumn(
            "ids",
            expr(
                f"substring(ids, start * {_ID_BYTES} + 1, {config.capacity * _ID_BYTES})"
            ),
        )
        .withColumn("shard", expr(f"pmod(xxhash64(doc_id, start, ids), {num_shards})"))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into rows of ``sequence_id``, piece ``lengths`` and ``ids``.

    A sequence is padded to capacity unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"),
        expr("sum(length) AS filled"),
    )
    size_expr = (
        f"int(IF(bit_count(filled) = 1, filled, {config.capacity}) * {_ID_BYTES})"
    )
    ids_expr = "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids))"
    padding = f"X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}'"
    return grouped.selectExpr(
        "sequence_id",
        "pieces.length AS lengths",
        f"rpad({ids_expr}, {size_expr}, {padding}) AS ids",
    )


def place_pieces(lengths: Sequence[int], config: PackingConfig) -> Iterator[Placement]:
    """Assign pieces to the minimum number of sequences, splitting as needed. No piece may exceed the capacity."""
    num_sequences = -(-sum(lengths) // config.capacity)
    free_space = [config.capacity] * num_sequences
    costs = [0.0] * num_sequences
    # Piece lengths never increase, so a sequence moves from the free-space heap to the cost heap once a piece fits it.
    space_heap = [(-config.capacity, sequence) for sequence in range(num_sequences)]
    cost_heap = []
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    while pending:
        _, piece, piece_offset = heapq.heappop(pending)
        remaining = lengths[piece] - piece_offset
        while space_heap and -space_heap[0][0] >= remaining:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)
        length = min(remaining, free_space[sequence])
        yield Placement(
            piece,
            piece_offset,
            length,
            sequence,
            config.capacity - free_space[sequence],
        )
        free_space[sequence] -= length
        costs[sequence] += config.cost(length)
        if free_space[sequence]:
            heapq.heappush(space_heap, (-free_space[sequence], sequence))
        if length < remaining:
            heapq.heappush(pending, (length - remaining, piece, piece_offset + length))
