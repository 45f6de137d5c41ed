"""Predict a house block's postcode from its neighbouring blocks, ancestors and place."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streetbook.functions import codes
from streetbook.models.ranking import Ranker
from streetbook.operators.hierarchy import find_nearest_postcode
from streetbook.operators.postal import with_neighbour_postcodes
from streetbook.operators.relational import aggregate, semi_join, lookup, union_all
from streetbook.runtime import run_concurrently, materialize
from streetbook.schema import HOUSE_BLOCKS

# Candidate postcodes for a block: those of the nearest preceding block, following block and ancestor that have one,
# and the most common postcode among the blocks in its place.
_CANDIDATE_COLUMNS = ("idx_before", "idx_after", "ancestor_idx", "usual_idx")

_FEATURES = (
    *(f"{column} = candidate" for column in _CANDIDATE_COLUMNS),
    *(f"{column} != candidate" for column in _CANDIDATE_COLUMNS),
    "ancestor_idx = candidate AND from_code = code",
    "ancestor_idx = candidate AND from_code = code AND coalesce(idx_before, idx_after) IS NULL",
    "IF(usual_idx = candidate, usual_share, 0)",
)


def _with_fingerprint(blocks: DataFrame, objects: DataFrame) -> DataFrame:
    """Add a block ``fingerprint`` that stays stable when the street or place is assigned a new code."""
    names = objects.filter(codes.IS_CURRENT).selectExpr("code", "obj_name")
    return lookup(blocks, names, ["code"]).selectExpr(
        "code",
        "code_ext",
        "idx",
        f"xxhash64({codes.region('code')}, obj_name, code_ext, house_list) AS fingerprint",
    )


def _majority_postcodes(known_blocks: DataFrame, key: str) -> DataFrame:
    votes = aggregate(known_blocks, [key, "idx"], votes="count(*)")
    return aggregate(
        votes,
        [key],
        usual_idx="min(struct(-votes, idx)).idx",
        usual_share="bround(max(votes) / sum(votes), 1)",
    )


def _candidate_postcodes(
    blocks: DataFrame, places: DataFrame, objects: DataFrame, block_codes: DataFrame
) -> DataFrame:
    inherited = find_nearest_postcode(block_codes, objects).selectExpr(
        "code", "from_code", "idx AS ancestor_idx"
    )
    with_place = lookup(blocks, inherited, ["code"]).selectExpr(
        "*", f"{codes.place_prefix('code')} AS place"
    )
    candidates = lookup(with_place, places, ["place"]).selectExpr(
        "*",
        f"explode(array_distinct(array({', '.join(_CANDIDATE_COLUMNS)}))) AS candidate",
    )
    return candidates.filter("candidate IS NOT NULL")


@dataclass(frozen=True)
class PostcodeModel:
    """A postcode predictor built from ``known`` blocks, each place's most common postcode and a candidate ranker.

    The ranker is trained by predicting each known block's postcode from the surrounding blocks.
    """

    known: DataFrame
    places: DataFrame
    ranker: Ranker

    @classmethod
    def fit(cls, blocks: DataFrame, objects: DataFrame) -> PostcodeModel:
        known_blocks = materialize(
            _with_fingerprint(blocks.filter("idx IS NOT NULL"), objects)
        )
        places = _majority_postcodes(
            known_blocks.selectExpr(f"{codes.place_prefix('code')} AS place", "idx"),
            "place",
        )
        candidates = _candidate_postcodes(
            with_neighbour_postcodes(known_blocks), places, objects, known_blocks
        )
        return cls(
            known_blocks, places, Ranker.fit(candidates, _FEATURES, "candidate = idx")
        )

    def save(self, path: str) -> None:
        run_concurrently(
            self.known.sparkSession,
            lambda: self.known.write.parquet(f"{path}/known"),
            lambda: self.places.write.parquet(f"{path}/places"),
            lambda: self.ranker.save(f"{path}/ranker"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PostcodeModel:
        ranker = Ranker.load(f"{path}/ranker", _FEATURES)
        return cls(
            spark.read.parquet(f"{path}/known"),
            spark.read.parquet(f"{path}/places"),
            ranker,
        )

    def predict(self, blocks: DataFrame, objects: DataFrame) -> DataFrame:
        """Return ``code, code_ext, predicted_idx, score`` for blocks not in ``known``, ignoring their ``idx``."""
        keys = list(HOUSE_BLOCKS.keys)
        unknown = blocks.selectExpr(*keys, "house_list", "string(NULL) AS idx").join(
            self.known, keys, "left_anti"
        )
        targets = materialize(_with_fingerprint(unknown, objects))
        street_blocks = union_all(
            [
                targets,
                semi_join(self.known, targets.selectExpr("code").distinct(), ["code"]),
            ]
        )
        fingerprint_postcodes = _majority_postcodes(
            semi_join(
                self.known,
                targets.selectExpr("fingerprint").distinct(),
                ["fingerprint"],
            ),
            "fingerprint",
        )
        # If a street has no known blocks, both neighbours fall back to the same block's postcode under an earlier code.
        no_neighbours = "coalesce(idx_before, idx_after) IS NULL"
        with_neighbours = lookup(
            with_neighbour_postcodes(street_blocks).filter("idx IS NULL"),
            fingerprint_postcodes,
            ["fingerprint"],
        ).selectExpr(
            *keys,
            f"IF({no_neighbours}, usual_idx, idx_before) AS idx_before",
            f"IF({no_neighbours}, usual_idx, idx_after) AS idx_after",
        )
        predictions = self.ranker.best(
            _candidate_postcodes(with_neighbours, self.places, objects, targets),
            keys,
            "candidate",
        )
        return targets.join(predictions, keys, "left").selectExpr(
            *keys, "candidate AS predicted_idx", "score"
        )
