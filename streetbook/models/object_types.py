"""Predict an object's type abbreviation from its name and hierarchy depth."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streetbook.operators.relational import aggregate, lookup


def _explode_features(names: DataFrame) -> DataFrame:
    """Return one row per feature (``clue``) extracted from a lowercase ``name``.

    Russian adjectives agree with their nouns, so a name's suffix distinguishes a street from a lane or a highway.
    The first word and the pattern of words, digits and punctuation identify estates and quarters. The last two
    features are fallbacks that always apply.
    """
    pattern_expr = (
        r"regexp_replace(regexp_replace(name, r'\p{L}+', 'w'), '[0-9]+', '9')"
    )
    level_features = [
        *(f"'ends ' || right(name, {length})" for length in (1, 2, 3, 4, 5)),
        "IF(contains(name, ' '), 'opens ' || substring_index(name, ' ', 1), NULL)",
        "'looks ' || pattern",
        "'looks ' || pattern || ' and ends ' || right(name, 2)",
        "'any name'",
    ]
    feature_exprs = ", ".join(
        f"code_length || ' ' || {feature}" for feature in level_features
    )
    return names.selectExpr("*", f"{pattern_expr} AS pattern").selectExpr(
        *names.columns,
        f"explode(array_distinct(array({feature_exprs}, 'any object'))) AS clue",
    )


def _with_normalized_name(objects: DataFrame, *columns: str) -> DataFrame:
    return objects.selectExpr(
        *columns,
        "length(code) AS code_length",
        "lower(trim(coalesce(obj_name, ''))) AS name",
    )


@dataclass(frozen=True)
class TypeModel:
    """A decision list (Yarowsky, 1994) that predicts the type from the most reliable feature of a name.

    ``rules`` maps each feature (``clue``) to its predicted ``abbr``. Training is two aggregations and prediction is
    a join, so the number of types and features is not limited by a single machine's memory.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> TypeModel:
        names = aggregate(
            _with_normalized_name(labelled, "abbr"),
            ["code_length", "name", "abbr"],
            objects="count(*)",
        )
        votes = aggregate(
            _explode_features(names).filter("clue IS NOT NULL"),
            ["clue", "abbr"],
            votes="sum(objects)",
        )
        rules = aggregate(
            votes,
            ["clue"],
            abbr="min(struct(-votes, abbr)).abbr",
            hits="max(votes)",
            seen="sum(votes)",
        )
        # Use the Wilson score lower bound (z = 2) so that a feature seen only twice does not outrank a common one.
        reliability_expr = (
            "(hits + 2 - 2 * sqrt(hits * (1 - hits / seen) + 1)) / (seen + 4)"
        )
        tier_expr = "CASE WHEN clue = 'any object' THEN 0 WHEN clue RLIKE '^[0-9]+ any name' THEN 1 ELSE 2 END"
        return cls(
            rules.selectExpr(
                "clue",
                "abbr",
                f"{tier_expr} + {reliability_expr} AS priority",
                "(hits + 1) / (seen + 2) AS score",
            )
        )

    def save(self, path: str) -> None:
        self.rules.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TypeModel:
        return cls(
            spark.read.schema(
                "clue string, abbr string, priority double, score double"
            ).parquet(path)
        )

    def predict(self, objects: DataFrame) -> DataFrame:
        """Return ``code, predicted_abbr, score`` for each object. Codes must be unique."""
        matched_rules = lookup(
            _explode_features(_with_normalized_name(objects, "code")).selectExpr(
                "code", "clue"
            ),
            self.rules,
            ["clue"],
        )
        best_rules = aggregate(
            matched_rules, ["code"], rule="max(struct(priority, abbr, score))"
        )
        return best_rules.selectExpr(
            "code", "rule.abbr AS predicted_abbr", "coalesce(rule.score, 0D) AS score"
        )
