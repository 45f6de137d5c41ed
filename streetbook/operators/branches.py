"""Data skipping: read only the branches of the code hierarchy affected by a change.

Large tables are sorted by code, so filtering on a few prefixes skips all other files using Parquet statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame

from streetbook.functions import codes
from streetbook.functions.text import literal
from streetbook.operators.relational import aggregate

# A change spanning more places than this affects most files, so building a filter isn't worthwhile.
_MAX_PLACES = 5000
_MAX_PREFIXES = 32


@dataclass(frozen=True)
class CodePrefixFilter:
    """A filter for codes starting with any of ``prefixes``. It only reduces I/O; joins must still be exact."""

    prefixes: frozenset[str]

    @classmethod
    def around(cls, df: DataFrame) -> CodePrefixFilter:
        """Build a filter covering every ``code`` in ``df`` with a few prefixes that are as long as possible."""
        with_place = df.filter("code IS NOT NULL").selectExpr(
            "code", f"{codes.place_prefix('code')} AS place"
        )
        ranges = aggregate(
            with_place, ["place"], low="min(code)", high="max(code)"
        ).take(_MAX_PLACES + 1)
        common_prefixes = (
            [commonprefix([row.low, row.high]) for row in ranges]
            if len(ranges) <= _MAX_PLACES
            else [""]
        )
        prefix_sets = (
            frozenset(prefix[:length] for prefix in common_prefixes)
            for length in (*reversed(codes.LEVEL_LENGTHS), 0)
        )
        return cls(
            next(prefixes for prefixes in prefix_sets if len(prefixes) <= _MAX_PREFIXES)
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``code`` starts with one of the prefixes."""
        return self._filter(df, set())

    def within_or_above(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``code`` starts with, or is an ancestor of, one of the prefixes."""
        return self._filter(
            df,
            {
                prefix[:length]
                for prefix in self.prefixes
                for length in codes.LEVEL_LENGTHS
            },
        )

    def _filter(self, df: DataFrame, extra_codes: set[str]) -> DataFrame:
        if "" in self.prefixes:
            return df
        predicates = (
            f"startswith(code, {literal(prefix)})" for prefix in sorted(self.prefixes)
        )
        return df.filter(
            " OR ".join(
                [
                    "false",
                    *predicates,
                    *(f"code = {literal(code)}" for code in sorted(extra_codes)),
                ]
            )
        )


def range_partition_by_code(df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition rows evenly by code and sort each partition. A skewed code may span several partitions."""
    sort_columns = [
        column for column in ("code", "code_ext", "page") if column in df.columns
    ]
    return df.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
