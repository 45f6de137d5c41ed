"""Build the four master tables from the five raw tables of a snapshot."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from streetbook.functions import codes
from streetbook.functions.text import blank_to_null, to_smallint
from streetbook.operators.relational import aggregate, deduplicate_by_key, union_all
from streetbook.schema import ABBREVIATIONS, HOUSE_BLOCKS, OBJECTS, REPLACEMENTS, Table

_POSTAL_CONVERSIONS = {
    "idx": blank_to_null("postcode"),
    "ifns": blank_to_null("gninmb"),
    "ocato": blank_to_null("ocatd"),
}

# SQL expressions that derive master columns from raw columns. Unlisted columns pass through unchanged.
_CONVERSIONS = {
    OBJECTS: {
        "code": codes.canonicalize_code(codes.strip_status("code")),
        "status": codes.status("code"),
        "abbr": "socr",
        "lvl": to_smallint("centre"),
        **_POSTAL_CONVERSIONS,
    },
    ABBREVIATIONS: {
        "code": "scname",
        "lvl": to_smallint("kod_t_st"),
        "type_name": "socrname",
    },
    REPLACEMENTS: {
        "old_code": codes.object_code("oldcode"),
        "new_code": codes.object_code("newcode"),
    },
    HOUSE_BLOCKS: {
        "code": codes.canonicalize_code(codes.street_part("code"), pad=False),
        "code_ext": codes.block_number("code"),
        **_POSTAL_CONVERSIONS,
    },
}

# Conditions that a raw row must satisfy, keyed by rejection reason.
_VALIDATION_RULES = {
    OBJECTS: {
        "bad_code": "length(code) >= 2",
        "bad_centre": f"NOT is_place OR {to_smallint('centre')} IS NOT NULL",
    },
    ABBREVIATIONS: {
        "no_short_type": "scname IS NOT NULL",
        "bad_type_number": f"{to_smallint('kod_t_st')} IS NOT NULL",
    },
    REPLACEMENTS: {
        "bad_old_code": "length(oldcode) >= 2",
        "bad_new_code": "length(newcode) >= 2",
    },
    HOUSE_BLOCKS: {"no_code": "code IS NOT NULL"},
}


def conversion_expr(table: Table, column: str) -> str:
    """Return the SQL expression that derives a master column from a raw row."""
    expr = _CONVERSIONS[table].get(column, column)
    # Valid rows have no null keys. Marking keys non-nullable stops joins from pushing down null checks that recompute them.
    return (
        f"coalesce({expr}, {table.types[column]}(0))" if column in table.keys else expr
    )


def rejection_reason_expr(table: Table) -> str:
    """Return the SQL expression for a raw row's rejection reason, which is null for valid rows."""
    cases = (
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES[table].items()
    )
    return f"CASE {' '.join(cases)} END"


def union_places_and_streets(places: DataFrame, streets: DataFrame) -> DataFrame:
    """Union raw places and streets, adding an ``is_place`` flag. ``centre`` is null for streets."""
    return union_all(
        [
            places.selectExpr("*", "true AS is_place"),
            streets.selectExpr("*", "false AS is_place"),
        ]
    )


@dataclass(frozen=True)
class StagingTable:
    """The ``raw`` rows staged for loading into a master ``table``.

    Methods that take ``group_columns`` treat each distinct value of those raw columns as a separate snapshot, so
    multiple releases can be processed in one pass.
    """

    table: Table
    raw: DataFrame

    def accepted(self, *group_columns: str) -> DataFrame:
        """Return the valid rows in the master table's schema, including duplicate keys."""
        return self.raw.filter(
            f"{rejection_reason_expr(self.table)} IS NULL"
        ).selectExpr(*group_columns, *self._columns())

    def unique(self, *group_columns: str) -> DataFrame:
        """Return the master table: valid rows deduplicated by key."""
        return deduplicate_by_key(
            self.accepted(*group_columns), [*group_columns, *self.table.keys]
        )

    def malformed(self) -> DataFrame:
        """Return the invalid rows as ``(reason, record)``, where ``record`` is the raw row as JSON."""
        validated = self.raw.selectExpr(
            f"{rejection_reason_expr(self.table)} AS reason",
            "to_json(struct(*)) AS record",
        )
        return validated.filter("reason IS NOT NULL")

    def beaten(self, deduplicated: DataFrame) -> DataFrame:
        """Return valid rows that conflict with the ``deduplicated`` row for their key, as ``(reason, record)``."""
        conflicts = self.accepted().subtract(
            deduplicated.selectExpr(*self.table.columns)
        )
        return conflicts.selectExpr(
            "'conflicting_key' AS reason", "to_json(struct(*)) AS record"
        )

    def reconcile(self, *group_columns: str) -> DataFrame:
        """Break down the raw row count into malformed rows, exact duplicates, key conflicts and loaded rows."""
        validated = self.raw.selectExpr(
            *group_columns,
            f"{rejection_reason_expr(self.table)} IS NULL AS usable",
            *self._columns(),
        )
        row_counts = aggregate(validated, validated.columns, copies="count(*)")
        key_counts = aggregate(
            row_counts,
            [*group_columns, "usable", *self.table.keys],
            copies="sum(copies)",
            variants="count(*)",
        )
        return aggregate(
            key_counts,
            group_columns,
            rows_read="sum(copies)",
            malformed="sum(IF(usable, 0, copies))",
            repeats="sum(IF(usable, copies - variants, 0))",
            conflicts="sum(IF(usable, variants - 1, 0))",
            loaded="count_if(usable)",
        )

    def _columns(self) -> list[str]:
        return [
            f"{conversion_expr(self.table, column)} AS {column}"
            for column in self.table.columns
        ]


@dataclass(frozen=True)
class Snapshot:
    """A full snapshot of the address classifier.

    ``raw`` returns a raw table by name: ``places``, ``streets``, ``houses``, ``abbreviations`` or ``replacements``.
    """

    raw: Callable[[str], DataFrame]

    def intake(self, table: Table) -> StagingTable:
        """Return the staged raw rows for a master table."""
        if table == OBJECTS:
            return StagingTable(
                table, union_places_and_streets(self.raw("places"), self.raw("streets"))
            )
        return StagingTable(
            table, self.raw("houses" if table == HOUSE_BLOCKS else table.name)
        )

    def master(self, table: Table) -> DataFrame:
        """Build a master table from this snapshot."""
        return self.intake(table).unique()

    def objects(self) -> DataFrame:
        return self.master(OBJECTS)

    def current_objects(self) -> DataFrame:
        return self.objects().filter(codes.IS_CURRENT)

    def blocks(self) -> DataFrame:
        return self.master(HOUSE_BLOCKS)
