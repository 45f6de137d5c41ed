"""Schemas of the stored tables.

``idx`` is a postcode, ``ifns`` a tax office and ``ocato`` an administrative territory. ``status`` indicates whether
an object's row is active, ``abbr`` is its abbreviated type, and an object's ``lvl`` is its rank as an administrative
centre. An abbreviation's ``lvl`` is its type number.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: its name, DDL schema (``name type, ...``) and primary key columns."""

    name: str
    ddl: str
    keys: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def payload(self) -> list[str]:
        return [column for column in self.types if column not in self.keys]


OBJECTS = Table(
    "objects",
    "code string, status string, obj_name string, abbr string, idx string, ifns string, ocato string, lvl smallint",
    ("code", "status"),
)
ABBREVIATIONS = Table(
    "abbreviations", "code string, lvl smallint, type_name string", ("code", "lvl")
)
REPLACEMENTS = Table(
    "replacements", "old_code string, new_code string", ("old_code", "new_code")
)
HOUSE_BLOCKS = Table(
    "house_blocks",
    "code string, code_ext string, house_list string, idx string, ifns string, ocato string",
    ("code", "code_ext"),
)
KEYWORD_INDEX = Table(
    "keyword_index",
    "code string, status string, keyword string",
    ("code", "status", "keyword"),
)
HOUSE_INDEX = Table(
    "house_index",
    "code string, idx string, ifns string, ocato string, houses array<string>",
    ("code", "idx", "ifns", "ocato"),
)

MASTER_TABLES = (OBJECTS, ABBREVIATIONS, REPLACEMENTS, HOUSE_BLOCKS)
INDEX_TABLES = (KEYWORD_INDEX, HOUSE_INDEX)
PUBLISHED_TABLES = MASTER_TABLES + INDEX_TABLES
