"""Individual load steps exposed as standalone queries for tracing the lineage of a stored row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.functions import codes, text
from streetbook.functions import houses as notation
from streetbook.functions.codepages import DOS_ENCODING, code_pages, decode
from streetbook.jobs.publishing import publish
from streetbook.operators import changes, houses
from streetbook.operators.deliveries import USED_FIELDS
from streetbook.operators.hierarchy import find_nearest_postcode
from streetbook.operators.keywords import build_keyword_index
from streetbook.operators.masters import union_places_and_streets
from streetbook.operators.relational import (
    conform_to_schema,
    semi_join,
    anti_join,
    deduplicate_by_key,
)
from streetbook.operators.rendering import join_lists
from streetbook.runtime import materialize
from streetbook.schema import (
    ABBREVIATIONS,
    HOUSE_BLOCKS,
    HOUSE_INDEX,
    OBJECTS,
    REPLACEMENTS,
    Table,
)
from streetbook.sinks.database import configured_database
from streetbook.sinks.store import Store
from streetbook.sources import dbase, delimited
from streetbook.sources.tables import RELEASES, InputTables


def _read_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return union_places_and_streets(
        tables.read("raw_places"), tables.read("raw_streets")
    )


def _read_latest_master(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return InputTables(spark, data_dir).latest().master(table)


def _read_previous_master(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return InputTables(spark, data_dir).previous().master(table)


def _diff_latest_release(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return changes.diff(
        _read_previous_master(spark, data_dir, table),
        _read_latest_master(spark, data_dir, table),
        table.keys,
    )


def _read_master_by_release(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return (
        InputTables(spark, data_dir).every_release().intake(table).unique("release_no")
    )


# Reading files


def discovered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered dBASE files without reading their contents."""
    dbase_files = dbase.discover(InputTables(spark, data_dir).read("archive_files"))
    return dbase_files.selectExpr("file_id", "download_id", "folder", "table_name")


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-deleted records from all valid files, with a column for each field used by the load."""
    slices = dbase.slice_files(InputTables(spark, data_dir).read("archive_files"))
    return dbase.decode_slices(slices, {field.lower(): field for field in USED_FIELDS})


def decoded_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each dump to Unicode text."""
    dumps = InputTables(spark, data_dir).read("text_dumps")
    with code_pages(spark):
        return dumps.selectExpr(
            "dump_id", f"{decode('file_bytes', DOS_ENCODING)} AS text"
        )


def rejoined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of each dump, rejoining broken lines and removing tabs."""
    return delimited.read_lines(InputTables(spark, data_dir).read("text_dumps"))


# Converting raw rows


def places_and_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw places and streets."""
    return _read_raw_objects(spark, data_dir)


def code_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw object code into its body and status."""
    body = codes.strip_status("code")
    status = codes.status("code")
    valid_objects = _read_raw_objects(spark, data_dir).filter("length(code) >= 2")
    return valid_objects.selectExpr(
        "release_no", "code AS raw_code", f"{body} AS body", f"{status} AS status"
    )


def canonical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the canonical form, depth and parent of each raw object code."""
    object_codes = _read_raw_objects(spark, data_dir).selectExpr(
        "release_no", "code AS raw_code", f"{codes.object_code('code')} AS code"
    )
    return object_codes.selectExpr(
        "*", f"{codes.depth('code')} AS depth", f"{codes.parent('code')} AS parent_code"
    )


def house_code_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw house code into its street part and block number."""
    street = codes.street_part("code")
    block_no = codes.block_number("code")
    raw_houses = InputTables(spark, data_dir).read("raw_houses")
    return raw_houses.selectExpr(
        "release_no",
        "code AS raw_code",
        f"{street} AS street_part",
        f"{block_no} AS code_ext",
    )


def postal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw block's postcode, tax office and territory, converting blanks to null."""
    postal_exprs = (
        f"{text.blank_to_null(column)} AS {column}"
        for column in ("postcode", "gninmb", "ocatd")
    )
    return (
        InputTables(spark, data_dir)
        .read("raw_houses")
        .selectExpr("release_no", "code", *postal_exprs)
    )


def converted_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw places and streets with columns renamed and cast, before deduplication."""
    return (
        InputTables(spark, data_dir)
        .every_release()
        .intake(OBJECTS)
        .accepted("release_no")
    )


def staged_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the string-typed raw places to the objects schema without normalizing their values."""
    places = (
        InputTables(spark, data_dir)
        .read("raw_places")
        .filter(f"{text.to_smallint('centre')} IS NOT NULL")
    )
    column_mapping = {
        "socr": "abbr",
        "postcode": "idx",
        "gninmb": "ifns",
        "ocatd": "ocato",
        "centre": "lvl",
    }
    return conform_to_schema(
        places.withColumnsRenamed(column_mapping).selectExpr(
            "*", f"{codes.status('code')} AS status"
        ),
        OBJECTS,
    )


def distinct_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct replacement pairs across all releases."""
    return InputTables(spark, data_dir).every_release().master(REPLACEMENTS)


def leading_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest release's objects by code, keeping the row with the lowest status."""
    return deduplicate_by_key(
        InputTables(spark, data_dir).latest().intake(OBJECTS).accepted(), ["code"]
    )


def objects_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects in each release."""
    return _read_master_by_release(spark, data_dir, OBJECTS)


def abbreviations_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object type abbreviations in each release."""
    return _read_master_by_release(spark, data_dir, ABBREVIATIONS)


def blocks_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the house blocks in each release."""
    return _read_master_by_release(spark, data_dir, HOUSE_BLOCKS)


def replacements_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replacement pairs in each release."""
    return _read_master_by_release(spark, data_dir, REPLACEMENTS)


# Comparing the latest release with the previous one


def removed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects deleted in the latest release."""
    return changes.select_row_images(
        _diff_latest_release(spark, data_dir, OBJECTS).filter("action = 'delete'"),
        "before",
    )


def updated_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new values of the objects updated in the latest release."""
    return changes.select_row_images(
        _diff_latest_release(spark, data_dir, OBJECTS).filter("action = 'update'"),
        "after",
    )


def added_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects inserted in the latest release."""
    return changes.select_row_images(
        _diff_latest_release(spark, data_dir, OBJECTS).filter("action = 'insert'"),
        "after",
    )


def differing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the changed columns of each updated object. The comparison is null-safe; null and blank are distinct."""
    flags = (
        f"NOT before.{column} <=> after.{column} AS {column}_differs"
        for column in OBJECTS.payload
    )
    return (
        _diff_latest_release(spark, data_dir, OBJECTS)
        .filter("action = 'update'")
        .selectExpr(*OBJECTS.keys, *flags)
    )


def block_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after images of the changed blocks, one row per image."""
    block_changes = _diff_latest_release(spark, data_dir, HOUSE_BLOCKS)
    before, after = (
        changes.select_row_images(block_changes, side).selectExpr(
            f"'{side}' AS side", "*"
        )
        for side in ("before", "after")
    )
    return before.unionByName(after)


def net_object_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net object changes between the first and latest releases."""
    initial_objects = InputTables(spark, data_dir).release(RELEASES[0]).objects()
    return changes.flatten_images(
        changes.diff(
            initial_objects, _read_latest_master(spark, data_dir, OBJECTS), OBJECTS.keys
        ),
        OBJECTS,
    )


def touched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes with at least one changed block."""
    return changes.get_changed_keys(
        _diff_latest_release(spark, data_dir, HOUSE_BLOCKS), ["code"]
    )


def blocks_to_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all blocks, including unchanged ones, for the codes with at least one changed block."""
    return semi_join(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS),
        touched_codes(spark, data_dir),
        ["code"],
    )


def keywords_carried_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous keyword index rows for unchanged objects."""
    index = build_keyword_index(_read_previous_master(spark, data_dir, OBJECTS))
    return anti_join(
        index, _diff_latest_release(spark, data_dir, OBJECTS), OBJECTS.keys
    )


def _replay_latest_changes(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    patch = changes.build_forward_patch(
        materialize(_diff_latest_release(spark, data_dir, table)), table.keys
    )
    return patch.apply(_read_previous_master(spark, data_dir, table))


def replayed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest changes to the previous blocks. The result must equal the latest blocks."""
    return _replay_latest_changes(spark, data_dir, HOUSE_BLOCKS)


def replayed_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest changes to the previous replacement pairs. The result must equal the latest pairs."""
    return _replay_latest_changes(spark, data_dir, REPLACEMENTS)


# Indexing names


def name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each object's name into one row per word, with its 1-based position."""
    objects = _read_latest_master(spark, data_dir, OBJECTS)
    words = objects.selectExpr(
        *OBJECTS.keys, f"posexplode({text.words('obj_name')}) AS (position, word)"
    )
    return words.selectExpr(*OBJECTS.keys, "position + 1 AS word_no", "word")


def unstored_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword index without using a store."""
    return build_keyword_index(_read_latest_master(spark, data_dir, OBJECTS))


# Indexing houses


def house_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each block's house list into tokens."""
    return houses.explode_house_lists(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS).selectExpr(
            *HOUSE_BLOCKS.keys, "house_list"
        )
    )


def classified_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each token and, for a range, extract its first number and upper bound."""
    tokens = houses.parse_house_tokens(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS)
    )
    return tokens.selectExpr(
        *HOUSE_BLOCKS.keys, "token_no", "token", "kind", "first_no", "last_no"
    )


def named_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-house tokens with their parsed house numbers."""
    tokens = houses.parse_house_tokens(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS)
    ).filter(notation.is_single_house("kind"))
    return tokens.selectExpr(
        *HOUSE_BLOCKS.keys, "token_no", "token", "literal AS house"
    )


def base_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the base number of each individually listed house."""
    return named_houses(spark, data_dir).selectExpr(
        "* EXCEPT (token)", f"{notation.base_number('house')} AS base"
    )


def range_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each range into individual houses."""
    listings = houses.expand_house_listings(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS)
    )
    return listings.filter("NOT is_literal").selectExpr(
        *HOUSE_BLOCKS.keys, "token_no", "house"
    )


def best_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority listing for each house, before missing postcodes are filled."""
    house_sets = houses.resolve_overlaps(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS)
    )
    return houses.explode_house_sets(house_sets).selectExpr(
        "code", "house", "is_literal", "idx", "ifns", "ocato"
    )


def preferred_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's listing with the highest postcode (nulls last), ranking literals and ranges equally."""
    house_sets = houses.deduplicate_listings(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS),
        houses.LISTING_PRIORITY_ORDER,
    )
    return houses.explode_house_sets(house_sets).selectExpr(
        "code", "house", "idx", "ifns", "ocato"
    )


def base_house_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the base house's postcode for each suffixed house, such as ``5А``, listed without one."""
    house_sets = houses.resolve_overlaps(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS)
    )
    return houses.explode_house_sets(
        house_sets.filter("suffix != '' AND idx IS NULL")
    ).selectExpr("code", "house", "base_idx")


def inheritable_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inheritable postcode and its source object for each code that has a block with no postcode."""
    blocks_without_postcode = _read_latest_master(spark, data_dir, HOUSE_BLOCKS).filter(
        "idx IS NULL"
    )
    return find_nearest_postcode(
        blocks_without_postcode, _read_latest_master(spark, data_dir, OBJECTS)
    )


def filled_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled postcode and its origin for each house listed without one."""
    resolved_houses = houses.resolve_houses(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS),
        _read_latest_master(spark, data_dir, OBJECTS),
    )
    return resolved_houses.filter("origin != 'own'").selectExpr(
        "code", "house", "idx", "origin"
    )


def grouped_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group houses by code, postcode, tax office and territory, sorted lexically, before postcodes are filled."""
    house_sets = houses.resolve_overlaps(
        _read_latest_master(spark, data_dir, HOUSE_BLOCKS)
    )
    return join_lists(houses.collect_houses(house_sets, HOUSE_INDEX.keys))


def unstored_house_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the house index without using a store."""
    return join_lists(
        houses.build_house_index(
            _read_latest_master(spark, data_dir, HOUSE_BLOCKS),
            _read_latest_master(spark, data_dir, OBJECTS),
        )
    )


# Writing


def overwritten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the previous objects to a store, overwrite them with the latest objects, and read the table back."""
    store = Store.scratch(spark)
    for read_master in (_read_previous_master, _read_latest_master):
        with store.update() as transaction:
            transaction.replace(OBJECTS.name, read_master(spark, data_dir, OBJECTS))
    return store.read(OBJECTS.name)


def appended_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each release's replacement pairs to an archive table and read it back."""
    store = Store.scratch(spark)
    for release in RELEASES:
        with store.update() as transaction:
            transaction.append(
                "archive",
                _read_master_by_release(spark, data_dir, REPLACEMENTS).filter(
                    f"release_no = {release}"
                ),
            )
    return store.read("archive")


def objects_through_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the latest objects through a relational database."""
    with configured_database(spark) as database:
        return materialize(
            publish(database, {OBJECTS: _read_latest_master(spark, data_dir, OBJECTS)})[
                OBJECTS
            ]
        )
