"""Impact analysis of the latest release for consumers of the previous release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.operators import postal, replacements
from streetbook.operators.changes import diff
from streetbook.operators.entries import normalise_entries
from streetbook.operators.hierarchy import find_codes_with_changed_inheritance
from streetbook.operators.houses import get_rebuild_causes, resolve_sets
from streetbook.operators.relational import semi_join
from streetbook.runtime import materialize, materialize_all
from streetbook.schema import HOUSE_BLOCKS, OBJECTS, REPLACEMENTS
from streetbook.sources.tables import InputTables


def _get_affected_house_sets(
    tables: InputTables, only_inherited: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the house sets of the affected codes in the previous and latest releases.

    A code is affected if its blocks or inherited postcode changed; ``only_inherited`` excludes those with block changes.
    """
    previous = tables.previous()
    latest = tables.latest()
    old_blocks, old_objects, new_blocks, new_objects = materialize_all(
        previous.blocks(), previous.objects(), latest.blocks(), latest.objects()
    )
    object_changes = materialize(
        diff(old_objects, new_objects, OBJECTS.keys).selectExpr("*", "1 AS merge_no")
    )
    inherited_changes = find_codes_with_changed_inheritance(
        new_blocks, new_objects, object_changes, "merge_no"
    )
    causes = get_rebuild_causes(
        diff(old_blocks, new_blocks, HOUSE_BLOCKS.keys), inherited_changes
    )
    affected_codes = materialize(
        causes.filter("cause = 'ancestor'") if only_inherited else causes
    )
    old_sets = resolve_sets(
        semi_join(old_blocks, affected_codes, ["code"]), old_objects
    )
    new_sets = resolve_sets(
        semi_join(new_blocks, affected_codes, ["code"]), new_objects
    )
    return old_sets, new_sets


def house_postcode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the houses that were added, removed or assigned a different postcode, for updating mailing addresses."""
    return postal.diff_postcodes(
        *_get_affected_house_sets(InputTables(spark, data_dir), only_inherited=False)
    )


def stale_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the houses left with a stale inherited postcode when the house index is refreshed without cascading.

    Such a refresh rebuilds the codes whose blocks changed, so only rows that were not rebuilt can be stale.
    """
    return postal.stale_houses(
        *_get_affected_house_sets(InputTables(spark, data_dir), only_inherited=True)
    )


def unmapped_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes retired without a replacement and count the address entries that reference them."""
    tables = InputTables(spark, data_dir)
    latest = tables.latest()
    return replacements.find_unmapped_removals(
        tables.previous().current_objects(),
        latest.objects(),
        latest.master(REPLACEMENTS),
        normalise_entries(tables.entries("code")),
    )


def inferred_recodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect places and streets that were assigned a new code, whether or not the publisher lists the replacement."""
    tables = InputTables(spark, data_dir)
    old_objects = tables.previous().current_objects()
    latest = tables.latest()
    return replacements.infer_recodings(
        old_objects, latest.current_objects(), latest.master(REPLACEMENTS)
    )
