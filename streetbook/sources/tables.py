"""Readers for a directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streetbook.filesystem import escape_glob
from streetbook.operators.masters import Snapshot

# Effective date of each release in the raw tables.
RELEASE_DATES = {1: "2024-01-01", 2: "2024-04-01", 3: "2024-07-01"}
RELEASES = tuple(RELEASE_DATES)

_POSTAL_COLUMNS_DDL = "postcode string, gninmb string, ocatd string"
SCHEMAS = {
    "raw_places": f"code string, obj_name string, socr string, {_POSTAL_COLUMNS_DDL}, centre string, release_no int",
    "raw_streets": f"code string, obj_name string, socr string, {_POSTAL_COLUMNS_DDL}, release_no int",
    "raw_houses": f"code string, house_list string, {_POSTAL_COLUMNS_DDL}, release_no int",
    "raw_abbreviations": "scname string, kod_t_st string, socrname string, release_no int",
    "raw_replacements": "oldcode string, newcode string, release_no int",
    "downloads": "download_id bigint, downloaded_at timestamp, hostname string, headers string",
    "archive_files": "file_id bigint, download_id bigint, folder string, file_name string, file_bytes binary",
    "text_dumps": "dump_id bigint, file_bytes binary",
    "fetches": "fetch_id bigint, feed string, hostname string, fetched_at timestamp, headers string",
    "load_log": "load_id bigint, feed string, lm string, hostname string",
    "address_entries": (
        "entry_id bigint, entered_at timestamp, region_code string, code string, house string, postcode string, "
        "typed_text string"
    ),
    "name_searches": "search_id bigint, searched_at timestamp, scope_code string, phrase string",
}


@dataclass(frozen=True)
class InputTables:
    """Reads the tables under ``folder`` with explicit schemas to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
        """Read the table as a file stream, in micro-batches of about ``max_bytes_per_trigger``."""
        # The file source treats a plain path as a directory; a glob pattern also matches a single-file table.
        pattern = f"{escape_glob(str(self.folder))}/{{{table}}}.parquet"
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(pattern)
        )

    def release(self, *release_numbers: int) -> Snapshot:
        """Return a snapshot of the raw rows of the given releases."""
        predicate = f"release_no IN ({', '.join(map(str, release_numbers))})"
        return Snapshot(lambda name: self.read(f"raw_{name}").filter(predicate))

    def newest_release(self, *raw_tables: str) -> int:
        """Return the latest release number that all non-empty ``raw_tables`` have reached, or 0 if all are empty."""
        max_releases = (
            self.read(f"raw_{name}").selectExpr("max(release_no)").first()[0]
            for name in raw_tables
        )
        return min(
            (release_no for release_no in max_releases if release_no is not None),
            default=0,
        )

    def latest(self) -> Snapshot:
        """Return the last release in ``RELEASES``, which the queries run against."""
        return self.release(RELEASES[-1])

    def previous(self) -> Snapshot:
        """Return the release before :meth:`latest`."""
        return self.release(RELEASES[-2])

    def every_release(self) -> Snapshot:
        """Return the raw rows of all releases, distinguished by ``release_no``."""
        return Snapshot(lambda name: self.read(f"raw_{name}"))

    def entries(self, *columns: str) -> DataFrame:
        """Select ``entry_id`` and ``columns`` from the address entries, deduplicating redelivered rows."""
        return self.read("address_entries").selectExpr("entry_id", *columns).distinct()

    def searches(self, *columns: str) -> DataFrame:
        """Select ``search_id`` and ``columns`` from the name searches, deduplicating redelivered rows."""
        return self.read("name_searches").selectExpr("search_id", *columns).distinct()
