"""A versioned Parquet store with atomic multi-table commits.

Every table write goes to a new directory, and a small manifest, written last, lists the directories that make up
a *version*. Readers follow the latest manifest, so they never see an in-progress or aborted load.
Data files are immutable, and earlier versions stay readable until their directories are deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streetbook.filesystem import FileSystem
from streetbook.operators.branches import range_partition_by_code
from streetbook.operators.changes import Patch
from streetbook.operators.relational import anti_join, union_all
from streetbook.runtime import run_concurrently, scratch_dir, write_measured

# Column that holds the batch number of appended rows, starting at 1 for each table.
BATCH_NO = "store_batch_no"

_MAX_PARTS = 16


class ConcurrentUpdateError(RuntimeError):
    """Raised on a conflict with a concurrent writer. Nothing was committed."""


class _Part(NamedTuple):
    """A data directory holding the appended batches from ``first_batch`` through ``last_batch``."""

    folder: str
    rows: int
    first_batch: int = 0
    last_batch: int = 0


@dataclass(frozen=True)
class _TableManifest:
    """A table's manifest entry: its base ``parts`` and an optional merge-on-read ``overlay`` of later patches."""

    schema: dict[str, Any]
    parts: Sequence[_Part]
    batches: int = 0
    overlay: str | None = None
    overlay_keys: Sequence[str] = ()
    overlay_rows_written: int = 0
    patched_rows: int | None = None

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> _TableManifest:
        return cls(**entry | {"parts": [_Part(*part) for part in entry["parts"]]})

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


def _estimated_size_expr(rows: DataFrame) -> str:
    """Build an aggregate that estimates in-memory size: 8 bytes per value, plus string, binary and array data."""
    string_sizes = [
        f"octet_length(`{name}`)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"16L * array_size(`{name}`)"
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    sizes = [
        f"{8 * len(rows.columns)}L",
        *(f"coalesce({size}, 0)" for size in string_sizes + array_sizes),
    ]
    return f"coalesce(sum({' + '.join(sizes)}), 0)"


class StoreVersion:
    """A snapshot of a store's tables, plus the ``marks`` in which jobs checkpoint their progress."""

    def __init__(self, store: Store, version: int, manifest: dict[str, Any]) -> None:
        self.store = store
        self.spark = store.spark
        self.number = version
        self.marks: dict[str, Any] = manifest["marks"]
        self._tables = {
            name: _TableManifest.from_json(entry)
            for name, entry in manifest["tables"].items()
        }
        self._exports: dict[str, str] = manifest["exports"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def exports(self) -> dict[str, str]:
        """Map each export name to its directory."""
        return {
            name: f"{self.store.root}/{folder}"
            for name, folder in self._exports.items()
        }

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def folders(self) -> set[str]:
        """Return the directories referenced by this version, relative to the store root."""
        parts = {part.folder for entry in self._tables.values() for part in entry.parts}
        overlays = {entry.overlay for entry in self._tables.values() if entry.overlay}
        return parts | overlays | set(self._exports.values())

    def read(self, name: str) -> DataFrame:
        """Read a table with its patches applied."""
        if name not in self:
            raise KeyError(
                f"edition {self.number} of {self.store.root} has no table {name}"
            )
        entry = self._tables[name]
        base_df = self._scan(entry, entry.parts)
        if entry.overlay is None:
            return base_df
        overlay_df = self._overlay(entry)
        patch = Patch(
            entry.overlay_keys,
            overlay_df.filter("evicts"),
            overlay_df.filter("NOT evicts").drop("evicts"),
        )
        return patch.apply(base_df)

    def count(self, name: str) -> int:
        """Return a table's row count, or 0 if it is missing. A count computed in a transaction is committed with it."""
        entry = self._tables.get(name)
        if entry is None or entry.overlay is None:
            return entry.rows if entry else 0
        if entry.patched_rows is None:
            self._tables[name] = entry = replace(
                entry, patched_rows=self.read(name).count()
            )
        return entry.patched_rows

    def _scan(
        self, entry: _TableManifest, parts: Sequence[_Part], numbered: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        reader = self.spark.read.schema(
            schema.add(BATCH_NO, "long") if numbered else schema
        )
        return reader.parquet(*(f"{self.store.root}/{part.folder}" for part in parts))

    def _overlay(self, entry: _TableManifest) -> DataFrame:
        schema = StructType.fromJson(entry.schema).add("evicts", "boolean")
        return self.spark.read.schema(schema).parquet(
            f"{self.store.root}/{entry.overlay}"
        )


class Transaction(StoreVersion):
    """The next, uncommitted version of a store. Threads may write different tables concurrently."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, and return them as stored.

        A table with a ``code`` column that needs several files is range-partitioned by code. One task sorts each
        range, so ranges are sized by uncompressed bytes, which can be many times the size on disk.
        """
        size_aggregate = (
            {"unpacked": _estimated_size_expr(rows)} if "code" in rows.columns else {}
        )
        folder, metrics = self._write(name, rows, **size_aggregate)
        self._tables[name] = _TableManifest(
            rows.schema.jsonValue(), [_Part(folder, metrics["rows"])]
        )
        if (
            size_aggregate
            and self.store.files.size(f"{self.store.root}/{folder}")
            >= self.store.file_bytes
        ):
            num_files = 1 + metrics["unpacked"] // self.store.file_bytes
            sorted_folder, _ = self._write(
                name, range_partition_by_code(self.read(name), num_files)
            )
            self._tables[name] = _TableManifest(
                rows.schema.jsonValue(), [_Part(sorted_folder, metrics["rows"])]
            )
            self.store.free([f"{self.store.root}/{folder}"])
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to an append-only table, and return them as stored. New columns are added to the schema.

        Small earlier batches are periodically compacted to limit the number of directories per table.
        """
        return self.append_measured(name, rows)[0]

    def append_measured(
        self, name: str, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`append`, but also return the row count (``rows``) and aggregates observed during the write."""
        entry = self._tables.get(name, _TableManifest(StructType().jsonValue(), []))
        if entry.overlay is not None:
            raise ValueError(f"{name} is a patched table and can't be appended to")
        parts = self._compacted(name, entry)
        batch_no = entry.batches + 1
        folder, metrics = self._write(
            name, rows.selectExpr("*", f"{batch_no}L AS {BATCH_NO}"), **aggregates
        )
        old_schema = StructType.fromJson(entry.schema)
        new_part = _Part(folder, metrics["rows"], batch_no, batch_no)
        schema = StructType(
            [
                *old_schema,
                *(field for field in rows.schema if field.name not in old_schema.names),
            ]
        )
        self._tables[name] = _TableManifest(
            schema.jsonValue(), [*parts, new_part], batch_no
        )
        return self._scan(self._tables[name], [new_part]), metrics

    def patch(
        self, name: str, patch: Patch, evicted: int | DataFrame | None = None
    ) -> None:
        """Upsert or delete rows by key without rewriting the rest of the table.

        Patches accumulate in the overlay. Once the total rows written to overlays reach the base row count, the
        table is rewritten instead, which bounds both write amplification and the read-time anti join. Passing the
        replaced or deleted rows, or their count, as ``evicted`` avoids a full table count later.
        """
        entry = self._tables.get(name)
        if entry is None:
            self.replace(name, patch.rows)
            return
        if entry.overlay_rows_written >= entry.rows or list(entry.overlay_keys) not in (
            [],
            list(patch.keys),
        ):
            self.replace(name, patch.apply(self.read(name)))
            return
        overlay_dfs = [
            patch.rows.selectExpr("*", "false AS evicts", "true AS is_added"),
            patch.touched.selectExpr("*", "true AS evicts"),
        ]
        if entry.overlay is not None:
            overlay_dfs.append(
                anti_join(self._overlay(entry), patch.touched, patch.keys)
            )
        (folder, metrics), evicted = run_concurrently(
            self.spark,
            lambda: self._write(name, union_all(overlay_dfs), added="count(is_added)"),
            lambda: evicted.count() if isinstance(evicted, DataFrame) else evicted,
        )
        self._tables[name] = replace(
            entry,
            overlay=folder,
            overlay_keys=patch.keys,
            overlay_rows_written=entry.overlay_rows_written + metrics["rows"],
            patched_rows=(
                None
                if evicted is None
                else self.count(name) + metrics["added"] - evicted
            ),
        )

    def replace_export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new directory, which replaces any previous export of the same name."""
        folder = self._new_folder(name)
        write_fn(f"{self.store.root}/{folder}")
        self._exports[name] = folder

    def consume(self, name: str, consumer: str) -> DataFrame | None:
        """Return the consumer's unread batches with ``BATCH_NO``, or None. Its new offset is persisted on commit."""
        entry = self._tables.get(name)
        offset = self._batches_read(name, consumer)
        if entry is None or entry.batches == offset:
            return None
        self.marks[f"{name} read by {consumer}"] = entry.batches
        unread_parts = [part for part in entry.parts if part.last_batch > offset]
        return self._scan(entry, unread_parts, numbered=True).filter(
            f"{BATCH_NO} > {offset}"
        )

    def drain(self, name: str, consumers: Sequence[str]) -> None:
        """Drop the batches of a table that all ``consumers`` have read."""
        entry = self._tables.get(name)
        if entry is None:
            return
        min_offset = min(
            (self._batches_read(name, consumer) for consumer in consumers),
            default=entry.batches,
        )
        parts = [part for part in entry.parts if part.last_batch > min_offset]
        if parts and parts[0].first_batch <= min_offset:
            unread_df = self._scan(entry, parts[:1], numbered=True).filter(
                f"{BATCH_NO} > {min_offset}"
            )
            folder, metrics = self._write(name, unread_df)
            parts[0] = _Part(
                folder, metrics["rows"], min_offset + 1, parts[0].last_batch
            )
        self._tables[name] = replace(entry, parts=parts)

    def publish(self) -> None:
        """Commit the transaction, making all its writes visible atomically."""
        tables = {name: asdict(entry) for name, entry in self._tables.items()}
        manifest = json.dumps(
            {"marks": self.marks, "tables": tables, "exports": self._exports}
        )
        self.store.add_edition(self.number, manifest)

    def _batches_read(self, name: str, consumer: str) -> int:
        return self.marks.get(f"{name} read by {consumer}", 0)

    def _compacted(self, name: str, entry: _TableManifest) -> Sequence[_Part]:
        """At the part limit, compact the newest parts, stopping at one that is over twice their combined size."""
        if len(entry.parts) < _MAX_PARTS:
            return entry.parts
        retained = list(entry.parts[:-2])
        to_compact = list(entry.parts[-2:])
        while retained and retained[-1].rows <= 2 * sum(
            part.rows for part in to_compact
        ):
            to_compact.insert(0, retained.pop())
        folder, metrics = self._write(
            name, self._scan(entry, to_compact, numbered=True).hint("rebalance")
        )
        return [
            *retained,
            _Part(
                folder,
                metrics["rows"],
                to_compact[0].first_batch,
                to_compact[-1].last_batch,
            ),
        ]

    def _new_folder(self, name: str) -> str:
        return self.store.new_folder(
            f"{self.number:08d}-{re.sub('[^A-Za-z0-9]', '_', name)[:64]}"
        )

    def _write(
        self, name: str, rows: DataFrame, **aggregates: str
    ) -> tuple[str, dict[str, Any]]:
        folder = self._new_folder(name)
        return folder, write_measured(rows, f"{self.store.root}/{folder}", **aggregates)


class Store:
    """A single-writer table store with versions numbered from 1. Its root directory is created on first write.

    If ``keep`` is set, each commit deletes files written by this instance that the latest ``keep`` versions don't use.
    A table of ``file_bytes`` or more is split into files of about that size before compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keep: int | None = None,
        file_bytes: int = 128 << 20,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.keep = keep
        self.file_bytes = file_bytes
        self._made: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, keep: int | None = None) -> Store:
        """Create an empty temporary store that is deleted when the application exits."""
        return cls(spark, scratch_dir(spark, "store"), keep)

    def edition(self, version: int | None = None) -> StoreVersion:
        """Return the given version, by default the latest. Version 0 is the empty store."""
        version = self._newest() if version is None else version
        return StoreVersion(self, version, self._manifest(version))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest version. Use :meth:`edition` for consistent reads across tables."""
        return self.edition().read(name)

    def draft(self) -> Transaction:
        """Begin a transaction based on the latest version."""
        latest = self._newest()
        return Transaction(self, latest + 1, self._manifest(latest))

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        txn = self.draft()
        yield txn
        txn.publish()

    def unused_folders(self, keep: int) -> list[str]:
        """List data directories to vacuum: those unused by the latest ``keep`` versions or an open transaction."""
        latest = self._newest()
        recent_versions = range(max(latest - max(keep, 1), 0) + 1, latest + 1)
        retained_versions = [
            version
            for version in recent_versions
            if self.files.exists(self._manifest_path(version))
        ]
        referenced = set().union(
            *(self.edition(version).folders() for version in retained_versions)
        )
        candidates = [
            name
            for name in self.files.list_names(f"{self.root}/data")
            if int(name.split("-")[0]) <= latest
        ]
        return [
            f"{self.root}/data/{name}"
            for name in candidates
            if f"data/{name}" not in referenced
        ]

    def new_folder(self, prefix: str) -> str:
        """Allocate a unique data directory path for a transaction, relative to the store root."""
        folder = f"data/{prefix}-{uuid.uuid4().hex}"
        self._made.add(f"{self.root}/{folder}")
        return folder

    def add_edition(self, version: int, manifest: str) -> None:
        """Commit a manifest as ``version``, or raise if another writer has already committed that version."""
        try:
            if self._newest() >= version:
                raise FileExistsError(version)
            self.files.create(self._manifest_path(version), manifest.encode())
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"edition {version} of {self.root} exists already"
            ) from error
        self._made.add(self._manifest_path(version))
        if self.keep:
            self.free(
                [
                    self._manifest_path(version - self.keep),
                    *self.unused_folders(self.keep),
                ]
            )

    def free(self, paths: Sequence[str]) -> None:
        """Delete the given paths if this instance created them. Files from earlier runs need separate cleanup."""
        for path in self._made.intersection(paths):
            self.files.delete(path)
            self._made.remove(path)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/editions/{version:08d}.json"

    def _manifest(self, version: int) -> dict[str, Any]:
        if not version:
            return {"marks": {}, "tables": {}, "exports": {}}
        return json.loads(self.files.read_text(self._manifest_path(version)))

    def _newest(self) -> int:
        return int(
            (
                self.files.last_name(f"{self.root}/editions", ".json") or "0"
            ).removesuffix(".json")
        )
