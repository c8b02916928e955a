"""The sink for all loads: Parquet tables versioned in batch-numbered directories.

::

    <root>/<table>/<batch>/         full table snapshot as of that batch
    <root>/<table>/<batch>.added/   rows appended by that batch
    <root>/_complete/<batch>        empty commit marker, created once all tables are written

Readers ignore batches without a commit marker, so commits are atomic across tables and a failed job
leaves no visible output. Keyed tables are bucketed by their key: an upsert shuffles only the
incoming batch and rewrites existing buckets without a shuffle, and a read is a plain scan. Each
table supports one writer at a time. Operators don't depend on the store, so it can be replaced by a
table format that supports ``MERGE``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache, cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct
from pyspark.sql.types import StructType

from linkmail.links import Links
from linkmail.operators.keyed import MergeFunction, upsert_rows
from linkmail.schemas import LINK_TABLES, STORE_TABLES
from linkmail.session import apply_runtime_settings
from linkmail.sources.buckets import read_bucketed, write_bucketed
from linkmail.sources.files import Location, escape_glob
from linkmail.sources.tables import empty_table, read_table, table_path
from linkmail.workspace import run_concurrently

NATURAL_KEYS = {"tab": ["url"], "email": ["message_id"]}
# Searches filter on this column, so sorting each bucket by it enables Parquet data skipping.
SORT_COLUMNS = {"email": "date"}
# An upsert doubles a table's bucket count when the average bucket size exceeds this limit.
MAX_BUCKET_BYTES = 2 * 2**30

_RESET = "reset"
_ADDED = ".added"
_LAYOUT_FILE = "_layout.json"
# A compound key is stored as a single struct column, which makes key comparisons null-safe.
_COMPOUND_KEY = "_key"


@dataclass(frozen=True)
class Append:
    """Append rows. If ``key`` is set, rows must be unique on it and existing keys are skipped."""

    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Upsert one row per key using :func:`upsert_rows`. Only compound keys may contain nulls."""

    rows: DataFrame
    key: Sequence[str]
    combine: Mapping[str, MergeFunction] = field(default_factory=dict)


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    rows: DataFrame


Change = Append | Upsert | Replace


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata stored alongside the Parquet files in each batch directory."""

    schema: str
    key: Sequence[str] = ()
    buckets: int = 0
    last_id: int = 0
    # External path read instead of the snapshot directory, set by Store.from_tables.
    source: str | None = None

    @property
    def bucket_column(self) -> str:
        return self.key[0] if len(self.key) == 1 else _COMPOUND_KEY

    @property
    def stored_schema(self) -> str:
        if len(self.key) < 2:
            return self.schema
        struct_type = StructType.fromDDL(self.schema)
        return struct_type.add(
            _COMPOUND_KEY, StructType([struct_type[name] for name in self.key])
        ).toDDL()

    def rewritten(self, key: Sequence[str], buckets: int) -> _TableMetadata:
        return replace(self, key=list(key), buckets=buckets, source=None)

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the stored schema and repartition to match the table's buckets."""
        typed_df = rows.select(*_cast_columns(self.schema))
        if len(self.key) > 1:
            typed_df = typed_df.withColumn(_COMPOUND_KEY, struct(*self.key))
        return self.in_buckets(typed_df)

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, self.bucket_column) if self.key else rows


@dataclass
class _TableVersion:
    """A table as of a given batch: its latest full snapshot, if any, plus later appends."""

    spark: SparkSession
    home: Location
    folders: list[str]
    layout: _TableMetadata

    @cached_property
    def rows(self) -> DataFrame:
        spark, metadata = self.spark, self.layout
        if not self.folders:
            return empty_table(spark, metadata.schema)
        if not metadata.key:
            patterns = map(escape_glob, self._data_uris())
            return spark.read.schema(metadata.schema).parquet(*patterns)
        pattern = f"{self.home.pattern}/{{{','.join(self.folders)}}}"
        schema = metadata.stored_schema
        return read_bucketed(
            spark, pattern, schema, metadata.bucket_column, metadata.buckets
        )

    def buckets_needed(self, default_buckets: int) -> int:
        total_bytes = sum(
            Location(self.spark, uri).size_bytes() for uri in self._data_uris()
        )
        num_buckets = self.layout.buckets or default_buckets
        while total_bytes > num_buckets * MAX_BUCKET_BYTES:
            num_buckets *= 2
        return num_buckets

    def _data_uris(self) -> list[str]:
        base_uri, *appended_uris = (
            f"{self.home.uri}/{folder}" for folder in self.folders
        )
        return [self.layout.source or base_uri, *appended_uris]


class Store:
    """A versioned table store at ``root``. Each call sees all batches committed so far.

    ``buckets`` is the initial bucket count for newly bucketed tables. It defaults to the session's
    shuffle partition count or, if that is unset, its default parallelism.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        apply_runtime_settings(spark)
        self.spark = spark
        self.root = Location(spark, root)
        configured_buckets = buckets or spark.conf.get(
            "spark.sql.shuffle.partitions", None
        )
        self._buckets = int(configured_buckets or spark.sparkContext.defaultParallelism)
        self._opened: dict[str, _TableVersion] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, buckets: int | None = None
    ) -> Store:
        """Create a store with four empty tables. Use :meth:`reset` to clear an existing store."""
        store = cls._unused(spark, root, buckets)
        store.reset()
        return store

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        root: str,
        folder: str,
        names: Collection[str] = STORE_TABLES,
    ) -> Store:
        """Create a store from the named tables in ``folder``, reading them without copying."""
        store = cls._unused(spark, root, None)
        id_dfs = [
            read_table(spark, folder, n).select(lit(n).alias("name"), "id")
            for n in names
        ]
        last_ids = dict(
            reduce(DataFrame.union, id_dfs).groupBy("name").max("id").collect()
        )
        batch = store._new_batch(_RESET)
        for name in names:
            source_uri = Location(spark, table_path(folder, name)).uri
            metadata = _TableMetadata(
                STORE_TABLES[name], last_id=last_ids.get(name, 0), source=source_uri
            )
            _write_metadata(store.root / name / batch, metadata)
        store._complete(batch)
        return store

    @classmethod
    def _unused(cls, spark: SparkSession, root: str, buckets: int | None) -> Store:
        store = cls(spark, root, buckets)
        if store.exists():
            raise FileExistsError(f"There is a store at {store.root.uri} already.")
        return store

    def exists(self) -> bool:
        return bool(self._batches())

    def reset(self) -> None:
        """Logically truncate the four core tables, drop all others and reset stream progress."""
        self._complete(self._new_batch(_RESET))

    def times_committed(self, label: str) -> int:
        """Count the batches committed with ``label`` since the last reset."""
        return sum(_get_batch_label(batch) == label for batch in self._batches())

    def has(self, name: str) -> bool:
        return self._find(name, self._existing_batches()) is not None

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table. Later commits don't affect the result."""
        return self._get(name).rows.drop(_COMPOUND_KEY)

    def links(self) -> Links:
        """Read the three link tables as of the same committed batch."""
        batches = self._existing_batches()
        return Links(*(self._find(name, batches).rows for name in LINK_TABLES))

    def aligned(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Co-partition ``batch_df`` with a table, so joins on its key don't shuffle the table."""
        return self._get(name).layout.in_buckets(batch_df)

    def last_id(self, name: str) -> int:
        """Return the table's id high-water mark, so that ids of deleted rows aren't reused."""
        return self._get(name).layout.last_id

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint location for a stream. The location changes after a reset."""
        return f"{self.root.uri}/_streams/{self._existing_batches()[0]}/{name}"

    def commit(self, changes: Mapping[str, Change], label: str = "load") -> None:
        """Write the changed tables concurrently, then write the batch's commit marker."""
        batch = self._new_batch(label)
        write_tasks = (
            partial(self._apply, name, change, batch)
            for name, change in changes.items()
        )
        run_concurrently(self.spark, *write_tasks)
        self._complete(batch)

    def _apply(self, name: str, change: Change, batch: str) -> None:
        current_version = self._find(name, self._existing_batches())
        current_metadata = (
            current_version.layout
            if current_version
            else _TableMetadata(change.rows.schema.toNullable().toDDL())
        )
        if isinstance(change, Replace) or not (
            current_version and current_version.folders
        ):
            key = NATURAL_KEYS.get(name) or getattr(change, "key", current_metadata.key)
            metadata = current_metadata.rewritten(
                key, max(current_metadata.buckets, self._buckets)
            )
            output_df = metadata.arranged(change.rows)
        elif isinstance(change, Append):
            metadata, batch = current_metadata, batch + _ADDED
            output_df = metadata.arranged(change.rows)
            if change.key:
                output_df = output_df.join(
                    current_version.rows, metadata.bucket_column, "left_anti"
                )
        else:
            metadata = current_metadata.rewritten(
                change.key, current_version.buckets_needed(self._buckets)
            )
            existing_df = (
                current_version.rows
                if metadata == current_metadata
                else metadata.arranged(current_version.rows)
            )
            output_df = upsert_rows(
                existing_df,
                metadata.arranged(change.rows),
                metadata.bucket_column,
                change.combine,
            )
        self._write(name, output_df, self.root / f"{name}/{batch}", metadata)

    def _write(
        self, name: str, rows: DataFrame, folder: Location, metadata: _TableMetadata
    ) -> None:
        observation = Observation()
        if name in STORE_TABLES:
            last_id = greatest(F.max("id"), lit(metadata.last_id))
            rows = rows.observe(observation, last_id.alias("last_id"))
        if metadata.key:
            bucket_column = metadata.bucket_column
            write_bucketed(
                rows,
                folder.uri,
                bucket_column,
                metadata.buckets,
                SORT_COLUMNS.get(name, bucket_column),
            )
        else:
            rows.write.parquet(folder.uri)
        _write_metadata(
            folder,
            replace(metadata, **observation.get) if name in STORE_TABLES else metadata,
        )

    def _find(self, name: str, batches: list[str]) -> _TableVersion | None:
        committed_batches = set(batches)
        table_dir = self.root / name
        committed_folders = [
            f
            for f in table_dir.child_names()
            if f.removesuffix(_ADDED) in committed_batches
        ]
        snapshot_indices = [
            index
            for index, folder in enumerate(committed_folders)
            if not folder.endswith(_ADDED)
        ]
        folders = committed_folders[max(snapshot_indices, default=0) :]
        if not folders:
            schema = STORE_TABLES.get(name)
            return (
                _TableVersion(self.spark, table_dir, folders, _TableMetadata(schema))
                if schema
                else None
            )
        version = self._opened.get(name)
        if not version or version.folders != folders:
            metadata = _TableMetadata(
                **json.loads((table_dir / folders[-1] / _LAYOUT_FILE).read_text())
            )
            version = self._opened[name] = _TableVersion(
                self.spark, table_dir, folders, metadata
            )
        return version

    def _get(self, name: str) -> _TableVersion:
        if version := self._find(name, self._existing_batches()):
            return version
        raise KeyError(f"There is no table {name!r} in the store at {self.root.uri}.")

    def _batches(self) -> list[str]:
        """List the committed batches in order, starting with the last reset."""
        batches = (self.root / "_complete").child_names()
        reset_indices = [
            index
            for index, batch in enumerate(batches)
            if _get_batch_label(batch) == _RESET
        ]
        return batches[reset_indices[-1] :] if reset_indices else []

    def _existing_batches(self) -> list[str]:
        if batches := self._batches():
            return batches
        raise FileNotFoundError(f"There is no store at {self.root.uri}.")

    def _new_batch(self, label: str) -> str:
        """Return ``<number>-<attempt>-<label>``. The attempt id avoids clashes with failed runs."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(f"{label!r} must consist of letters, digits, '_' and '-'.")
        batch_number = max(
            (int(batch.split("-")[0]) + 1 for batch in self._batches()), default=0
        )
        return f"{batch_number:010d}-{uuid.uuid4().hex[:8]}-{label}"

    def _complete(self, batch: str) -> None:
        (self.root / f"_complete/{batch}").write_bytes(b"")


@cache
def _cast_columns(schema: str) -> tuple[Column, ...]:
    return tuple(
        col(column.name).cast(column.dataType) for column in StructType.fromDDL(schema)
    )


def _get_batch_label(batch: str) -> str:
    return batch.split("-", 2)[-1]


def _write_metadata(folder: Location, metadata: _TableMetadata) -> None:
    (folder / _LAYOUT_FILE).write_text(json.dumps(asdict(metadata)))
