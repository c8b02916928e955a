"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from linkmail.sources.buckets import read_bucketed, write_bucketed
from linkmail.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 4 * 2**20

_scoped_folders: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="linkmail-"))
    return context.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder(Location):
    """A new, empty temporary folder. This library never deletes anything else.

    The folder is deleted when the enclosing :func:`scratch_scope` exits. If there is no scope or
    ``lasting`` is true, it is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, lasting: bool = False):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self.make_folder()
        self._fs.deleteOnExit(self._path)
        if not lasting and (scope := _scoped_folders.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this block on exit. Required for long-running jobs."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's scratch scope and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), s)
            for s in steps
        ]
    return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. It also enables
    column pruning on later reads and gives the planner an accurate size for join selection.
    """
    spark = rows.sparkSession
    table = ScratchFolder(spark) / "rows"
    rows.write.parquet(table.uri)
    return spark.read.schema(rows.schema).parquet(table.pattern)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=count("*"))
    return materialized_df, metrics["rows"]


def materialize_distinct(rows: DataFrame, bucket_by: str) -> DataFrame:
    """Deduplicate ``rows`` and materialize them bucketed by ``bucket_by``, using a single shuffle.

    Later joins and aggregations on that column don't need to shuffle the result again.
    """
    spark = rows.sparkSession
    table = ScratchFolder(spark) / "rows"
    num_buckets = get_shuffle_partitions(spark)
    distinct_df = rows.repartition(num_buckets, bucket_by).distinct()
    write_bucketed(distinct_df, table.uri, bucket_by, num_buckets, sort_by=bucket_by)
    return read_bucketed(
        spark, table.pattern, rows.schema.toNullable().toDDL(), bucket_by, num_buckets
    )


def prepare_for_join(rows: DataFrame, partner: DataFrame) -> DataFrame:
    """Materialize derived ``rows`` before a join, unless ``partner`` is small enough to broadcast.

    Spark can't estimate the size of a filtered or aggregated input, so it starts shuffling
    ``partner`` before the size is known. It also can't split a skewed join key when one side is
    an aggregate on that key. Materializing solves both problems: ``rows`` is broadcast if its
    actual size allows, and otherwise goes through a plain shuffle join whose skewed partitions
    adaptive query execution can split.
    """
    return rows if can_broadcast(partner) else materialize(rows)


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return _parse_byte_size(threshold) >= 0 and _estimate_size_bytes(
        rows
    ) <= _parse_byte_size(threshold)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of rules or requests if its estimated size is small."""
    is_small = _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    return broadcast(lookup_df) if is_small else lookup_df


def _estimate_size_bytes(rows: DataFrame) -> float:
    [(plan,)] = rows.sparkSession.sql("EXPLAIN COST TABLE {rows}", rows=rows).collect()
    return _parse_byte_size(re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)[1])


def _parse_byte_size(size: str) -> float:
    """Convert a size from a Spark config or plan, such as ``256k`` or ``1.5 MiB``, to bytes."""
    amount, unit = re.match(r"\s*([-+.\de]+)\s*([kmgtpe]?)", size.lower()).groups()
    return float(amount) * 1024 ** " kmgtpe".index(unit or " ")
