"""Run vectorised Python inside Spark tasks, in batches of a few megabytes of text."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import linkmail
from linkmail.llm.arrays import iter_slices_by_size
from linkmail.session import apply_runtime_settings
from linkmail.workspace import ScratchFolder

# Intermediate arrays are tens of times larger than the input text, so this bounds worker memory.
MAX_BATCH_BYTES = 2 * 2**20
# By default Spark sends Arrow batches of up to 64 MB, held in both the JVM and the Python worker.
ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MAX_BATCH_BYTES - 2**18)
}

_initialized_contexts = WeakSet()
_init_lock = Lock()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once, so it doesn't need to be installed on them.

    Also applies any ``ARROW_SETTINGS`` that the session hasn't already set.
    """
    apply_runtime_settings(spark, ARROW_SETTINGS)
    package_dir = Path(linkmail.__file__).parent
    sc = spark.sparkContext
    with _init_lock:
        if sc in _initialized_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = (
            ScratchFolder(spark, lasting=True) / f"{package_dir.name}-library.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.uri)
        _initialized_contexts.add(sc)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each partition. It takes small batches and yields lists of columns."""
    ship_package_to_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        small_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices_by_size(batch[sized_by], MAX_BATCH_BYTES)
        )
        for columns in func(small_batches):
            yield pa.record_batch(columns, schema=arrow_schema)
        _release_freed_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each batch independently; a stateless :func:`map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema, sized_by)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    text: Column,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Compute one value per non-null text with an Arrow UDF. Other columns stay in the JVM."""
    ship_package_to_executors(spark)

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        row_slices = iter_slices_by_size(texts, batch_bytes)
        values = pa.concat_arrays([func(texts[row_slice]) for row_slice in row_slices])
        _release_freed_memory()
        return values

    # Mark as nondeterministic, or a filter on the result would be pushed down and run the UDF twice.
    return text_udf.asNondeterministic()(text)


def _release_freed_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
