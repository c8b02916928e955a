"""Read and write exported snapshot documents.

Each document is nested in a JSON Lines record along with its id and file name. This keeps documents
with the same file name from overwriting each other and avoids the small files problem.
"""

from pyspark.sql import DataFrame, SparkSession

from linkmail.schemas import SNAPSHOT_ENVELOPE_SCHEMA
from linkmail.sources.files import Location


def write_documents(documents_df: DataFrame, path: str) -> None:
    """Write ``(source_id, file_name, tab_count, document)`` to ``path``, which must not exist."""
    documents_df.write.option("ignoreNullFields", False).json(str(path))


def read_documents(spark: SparkSession, path: str, parsed: bool = False) -> DataFrame:
    """Read exported records, with ``document`` as a JSON string or, if ``parsed``, a struct.

    Malformed records fail the read so that a restore cannot silently drop a document.
    """
    document_type = SNAPSHOT_ENVELOPE_SCHEMA if parsed else "string"
    record_schema = f"source_id bigint, file_name string, tab_count bigint, document {document_type}"
    return spark.read.json(
        Location(spark, path).pattern, schema=record_schema, mode="FAILFAST"
    )
