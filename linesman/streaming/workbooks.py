"""Ingest workbook deliveries as they land in a folder.

Each new file is read once (the file source records what it has seen in the
checkpoint) and typed exactly as the batch extraction does.  All rows of a
workbook arrive in the same file, hence in the same micro-batch, so header
binding and whole-workbook rejection work per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linesman.session import fresh_location
from linesman.sources import workbooks
from linesman.sources.tables import SHEET_ROWS, read_table, table_glob
from linesman.streaming import changelog
from linesman.streaming.stats import StreamLayout, _run

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ROW_COLUMNS = ["SourceFile", "SheetName", "RowNumber", *[c[0] for c in workbooks.COLUMNS]]


def sheet_rows_stream(spark: SparkSession, path: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sheet rows arriving as Parquet files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def xlsx_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Sheet rows of ``.xlsx`` files landing under ``path``, decoded on executors."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.xlsx"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(path).select("path", "content")
    return files.mapInPandas(workbooks.decoder(path), workbooks.SHEET_ROWS_SCHEMA)


def ingest_stream(stream: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Typed rows to ``<out>/rows``, rejected workbooks to ``<out>/rejected``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted, rejected = workbooks.extract(batch)
        changelog.write_batch(accepted, f"{out}/rows", batch_id)
        changelog.write_batch(rejected, f"{out}/rejected", batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def workbook_stream_ingest(spark: SparkSession, source: str, root: str | None = None
                           ) -> DataFrame:
    """Stream workbook sheet rows through typing; return the accepted typed rows."""
    schema = read_table(spark, source, SHEET_ROWS).schema
    stream = sheet_rows_stream(spark, table_glob(source, SHEET_ROWS), schema)
    layout = StreamLayout(root or fresh_location(spark, "workbook_stream"))
    _run(ingest_stream(stream, layout.output, layout.checkpoint))
    typed = workbooks.extract(read_table(spark, source, SHEET_ROWS))[0]
    return changelog.rows(spark, f"{layout.output}/rows", ROW_COLUMNS, typed)
