"""Picking up delivered CSV files as they arrive.

The table of delivered files is read as a stream; each micro-batch splits its files into
records, appends the typed rows of each source export and diverts over-long records to
the quarantine. Every attempt at a batch writes to a folder of its own, and a small marker
file commits it. Readers take committed attempts only, and a replayed batch keeps what an
earlier attempt committed. The stream checkpoint assigns each input file to one batch, so
each file's records land exactly once across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskmart.session import checkpoint
from riskmart.sources import delivered as dv

_COMMITTED = "_committed_"
SOURCE_EXPORTS = ("languoid", "language", "geo")


class FileIngest:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def _fs_and_path(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _committed(self, part: str, batch: str = "*") -> list[str]:
        """The committed attempt of every matching batch."""
        fs, pattern = self._fs_and_path(f"{self.out_dir}/{part}/batch={batch}/{_COMMITTED}*")
        markers = [status.getPath() for status in fs.globStatus(pattern) or []]
        return [f"{m.getParent()}/{m.getName()[len(_COMMITTED):]}" for m in markers]

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        """Write one output of a batch, unless an earlier attempt has committed it."""
        if self._committed(part, str(batch_id)):
            return
        batch, attempt = f"{self.out_dir}/{part}/batch={batch_id}", f"try-{uuid.uuid4().hex}"
        df.write.parquet(f"{batch}/{attempt}")
        fs, marker = self._fs_and_path(f"{batch}/{_COMMITTED}{attempt}")
        fs.create(marker).close()

    def apply_batch(self, files: DataFrame, batch_id: int) -> None:
        files = files.select("file_id", "source", "body")
        self._write(dv.parse_records(files), "records", batch_id)
        for source in SOURCE_EXPORTS:
            parsed = checkpoint(dv.parse_with_header(dv.files_of(files, source), dv.SOURCE_COLUMNS[source]))
            self._write(dv.typed_source(parsed, source), f"typed/{source}", batch_id)
            self._write(dv.quarantine(parsed, source), f"quarantine/{source}", batch_id)

    def records(self) -> DataFrame:
        paths = self._committed("records")
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], dv.RECORDS_SCHEMA)

    def typed(self, source: str) -> DataFrame:
        return self.spark.read.parquet(*self._committed(f"typed/{source}"))


def run_file_stream(
    ingest: FileIngest,
    files_path: str,
    schema: T.StructType,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
):
    """Process every delivered-file table file available at ``files_path`` and stop."""
    reader = ingest.spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(files_path)
        .writeStream.foreachBatch(ingest.apply_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
