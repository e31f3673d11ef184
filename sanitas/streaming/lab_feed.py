"""Lab feed files processed as they arrive in a folder.

The file source hands each new file to exactly one micro-batch, whole, so a
file is always gated as one batch.  Each micro-batch numbers its lines, runs
the same gate as the batch job, and appends accepted reports and the gated
errors of rejected files to their tables.  The checkpoint records which
files were processed, so a restart resumes without reprocessing, and the
per-batch sink makes a replayed batch harmless.

A micro-batch has fixed costs of several seconds, whatever it holds.  Where
many files wait, limit it by bytes rather than by files: small files then share
one, and their number grows with the data, not with the count of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sanitas.plans.lab import REPORT_COLUMNS, LabFeed
from sanitas.sources.text_lines import number_scanned_lines
from sanitas.streaming.sinks import read_batches, write_batch

REPORT_DDL = (
    "feed_file string, case_number string, first string, surname string, dob date, gender string, "
    "mobile string, street string, suburb string, postcode string, state string, collection_date date, "
    "testDate date, testType string, specimen_type string, covid19 bigint, rsv bigint, influenzaAB bigint"
)
ERROR_DDL = "feed_file string, line_no bigint, stage int, column string, value string, code string"


class LabFeedStream:
    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, batch_partitions: int | None = None,
                 max_bytes_per_trigger: int | None = None):
        if max_files_per_trigger and max_bytes_per_trigger:
            raise ValueError("limit a trigger by files or by bytes, not by both")
        self.spark = spark
        self.batch_partitions = batch_partitions
        self.input_dir = input_dir
        self.reports_dir = f"{output_dir}/reports"
        self.errors_dir = f"{output_dir}/errors"
        self.checkpoint_dir = checkpoint_dir
        self.max_files = max_files_per_trigger
        self.max_bytes = max_bytes_per_trigger

    def _source(self) -> DataFrame:
        reader = self.spark.readStream.option("lineSep", "\n")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        if self.max_bytes:
            # Files stay whole; one that is larger than the limit has a batch of its own.
            reader = reader.option("maxBytesPerTrigger", str(self.max_bytes))
        lines = reader.text(self.input_dir)
        return lines.select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("feed_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("value").alias("line"),
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.batch_partitions:
            # The batch runs in the query's own session, so this does not leak to the caller.
            batch.sparkSession.conf.set("spark.sql.shuffle.partitions", str(self.batch_partitions))
        scan = batch.withColumn("_id", F.monotonically_increasing_id())
        feed = LabFeed(number_scanned_lines(scan))
        write_batch(feed.report(), self.reports_dir, batch_id)
        write_batch(feed.gated_errors(), self.errors_dir, batch_id)

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        writer = self._source().writeStream.foreachBatch(self._process).option(
            "checkpointLocation", self.checkpoint_dir
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def run_available(self) -> None:
        """Process every file present now, then stop."""
        self.start({"availableNow": True}).awaitTermination()

    def report(self) -> DataFrame:
        return read_batches(self.spark, self.reports_dir, REPORT_DDL).select("feed_file", *REPORT_COLUMNS)

    def errors(self) -> DataFrame:
        return read_batches(self.spark, self.errors_dir, ERROR_DDL).drop("batch_id")
