"""Register episodes merged and counted as a stream of daily extracts.

Both jobs keep their running result in Spark's state store (checkpointed with
the query), emit only the keys a micro-batch changed, and append those to a
per-batch sink.  Because both results only grow (a newer version, a larger
count), the current table is the per-key maximum over everything emitted,
which also makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sanitas.operators.versions import latest_versions
from sanitas.plans.register import EPISODE
from sanitas.streaming.sinks import read_batches, start_with_partitions, write_batch


class _UpdateStream:
    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, state_partitions: int | None = None):
        self.spark = spark
        self.state_partitions = state_partitions
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.checkpoint_dir = checkpoint_dir
        self.max_files = max_files_per_trigger

    def _source(self) -> DataFrame:
        reader = self.spark.readStream.schema(EPISODE.ddl)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        return reader.parquet(self.input_dir)

    def _updates(self, source: DataFrame) -> DataFrame:
        raise NotImplementedError

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        updates = self._updates(self._source())
        writer = (
            updates.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: write_batch(df, self.output_dir, batch_id))
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
        )
        return start_with_partitions(self.spark, self.state_partitions, writer.start)

    def run_available(self) -> None:
        self.start({"availableNow": True}).awaitTermination()


class EpisodeUpsertStream(_UpdateStream):
    """Current episode per vaccination_id; an older extract never overwrites a newer version."""

    def _updates(self, source: DataFrame) -> DataFrame:
        others = [c for c in EPISODE.column_names if c not in ("vaccination_id", "extract_date")]
        packed = F.struct(F.col("extract_date"), *[F.col(c) for c in others])
        agg = source.groupBy("vaccination_id").agg(F.max(packed).alias("v"))
        return agg.select("vaccination_id", *[F.col(f"v.{c}").alias(c) for c in others], F.col("v.extract_date").alias("extract_date"))

    def table(self) -> DataFrame:
        rows = read_batches(self.spark, self.output_dir, EPISODE.ddl).drop("batch_id")
        return latest_versions(rows.select(*EPISODE.column_names), "vaccination_id")


class EpisodeDailyCountStream(_UpdateStream):
    """Distinct episodes per vaccination date; late rows of any age still count, repeats never twice.

    No watermark is set, since rows may arrive any number of days late: the
    state keeps every (date, episode) pair seen.
    """

    def _updates(self, source: DataFrame) -> DataFrame:
        pairs = source.where(F.col("vaccination_date").isNotNull()).select("vaccination_date", "vaccination_id")
        return pairs.dropDuplicates(["vaccination_date", "vaccination_id"]).groupBy("vaccination_date").agg(
            F.count(F.lit(1)).alias("episodes")
        )

    def table(self) -> DataFrame:
        rows = read_batches(self.spark, self.output_dir, "vaccination_date date, episodes bigint")
        return rows.groupBy("vaccination_date").agg(F.max("episodes").alias("episodes"))
