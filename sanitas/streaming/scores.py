"""Survey scores maintained as answers stream in.

Each answer stream is de-duplicated on its own key (so an answer delivered
twice, by a restart or as a re-sent file, counts once), marked against the
answer keys (a static table, joined by broadcast), and all marks are summed
per response in the state store.  Totals only grow, so the current score per
response is the maximum emitted.  An answer is identified by its key: a
response answers a question, or picks an option, at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sanitas.streaming.sinks import read_batches, start_with_partitions, write_batch

TEXT_DDL = "surveyResponseId bigint, questionId bigint, response string"
BINARY_DDL = "surveyResponseId bigint, questionId bigint, response boolean"
CHOICE_DDL = "surveyResponseId bigint, response bigint"


class ScoreStream:
    def __init__(self, spark: SparkSession, questions: DataFrame, input_dirs: dict[str, str], output_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = None, state_partitions: int | None = None):
        self.spark = spark
        self.state_partitions = state_partitions
        self.questions = questions
        self.input_dirs = input_dirs
        self.output_dir = output_dir
        self.checkpoint_dir = checkpoint_dir
        self.max_files = max_files_per_trigger

    def _read(self, kind: str, ddl: str) -> DataFrame:
        reader = self.spark.readStream.schema(ddl)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        return reader.parquet(self.input_dirs[kind])

    def _marks(self) -> DataFrame:
        q = self.questions
        free = (q.where(F.col("freeFormAnswer").isNotNull()).select(
            F.col("id").alias("questionId"), F.col("freeFormAnswer").alias("key")))
        yes_no = (q.where(F.col("binaryAnswer").isNotNull()).select(
            F.col("id").alias("questionId"), F.col("binaryAnswer").alias("key")))
        choice = (q.where(F.col("correctOptionId").isNotNull()).select(
            F.col("correctOptionId").alias("keyOptionId")))
        text = self._read("text", TEXT_DDL).dropDuplicates(["surveyResponseId", "questionId"])
        binary = self._read("binary", BINARY_DDL).dropDuplicates(["surveyResponseId", "questionId"])
        picks = self._read("choice", CHOICE_DDL).dropDuplicates(["surveyResponseId", "response"])
        m1 = text.join(free, "questionId").select(
            "surveyResponseId", F.when(F.col("response") == F.col("key"), 1).otherwise(0).alias("c"))
        m2 = binary.join(yes_no, "questionId").select(
            "surveyResponseId", F.when(F.col("response") == F.col("key"), 1).otherwise(0).alias("c"))
        m3 = picks.join(choice, picks["response"] == choice["keyOptionId"], "left").select(
            "surveyResponseId", F.when(F.col("keyOptionId").isNotNull(), 1).otherwise(0).alias("c"))
        return m1.unionByName(m2).unionByName(m3)

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        totals = self._marks().groupBy("surveyResponseId").agg(
            F.count(F.lit(1)).alias("numQuestions"), F.sum("c").cast("bigint").alias("numCorrect"))
        writer = (
            totals.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: write_batch(df, self.output_dir, batch_id))
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
        )
        return start_with_partitions(self.spark, self.state_partitions, writer.start)

    def run_available(self) -> None:
        self.start({"availableNow": True}).awaitTermination()

    def table(self) -> DataFrame:
        rows = read_batches(self.spark, self.output_dir, "surveyResponseId bigint, numQuestions bigint, numCorrect bigint")
        return rows.groupBy("surveyResponseId").agg(
            F.max("numQuestions").alias("numQuestions"), F.max("numCorrect").alias("numCorrect"))
