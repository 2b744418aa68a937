"""Structured Streaming scoring of the request log.

The log is read as a file stream, and each request id is answered once, however
late a retry arrives. A retry keeps the time at which the client first sent it. So
the ids of all handled requests are kept by day of sending, and a micro-batch
looks its own up among those of its own days only: neither memory nor the work of
a batch grows with the log.

Every micro-batch keeps the first arrival of each new id, validates bodies, scores
the valid ones with the saved blend, and writes answers, quarantined requests and
the handled ids to folders named by batch id. A batch replayed after a restart
overwrites its own folders, so the output holds each answer exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.requests import first_arrivals
from panelforge.plans.scoring import (BlendedModel, answers, fit_blend, read_bodies,
                                      rejected_requests)
from panelforge.session import fresh_subdir

REQUEST_SCHEMA = ("request_id bigint, sent_at timestamp, received_at timestamp, "
                  "stock_code string, payload string")
HANDLED_SCHEMA = "request_id bigint, batch long, day date"
NO_DAY = "1970-01-01"   # stands for a missing time of sending


def new_requests(batch: DataFrame, batch_id: int, work_dir: str) -> DataFrame:
    """First arrival of each request that no earlier batch has handled, with the
    ``day`` on which it was sent."""
    day = F.coalesce(F.to_date("sent_at"), F.lit(NO_DAY).cast("date"))
    first = first_arrivals(batch).withColumn("day", day)
    if batch_id == 0:
        return first
    days = [row.day for row in batch.select(day.alias("day")).distinct().collect()]
    handled = (batch.sparkSession.read.schema(HANDLED_SCHEMA).parquet(f"{work_dir}/handled")
               .where((F.col("batch") < batch_id) & F.col("day").isin(days)))
    return first.join(handled.select("request_id", "day"), ["request_id", "day"], "left_anti")


def start_request_stream(spark: SparkSession, source_dir: str, model_dir: str, work_dir: str,
                         table: str = "score_requests", files_per_batch: int | None = None,
                         available_now: bool = True):
    """Start the scoring stream; returns the ``StreamingQuery``.

    The log is ``{source_dir}/{table}.parquet``, one file or a folder of part
    files. A micro-batch takes all new files, or ``files_per_batch`` of them.

    ``work_dir`` holds ``checkpoint``, ``answers``, ``quarantine`` and ``handled``;
    restarting with the same folder resumes from the saved progress.
    """
    model = BlendedModel.load(model_dir)
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a file as well as a folder.
    stream = reader.parquet(f"{source_dir.rstrip('/')}/{table}[.]parquet")

    def handle(batch: DataFrame, batch_id: int):
        new = new_requests(batch, batch_id, work_dir).persist()
        read = read_bodies(new).persist()
        for name, part in (("answers", answers(model, read)), ("quarantine", rejected_requests(read))):
            part.write.mode("overwrite").parquet(f"{work_dir}/{name}/batch={batch_id}")
        new.select("request_id", "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{work_dir}/handled/batch={batch_id}")
        read.unpersist()
        new.unpersist()

    writer = stream.writeStream.foreachBatch(handle) \
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/answers").drop("batch")


def score_request_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Run the stream over everything logged so far and return the answers."""
    model_dir = model_dir or fit_blend(spark, data_dir)
    work_dir = work_dir or fresh_subdir(spark, "request-stream")
    query = start_request_stream(spark, data_dir, model_dir, work_dir)
    query.awaitTermination()
    return read_answers(spark, work_dir)
