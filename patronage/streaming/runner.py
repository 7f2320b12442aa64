"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame

from patronage.sources.storage import JobOutput

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    output: JobOutput,
    *,
    mode: str = "append",
    trigger_seconds: int | None = None,
) -> None:
    """Run the stream until all available input is processed or, with ``trigger_seconds``, until stopped."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch)
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.option(
        "checkpointLocation", state_path(output, "checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_union(batch_df: DataFrame, num_streams: int) -> list[DataFrame]:
    """Split a batch of unioned streams into one DataFrame per stream, in order, each scanning only its own files.

    Spark passes each batch as an already planned RDD, so filtering it would still scan every stream's files.
    If that RDD is not a plain union, each DataFrame is the whole batch, so callers must still filter for their rows.
    """
    spark = batch_df.sparkSession
    try:
        batch_rdd = batch_df._jdf.queryExecution().logical().rdd().sqlRDD()
        if (
            batch_rdd.getClass().getSimpleName() == "UnionRDD"
            and batch_rdd.rdds().size() == num_streams
        ):
            rdds = map(batch_rdd.rdds().apply, range(num_streams))
            schema = batch_df._jdf.schema()
            return [
                DataFrame(
                    spark._jsparkSession.internalCreateDataFrame(rdd, schema, False),
                    spark,
                )
                for rdd in rdds
            ]
    except Py4JError:
        log.warning(
            "cannot split this batch by stream, so each part reads all of it",
            exc_info=True,
        )
    return [batch_df] * num_streams


def state_path(output: JobOutput, name: str) -> str:
    """Return the path of the named state that a streaming job needs in order to resume."""
    return output.path(f"stream_state/{output.job}/{name}")


def append_batch(
    df: DataFrame, output: JobOutput, table_name: str, batch_id: int
) -> None:
    """Append a batch to a Parquet table as its own partition. Replaying the batch overwrites that partition."""
    output.save(f"{table_name}/batch_id={batch_id}", df)


def read_appended(output: JobOutput, table_name: str) -> DataFrame:
    """Read all rows written to a table by ``append_batch``."""
    return output.spark.read.parquet(output.path(table_name)).drop("batch_id")
