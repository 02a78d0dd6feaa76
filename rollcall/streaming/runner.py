"""Running a file stream to completion with exactly-once, restartable batch commits.

Every live job reads Parquet files as they land in a folder, handles each micro-batch
in ``foreachBatch`` and publishes the batch's outputs to a ``TableStore`` in one
commit that also records the batch id.  The stream checkpoint (in the store) remembers
the files and any aggregation state, so a stopped job restarts where it left off, and
a batch replayed after a failure is recognised by its id and skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.store import TableStore


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of the Parquet files of a folder, or of one named file."""
    reader = spark.readStream.schema(schema)
    if source.endswith(".parquet") and os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def already_done(state: dict, stream: str, batch_id: int) -> bool:
    return batch_id in state.get("batches", {}).get(stream, [])


def mark_done(state: dict, stream: str, batch_id: int) -> dict:
    state.setdefault("batches", {}).setdefault(stream, [])
    state["batches"][stream] = state["batches"][stream] + [batch_id]
    return state


def run_to_completion(store: TableStore, stream_df: DataFrame, stream: str, handle, output_mode: str = "append",
                      available_now: bool = True):
    """Runs ``handle(batch_df, batch_id)`` over everything available, then stops.

    With ``available_now=False`` the query keeps running and is returned to the caller."""
    writer = (stream_df.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", f"{store.root}/_streams/{stream}"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()
