"""Helpers for building and running ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def build_foreach_batch_writer(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its id to ``process_batch``, checkpointing under ``folder``."""
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available input."""
    writer.trigger(availableNow=True).start().awaitTermination()
