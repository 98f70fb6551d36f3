"""Running a streaming query over what has arrived so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_to_files(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a Parquet file sink (exactly once through ``checkpoint``)."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(processingTime="0 seconds")
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Process everything available, including the no-data batch that follows a
    watermark move, then stop the query."""
    try:
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
