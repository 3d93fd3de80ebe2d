"""Message streams from landed Parquet files or Kafka."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackwise.schemas import RAW_MESSAGE
from trackwise.sources.topics import read_messages


def message_stream(spark: SparkSession, path: str = "", max_files_per_trigger: int | None = None,
                   servers: str | None = None, topic: str | None = None, starting: str = "earliest") -> DataFrame:
    """A stream of landed messages. ``path`` is a folder of Parquet files (new
    files are picked up as they land) or one Parquet file; with ``servers``
    the topic is read from Kafka instead, from ``starting``: ``earliest``,
    ``latest`` or offsets per partition as JSON."""
    if servers:
        return read_messages(spark, topic or "", servers=servers, streaming=True, starting_offsets=starting)
    r = spark.readStream.schema(RAW_MESSAGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.replace("file:", "")
    if path.endswith(".parquet") and os.path.isfile(local):
        folder, name = os.path.split(path)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.option("recursiveFileLookup", "true").parquet(path)
