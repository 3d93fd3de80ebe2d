"""Publishing to and reading from message topics.

With ``servers`` set, records go to Kafka through Spark's Kafka connector
(``spark-sql-kafka`` must be on the classpath): ``key``/``value`` strings and
an optional ``partition`` column. Without it, a topic is a folder of Parquet
files with the same columns plus ``topic`` and an append time, so the same
jobs run where no broker is reachable and streams can be replayed from it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackwise.schemas import RAW_MESSAGE


def publish(df: DataFrame, topic: str, *, servers: str | None = None, folder: str | None = None) -> None:
    """Sends ``df``'s ``key``, ``value`` (and ``partition`` if present) to
    ``topic``: to Kafka when ``servers`` is given, else appended under
    ``folder/topic``."""
    cols = ["key", "value"] + (["partition"] if "partition" in df.columns else [])
    out = df.select(*[F.col(c) for c in cols])
    if servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if not folder:
        raise ValueError("give Kafka servers or a topic folder")
    (out.withColumn("topic", F.lit(topic)).withColumn("published_ts", F.current_timestamp())
     .write.mode("append").parquet(posixpath.join(folder, topic)))


def read_messages(spark: SparkSession, topic: str, *, servers: str | None = None,
                  folder: str | None = None, streaming: bool = False,
                  starting_offsets: str = "earliest", max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Landed-message columns (``message_id, topic, topic_partition,
    topic_offset, message_key, arrival_ts, payload``) from Kafka or from a
    folder of landed messages. From Kafka, ``message_id`` is the stable
    surrogate ``partition * 2^48 + offset``."""
    if servers:
        r = spark.readStream if streaming else spark.read
        k = (r.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
        return k.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 48) + F.col("offset")).alias("message_id"),
            F.col("topic"), F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"), F.col("key").cast("string").alias("message_key"),
            F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("payload"))
    if not folder:
        raise ValueError("give Kafka servers or a message folder")
    if streaming:
        r = spark.readStream.schema(RAW_MESSAGE)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(folder)
    return spark.read.schema(RAW_MESSAGE).parquet(folder)
