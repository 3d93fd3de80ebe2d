"""Ingesting the telemetry and the alert topic together.

One query reads both topics. Each micro-batch stores kept events by day and
kept alerts in the alert log, sets rejected messages aside with their reason,
and adds to one snapshot that both topics change. All output is written per
batch id: a batch that is tried again replaces its own rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.functions.timefmt import ntz, utc_wall_time
from trackwise.plans.common import fresh_output
from trackwise.sources.messages import kept_telemetry_rows, telemetry_messages_decoded
from trackwise.sources.tables import read_table, table_path
from trackwise.streaming import trackers as T
from trackwise.streaming.batches import MergedTable, last_version
from trackwise.streaming.jobs import SNAPSHOT_SINCE, _batch_sink, kept_alerts, run_until_done
from trackwise.streaming.monitor import store_events
from trackwise.streaming.sources import message_stream

REJECTED = ("topic", "topic_partition", "topic_offset", "message_id", "arrival_ts", "reason", "payload")


class TopicIngestion:
    """The steps of one micro-batch, in folder ``out``: ``events``,
    ``alert_log``, ``quarantine``, reject counts and the snapshot. Alerts that
    arrived up to ``since``, the time of the previous snapshot, change no row
    of it."""

    def __init__(self, out: str, since: datetime = SNAPSHOT_SINCE):
        self.out, self.since = out, since
        self.trackers = MergedTable(f"{out}/_trackers", T.merge_changes)
        self.rejects = MergedTable(f"{out}/_reject_counts", lambda rows: rows.groupBy("topic", "reason").agg(
            F.sum("messages").alias("messages")))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        sent = batch.drop("of_alerts")
        decoded = telemetry_messages_decoded(sent.filter(~batch["of_alerts"])).persist()
        alerts = (kept_alerts(sent.filter(batch["of_alerts"])).withColumn("arrival_dt", utc_wall_time("arrival_ts"))
                  .persist())
        events = kept_telemetry_rows(decoded)
        store_events(events, self.out, batch_id)
        kept = alerts.filter(F.col("reject_reason").isNull())
        (kept.select("message_id", "tracker_id", "trigger_type", "trigger_dt", "event_dt", F.col("log_text").alias("trigger_info"))
         .write.mode("overwrite").parquet(f"{self.out}/alert_log/batch_id={batch_id}"))

        rejected = decoded.filter(~F.col("admitted")).withColumn("reason", F.coalesce("decode_reason", "reason")).select(*REJECTED)
        rejected = rejected.unionByName(alerts.filter(F.col("reject_reason").isNotNull())
                                        .withColumn("reason", F.col("reject_reason")).select(*REJECTED))
        rejected.write.mode("overwrite").parquet(f"{self.out}/quarantine/batch_id={batch_id}")
        self.rejects.put(rejected.groupBy("topic", "reason").agg(F.count("*").alias("messages")), batch_id)

        counting = F.when(F.col("arrival_dt") > ntz(self.since), F.col("arrival_dt"))
        changes = T.event_changes(events)
        self.trackers.put(changes.unionByName(T.alert_changes(kept.withColumn("arrival_dt", counting), "arrival_dt", changes)),
                          batch_id)
        decoded.unpersist()
        alerts.unpersist()

    def reject_counts(self, spark: SparkSession) -> DataFrame:
        """``topic, reason, messages`` of everything set aside so far."""
        return self.rejects.merge(self.rejects.parts(spark))

    def snapshot(self, spark: SparkSession, previous: DataFrame) -> DataFrame:
        """The snapshot after all batches so far, with each tracker's events
        and alerts.

        In arrival order, an event newer than all before it makes the row or
        sets it online, and a lost signal sets an existing row offline; the
        last of these changes gives ``online`` and ``upd_dt``. Of events and
        alerts that arrive at once, the events come first.
        """
        both = T.with_previous(previous, T.merge_changes(self.trackers.parts(spark)))
        lost, taken, made = F.col("signal_lost_at"), F.col("taken"), F.col("was").isNull()
        effective = F.coalesce(lost.isNotNull() & (~made | (lost >= F.col("first.arrival_dt"))), F.lit(False))
        last = effective & (~taken | (lost >= F.col("winner.arrival_dt")))
        untouched = taken & made & (F.col("winner.seq") == F.col("first.seq"))
        return both.select(
            "tracker_id", T.count_of("events"), F.coalesce(sum(map(F.col, T.COUNTS)), F.lit(0)).alias("alerts"),
            T.newest("latitude"), T.newest("longitude"), T.newest("last_event_dt", "event_dt"),
            F.when(last, False).when(taken, True).otherwise(F.col("was.online")).alias("online"),
            F.when(last, lost).when(untouched, None).when(taken, F.col("winner.arrival_dt"))
            .otherwise(F.col("was.upd_dt")).alias("upd_dt"))

    def write_snapshot(self, spark: SparkSession, previous: DataFrame) -> DataFrame:
        """Writes the snapshot as the version of the last batch."""
        newest = last_version(spark, f"{self.out}/alert_log", 1 << 62).rsplit("=", 1)[1]
        path = f"{self.out}/snapshot/batch_id={newest}"
        self.snapshot(spark, previous).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def start_ingestion(telemetry: DataFrame, alerts: DataFrame, ingestion: TopicIngestion,
                    every: str | None = None) -> StreamingQuery:
    """Ingests both message streams, until their backlog ends or, with
    ``every``, until the query is stopped."""
    both = telemetry.withColumn("of_alerts", F.lit(False)).unionByName(alerts.withColumn("of_alerts", F.lit(True)))
    return _batch_sink(both, ingestion.out, "both_topics", ingestion.step, every=every)


def ingest_both_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both stored topics into events, alert log, quarantine and one snapshot,
    which is returned. The same ``out`` resumes an earlier run."""
    ingestion = TopicIngestion(out or fresh_output(spark, "ingest_both"))
    run_until_done(start_ingestion(message_stream(spark, table_path(root, "telemetry_messages")),
                                   message_stream(spark, table_path(root, "alert_messages")), ingestion))
    return ingestion.write_snapshot(spark, read_table(spark, root, "tracker_state"))
