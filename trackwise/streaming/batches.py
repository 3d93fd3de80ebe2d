"""Keyed state across micro-batches, kept on the JVM.

Each function here returns a ``foreachBatch`` step. A step reads the state
version the previous batch left (a small table per batch id under the
job's folder), combines it with the micro-batch using the same DataFrame
operators as the batch jobs, writes its output and the next state version
under its own batch id, and overwrites both if the batch is retried. A
restarted query therefore neither loses nor repeats output, and a tracker
with a huge share of the events is split like any batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trackwise.functions.timefmt import ntz
from trackwise.operators.sequence import following, prior_max
from trackwise.operators.windows import trailing_windows
from trackwise.schemas import MEASURES
from trackwise.sources import fs
from trackwise.sources.messages import ARRIVAL_ORDER, arrival_position

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _us(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def last_version(spark: SparkSession, folder: str, below: int) -> str | None:
    """The newest complete ``batch_id=N`` folder with ``N < below``."""
    ids = [int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, folder) if d.startswith("batch_id=")]
    ids = [i for i in sorted(ids) if i < below and fs.is_complete(spark, f"{folder}/batch_id={i}")]
    return f"{folder}/batch_id={ids[-1]}" if ids else None


def _read_state(spark: SparkSession, folder: str, batch_id: int, empty: DataFrame) -> DataFrame:
    path = last_version(spark, folder, batch_id)
    return spark.read.parquet(path) if path else empty


def _put(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


class MergedTable:
    """A table that grows by changes which can be merged in any grouping, such
    as sums, maxima or the last few rows of a key.

    Each micro-batch writes only its own changes. Every ``every`` batches they
    are merged into one version, so reading meets a bounded number of folders.
    Folders that a merged version replaces are deleted once the next one is
    complete, if this object wrote them; a retried batch finds all it needs.
    """

    def __init__(self, folder: str, merge: Callable[[DataFrame], DataFrame], every: int = 20):
        self.folder, self.merge, self.every = folder, merge, every
        self.made: dict[str, int] = {}

    def _versions(self, spark: SparkSession, kind: str, below: int) -> dict[int, str]:
        names = [d for d in fs.list_dirs(spark, f"{self.folder}/{kind}") if d.startswith("batch_id=")]
        paths = {int(d.split("=", 1)[1]): f"{self.folder}/{kind}/{d}" for d in names}
        return {k: p for k, p in sorted(paths.items()) if k < below and fs.is_complete(spark, p)}

    def parts(self, spark: SparkSession, below: int = 1 << 62) -> DataFrame | None:
        """The rows of all batches before ``below``, not yet merged; None if
        there are none."""
        merged = list(self._versions(spark, "merged", below).items())[-1:]
        after = merged[0][0] if merged else -1
        paths = [p for _, p in merged] + [p for k, p in self._versions(spark, "changes", below).items() if k > after]
        return spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths) if paths else None

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.folder}/{kind}/batch_id={batch_id}"
        _put(rows, path)
        self.made[path] = batch_id

    def put(self, rows: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Writes a batch's changes. ``keep`` tells which merged rows are still
        needed when it is time to merge."""
        self._write(rows, "changes", batch_id)
        if (batch_id + 1) % self.every:
            return
        spark = rows.sparkSession
        merged = self.merge(self.parts(spark, batch_id + 1))
        before = list(self._versions(spark, "merged", batch_id))[-1:]
        self._write(merged if keep is None else merged.where(keep), "merged", batch_id)
        for path, made in list(self.made.items()):
            if before and (made < before[0] or made == before[0] and "/changes/" in path):
                fs.delete(spark, path)
                del self.made[path]


def with_ticks(rows: DataFrame, live: bool = True) -> DataFrame:
    """Adds ``tick``, null in every row, and if ``live`` a row per second that
    has nothing else: the wall-clock time, by which timers run on while no
    messages come."""
    rows = rows.withColumn("tick", F.lit(None).cast("timestamp"))
    if not live:
        return rows
    ticks = rows.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return rows.unionByName(ticks.select(F.col("timestamp").alias("tick")), allowMissingColumns=True)


def advance_clock(spark: SparkSession, folder: str, batch_id: int, latest: int | None,
                  tick: int | None) -> tuple[int | None, int | None]:
    """The arrival clock before and after a batch, in microseconds.

    It stands at the latest arrival seen. In a batch without messages it runs
    on by the wall-clock time since the last tick, so it never passes the
    arrivals of a backlog that is still being read.
    """
    path = last_version(spark, folder, batch_id)
    before, wall = spark.read.parquet(path).first() if path else (None, None)
    now = before
    if latest is not None:
        now = max(latest, before if before is not None else latest)
    elif before is not None and tick is not None and wall is not None:
        now = before + max(tick - wall, 0)
    _put(spark.createDataFrame([(now, tick if tick is not None else wall)], "clock bigint, wall bigint"),
         f"{folder}/batch_id={batch_id}")
    return before, now


def latest_times(batch: DataFrame) -> tuple[int | None, int | None]:
    """Latest arrival and latest tick of a batch, in microseconds."""
    tick = F.unix_micros("tick") if "tick" in batch.columns else F.lit(None).cast("bigint")
    return tuple(batch.agg(F.max(_us("arrival_dt")), F.max(tick)).first())


# --- trailing windows --------------------------------------------------------

STATE_COLUMNS = ("message_id", "seq", "tracker_id", "source_type", "event_dt", "arrival_dt",
                 "latitude", "longitude", "speed", "fuel", "power", "gsm_signal", "gps_satellites",
                 "arrival_ts", "topic_partition", "topic_offset")


def windowed(out: str, n: int, emit: Callable[[DataFrame, int], None]):
    """Windows of ``n`` events over the kept last ``n - 1`` events per
    tracker and the batch, handed to ``emit(windows_of_new_events, batch_id)``.
    Each batch adds the last events of its own trackers to the state."""
    newest = Window.partitionBy("tracker_id").orderBy(*[F.desc(c) for c in ARRIVAL_ORDER])

    def last_events(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= max(n - 1, 1))
                .select(*STATE_COLUMNS))

    state = MergedTable(f"{out}/_state", last_events)

    def fn(batch: DataFrame, batch_id: int) -> None:
        cur = batch.select(*STATE_COLUMNS).persist()
        both = cur.withColumn("_new", F.lit(True))
        before = state.parts(batch.sparkSession, batch_id)
        if before is not None:
            touched = before.join(cur.select("tracker_id").distinct(), "tracker_id", "left_semi")
            both = both.unionByName(last_events(touched).withColumn("_new", F.lit(False)))
        tw = trailing_windows(both, n, "window", order=ARRIVAL_ORDER, position=arrival_position())
        emit(tw.filter(F.col("_new")), batch_id)
        state.put(last_events(cur), batch_id)
        cur.unpersist()

    return fn


# --- profile flags -----------------------------------------------------------

def profile_flags(out: str, previous: DataFrame, write: Callable[[DataFrame, int], None]):
    """Flags each kept event that advances its tracker: later than every
    earlier kept event and than the previous snapshot. State: the greatest
    device time per tracker so far."""
    state_dir = f"{out}/_flag_state"
    seed = previous.select("tracker_id", F.col("last_event_dt").alias("best_dt"))

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cur = batch.persist()
        best = _read_state(spark, state_dir, batch_id, seed)
        p = prior_max(cur, "tracker_id", ARRIVAL_ORDER, arrival_position(), "event_dt", "_prior")
        j = p.join(best, "tracker_id", "left")
        bound = F.greatest(F.col("_prior"), F.col("best_dt"))
        flagged = j.withColumn("profile_updated", F.coalesce(
            F.when(bound.isNull(), F.lit(True)).otherwise(F.col("event_dt") > bound), F.lit(False)))
        write(flagged.drop("_prior", "best_dt"), batch_id)
        upd = cur.groupBy("tracker_id").agg(F.max("event_dt").alias("_b"))
        nxt = (best.join(upd, "tracker_id", "full_outer")
               .select("tracker_id", F.greatest("best_dt", "_b").alias("best_dt")))
        _put(nxt, f"{state_dir}/batch_id={batch_id}")
        cur.unpersist()

    return fn


# --- arrival panes -----------------------------------------------------------

PANE_COLUMNS = ("tracker_id", "pane_us", "ids", "max_event_us", "last")


def _merge_panes(df: DataFrame) -> DataFrame:
    return (df.groupBy("tracker_id", "pane_us")
            .agg(F.flatten(F.collect_list("ids")).alias("ids"),
                 F.max("max_event_us").alias("max_event_us"),
                 F.max_by("last", F.col("last.seq")).alias("last")))


def panes(out: str, period_s: int, delay_s: int, emit: Callable[[DataFrame, int], None]):
    """Arrival panes per tracker. A pane is closed, and handed to ``emit``,
    once the arrival clock (the latest arrival seen) is ``delay_s`` past its
    end; open panes are the state. Every emitted row is a partial pane over
    disjoint events, so merging all of them with the open panes gives every
    pane exactly, late events included."""
    state_dir, clock_dir = f"{out}/_pane_state", f"{out}/_pane_clock"
    period = period_s * 1_000_000

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cur = batch.select(
            "tracker_id", (F.floor(_us("arrival_dt") / period) * period).alias("pane_us"),
            F.array("seq").alias("ids"), _us("event_dt").alias("max_event_us"),
            F.struct("seq", _us("event_dt").alias("event_us"), "speed", "power").alias("last"))
        prev = _read_state(spark, state_dir, batch_id, cur.limit(0))
        _, clock = advance_clock(spark, clock_dir, batch_id, *latest_times(batch))
        merged = _merge_panes(prev.select(*PANE_COLUMNS).unionByName(cur)).persist()
        if clock is None:
            closed = merged.limit(0)
        else:
            closed = merged.filter(F.col("pane_us") + period + delay_s * 1_000_000 <= F.lit(clock))
        emit(closed, batch_id)
        _put(merged.join(closed.select("tracker_id", "pane_us"), ["tracker_id", "pane_us"],
                         "left_anti"), f"{state_dir}/batch_id={batch_id}")
        merged.unpersist()

    return fn


def final_panes(spark: SparkSession, out: str, closed: str) -> DataFrame:
    """Every pane, merged from the closed partial panes and the open ones of
    the last state version."""
    parts = [spark.read.parquet(closed).select(*PANE_COLUMNS)] if fs.exists(spark, closed) else []
    state = last_version(spark, f"{out}/_pane_state", 1 << 62)
    if state:
        parts.append(spark.read.parquet(state).select(*PANE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], "tracker_id string, pane_us bigint, ids array<bigint>, "
                                         "max_event_us bigint, last struct<seq:bigint,"
                                         "event_us:bigint,speed:int,power:int>")
    allp = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _merge_panes(allp)


# --- silence watch -----------------------------------------------------------

WATCH_COLUMNS = ("tracker_id", "seq", "event_dt", "arrival_dt", "arrival_us", "topic_partition",
                 "topic_offset", "qualifies", "fired")


def silence(out: str, timeout_s: int, speed: int, power: int, delay_s: int,
            emit: Callable[[DataFrame, int], None]):
    """A timer per tracker: a qualifying event (moving and powered) raises an
    alert when the tracker's next arrival is more than ``timeout_s`` later,
    or when the arrival clock passes ``timeout_s + delay_s`` after it first.
    State: each tracker's last event and whether it already fired."""
    state_dir, clock_dir = f"{out}/_watch_state", f"{out}/_watch_clock"
    limit = timeout_s * 1_000_000

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.filter(F.col("tracker_id").isNotNull())
        q = F.coalesce((F.col("speed") > speed) & (F.col("power") > power), F.lit(False))
        cur = events.select("tracker_id", "seq", "event_dt", "arrival_dt",
                            _us("arrival_dt").alias("arrival_us"), "topic_partition", "topic_offset",
                           q.alias("qualifies"), F.lit(False).alias("fired")).persist()
        prev = _read_state(spark, state_dir, batch_id, cur.limit(0))
        _, clock = advance_clock(spark, clock_dir, batch_id, *latest_times(batch))
        prev = prev.select(*WATCH_COLUMNS)
        touched = cur.select("tracker_id").distinct()
        both = prev.join(touched, "tracker_id", "left_semi").unionByName(cur)
        order = ["arrival_us", "topic_partition", "topic_offset"]
        nx = following(both, "tracker_id", order, "arrival_us", F.col("arrival_us"), "_next")
        nx = nx.unionByName(prev.join(touched, "tracker_id", "left_anti")
                            .withColumn("_next", F.lit(None).cast("bigint"))).persist()
        gap = F.col("_next") - F.col("arrival_us")
        by_next = nx.filter(F.col("qualifies") & ~F.col("fired") & F.col("_next").isNotNull()
                            & (gap > limit))
        last = nx.filter(F.col("_next").isNull())
        due = (F.col("qualifies") & ~F.col("fired") & F.lit(clock is not None)
               & (F.lit(clock if clock is not None else 0) - F.col("arrival_us") > limit + delay_s * 1_000_000))
        timed = last.filter(due)
        emit(by_next.select(*WATCH_COLUMNS).unionByName(timed.select(*WATCH_COLUMNS)), batch_id)
        _put(last.withColumn("fired", F.col("fired") | due).select(*WATCH_COLUMNS),
             f"{state_dir}/batch_id={batch_id}")
        nx.unpersist()
        cur.unpersist()

    return fn


def open_watch(spark: SparkSession, out: str) -> DataFrame | None:
    """Each tracker's last event in the newest watch state."""
    state = last_version(spark, f"{out}/_watch_state", 1 << 62)
    return spark.read.parquet(state) if state else None


# --- live snapshot -----------------------------------------------------------

SNAP_STATE = ("tracker_id", *MEASURES, "last_event_dt", "last_event_id", "ins_dt", "upd_dt",
              "prev_online", "known", "replaced", "winner_arrival", "last_signal_lost")


def snapshot(out: str, previous: DataFrame, since, write: Callable[[DataFrame, int], None]):
    """The snapshot kept from kept events and kept lost-signal alerts, in an
    order-free form: the winner (greatest device time, first arrival on
    ties), its arrival, and the latest lost-signal arrival per tracker. The
    online flag follows from them, so the result does not depend on how the
    two topics' micro-batches interleave. ``write(changed_rows, batch_id)``
    receives the rows each batch changed."""
    state_dir = f"{out}/_snapshot_state"
    seed = previous.select(
        "tracker_id", *MEASURES, "last_event_dt", "last_event_id", "ins_dt", "upd_dt",
        F.col("online").alias("prev_online"), F.lit(True).alias("known"),
        F.lit(False).alias("replaced"), F.lit(None).cast("timestamp_ntz").alias("winner_arrival"),
        F.lit(None).cast("timestamp_ntz").alias("last_signal_lost"))
    since_c = ntz(since)

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.persist()
        st = _read_state(spark, state_dir, batch_id, seed).select(*SNAP_STATE)
        ev = b.filter(~F.col("is_alert"))
        rank = F.struct(F.col("event_dt"), (-F.col("arrival_us")).alias("a"),
                        (-F.col("topic_partition")).alias("p"), (-F.col("topic_offset")).alias("o"))
        item = F.struct(*[F.col(m) for m in MEASURES], "event_dt", "seq", "arrival_dt")
        first = F.struct("arrival_us", "topic_partition", "topic_offset")
        w = (ev.groupBy("tracker_id")
             .agg(F.max_by(item, rank).alias("w"), F.min_by(F.struct("arrival_dt", "seq"), first)
                  .alias("f")))
        sl = (b.filter(F.col("is_alert")).groupBy("tracker_id")
              .agg(F.max("arrival_dt").alias("_sl")))
        j = st.join(w, "tracker_id", "full_outer").join(sl, "tracker_id", "full_outer")
        known = F.coalesce(F.col("known"), F.lit(False))
        has_w = F.col("w").isNotNull()
        take = has_w & (~known | F.col("last_event_dt").isNull()
                        | (F.col("w.event_dt") > F.col("last_event_dt")))

        def pick(name, new):
            return F.when(take, new).otherwise(F.col(name)).alias(name)

        first_is_winner = F.col("f.seq") == F.col("w.seq")
        cols = [F.col("tracker_id")] + [pick(m, F.col(f"w.{m}")) for m in MEASURES] + [
            pick("last_event_dt", F.col("w.event_dt")), pick("last_event_id", F.col("w.seq")),
            F.when(take & ~known, F.col("f.arrival_dt")).otherwise(F.col("ins_dt")).alias("ins_dt"),
            F.when(take & ~known & first_is_winner, F.lit(None).cast("timestamp_ntz"))
            .when(take, F.col("w.arrival_dt")).otherwise(F.col("upd_dt")).alias("upd_dt"),
            F.col("prev_online"), (known | has_w).alias("known"),
            (F.coalesce(F.col("replaced"), F.lit(False)) | take).alias("replaced"),
            pick("winner_arrival", F.col("w.arrival_dt")),
            F.greatest("last_signal_lost", "_sl").alias("last_signal_lost"),
            (take | F.col("_sl").isNotNull()).alias("_touched")]
        nxt = j.select(*cols).persist()
        _put(nxt.select(*SNAP_STATE), f"{state_dir}/batch_id={batch_id}")
        write(current_rows(spark.read.parquet(f"{state_dir}/batch_id={batch_id}"), since_c)
              .join(nxt.filter(F.col("_touched") & F.col("known")).select("tracker_id"), "tracker_id"),
              batch_id)
        nxt.unpersist()
        b.unpersist()

    return fn


def current_rows(state: DataFrame, since: Column) -> DataFrame:
    """Snapshot rows of a state version, with the online flag derived: a
    replaced row is offline when a lost-signal alert arrived at or after its
    winner; a row not replaced is offline when one arrived after ``since``."""
    lsl = F.col("last_signal_lost")
    online = (F.when(F.col("replaced"), ~F.coalesce(lsl >= F.col("winner_arrival"), F.lit(False)))
              .when(F.coalesce(lsl > since, F.lit(False)), F.lit(False))
              .otherwise(F.col("prev_online")))
    return state.filter(F.col("known")).select(
        "tracker_id", *MEASURES, online.alias("online"), "last_event_dt", "last_event_id", "ins_dt",
        "upd_dt")


def final_snapshot(spark: SparkSession, out: str, previous: DataFrame, since) -> DataFrame:
    """The snapshot after the last complete batch."""
    path = last_version(spark, f"{out}/_snapshot_state", 1 << 62)
    if not path:
        return previous
    return current_rows(spark.read.parquet(path), ntz(since))
