"""Clickstream streams: redelivery dedup with enrichment, and hourly page metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.runs import SortedRuns
from conflux.operators.events import ENRICHED_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, event_metrics_by_window, member_countries
from conflux.publish import replace_table
from conflux.session import materialize, new_output_dir
from conflux.streaming.runner import run_available

METRICS_SCHEMA = "window_start timestamp, page_url string, page_views bigint, link_clicks bigint, users bigint"
_TIE_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]


def read_event_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Events landing as parquet files, oldest file first."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class EventDedupStore:
    """Tables of one dedup stream: first-copy arrival per event id, and the emitted rows.

    Arrival times are kept in sorted runs that are merged in levels, so a
    micro-batch joins with a few runs however old the stream is, and only the
    batch itself is moved. Emitted rows are one partition per batch id. A
    replayed batch writes both again in place of its first attempt, so the result
    is exactly once. First copies are kept for ever unless ``retention_seconds``
    limits it; a copy that arrives later than that starts a new event.
    """

    SEEN_SCHEMA = "event_id string, first_us bigint"

    def __init__(self, spark: SparkSession, base_dir: str, members: DataFrame, delay_seconds: int, retention_seconds: int | None = None, buckets: int = 8):
        self.spark = spark
        self.seen = SortedRuns(spark, f"{base_dir}/seen", self.SEEN_SCHEMA, "event_id", buckets, keep=self._alive)
        self.sink = f"{base_dir}/sink"
        self.delay_us = delay_seconds * 1_000_000
        self.retention_us = retention_seconds and retention_seconds * 1_000_000
        self.expired_us: int | None = None
        # Joined by every micro-batch, so it is worked out only once.
        self.countries = materialize(member_countries(members), new_output_dir(spark, "member_countries"))

    def _alive(self, seen: DataFrame) -> DataFrame:
        return seen if self.expired_us is None else seen.where(F.col("first_us") >= self.expired_us)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_t", F.unix_micros("received_at"))
        oldest = rows.agg(F.min("_t")).first()[0]
        if oldest is None:
            return
        if self.retention_us:
            self.expired_us = oldest - self.retention_us
        self.seen.merge(batch_id)
        order = F.struct("received_at", *_TIE_COLUMNS)
        known = rows.groupBy("event_id").agg(F.min(F.struct(order.alias("o"), F.col("_t").alias("t"))).alias("e")).withColumn("first_us", F.lit(None).cast("bigint"))
        for run in self.seen.before(batch_id):
            earlier = self._alive(run).select("event_id", F.col("first_us").alias("earlier_us"))
            known = known.join(earlier, "event_id", "left").withColumn("first_us", F.greatest("first_us", "earlier_us")).drop("earlier_us")
        lapsed = F.col("e.t") - F.col("first_us") > self.retention_us if self.retention_us else F.lit(False)
        firsts = known.withColumn("new_first", F.col("first_us").isNull() | lapsed).withColumn("f", F.when(F.col("new_first"), F.col("e.t")).otherwise(F.col("first_us")))
        # Used by both writes below; computed once per micro-batch.
        firsts = firsts.persist()
        # The earliest copy of a newly seen event comes from the aggregate itself,
        # so identical copies still give one row; later copies past the delay
        # are emitted again, each as its own row.
        first_rows = firsts.where("new_first").select("event_id", "e.o.*").select(*EVENT_COLUMNS)
        late_rows = rows.join(firsts.select("event_id", "f"), "event_id").where(F.col("_t") - F.col("f") > self.delay_us).select(*EVENT_COLUMNS)
        enriched = first_rows.unionByName(late_rows).join(self.countries, "user_id", "left").select(*EVENT_COLUMNS, "member_country")
        replace_table(enriched.withColumn("batch_id", F.lit(batch_id)), self.sink, partition_by="batch_id")
        self.seen.add(firsts.where("new_first").select("event_id", F.col("f").alias("first_us")), batch_id)
        firsts.unpersist()

    def result(self) -> DataFrame:
        return self.spark.read.schema(ENRICHED_SCHEMA).parquet(self.sink)


def stream_dedup_enrich_events(
    spark: SparkSession,
    landing_dir: str,
    members: DataFrame,
    base_dir: str,
    delay_seconds: int = 3 * 86400,
    files_per_batch: int | None = 1,
    retention_seconds: int | None = None,
) -> DataFrame:
    """Drop copies of an event arriving within ``delay_seconds`` of its first copy; enrich with members.

    Each micro-batch (read in arrival order) is joined with the first-copy
    arrival times of earlier batches: the earliest copy of an unseen event is
    emitted, a copy later than the delay is emitted again, other copies are
    dropped. First-copy times are kept for ever, or for ``retention_seconds``
    if given. All of it runs as native joins and aggregations; progress is
    checkpointed and outputs are written per batch id, so a restart neither
    loses nor repeats rows.
    """
    store = EventDedupStore(spark, base_dir, members, delay_seconds, retention_seconds)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store.process(batch, batch_id)
        batch.unpersist()

    run_available(read_event_stream(spark, landing_dir, files_per_batch), fold, f"{base_dir}/checkpoint")
    return store.result()


def closed_hour_events(events: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """The page views and link clicks of each hour, emitted together once the watermark passes the hour.

    One row per (hour, event id) with the hour's start as its ``event_time``, so
    redeliveries count once while the hour is open. An event whose hour has
    already closed when it arrives is dropped. All events move the watermark, so
    those of other types are not filtered out before it; they share one row an
    hour, which has no event id.
    """
    counted = F.col("event_type").isin("page_view", "link_click")
    first = events.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 hour").alias("window"), F.when(counted, F.col("event_id")).alias("event_id")).agg(
        F.min_by(F.struct("page_url", "event_type", "user_id"), "received_at").alias("e")
    )
    return first.select(F.col("window.start").alias("event_time"), "event_id", "e.*")


def stream_event_metrics(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, lateness: str = "10 minutes", files_per_batch: int | None = 1) -> DataFrame:
    """Hourly page views, link clicks and users per page over the landed files; return the emitted windows.

    An hour's events leave the stream's state in one micro-batch, so they are
    counted there like any table, and no counts have to be kept as state. Each
    micro-batch is one partition of the sink; a replayed one takes the place of
    its first attempt, so no window is emitted twice.
    """

    def count(closed: DataFrame, batch_id: int) -> None:
        windows = event_metrics_by_window(closed.where(F.col("event_id").isNotNull()))
        replace_table(windows.withColumn("batch_id", F.lit(batch_id)), sink_dir, partition_by="batch_id")

    run_available(closed_hour_events(read_event_stream(spark, landing_dir, files_per_batch), lateness), count, checkpoint_dir)
    return spark.read.schema(METRICS_SCHEMA).parquet(sink_dir).drop("batch_id")
