"""Streaming jobs over the service's tables.

Each job replays a stored table through the streaming queries the service runs live: the
table is landed in a folder span by span in arrival order (``replay_in_order``), and the
queries consume the folder, resuming from their checkpoints each time more files land. By default
they take in what has landed and end. With a ``trigger`` such as ``trends.TIMER`` they publish on that
timer, as live, until they have caught up. The returned DataFrame is the final published result. Outputs and
checkpoints live under ``output_dir``, by default a fresh folder under the session's shared
checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import clustering
from feedlens.session import new_run_dir
from feedlens.sources import read_table
from feedlens.sources.streams import land_slices, time_slices
from feedlens.streaming import archive, compaction, history, ingest, labels, reports, runner, trends

PARTS = 4
# Files of the landing folder per micro-batch, so one landed span gives several batches.
FILES_PER_BATCH = 2
# Micro-batches that a stream takes at most to catch up, however many files have landed. Each one
# opens and commits the whole state, so their number must not grow with the log.
CATCH_UP_BATCHES = 4


class Replay:
    """A table landed into ``<root>/landing`` in consecutive time spans."""

    def __init__(self, table: DataFrame, time_col: str, root: str, parts: int = PARTS):
        self.table = table
        self.landing = f"{root}/landing"
        self.slices = time_slices(table, time_col, parts)
        self.next = 0

    def land(self, count: int | None = None) -> None:
        """Land the next ``count`` spans (all remaining ones by default)."""
        end = len(self.slices) if count is None else min(len(self.slices), self.next + count)
        land_slices(self.table, self.slices[self.next:end], self.landing)
        self.next = end

    @property
    def done(self) -> bool:
        return self.next >= len(self.slices)

    def half(self) -> int:
        return max(1, len(self.slices) // 2)


def _root(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return (output_dir or new_run_dir(spark, job)).rstrip("/")


def _files_per_batch(spark: SparkSession, folder: str) -> int:
    """Files per micro-batch with which a stream over ``folder`` catches up in few batches."""
    files = len(spark.read.schema("arrived_at TIMESTAMP").parquet(folder).inputFiles())
    return max(FILES_PER_BATCH, -(-files // CATCH_UP_BATCHES))


# --- access logs -------------------------------------------------------------------------

def _log_replay(spark, data_dir, root, parts):
    return Replay(read_table(spark, data_dir, "access_lines"), "arrived_at", root, parts)


def _ingest_logs(spark: SparkSession, replay: Replay, root: str, count: int | None = None, trigger: dict | None = None) -> None:
    """Land more spans and let the ingest stream catch up with them."""
    replay.land(count)
    q = ingest.start_log_ingest(spark, replay.landing, f"{root}/typed", f"{root}/checkpoints/ingest", trigger,
                                max_files=_files_per_batch(spark, replay.landing))
    runner.finish(q, trigger=trigger)


def _typed_stream(spark: SparkSession, root: str) -> DataFrame:
    return ingest.typed_log_stream(spark, f"{root}/typed", _files_per_batch(spark, f"{root}/typed"))


def ingest_access_log(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Stream lines into the typed table and quarantine, stopping and restarting half-way."""
    root = _root(spark, output_dir, "ingest_access_log")
    replay = _log_replay(spark, data_dir, root, parts)
    _ingest_logs(spark, replay, root, replay.half(), trigger)
    _ingest_logs(spark, replay, root, trigger=trigger)
    return ingest.typed_log(spark, f"{root}/typed")


def _running(spark: SparkSession, data_dir: str, output_dir: str | None, parts: int, job: str,
             start: Callable[..., tuple], trigger: dict | None = None, at_once: bool = False) -> tuple[str, object]:
    """Replay the log, ingest it, and run one report query over the typed stream.

    With ``at_once`` a micro-batch takes all files that have come since the last one.
    """
    root = _root(spark, output_dir, job)
    replay = _log_replay(spark, data_dir, root, parts)
    sink = None
    while not replay.done:
        _ingest_logs(spark, replay, root, replay.half())
        typed = ingest.typed_log_stream(spark, f"{root}/typed") if at_once else _typed_stream(spark, root)
        q, sink = start(typed, f"{root}/{job}", trigger=trigger)
        runner.finish(q, trigger=trigger)
    return root, sink


def running_size_stats(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    _, sink = _running(spark, data_dir, output_dir, parts, "running_size_stats", reports.start_size_stats, trigger)
    return sink.result(spark)


def running_code_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    _, sink = _running(spark, data_dir, output_dir, parts, "running_code_counts", reports.start_code_counts, trigger)
    return sink.result(spark)


def running_client_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    _, sink = _running(spark, data_dir, output_dir, parts, "running_client_counts", reports.start_client_counts, trigger)
    return sink.table_view(spark)


def running_frequent_clients(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    _, sink = _running(
        spark, data_dir, output_dir, parts, "running_frequent_clients",
        partial(reports.start_client_counts, frequent=True, keep_table=False), trigger,
    )
    return sink.result(spark).select("ip_address")


def running_endpoint_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    _, sink = _running(spark, data_dir, output_dir, parts, "running_endpoint_counts", reports.start_endpoint_counts, trigger)
    return sink.table_view(spark)


def running_top_endpoints(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    _, sink = _running(
        spark, data_dir, output_dir, parts, "running_top_endpoints",
        partial(reports.start_endpoint_counts, top=True, keep_table=False), trigger,
    )
    return sink.result(spark)


def approx_running_top_endpoints(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    _, sink = _running(spark, data_dir, output_dir, parts, "approx_running_top_endpoints",
                       reports.start_approx_top_endpoints, trigger)
    return sink.result(spark)


def _report_rounds(spark: SparkSession, data_dir: str, root: str, parts: int, rounds: list,
                   trigger: dict | None) -> DataFrame:
    """Ingest and run the four report queries once per entry of ``rounds`` (spans to land)."""
    replay = _log_replay(spark, data_dir, root, parts)
    report = reports.RunningLogReport(f"{root}/reports")
    for count in rounds:
        _ingest_logs(spark, replay, root, count)
        queries = report.start(lambda: _typed_stream(spark, root), trigger)
        runner.finish(*queries, trigger=trigger)
    return report.result(spark)


def running_log_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """The four running reports, one query and checkpoint each, after the whole log streamed."""
    root = _root(spark, output_dir, "running_log_report")
    return _report_rounds(spark, data_dir, root, parts, [None], trigger)


def restart_running_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """The running reports stopped after the first half of the log and restarted for the rest."""
    root = _root(spark, output_dir, "restart_running_reports")
    half = max(1, parts // 2)
    return _report_rounds(spark, data_dir, root, parts, [half, None], trigger)


def log_report_history(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Every report published at the end of each ten-second slot with valid lines.

    The files of one ingested batch lie in no order of time, so a micro-batch takes them together.
    """
    _, sink = _running(spark, data_dir, output_dir, parts, "log_report_history", history.start_report_history, trigger, at_once=True)
    return sink.result(spark)


def compact_report_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """The stored running totals per client, code and endpoint, exactly as the compacted tables hold them."""
    root = _root(spark, output_dir, "compact_report_tables")
    replay = _log_replay(spark, data_dir, root, parts)
    starts = {"client": reports.start_client_counts, "code": partial(reports.start_code_counts, keep_table=True),
              "endpoint": reports.start_endpoint_counts}
    tables = {}
    while not replay.done:
        _ingest_logs(spark, replay, root, replay.half())
        running = [start(_typed_stream(spark, root), f"{root}/{name}", trigger=trigger)
                   for name, start in starts.items()]
        runner.finish(*[q for q, _ in running], trigger=trigger)
        tables = {name: sink.table for name, (_, sink) in zip(starts, running)}
    rows = None
    for name, table in tables.items():
        table.compact(spark)
        stored = table.stored_rows(spark)
        stored = stored.select(F.lit(name).alias("report"), F.col(table.keys[0]).cast("string").alias("item"), "requests")
        rows = stored if rows is None else rows.unionByName(stored)
    return rows


# --- trends ------------------------------------------------------------------------------

def _post_replay(spark, data_dir, root, parts):
    return Replay(read_table(spark, data_dir, "posts"), "received_at", root, parts)


def _trend_spans(spark: SparkSession, data_dir: str, root: str, parts: int, rounds: list | None,
                 start: Callable[[DataFrame], tuple], trigger: dict | None):
    """Land posts span by span (or by ``rounds``) and let the trend query catch up each time."""
    replay = _post_replay(spark, data_dir, root, parts)
    sink = None
    for count in rounds or [1] * len(replay.slices):
        replay.land(count)
        q, sink = start(spark.readStream.schema(replay.table.schema).parquet(replay.landing))
        runner.finish(q, trigger=trigger)
    return sink


def trending_hashtags(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Top ten tags of each sliding window of arrival time among keyword posts."""
    root = _root(spark, output_dir, "trending_hashtags")
    sink = _trend_spans(spark, data_dir, root, parts, None,
                        lambda posts: trends.start_trending(posts, "received_at", f"{root}/trends", trigger), trigger)
    return sink.result(spark)


def restart_trending_hashtags(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Trending tags with the stream stopped after the first half and restarted."""
    root = _root(spark, output_dir, "restart_trending_hashtags")
    half = max(1, parts // 2)
    sink = _trend_spans(spark, data_dir, root, parts, [half, None],
                        lambda posts: trends.start_trending(posts, "received_at", f"{root}/trends", trigger), trigger)
    return sink.result(spark)


def sliding_hashtag_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Every (window, tag) count of keyword posts, upserted after each micro-batch."""
    root = _root(spark, output_dir, "sliding_hashtag_counts")
    sink = _trend_spans(
        spark, data_dir, root, parts, None,
        lambda posts: trends.start_trending(posts, "received_at", f"{root}/trends", trigger, keep_counts=True,
                                            rank=False, name="sliding_hashtag_counts"), trigger,
    )
    return sink.counts_view(spark)


def event_time_trending(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Trending tags over windows of creation time; posts later than the 30 s watermark drop."""
    root = _root(spark, output_dir, "event_time_trending")
    sink = _trend_spans(
        spark, data_dir, root, parts, None,
        lambda posts: trends.start_trending(posts, "created_at", f"{root}/trends", trigger, name="event_time_trending"), trigger,
    )
    return sink.result(spark)


def approx_trending_hashtags(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Estimated top ten tags per window from one sketch per window."""
    root = _root(spark, output_dir, "approx_trending_hashtags")
    sink = _trend_spans(spark, data_dir, root, parts, None,
                        lambda posts: trends.start_approx_trending(posts, "received_at", f"{root}/trends", trigger), trigger)
    return sink.result(spark)


# --- the JSON feed -----------------------------------------------------------------------

def _feed_replay(spark, data_dir, root, parts):
    return Replay(read_table(spark, data_dir, "feed_json"), "arrived_at", root, parts)


def _ingest_feed(spark: SparkSession, replay: Replay, root: str, count: int | None = None, trigger: dict | None = None) -> None:
    replay.land(count)
    q = ingest.start_feed_ingest(spark, replay.landing, f"{root}/typed", f"{root}/checkpoints/ingest", trigger,
                                 max_files=_files_per_batch(spark, replay.landing))
    runner.finish(q, trigger=trigger)


def ingest_feed_json(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Stream feed records into the typed table and quarantine, stopping and restarting half-way."""
    root = _root(spark, output_dir, "ingest_feed_json")
    replay = _feed_replay(spark, data_dir, root, parts)
    _ingest_feed(spark, replay, root, replay.half(), trigger)
    _ingest_feed(spark, replay, root, trigger=trigger)
    return ingest.typed_feed(spark, f"{root}/typed")


def trending_hashtags_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Trending tags of the raw feed: ingest with quarantine, then windows of arrival time."""
    root = _root(spark, output_dir, "trending_hashtags_feed")
    replay = _feed_replay(spark, data_dir, root, parts)
    sink = None
    while not replay.done:
        _ingest_feed(spark, replay, root, 1)
        q, sink = trends.start_trending(ingest.typed_feed_stream(spark, f"{root}/typed"), "arrived_at",
                                        f"{root}/trends", trigger, name="trending_hashtags_feed")
        runner.finish(q, trigger=trigger)
    return sink.result(spark)


def label_feed_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Label each record of the raw feed with its text cluster as it arrives.

    The model is trained on the stored posts and saved. The stream loads it, as a job of its own
    would, and appends (record_id, cluster) to the ``labels`` table exactly once.
    """
    root = _root(spark, output_dir, "label_feed_stream")
    clustering.save_model(clustering.train(read_table(spark, data_dir, "posts")), f"{root}/model")
    replay = _feed_replay(spark, data_dir, root, parts)
    while not replay.done:
        _ingest_feed(spark, replay, root, replay.half())
        q = labels.start_labelling(ingest.typed_feed_stream(spark, f"{root}/typed"), f"{root}/model", f"{root}/labels",
                                   f"{root}/checkpoints/labels", trigger)
        runner.finish(q, trigger=trigger)
    return spark.read.schema(labels.LABEL_SCHEMA).parquet(f"{root}/labels")


# --- the post archive --------------------------------------------------------------------

def _archive_rounds(spark: SparkSession, data_dir: str, root: str, parts: int, rounds: list, trigger: dict | None,
                    limit: int | None = None, name: str = "archive_kept_posts") -> DataFrame:
    replay = _post_replay(spark, data_dir, root, parts)
    sink = None
    for count in rounds:
        replay.land(count)
        posts = spark.readStream.schema(replay.table.schema).option(
            "maxFilesPerTrigger", str(FILES_PER_BATCH)).parquet(replay.landing)
        q, sink = archive.start_archive(posts, f"{root}/archive", trigger, limit=limit, name=name)
        archive.finish_collection(q, trigger)
    return sink.read_back(spark)


def archive_kept_posts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """Every keyword post as a JSON line, one folder per non-empty micro-batch."""
    root = _root(spark, output_dir, "archive_kept_posts")
    return _archive_rounds(spark, data_dir, root, parts, [None], trigger)


def compact_post_archive(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """The post archive rewritten by hour of arrival, each post once.

    The first batch is compacted alone and the others are added to it, as in regular runs.
    """
    root = _root(spark, output_dir, "compact_post_archive")
    _archive_rounds(spark, data_dir, root, parts, [None], trigger)
    hourly = compaction.HourlyArchive(f"{root}/hourly")
    batches = archive.ArchiveSink(f"{root}/archive").archive
    hourly.add_batches(spark, batches, through=0)
    hourly.add_batches(spark, batches)
    return hourly.read(spark)


def restart_post_archive(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         parts: int = PARTS, trigger: dict | None = None) -> DataFrame:
    """The archive stopped after the first half of the posts and restarted for the rest."""
    root = _root(spark, output_dir, "restart_post_archive")
    return _archive_rounds(spark, data_dir, root, parts, [max(1, parts // 2), None], trigger)


COLLECTION_LIMIT = 10_000


def collect_post_archive(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         parts: int = PARTS, limit: int = COLLECTION_LIMIT, trigger: dict | None = None) -> DataFrame:
    """Archive keyword posts until more than ``limit`` are archived; the crossing batch is kept whole."""
    root = _root(spark, output_dir, "collect_post_archive")
    return _archive_rounds(spark, data_dir, root, parts, [None], trigger, limit=limit, name="collect_post_archive")


# --- reference SQL (DuckDB) -------------------------------------------------------------
# The windowed hashtag results stated directly over the ``posts`` table: each occurrence is
# placed in the ten 5-minute windows, starting on 30-second marks, that contain its arrival.

def _window_occurrences() -> str:
    from feedlens.plans.posts import KEYWORD_FILTER_POSTS

    return f"""
SELECT to_timestamp(floor(epoch(received_at) / 30) * 30 - k * 30) AS window_start, tag
FROM (SELECT received_at, parts[i] AS tag
      FROM (SELECT received_at, string_split(text, ' ') AS parts
            FROM ({KEYWORD_FILTER_POSTS}) WHERE text IS NOT NULL) p,
           LATERAL (SELECT unnest(generate_series(1, len(p.parts))) AS i)
      WHERE starts_with(parts[i], '#')) o,
     range(10) r(k)
"""


SLIDING_HASHTAG_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, tag, count(*) AS occurrences
FROM ({_window_occurrences()}) GROUP BY window_start, tag
"""

TRENDING_HASHTAGS = f"""
SELECT window_start, window_end, tag, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, tag) AS r
  FROM ({SLIDING_HASHTAG_COUNTS}))
WHERE r <= 10
"""
