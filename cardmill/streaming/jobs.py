"""Streaming loads: card edits, price pages and content documents as they land.

Each stream uses ``foreachBatch`` with a checkpoint. Every micro-batch merges
its rows into a folded state that is associative and idempotent, writes the
new state and the updated output to a folder named after the batch id, and
writes a ``_COMPLETE`` marker last. A restarted stream replays at most the last
unfinished batch, whose folders are simply rewritten; replaying rows already
merged changes nothing. So the drained result does not depend on how rows were
grouped into micro-batches or in which order they arrived.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.operators.edits import valid_edits, validate_card_edits
from cardmill.plans import card_load
from cardmill.session import materialize, work_dir
from cardmill.sources import feeds
from cardmill.sources.catalog_io import list_folders, path_exists
from cardmill.sources.tables import Inputs, table_path


#: Micro-batches in which the files waiting at the start are worked off.
BACKLOG_BATCHES = 4

#: Most partitions of a stream's keyed state. Every task reports on each of them, so what
#: the driver receives grows with the square of their number.
STATE_PARTITIONS = 48


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of ``source``: one file, or a folder of part files.

    Every micro-batch merges its rows into the whole state so far. Unless told
    otherwise, a batch therefore takes an equal share of the files, so that a
    large backlog makes larger batches, not more of them.

    Spark streams a single file only when a pattern names it, hence the pattern
    that matches just this name.
    """
    if max_files_per_trigger is None:
        waiting = len(spark.read.schema(schema).parquet(source).inputFiles()) if path_exists(spark, source) else 0
        max_files_per_trigger = max(1, -(-waiting // BACKLOG_BATCHES))
    pattern = f"{source[:-1]}[{source[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)


def _newest(spark: SparkSession, root: str, prefix: str, before: str | None = None):
    """The newest complete output folder, optionally only among those older than ``before``."""
    for name in reversed(list_folders(spark, root)):
        if before is not None and f"{root}/{name}" >= before:
            continue
        if name.startswith(prefix) and path_exists(spark, f"{root}/{name}/_COMPLETE"):
            return f"{root}/{name}"
    return None


def _mark_complete(spark: SparkSession, folder: str, attempt: str | None = None) -> None:
    """Write the batch's completion marker last; it names the attempt folder holding its output."""
    spark.createDataFrame([(attempt or folder,)], "attempt string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/_COMPLETE")


def _attempt(spark: SparkSession, folder: str) -> str:
    return spark.read.parquet(f"{folder}/_COMPLETE").first()["attempt"]


def _drain(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_card_edit_folder(spark: SparkSession, stored: dict, source: str, work: str,
                            max_files_per_trigger: int | None = None) -> str:
    """Apply a folder of card edit files as a stream; returns the newest output folder."""
    stream = read_stream(spark, source, schemas.CARD_EDITS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{work}/out/batch-{batch_id:012d}"
        attempt = f"{folder}/attempt-{uuid.uuid4().hex[:8]}"
        prev = _newest(spark, f"{work}/out", "batch-", before=folder)
        previous = None
        if prev:
            at = _attempt(spark, prev)
            previous = {n: spark.read.parquet(f"{at}/state/{n}") for n in card_load.STATE_TABLES}
        state, _ = card_load.judge_and_fold(batch, f"{attempt}/state", f"{attempt}/quarantine", previous)
        catalog = card_load.build_catalog(spark, stored, state)
        catalog["cards"].write.parquet(f"{attempt}/cards")
        _mark_complete(spark, folder, attempt)

    _drain(stream, handle, f"{work}/checkpoint")
    return _newest(spark, f"{work}/out", "batch-")


def stream_card_edits(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Card edits read as a stream and applied to the stored catalogue; drained cards."""
    inp = Inputs(spark, root)
    stored = card_load.stored_catalog(spark, inp.catalog_cards, inp.catalog_sets, inp.catalog_rarities)
    work = work or work_dir(spark, "edit-stream")
    folder = stream_card_edit_folder(spark, stored, table_path(root, "card_edits"), work)
    if folder is None:
        return inp.catalog_cards
    return spark.read.schema(schemas.CARDS).parquet(f"{_attempt(spark, folder)}/cards")


LATEST_STREAM_COLUMNS = ["trend", "avg", "low", "trend_foil"]


def _latest_entries(pages: DataFrame) -> DataFrame:
    guide = feeds.read_price_guide(pages).where(F.col("id_product").isNotNull())
    return guide.groupBy("id_product").agg(
        F.max(F.struct("version", "page_id", "position", *LATEST_STREAM_COLUMNS)).alias("b"))


def stream_price_folder(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    """Stream a folder of price page files into a latest-price table per product."""
    stream = read_stream(spark, source, schemas.PRICE_PAGES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{work}/out/batch-{batch_id:012d}"
        fresh = _latest_entries(batch)
        prev = _newest(spark, f"{work}/out", "batch-", before=folder)
        if prev:
            fresh = spark.read.parquet(f"{prev}/latest").unionByName(fresh).groupBy("id_product").agg(
                F.max("b").alias("b"))
        fresh.write.mode("overwrite").parquet(f"{folder}/latest")
        _mark_complete(spark, folder)

    _drain(stream, handle, f"{work}/checkpoint")
    return _newest(spark, f"{work}/out", "batch-")


def stream_price_guides(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Latest price per product, kept up to date as price pages stream in."""
    work = work or work_dir(spark, "price-stream")
    folder = stream_price_folder(spark, table_path(root, "price_pages"), work)
    if folder is None:
        return spark.createDataFrame([], "id_product bigint, version bigint, trend decimal(12,2), "
                                         "avg decimal(12,2), low decimal(12,2), trend_foil decimal(12,2)")
    return spark.read.parquet(f"{folder}/latest").select(
        "id_product", "b.version", *[f"b.{c}" for c in LATEST_STREAM_COLUMNS])


def price_series(entries: DataFrame) -> DataFrame:
    """(id_product, series): each product's entry per version, in order of version.

    ``entries`` has (id_product, version, page_id, position, trend); the highest page, then
    the later position counts. One shuffle by product serves both steps.
    """
    best = entries.repartition("id_product").groupBy("id_product", "version").agg(F.max(F.struct("page_id", "position", "trend")).alias("b"))
    entry = F.struct("version", F.col("b.page_id").alias("page_id"), F.col("b.position").alias("position"), F.col("b.trend").alias("trend"))
    return best.groupBy("id_product").agg(F.sort_array(F.collect_list(entry)).alias("series"))


def price_alerts(products: DataFrame, least_move: float) -> DataFrame:
    """(id_product, version, old_trend, trend): every move of a product's trend by ``least_move`` since its last alert.

    ``products`` is what ``price_series`` returns. A product has at most one trend
    per snapshot, so its whole series is walked within a row.
    """
    move, money = F.lit(str(least_move)).cast("decimal(6,4)"), "decimal(12,2)"
    nothing = F.array().cast(f"array<struct<version:bigint,old_trend:{money},trend:{money}>>")

    def step(seen, now):
        old = seen["reference"]
        moved = (now["trend"] != old) & (F.abs(now["trend"] - old) >= old * move)
        alert = F.array(F.struct(now["version"].alias("version"), old.alias("old_trend"), now["trend"].alias("trend")))
        return F.struct(F.when(old.isNull() | moved, now["trend"]).otherwise(old).alias("reference"),
                        F.when(moved, F.concat(seen["alerts"], alert)).otherwise(seen["alerts"]).alias("alerts"))

    start = F.struct(F.lit(None).cast(money).alias("reference"), nothing.alias("alerts"))
    known = F.filter("series", lambda entry: entry["trend"].isNotNull())
    return products.select("id_product", F.inline(F.aggregate(known, start, step, lambda seen: seen["alerts"])))


def stream_alert_folder(spark: SparkSession, source: str, work: str, least_move: float = 0.2, max_files_per_trigger: int | None = None):
    """Stream a folder of price page files into a table of price alerts; returns the newest output folder.

    The state is one row per product with its entry per version. Pages that arrive
    late take their place in it by version. Every micro-batch moves the state once
    and then draws the alerts from it row by row.
    """
    stream = read_stream(spark, source, schemas.PRICE_PAGES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{work}/out/batch-{batch_id:012d}"
        entries = feeds.read_price_guide(batch).where("id_product is not null").select("id_product", "version", "page_id", "position", "trend")
        prev = _newest(spark, f"{work}/out", "batch-", before=folder)
        if prev:
            entries = spark.read.parquet(f"{prev}/products").select("id_product", F.inline("series")).unionByName(entries)
        price_series(entries).write.mode("overwrite").parquet(f"{folder}/products")
        price_alerts(spark.read.parquet(f"{folder}/products"), least_move).write.mode("overwrite").parquet(f"{folder}/alerts")
        _mark_complete(spark, folder)

    _drain(stream, handle, f"{work}/checkpoint")
    return _newest(spark, f"{work}/out", "batch-")


def stream_price_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Products whose trend moved by a fifth since they were last reported, kept up to date as price pages stream in."""
    folder = stream_alert_folder(spark, table_path(root, "price_pages"), work or work_dir(spark, "price-alerts"))
    if folder is None:
        return spark.createDataFrame([], "id_product bigint, version bigint, old_trend decimal(12,2), trend decimal(12,2)")
    return spark.read.parquet(f"{folder}/alerts")


def stream_content_folder(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    """Stream content documents; each micro-batch merges its unseen documents into the
    folded state and writes the content catalogue anew from it. Revisions are ordered by
    their place in the documents, so documents arriving late still apply in doc_id order.

    The catalogue is in ``catalog`` of the attempt folder that the batch's marker
    names, with a report of the sets that share a name beside it. The state, the
    list of documents seen and the rejected revisions of all documents so far lie there too."""
    from cardmill.jobs.content import CONTENT_OUTPUT, commit_content, content_cards

    stream = read_stream(spark, source, schemas.CONTENT_DOCS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{work}/out/batch-{batch_id:012d}"
        attempt = f"{folder}/attempt-{uuid.uuid4().hex[:8]}"
        prev = _newest(spark, f"{work}/out", "batch-", before=folder)
        at = _attempt(spark, prev) if prev else None
        if at:
            batch = batch.join(spark.read.parquet(f"{at}/seen").select("doc_id"), "doc_id", "left_anti")
        docs = materialize(batch.dropDuplicates(["doc_id"]), f"{attempt}/docs")
        feed = materialize(feeds.content_revisions(docs), f"{attempt}/feed", int(spark.conf.get("spark.sql.shuffle.partitions")))
        seen = docs.select("doc_id", "version", "lastUpdates")
        rejected = validate_card_edits(feed, dedupe=False).where(F.col("rule").isNotNull())
        state = card_load.edit_state(valid_edits(feed, dedupe=False), f"{attempt}/state")
        if at:
            seen = spark.read.parquet(f"{at}/seen").unionByName(seen)
            rejected = spark.read.parquet(f"{at}/quarantine").unionByName(rejected)
            state = card_load.merge_states({n: spark.read.parquet(f"{at}/state/{n}") for n in card_load.STATE_TABLES}, state)
        seen = materialize(seen, f"{attempt}/seen")
        rejected.write.parquet(f"{attempt}/quarantine")
        state = card_load.materialize_state(state, f"{attempt}/state")
        content_cards(state).select(*CONTENT_OUTPUT).write.mode("overwrite").parquet(f"{folder}/cards")
        commit_content(spark, seen, state, f"{attempt}/catalog")
        _mark_complete(spark, folder, attempt)

    _drain(stream, handle, f"{work}/checkpoint")
    return _newest(spark, f"{work}/out", "batch-")


def stream_content_docs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Content documents loaded as they land; drained result equals the batch content load."""
    work = work or work_dir(spark, "content-stream")
    folder = stream_content_folder(spark, table_path(root, "content_docs"), work)
    return spark.read.parquet(f"{folder}/cards")


@contextmanager
def shuffle_partitions(spark: SparkSession, most: int):
    """Streams started inside shuffle into at most ``most`` partitions, and keep to them."""
    setting = "spark.sql.shuffle.partitions"
    now = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(now), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, now)


def windowed_edit_counts(spark: SparkSession, root: str, work: str | None = None,
                         watermark: str = "1 day", window: str = "1 hour", state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Card edits per hour of edit time, with a watermark dropping edits that arrive too late.

    Only the seq values inside the watermark are kept as state. Every micro-batch
    writes its own counts, under its number, so a repeated batch replaces them;
    the newest hours are counted without waiting for the watermark to pass.
    """
    work = work or work_dir(spark, "edit-counts")
    stream = read_stream(spark, table_path(root, "card_edits"), schemas.CARD_EDITS)
    counts = (stream.select("seq", "edited_at").withWatermark("edited_at", watermark)
              .dropDuplicatesWithinWatermark(["seq"])
              .select(F.window("edited_at", window).alias("window")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("window").agg(F.count(F.lit(1)).alias("edits")).write.mode("overwrite").parquet(f"{work}/out/batch={batch_id}")

    with shuffle_partitions(spark, state_partitions):
        _drain(counts, handle, f"{work}/checkpoint")
    return (spark.read.parquet(f"{work}/out").groupBy("window").agg(F.sum("edits").alias("edits"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "edits"))
