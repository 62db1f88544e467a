"""Restartable ingestion of extract files with Structured Streaming.

Extract lines land as Parquet files (schema ``source_file, line_number,
line``) under a landing path (a folder or a glob such as ``landing/*/*.parquet``).
A file stream picks them up one file per micro-batch, in arrival order, and
``foreachBatch`` keeps the target tables current.

Exactly-once without an external store: the stream's checkpoint records which
files form each batch id before the batch runs, and every output of a batch
is written to a folder named by its batch id with overwrite. A batch replayed
after a crash therefore rewrites the same files with the same content. The
received lines are deduplicated on (source_file, line_number), so a line
delivered twice is applied once.

A batch derives anew only the rows that its lines touch: from the base table and
all lines received so far for the same ids. It writes these rows as changes, and
the current table is the base table with the newest change of every id. This
equals the batch job over the same files, whatever the batch boundaries, restarts
or arrival order, also where a later line contradicts an earlier one. Readers see
the changes of finished batches only. Quarantined lines and key clashes are
written once, by the batch that first meets them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from shopsight.sources.extracts import ORDER_ITEMS_EXTRACT, REFUNDS_EXTRACT, ExtractSpec, line_id, parse_extract
from shopsight.sources.schemas import EXTRACT_LINES, ORDER_ITEM_REFUNDS, ORDER_ITEMS, SHOP_ORDERS
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.upkeep.loads import append_rows, refresh_orders, upsert


#: What tells the lines of extract files apart.
LINE = ["source_file", "line_number"]


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one ingestion stream under ``root``."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def received(self) -> str:
        return f"{self.root}/received"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished"

    def versions(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def version(self, table: str, batch_id: int) -> str:
        return f"{self.versions(table)}/batch_id={batch_id:012d}"


def finished_batch(spark: SparkSession, layout: StreamLayout) -> int:
    """The last batch whose outputs are all written; -1 before any."""
    try:
        return spark.read.parquet(layout.finished).agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return -1


def touched(spark: SparkSession, layout: StreamLayout, key: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The ids that a batch's lines name, as ``key``, and its lines with all earlier ones for these ids."""
    received = spark.read.parquet(layout.received)
    own = received.where(F.col("batch_id") == batch_id)
    ids = own.where("id is not null").select(F.col("id").alias(key)).distinct()
    earlier = received.where(F.col("batch_id") < batch_id).join(ids, F.col("id") == F.col(key), "left_semi")
    columns = EXTRACT_LINES.fieldNames()
    return ids, own.select(*columns).union(earlier.select(*columns)).dropDuplicates(LINE)


def record(ids: DataFrame, rows: DataFrame, layout: StreamLayout, table: str, batch_id: int) -> None:
    """Write the rows that the touched ``ids`` now have; ``row`` is null for an id that has none (any more)."""
    key = ids.columns[0]
    rows = rows.select(F.col(key).alias("_key"), F.struct(*rows.columns).alias("row"))
    changes = ids.join(rows, F.col(key) == F.col("_key"), "left").select(key, "row")
    changes.write.mode("overwrite").parquet(layout.version(f"{table}_changes", batch_id))


def as_of(layout: StreamLayout, table: str, initial: DataFrame, batch_id: int) -> DataFrame:
    """The table after a batch: ``initial`` (its key first) with the newest change of every id up to then."""
    if batch_id < 0:
        return initial
    key = initial.columns[0]
    changes = initial.sparkSession.read.parquet(layout.versions(f"{table}_changes")).where(F.col("batch_id") <= batch_id)
    newest = changes.groupBy(key).agg(F.max_by("row", "batch_id").alias("row"))
    kept = initial.join(newest.select(key), key, "left_anti").select(*initial.columns)
    return kept.unionByName(newest.where("row is not null").select("row.*"))


def report_once(rows: DataFrame, layout: StreamLayout, table: str, keys: list[str], batch_id: int) -> None:
    """Write the rows that no earlier batch has reported; the folders of all batches make one table without repeats."""
    try:
        earlier = rows.sparkSession.read.parquet(layout.versions(table)).where(F.col("batch_id") < batch_id)
        rows = rows.join(earlier.select(*keys), keys, "left_anti").select(*rows.columns)
    except AnalysisException:
        pass  # the first batch
    rows.write.mode("overwrite").parquet(layout.version(table, batch_id))


def _start(spark: SparkSession, landing: str, layout: StreamLayout, spec: ExtractSpec,
           on_batch: Callable[[int], None], files_per_batch: int,
           after_batch: Callable[[int], None] | None = None, every: str | None = None) -> StreamingQuery:
    lines = (spark.readStream.schema(EXTRACT_LINES)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing))

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("id", line_id(spec)).sortWithinPartitions("id")
        lines.write.mode("overwrite").parquet(f"{layout.received}/batch_id={batch_id:012d}")
        on_batch(batch_id)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{layout.finished}/batch_id={batch_id:012d}")
        if after_batch is not None:
            after_batch(batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _run(spark: SparkSession, landing: str, layout: StreamLayout, spec: ExtractSpec,
         on_batch: Callable[[int], None], files_per_batch: int,
         after_batch: Callable[[int], None] | None = None) -> None:
    query = _start(spark, landing, layout, spec, on_batch, files_per_batch, after_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _refund_batches(spark: SparkSession, layout: StreamLayout, base: DataFrame):
    def on_batch(batch_id: int) -> None:
        ids, lines = touched(spark, layout, "order_item_refund_id", batch_id)
        parsed = parse_extract(lines, REFUNDS_EXTRACT)
        stored = base.join(ids, "order_item_refund_id", "left_semi")
        merged = upsert(stored, parsed.rows.select(*base.columns), "order_item_refund_id").drop("change")
        record(ids, merged, layout, "order_item_refunds", batch_id)
        report_once(parsed.quarantine, layout, "refund_quarantine", LINE, batch_id)
    return on_batch


def start_refund_stream(spark: SparkSession, landing: str, refunds: DataFrame, root: str,
                        every: str = "1 minute", files_per_batch: int = 1) -> StreamingQuery:
    """Keep ingesting refund extract files as they land, one micro-batch per
    ``every``; returns the running query. ``current_refunds`` reads the merged table."""
    layout = StreamLayout(root)
    base = refunds.select(*ORDER_ITEM_REFUNDS.fieldNames())
    return _start(spark, landing, layout, REFUNDS_EXTRACT, _refund_batches(spark, layout, base), files_per_batch, every=every)


def current_refunds(spark: SparkSession, root: str, refunds: DataFrame) -> DataFrame:
    """The merged refunds table of the stream under ``root`` as of its last finished batch."""
    layout = StreamLayout(root)
    return as_of(layout, "order_item_refunds", refunds.select(*ORDER_ITEM_REFUNDS.fieldNames()), finished_batch(spark, layout))


def stream_refund_extracts(spark: SparkSession, landing: str, refunds: DataFrame, root: str,
                           files_per_batch: int = 1,
                           after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Ingest refund extract files from ``landing`` into the merged refunds table.

    Runs until all files present have been processed (restart it to pick up
    more), then writes the merged table and returns it. ``after_batch`` is called with each
    batch id once its outputs are written, before the batch is committed.
    """
    layout = StreamLayout(root)
    base = refunds.select(*ORDER_ITEM_REFUNDS.fieldNames())
    _run(spark, landing, layout, REFUNDS_EXTRACT, _refund_batches(spark, layout, base), files_per_batch, after_batch)
    return write_snapshot(current_refunds(spark, root, refunds), snapshot_path(spark, "order_item_refunds", root))


def _order_item_batches(spark: SparkSession, layout: StreamLayout, base_items: DataFrame, base_orders: DataFrame):
    def on_batch(batch_id: int) -> None:
        ids, lines = touched(spark, layout, "order_item_id", batch_id)
        parsed = parse_extract(lines, ORDER_ITEMS_EXTRACT)
        stored = base_items.join(ids, "order_item_id", "left_semi")
        merged = append_rows(stored, parsed.rows.select(*base_items.columns), "order_item_id")
        record(ids, merged.drop("status"), layout, "order_items", batch_id)
        report_once(merged.where(F.col("status") == "clash"), layout, "order_item_clashes", ["order_item_id"], batch_id)
        report_once(parsed.quarantine, layout, "order_item_quarantine", LINE, batch_id)
        before, after = (as_of(layout, "order_items", base_items, b) for b in (batch_id - 1, batch_id))
        # An item that is taken back leaves the order that it was in.
        orders = before.union(after).join(ids, "order_item_id", "left_semi").select("order_id").distinct()
        summary = refresh_orders(base_orders.join(orders, "order_id", "left_semi"), after.join(orders, "order_id", "left_semi"))
        record(orders, summary.drop("changed"), layout, "shop_orders", batch_id)
    return on_batch


def stream_order_item_extracts(spark: SparkSession, landing: str, items: DataFrame, orders: DataFrame,
                               root: str, files_per_batch: int = 1,
                               after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Ingest order-item extract files: append items, report clashes and keep the order
    summary in step; then writes both tables and returns the order summary."""
    layout = StreamLayout(root)
    base_items = items.select(*ORDER_ITEMS.fieldNames())
    on_batch = _order_item_batches(spark, layout, base_items, orders.select(*SHOP_ORDERS.fieldNames()))
    _run(spark, landing, layout, ORDER_ITEMS_EXTRACT, on_batch, files_per_batch, after_batch)
    write_snapshot(as_of(layout, "order_items", base_items, finished_batch(spark, layout)),
                   snapshot_path(spark, "order_items", root))
    return write_snapshot(current_order_summary(spark, root, items, orders), snapshot_path(spark, "shop_orders", root))


def start_order_item_stream(spark: SparkSession, landing: str, items: DataFrame, orders: DataFrame, root: str,
                            every: str = "1 minute", files_per_batch: int = 1) -> StreamingQuery:
    """Keep ingesting order-item extract files as they land; returns the running query.
    ``current_order_summary`` reads the order summary it keeps in step."""
    layout = StreamLayout(root)
    on_batch = _order_item_batches(spark, layout, items.select(*ORDER_ITEMS.fieldNames()),
                                   orders.select(*SHOP_ORDERS.fieldNames()))
    return _start(spark, landing, layout, ORDER_ITEMS_EXTRACT, on_batch, files_per_batch, every=every)


def current_order_summary(spark: SparkSession, root: str, items: DataFrame, orders: DataFrame) -> DataFrame:
    """The order summary of the stream under ``root`` as of its last finished batch (the
    refreshed base tables before any batch)."""
    initial = refresh_orders(orders.select(*SHOP_ORDERS.fieldNames()),
                             items.select(*ORDER_ITEMS.fieldNames())).drop("changed")
    layout = StreamLayout(root)
    return as_of(layout, "shop_orders", initial, finished_batch(spark, layout))
