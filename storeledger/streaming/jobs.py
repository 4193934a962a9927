"""Streaming versions of the order jobs.

Sources are file streams over a table's Parquet files, in arrival order.
Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off. Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that replaces the folder ``batch_id=<n>`` of its
batch, so a batch replayed after a failure overwrites its own earlier output
instead of adding to it. Results that are upserted per key are read back as
the row of the latest batch per key.

State: replayed events are dropped with a stateful ``dropDuplicates`` on the
event id. Replays are not promised to arrive within any time bound, so no
watermark can expire that state; for very large streams configure the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.baskets import parse_baskets
from storeledger.operators import fulfilment
from storeledger.operators.baskets import lines_of
from storeledger.operators.runtime import bounded_broadcast, scratch_folder
from storeledger.operators.sequence import gapless_numbers, minute_bucket, running_sums_before
from storeledger.sources.schemas import MONEY_SUM, SCHEMAS
from storeledger.sources.tables import arrivals_path, read_table, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its Parquet files.

    A table stored as a folder of files is streamed file by file; a table
    stored as a single file is streamed from its folder with a file-name
    filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _folders(spark, label, out_dir, checkpoint_dir):
    out_dir = out_dir or scratch_folder(spark, label)
    return out_dir, checkpoint_dir or f"{out_dir}/_checkpoint"


def _run(writer, checkpoint_dir: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _batch_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key of an upserted batch folder."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _distinct_events(spark, folder, max_files):
    return stream_table(spark, folder, "line_events", max_files).dropDuplicates(["order_detail_id"])


def stream_ingest_order_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each new order line once to the order lines of ``out_dir``.

    With a store's folder as ``out_dir``, all jobs on that store read the new lines, too.
    """
    out_dir, checkpoint_dir = _folders(spark, "ingest-order-lines", out_dir, checkpoint_dir)
    lines = _distinct_events(spark, folder, max_files_per_trigger).select(
        "order_detail_id", "order_id", "product_id", "quantity", "subtotal"
    )
    sink = arrivals_path(out_dir, "order_details")
    _run(lines.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint_dir)
    return spark.read.schema(SCHEMAS["order_details"]).parquet(sink)


def stream_stock_levels(
    spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current absolute stock per product as lines arrive; negative levels flagged ``oversold``."""
    out_dir, checkpoint_dir = _folders(spark, "stock-levels", out_dir, checkpoint_dir)
    products = bounded_broadcast(read_table(spark, folder, "products").select("product_id", "stock"))
    known = products.select("product_id")
    moved = (
        _distinct_events(spark, folder, max_files_per_trigger)
        .join(known, "product_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("moved"))
    )
    sink = f"{out_dir}/stock_levels"

    def write(batch: DataFrame, batch_id: int) -> None:
        levels = batch.join(products, "product_id").select(
            "product_id", (F.col("stock").cast("long") - F.col("moved")).alias("stock_level")
        ).withColumn("oversold", F.col("stock_level") < 0)
        _batch_sink(sink)(levels, batch_id)

    _run(moved.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)
    return latest_per_key(spark.read.parquet(sink), ["product_id"])


def stream_daily_line_revenue(
    spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines, units and revenue per event day and product, late events in their own day."""
    out_dir, checkpoint_dir = _folders(spark, "daily-line-revenue", out_dir, checkpoint_dir)
    daily = (
        _distinct_events(spark, folder, max_files_per_trigger)
        .groupBy(F.to_date("event_time").alias("event_date"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("long").alias("units"),
            F.sum("subtotal").cast(MONEY_SUM).alias("revenue"),
        )
    )
    sink = f"{out_dir}/daily_line_revenue"
    _run(daily.writeStream.outputMode("update").foreachBatch(_batch_sink(sink)), checkpoint_dir)
    return latest_per_key(spark.read.parquet(sink), ["event_date", "product_id"])


def stream_amend_quantities(
    spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert order lines with the accepted change of largest id as changes arrive.

    The stream state holds one row per changed line id: the quantity of its
    valid change with the largest change id, so a late, older change never
    wins. Each batch joins only its updated ids to the order lines; changes
    to unknown lines find no line and are dropped there.
    """
    out_dir, checkpoint_dir = _folders(spark, "amend-quantities", out_dir, checkpoint_dir)
    lines = read_table(spark, folder, "order_details").select("order_detail_id", "order_id", "product_id", "subtotal")
    changes = stream_table(spark, folder, "quantity_changes", max_files_per_trigger)
    latest = (
        changes.where(F.col("new_quantity").isNotNull() & (F.col("new_quantity") >= 0))
        .groupBy("order_detail_id")
        .agg(F.max_by("new_quantity", "change_id").alias("quantity"))
    )
    sink = f"{out_dir}/amended_lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows sharing an order_detail_id are copies, so one per id is kept.
        rows = batch.join(lines, "order_detail_id").dropDuplicates(["order_detail_id"])
        _batch_sink(sink)(rows.select("order_detail_id", "order_id", "product_id", "quantity", "subtotal"), batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)
    result = latest_per_key(spark.read.parquet(sink), ["order_detail_id"])
    return result.select("order_detail_id", "order_id", "product_id", "quantity", "subtotal")


def stream_basket_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Request lines as requests arrive; unreadable baskets go to a quarantine folder."""
    out_dir, checkpoint_dir = _folders(spark, "basket-lines", out_dir, checkpoint_dir)
    requests = stream_table(spark, folder, "order_requests", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_baskets(batch).persist()
        lines = lines_of(parsed)
        lines.write.mode("overwrite").parquet(f"{out_dir}/request_lines/batch_id={batch_id}")
        bad = parsed.where(F.col("basket_error").isNotNull()).drop("basket_lines").withColumnRenamed(
            "basket_error", "error"
        )
        bad.write.mode("overwrite").parquet(f"{out_dir}/request_quarantine/batch_id={batch_id}")
        parsed.unpersist()

    _run(requests.writeStream.foreachBatch(write), checkpoint_dir)
    good = spark.read.parquet(f"{out_dir}/request_lines").select(
        "request_id", "line_no", "product_id", "quantity", F.lit(None).cast("string").alias("error")
    )
    bad = spark.read.parquet(f"{out_dir}/request_quarantine").select(
        "request_id",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("int").alias("quantity"),
        "error",
    )
    return good.unionByName(bad)



def _place_as_they_arrive(spark, folder, place, as_of, out_dir, checkpoint_dir, max_files_per_trigger) -> DataFrame:
    """Place requests as they arrive with ``place``, carrying stock and ids between batches.

    Requests are handled in order of ``received_at``, ties by ``request_id``.
    Batch ``n`` reads the stock and the last ids left by batch ``n - 1`` from
    ``<out_dir>/state`` and writes its outcomes, orders, lines and the new
    state under ``batch_id=n``; a replayed batch recomputes from the same
    state and replaces its own output.
    """
    products = read_table(spark, folder, "products")
    customers = read_table(spark, folder, "customers")
    first_state = {
        "order_id": read_table(spark, folder, "purchase_orders").agg(F.max("order_id")).first()[0] or 0,
        "order_detail_id": read_table(spark, folder, "order_details").agg(F.max("order_detail_id")).first()[0] or 0,
    }
    requests = stream_table(spark, folder, "order_requests", max_files_per_trigger)

    def state_before(batch_id: int):
        """(stock table, last order id, last line id) left by the batches before ``batch_id``."""
        if batch_id == 0:
            return products, first_state["order_id"], first_state["order_detail_id"]
        prev = f"{out_dir}/state/batch_id={batch_id - 1}"
        ids = spark.read.parquet(f"{prev}/ids").first()
        stock = spark.read.parquet(f"{prev}/stock")
        current = products.drop("stock").join(stock, "product_id")
        return current, ids["order_id"], ids["order_detail_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        stock, last_order, last_line = state_before(batch_id)
        ordered = gapless_numbers(batch, ["received_at", "request_id"], minute_bucket("received_at"), name="_seq")
        result = place(ordered, customers, stock, last_order, last_line, F.to_date(F.lit(as_of)), seq=F.col("_seq"))
        base = f"{out_dir}/batches/batch_id={batch_id}"
        result.outcomes.write.mode("overwrite").parquet(f"{base}/outcomes")
        result.lines.write.mode("overwrite").parquet(f"{base}/order_lines")
        result.headers().write.mode("overwrite").parquet(f"{base}/orders")
        if result.line_outcomes is not None:
            result.line_outcomes.write.mode("overwrite").parquet(f"{base}/line_outcomes")
        written = spark.read.parquet(f"{base}/order_lines")
        top = written.agg(F.max("order_id").alias("o"), F.max("order_detail_id").alias("d")).first()
        ids = spark.createDataFrame(
            [(top["o"] or last_order, top["d"] or last_line)], "order_id long, order_detail_id long"
        )
        state = f"{out_dir}/state/batch_id={batch_id}"
        result.stock.write.mode("overwrite").parquet(f"{state}/stock")
        result.products.write.mode("overwrite").parquet(f"{base}/products")
        ids.write.mode("overwrite").parquet(f"{state}/ids")

    _run(requests.writeStream.foreachBatch(write), checkpoint_dir)
    outcomes = spark.read.parquet(f"{out_dir}/batches/*/outcomes")
    return outcomes.select("request_id", "status", "order_id", "reason")


def stream_place_orders_partial(
    spark: SparkSession, folder: str, as_of: str = "2026-12-31", out_dir: str | None = None,
    checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Place requests with partial fills as they arrive, carrying stock between batches."""
    folders = _folders(spark, "place-orders-partial", out_dir, checkpoint_dir)
    return _place_as_they_arrive(spark, folder, fulfilment.place_partial_orders, as_of, *folders, max_files_per_trigger)


def stream_place_orders_complete(
    spark: SparkSession, folder: str, as_of: str = "2026-12-31", out_dir: str | None = None,
    checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Place requests as they arrive, each as a whole order or not at all, carrying stock between batches."""
    folders = _folders(spark, "place-orders-complete", out_dir, checkpoint_dir)
    return _place_as_they_arrive(spark, folder, fulfilment.place_whole_orders, as_of, *folders, max_files_per_trigger)


def stream_oversold_alerts(
    spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert when new order lines take a product's stock below zero, and one when it recovers.

    Lines take effect in order of ``ingested_at``, ties by id. Batch ``n`` starts from
    the levels that batch ``n - 1`` left in ``<out_dir>/levels`` and replaces only its
    own alerts and levels when it is repeated. Inside a batch, stock is summed by
    minute and then by line, so the lines of a product that sells most are never
    gathered in one task.
    """
    out_dir, checkpoint_dir = _folders(spark, "oversold-alerts", out_dir, checkpoint_dir)
    opening = read_table(spark, folder, "products").where(F.col("stock").isNotNull())
    opening = opening.select("product_id", F.col("stock").cast("long").alias("level"))

    def write(batch: DataFrame, batch_id: int) -> None:
        levels = spark.read.parquet(f"{out_dir}/levels/batch_id={batch_id - 1}") if batch_id else opening
        events = batch.select("order_detail_id", "product_id", "quantity", "ingested_at").persist()
        moves = running_sums_before(
            events.join(bounded_broadcast(levels), "product_id"), ["product_id"], ["ingested_at", "order_detail_id"],
            minute_bucket("ingested_at"), {"sold": F.col("quantity")},
        )
        before = F.col("level") - F.col("sold")
        after = before - F.col("quantity")
        alert = F.when((before >= 0) & (after < 0), "oversold").when((before < 0) & (after >= 0), "recovered")
        alerts = moves.select("order_detail_id", "product_id", alert.alias("alert"), after.alias("stock_level"))
        _batch_sink(f"{out_dir}/alerts")(alerts.where(F.col("alert").isNotNull()), batch_id)

        sold = events.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
        left = F.col("level") - F.coalesce("sold", F.lit(0))
        _batch_sink(f"{out_dir}/levels")(
            levels.join(sold, "product_id", "left").select("product_id", left.alias("level")), batch_id
        )
        events.unpersist()

    _run(_distinct_events(spark, folder, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint_dir)
    return spark.read.parquet(f"{out_dir}/alerts").drop("batch_id")
