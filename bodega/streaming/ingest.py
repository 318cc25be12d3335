"""Streaming ingest of flight rows and manufacturer feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.functions.text import GENDER_MAP, null_tokens, recode
from bodega.functions.parse import parse_int_text
from bodega.plans import flight_cleaning as fc
from bodega.plans.sales_sources import read_feed_lines, split_feed_lines
from bodega.sources.sinks import overwrite_partitions
from bodega.sources.tables import stream_parquet, text_schema

LANDING_COLUMNS = (
    "record_id", "airline_code", "airline_name", "origin_airport", "destination_airport",
    "departure_datetime", "booking_datetime", "status", "passenger_id", "passenger_gender",
    "passenger_age", "sales_channel", "ticket_price", "currency",
)
FEED_STREAM_COLUMNS = (
    "source", "source_ref", "sale_date", "customer_id", "sku", "channel", "quantity", "net_amount", "margin",
)


def flight_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw flight rows as a stream, every field as text, exactly as stored."""
    return stream_parquet(spark, path, text_schema(fc.RAW_COLUMNS), files_per_batch)


def null_na_tokens(raw: DataFrame) -> DataFrame:
    return raw.select(*[null_tokens(F.col(c)).alias(c) for c in fc.RAW_COLUMNS])


def type_rows(raw: DataFrame) -> DataFrame:
    """Row-level cleaning only (no table-wide imputation, no dropped rows):
    gender recode, prices, timestamps, codes and integer text."""
    typed = fc.type_row(raw.withColumn("passenger_gender", recode(F.col("passenger_gender"), GENDER_MAP)))
    return typed.withColumn("passenger_age", parse_int_text(F.col("passenger_age")))


def _drop_local_repeats(batches):
    """Drop repeats inside each Arrow batch of a task (vectorized pandas)."""
    for pdf in batches:
        yield pdf.drop_duplicates()


def start_flight_landing(raw: DataFrame, table: str, checkpoint: str):
    """Drop exact repeats of raw rows (state keyed by a digest of the raw fields, kept
    for the whole stream because late rows are accepted whatever their
    times), type each row and append to a Parquet landing table.

    Repeats are first dropped inside each task's batches, before rows are
    shuffled by content, so even a huge group of identical copies reaches
    the deduplicating task as at most one row per batch.

    The file sink commits each micro-batch in its metadata log together with
    the checkpoint, so a restart neither loses nor repeats rows.
    """
    local = raw.mapInPandas(_drop_local_repeats, raw.schema)
    # State holds a digest of each distinct row, not its fields; a null is
    # written unlike any text.
    fields = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in fc.RAW_COLUMNS]
    digest = F.unhex(F.sha2(F.concat(*fields), 256))
    distinct = local.withColumn("__digest", digest).dropDuplicates(["__digest"]).drop("__digest")
    out = type_rows(null_na_tokens(distinct)).select(*LANDING_COLUMNS)
    return (
        out.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_feed_ingest(lines: DataFrame, rows_table: str, rejects_table: str, checkpoint: str):
    """Parse feed lines per micro-batch into sale rows and quarantined lines.

    Both outputs are written with the micro-batch id as a partition, replacing
    only that partition: a batch replayed after a failure overwrites its own
    earlier attempt, so each line lands exactly once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one parse of the micro-batch, kept for the
        # two writes and released afterwards.
        parsed = read_feed_lines(batch).select(*FEED_STREAM_COLUMNS, "rejected").persist()
        try:
            rows, rejects = split_feed_lines(parsed)
            overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), rows_table, ["batch_id"])
            overwrite_partitions(rejects.withColumn("batch_id", F.lit(batch_id)), rejects_table, ["batch_id"])
        finally:
            parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def on_time_counts(raw: DataFrame) -> DataFrame:
    """Running flights and on-time flights per departure date and airline over
    the row-level cleaning (null drops, codes, timestamps); repeats count."""
    rows = fc.drop_missing(null_na_tokens(raw), fc.REQUIRED_FIRST)
    typed = fc.type_row(rows)
    rows = fc.drop_missing(typed, fc.REQUIRED_AIRPORTS)
    dated = rows.withColumn("departure_date", F.to_date("departure_datetime")).where(F.col("departure_date").isNotNull())
    return dated.groupBy("departure_date", "airline_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.count_if(F.coalesce(F.col("status") == "ON_TIME", F.lit(False))).cast("bigint").alias("on_time"),
    )


def start_on_time_counts(raw: DataFrame, table: str, checkpoint: str):
    """Maintain the counts as state and publish the whole (small, one row
    per date and airline) result after every micro-batch, replacing the
    table; replaying a batch publishes the same result again."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (
        on_time_counts(raw).writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
