"""The left-join subtotal report maintained while invoice records arrive.

The stream reads delivered invoice records (Parquet files landing in a
folder) and parses them as the batch job does.  Each micro-batch reduces its
records to one row of partial measures per (entity, counterparty): the greatest
rating and the ARAP and ACCR sums.  There is no watermark, so no record is
dropped for arriving late, however far behind; every delivered row counts
once per occurrence.

A ``foreachBatch`` sink writes these measures to ``<out>/added/batch_id=<n>``,
overwriting that folder, so a batch replayed after a failure or restart
rewrites the same rows and nothing is counted twice.  They are all the state
that there is: no task holds the groups of earlier micro-batches in memory.
Progress lives in the checkpoint folder; a new query on the same checkpoint
resumes where the last one stopped.

The report is made from the merged measures joined to the (static) tiers and
aggregated over the seven groupings.  With ``snapshot=True`` each micro-batch
also writes that report to ``<out>/report/batch_id=<n>``; ``current_report``
computes it on demand.

Compaction.  Every ``compact_every`` micro-batches the merged measures are
written as a base table ``<out>/base/through=<n>``; readers then take the
newest base plus what was added after it (older folders are pruned by
their partition value, not read), so the cost of a report stays that of the
groups, not of the stream's history.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgercube.plans import report as rpt
from ledgercube.sources import feeds

# Columns of a delivered invoice record.
FEED_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"

LEFT_SPEC = rpt.ReportSpec(how="left")

_GROUP = ["counter_party", "legal_entity"]


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice records as a stream of Parquet files landing in ``source``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def record_measures(records: DataFrame) -> DataFrame:
    """Per (entity, counterparty) partial measures of delivered records."""
    typed = feeds.typed_invoice_records(records, keep=())
    return rpt.fact_measures(typed, LEFT_SPEC)


def _newest_base(spark: SparkSession, out_dir: str) -> int | None:
    """The micro-batch id of the newest complete base table, if any.

    A base is listed in ``<out>/base_index`` only after it is fully written.
    """
    try:
        row = spark.read.parquet(f"{out_dir}/base_index").agg(F.max("through")).first()
    except AnalysisException:
        # No compaction has finished yet.
        return None
    return None if row is None else row[0]


def latest_measures(spark: SparkSession, out_dir: str, through: int | None = None) -> DataFrame:
    """The measures of every group so far: the newest base table (if any)
    merged with those added after it (up to micro-batch ``through``)."""
    base_id = _newest_base(spark, out_dir)
    parts = spark.read.parquet(f"{out_dir}/added")
    if through is not None:
        parts = parts.where(F.col("batch_id") <= through)
    if base_id is not None and (through is None or base_id <= through):
        base = spark.read.parquet(f"{out_dir}/base/through={base_id}")
        parts = parts.where(F.col("batch_id") > base_id).drop("batch_id").unionByName(base)
    return rpt.merge_measures(parts, _GROUP)


def compact(spark: SparkSession, out_dir: str, through: int) -> None:
    """Write the measures up to micro-batch ``through`` as a base table, then list
    it in the base index.  A replayed batch finds its base there and keeps it."""
    if _newest_base(spark, out_dir) == through:
        return
    latest_measures(spark, out_dir, through).write.mode("overwrite").parquet(f"{out_dir}/base/through={through}")
    index = spark.createDataFrame([(through,)], "through bigint")
    index.write.mode("overwrite").parquet(f"{out_dir}/base_index/entry={through}")


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as written by the newest micro-batch (``snapshot=True``).

    Each snapshot is written before its micro-batch commits, so the newest
    one reflects every micro-batch up to it.
    """
    snapshots = spark.read.parquet(f"{out_dir}/report")
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id")


def current_report(spark: SparkSession, out_dir: str, tiers: DataFrame) -> DataFrame:
    """The left-join report over every record processed so far."""
    return rpt.report_from_measures(latest_measures(spark, out_dir), tiers, LEFT_SPEC)


def start_feed_report(
    spark: SparkSession,
    source: str,
    tiers: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    snapshot: bool = True,
    query_name: str | None = None,
    compact_every: int = 50,
    snapshot_every: int = 1,
) -> StreamingQuery:
    """Start (or resume, from ``checkpoint``) the streaming report.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, for instance
    ``{"availableNow": True}`` to process what has landed and stop, or
    ``{"processingTime": "30 seconds"}`` to keep running.  A snapshot
    recomputes the whole report, so on large inputs write one every
    ``snapshot_every`` micro-batches; the added measures are written every time.

    The static tiers are reduced to (counterparty, tier, copies) once, when
    the query starts, and each snapshot reads that small table.
    """
    records = read_feed_stream(spark, source, max_files_per_trigger)
    reduced_tiers = tiers.groupBy("counter_party", "tier").agg(F.count(F.lit(1)).alias("copies"))
    tiers_path = f"{out_dir}/tiers/{uuid.uuid4().hex}"
    if snapshot:
        reduced_tiers.write.parquet(tiers_path)

    def write_batch(arrived: DataFrame, batch_id: int) -> None:
        s = arrived.sparkSession
        record_measures(arrived).write.mode("overwrite").parquet(f"{out_dir}/added/batch_id={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(s, out_dir, batch_id)
        if snapshot and snapshot_every and batch_id % snapshot_every == 0:
            report = rpt.report_from_measures(
                latest_measures(s, out_dir), s.read.parquet(tiers_path), LEFT_SPEC, tier_copies="copies"
            )
            report.write.mode("overwrite").parquet(f"{out_dir}/report/batch_id={batch_id}")

    writer = (
        records.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
