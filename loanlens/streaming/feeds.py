"""Structured Streaming jobs over the loan feeds.

Every job reads its table as a file stream (in stored order, any number of
micro-batches), keeps its running state in Spark's checkpointed state store or
in tables written per batch, and writes through an idempotent sink, so a stop
and restart from the checkpoint neither loses nor double-counts rows:

* append-only results use the file sink, whose commit log makes each batch
  visible exactly once;
* keyed results (counts, current outcomes) are a changelog table partitioned
  by batch id, each batch overwriting only its own partition, and the current
  table is the latest row per key.

The ``run_*`` functions take explicit source, table and checkpoint paths. The
query functions of ``(spark, root)`` run a job over the whole table to the end
in a fresh folder under the shared storage root and return the result table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.columns import bucket_lower, is_finite
from loanlens.operators import model as mdl
from loanlens.plans import ingest
from loanlens.plans.modeling import outcome_state
from loanlens.session import fresh_folder
from loanlens.sources.tables import (
    APPLICATION_OUTCOMES,
    LOAN_APPLICATIONS,
    LOAN_CSV_LINES,
    LOAN_RECORDS,
    loan_records,
    table_path,
)

HISTOGRAM_WIDTH = 1000
# Months close once the newest issue month seen is this far past them.
ISSUE_MONTH_WATERMARK = "62 days"
PENDING_SCHEMA = "file_name string, line_no bigint, value string"
HEADER_TABLE_SCHEMA = (
    "_h_file string, header_text string, header_fields array<string>, header_count int, "
    "header_positions array<int>, batch_id long"
)


# ---------------------------------------------------------------- sources and sinks


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table stored as a folder of files or as one file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows as partition batch_id=N of ``path``.

    Re-running the same batch after a failure replaces only that partition.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current table of a changelog: per key, the row of the latest batch."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _is_directory(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    # With its schema given, a table that no batch has written a row to is empty.
    return spark.read.schema(schema + ", batch_id long").parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


class FeedStopped(Exception):
    """Ends a run that was asked to stop after some batches."""


def run_keyed_aggregate(updates: DataFrame, table: str, checkpoint: str, batches: int | None = None) -> None:
    """Run a streaming aggregation in update mode into a batch-partitioned changelog.

    The run ends when all available rows are processed, or after ``batches`` batches. The batch it is
    stopped at has written nothing and isn't committed, so the next run starts with it. Spark logs such a
    stop as the error that ended the query.
    """
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(written) == batches:
            raise FeedStopped
        write_batch_partition(batch, batch_id, table)
        written.append(batch_id)

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if FeedStopped.__name__ not in str(error):
            raise


# ---------------------------------------------------------------- running counts


def industry_count_updates(loans: DataFrame) -> DataFrame:
    return loans.groupBy("industry").agg(F.count(F.lit(1)).alias("loans"))


def amount_histogram_updates(loans: DataFrame, width: int = HISTOGRAM_WIDTH) -> DataFrame:
    lo = bucket_lower("total_loan", width)
    return (
        loans.where(is_finite("total_loan"))
        .groupBy(lo.alias("lo"))
        .agg(F.count(F.lit(1)).alias("loans"))
        .select("lo", (F.col("lo") + F.lit(width)).alias("hi"), "loans")
    )


def run_industry_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> None:
    stream = stream_parquet(spark, source, files_per_trigger)
    run_keyed_aggregate(industry_count_updates(stream), table, checkpoint)


def industry_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, table, "industry string, loans long"), ["industry"])


def streaming_industry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans per industry kept by a streaming job over the loan-record feed."""
    base = fresh_folder(spark, "industry_counts")
    run_industry_counts(spark, table_path(root, LOAN_RECORDS), f"{base}/table", f"{base}/checkpoint")
    return industry_counts_table(spark, f"{base}/table")


def run_amount_histogram(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = None, batches: int | None = None) -> None:
    stream = stream_parquet(spark, source, files_per_trigger)
    run_keyed_aggregate(amount_histogram_updates(stream), table, checkpoint, batches)


def amount_histogram_table(spark: SparkSession, table: str, last_batch: int | None = None) -> DataFrame:
    """The current histogram, or the one that stood after ``last_batch``."""
    changes = read_changelog(spark, table, "lo long, hi long, loans long")
    if last_batch is not None:
        changes = changes.where(F.col("batch_id") <= last_batch)
    return latest_per_key(changes, ["lo"]).select("lo", "hi", "loans")


def restarted_amount_histogram(spark: SparkSession, source: str, batches: int, files_per_trigger: int = 1) -> DataFrame:
    """Keep the histogram of ``source``, stop after ``batches`` batches, restart from the checkpoint and
    finish: lo, hi, loans, and loans_at_stop, what the table held when the first run had stopped."""
    base = fresh_folder(spark, "restarted_histogram")
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    run_amount_histogram(spark, source, table, checkpoint, files_per_trigger, batches)
    last = read_changelog(spark, table, "lo long, hi long, loans long").agg(F.max("batch_id")).first()[0]
    run_amount_histogram(spark, source, table, checkpoint, files_per_trigger)
    # Without any change before the stop, the table was empty then.
    stopped = amount_histogram_table(spark, table, -1 if last is None else last)
    return amount_histogram_table(spark, table).join(
        stopped.select("lo", F.col("loans").alias("loans_at_stop")), "lo", "left").fillna(0, ["loans_at_stop"])


def streaming_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The principal histogram kept by a streaming job over the loan-record feed."""
    base = fresh_folder(spark, "amount_histogram")
    run_amount_histogram(spark, table_path(root, LOAN_RECORDS), f"{base}/table", f"{base}/checkpoint")
    return amount_histogram_table(spark, f"{base}/table")


# ---------------------------------------------------------------- issue months with a watermark


def issue_month_counts(loans: DataFrame, delay: str = ISSUE_MONTH_WATERMARK) -> DataFrame:
    """Loans per issue month; a month is emitted once the watermark passes it, and
    records for months already behind the watermark are dropped as too late."""
    month = F.date_trunc("month", F.col("issue_date").cast("timestamp"))
    return (
        loans.where(F.col("issue_date").isNotNull())
        .withColumn("issue_month_start", month)
        .withWatermark("issue_month_start", delay)
        .groupBy("issue_month_start")
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def run_issue_month_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_trigger: int | None = None, delay: str = ISSUE_MONTH_WATERMARK) -> None:
    stream = stream_parquet(spark, source, files_per_trigger)
    query = (
        issue_month_counts(stream, delay).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", table)
        .trigger(availableNow=True).start()
    )
    _run(query)


def issue_month_updates(loans: DataFrame) -> DataFrame:
    """Loans per issue month over every record, late or not; those without an issue date
    are a month of their own, null. The state holds one row per month."""
    return loans.groupBy(F.trunc("issue_date", "month").alias("issue_month")).agg(F.count(F.lit(1)).alias("loans"))


def run_issue_month_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> None:
    stream = stream_parquet(spark, source, files_per_trigger)
    run_keyed_aggregate(issue_month_updates(stream), table, checkpoint)


def issue_months_table(spark: SparkSession, table: str, delay: str = ISSUE_MONTH_WATERMARK) -> DataFrame:
    """Every issue month so far, and whether it is closed: ``delay`` or more behind the newest one."""
    months = latest_per_key(read_changelog(spark, table, "issue_month date, loans long"), ["issue_month"])
    newest = months.agg(F.max("issue_month").alias("newest"))
    closed = F.col("issue_month") <= F.col("newest") - F.expr(f"INTERVAL {delay}")
    return months.crossJoin(F.broadcast(newest)).select(
        "issue_month", "loans", F.coalesce(closed, F.lit(False)).alias("closed")
    )


def streaming_issue_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans per issue month, closed or still open; together they are all records of the feed."""
    base = fresh_folder(spark, "issue_month_counts")
    run_issue_month_totals(spark, table_path(root, LOAN_RECORDS), f"{base}/table", f"{base}/checkpoint")
    return issue_months_table(spark, f"{base}/table")


# ---------------------------------------------------------------- current outcomes


def outcome_updates(reports: DataFrame) -> DataFrame:
    """Per loan: the latest report (label 1 wins at equal times) and the report count,
    kept up to date by the state store as reports arrive."""
    return outcome_state(reports)


def run_current_outcomes(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> None:
    stream = stream_parquet(spark, source, files_per_trigger)
    run_keyed_aggregate(outcome_updates(stream), table, checkpoint)


def current_outcomes_table(spark: SparkSession, table: str) -> DataFrame:
    schema = "loan_id long, is_default int, observed_at timestamp, reports long"
    return latest_per_key(read_changelog(spark, table, schema), ["loan_id"])


def streaming_current_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The current outcome per application loan, merged batch by batch."""
    base = fresh_folder(spark, "current_outcomes")
    run_current_outcomes(spark, table_path(root, APPLICATION_OUTCOMES), f"{base}/table", f"{base}/checkpoint")
    return current_outcomes_table(spark, f"{base}/table")


# ---------------------------------------------------------------- scoring applications


def run_default_scoring(spark: SparkSession, model: mdl.DefaultRiskModel, source: str, table: str,
                        checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Score arriving applications with a model fitted beforehand; the file sink
    appends each batch's scores exactly once."""
    stream = stream_parquet(spark, source, files_per_trigger)
    query = (
        model.predict(stream).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", table)
        .trigger(availableNow=True).start()
    )
    _run(query)


def streaming_default_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Arriving applications scored with a model fitted once beforehand."""
    model = mdl.fit_default_model(loan_records(spark, root))
    base = fresh_folder(spark, "default_scoring")
    run_default_scoring(spark, model, table_path(root, LOAN_APPLICATIONS), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


# ---------------------------------------------------------------- loading export lines


def _batch_folders(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _held_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The complete set of held lines as it stood after the latest batch before ``batch_id``."""
    earlier = [b for b in _batch_folders(spark, path) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], PENDING_SCHEMA)
    return spark.read.schema(PENDING_SCHEMA).parquet(f"{path}/batch_id={earlier[-1]}")


def _write_held(lines: DataFrame, batch_id: int, path: str) -> None:
    """Write the full set of held lines after a batch, even when empty."""
    lines.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def csv_ingest_batch(headers_table: str, loans_table: str, quarantine_table: str,
                     pending_table: str) -> Callable[[DataFrame, int], None]:
    """The per-batch step: remember headers, then bind and load or quarantine lines.

    Headers are kept in their own table and every batch binds against all
    headers seen so far, including its own. Lines whose file header has not
    arrived yet are held in a pending table and bound in the batch that brings
    the header. Every write replaces only the batch's own partition, so a
    re-run batch gives the same tables.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = _held_before(spark, pending_table, batch_id)
        lines = batch.select("file_name", "line_no", "value").unionByName(held)
        parsed = ingest.parse_lines(lines).persist()
        try:
            write_batch_partition(ingest.file_headers(parsed), batch_id, headers_table)
            headers = (
                spark.read.schema(HEADER_TABLE_SCHEMA).parquet(headers_table)
                .drop("batch_id").dropDuplicates(["_h_file"])
            )
            kinds = ingest.classify(parsed, ingest.sized_for_broadcast(headers, ingest.BROADCAST_HEADER_ROWS))
            waiting = F.col("header_text").isNull()
            rows = ingest.bind_fields(kinds.where(~waiting & (F.col("kind") == "loaded")))
            rejected = kinds.where(~waiting & (F.col("kind") == "rejected")).select("file_name", "line_no", "value")
            write_batch_partition(rows, batch_id, loans_table)
            write_batch_partition(rejected, batch_id, quarantine_table)
            _write_held(kinds.where(waiting).select("file_name", "line_no", "value"), batch_id, pending_table)
        finally:
            parsed.unpersist()

    return process


def run_csv_ingest(spark: SparkSession, source: str, base: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> None:
    stream = stream_parquet(spark, source, files_per_trigger)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(csv_ingest_batch(f"{base}/headers", f"{base}/loans", f"{base}/quarantine",
                                       f"{base}/pending"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def ingested_loans(spark: SparkSession, base: str) -> DataFrame:
    return read_changelog(spark, f"{base}/loans", ingest.LOAN_SCHEMA).drop("batch_id")


def quarantine_held_lines(spark: SparkSession, base: str) -> int:
    """Once a feed has ended for good, quarantine the lines still waiting for their
    file's header, as the batch load does; returns how many there were.

    The lines go to their own table next to the quarantine, written once."""
    batches = _batch_folders(spark, f"{base}/pending")
    if not batches:
        return 0
    held = spark.read.schema(PENDING_SCHEMA).parquet(f"{base}/pending/batch_id={batches[-1]}")
    held.write.mode("errorifexists").parquet(f"{base}/unbound")
    return spark.read.parquet(f"{base}/unbound").count()


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines, and lines quarantined when their header never arrived."""
    rejected = read_changelog(spark, f"{base}/quarantine", ingest.QUARANTINE_SCHEMA).drop("batch_id")
    if _is_directory(spark, f"{base}/unbound"):
        return rejected.unionByName(spark.read.schema(PENDING_SCHEMA).parquet(f"{base}/unbound"))
    return rejected


def streaming_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Export lines loaded continuously into typed loan rows, with quarantine."""
    base = fresh_folder(spark, "csv_ingest")
    run_csv_ingest(spark, table_path(root, LOAN_CSV_LINES), base, f"{base}/checkpoint")
    return ingested_loans(spark, base)
