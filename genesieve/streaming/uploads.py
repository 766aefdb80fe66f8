"""Structured Streaming jobs over the upload manifest.

The manifest (one row per uploaded VCF file) arrives as a stream.  Each job
handles a micro-batch of manifest rows with ``foreachBatch`` and writes its
results into a folder partitioned by ``batch_id``.  A batch that is replayed
after a failure overwrites exactly its own partition, and the stream's
checkpoint records which batches are complete, so a restart neither repeats
nor skips a file.  Per-batch work is ordinary batch Spark: the files of the
batch are semi-joined to the VCF lines and run through the same operators as
the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genesieve.model import KEY, FilterParams
from genesieve.operators import annotations as A
from genesieve.operators import prioritize as P
from genesieve.operators import variants as VR
from genesieve.operators import vcf as V
from genesieve.sources.tables import Annotations

MANIFEST_SCHEMA = (
    "file_name string, study_id string, biospecimen_id string, experiment_strategy string, "
    "sequenced_at timestamp, uploaded_at timestamp"
)


def _batch_vcf(lines: DataFrame, batch: DataFrame, status_path: str) -> V.VcfInput:
    """The batch's files.  Their lines are kept until the caller unpersists
    them, so that a batch searches the table of all lines only once."""
    files = batch.select("file_name").distinct()
    own = lines.select("file_name", "line_no", "value").join(files, "file_name", "left_semi").persist()
    return V.VcfInput(own, V.prepare_vcf(own, batch, status_path).status)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written
    there yet (an empty first batch leaves only a success marker)."""
    from pyspark.errors import AnalysisException

    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _read_by_sample(spark: SparkSession, path: str) -> DataFrame | None:
    """A table partitioned by ``sample``, with the sample id read as text (a
    numeric-looking id such as '007' must not be inferred as a number)."""
    from pyspark.sql import types as T

    inferred = _read_parquet(spark, path)
    if inferred is None:
        return None
    fields = [f for f in inferred.schema.fields if f.name != "sample"] + [T.StructField("sample", T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def _replace_samples(rows: DataFrame, path: str) -> None:
    """Replaces the partitions of the samples in ``rows`` and leaves all others.
    A sample's rows are gathered first, so that a batch writes one file per
    sample and not one per sample and task."""
    gathered = rows.repartition("sample")
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sample").parquet(path)


def _run(query_builder, checkpoint_dir: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def stream_reports(
    manifest_stream: DataFrame,
    lines: DataFrame,
    annotations: Annotations,
    out_dir: str,
    checkpoint_dir: str,
    params: FilterParams = FilterParams(),
    available_now: bool = True,
):
    """Filters each VCF file as its manifest row arrives and appends its
    genome-wide report rows to ``out_dir/reports`` (partitioned by batch_id);
    malformed lines go to ``out_dir/quarantine``.  Late files are processed
    like any other: nothing is dropped for lateness."""
    out_dir = out_dir.rstrip("/")
    variants = P.reportable_variants(annotations, params).persist()  # for all batches

    def handle(batch: DataFrame, batch_id: int):
        vcf = _batch_vcf(lines, batch, f"{out_dir}/status/batch_id={batch_id}")
        V.quarantine_vcf_lines(vcf).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        report = P.report_annotated(P.pipeline_calls(vcf, params), variants, params)
        report.write.mode("overwrite").parquet(f"{out_dir}/reports/batch_id={batch_id}")
        vcf.lines.unpersist()

    try:
        return _run(manifest_stream.writeStream.foreachBatch(handle), checkpoint_dir, available_now)
    finally:
        variants.unpersist()


def read_stream_reports(spark: SparkSession, out_dir: str, columns) -> DataFrame:
    df = _read_parquet(spark, f"{out_dir.rstrip('/')}/reports")
    return None if df is None else df.select(*columns)


def stream_carrier_counts(
    manifest_stream: DataFrame,
    lines: DataFrame,
    consequences: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    aaf: float = 0.2,
    available_now: bool = True,
):
    """Keeps per-variant carrier counts current as files arrive.

    State, all under ``state_dir``:

    - ``current/v=N``: each sample's current upload after batch N (one small
      row per sample).
    - ``contrib``: each sample's contribution (variant keys, homozygous or
      not), partitioned by sample; a batch rewrites only the partitions of
      samples whose current upload it carries (dynamic partition overwrite).
    - ``deltas/v=N``: per-variant changes of batch N: -1 for each withdrawn
      contribution, +1 for each new one.  The counts are the sum of all deltas.

    A batch first writes its delta, computed from the contributions before
    it, and only then rewrites contributions; a replay finds its delta
    complete and only redoes the idempotent rewrite, so a restart gives the
    same counts.  Work per batch grows with the batch, not with the cohort."""
    state_dir = state_dir.rstrip("/")
    chromosomes = A.annotated_chromosomes(consequences)

    def handle(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        vcf = _batch_vcf(lines, batch, f"{state_dir}/status/v={batch_id}")
        valid = batch.join(vcf.status.where(F.col("status") == "valid").select("file_name"), "file_name", "left_semi")
        arrivals = valid.groupBy("biospecimen_id").agg(F.max(F.struct("uploaded_at", "file_name")).alias("b")).select(
            F.col("biospecimen_id").alias("sample"), F.col("b.uploaded_at").alias("uploaded_at"), F.col("b.file_name").alias("file_name")
        )
        prev = _read_parquet(spark, f"{state_dir}/current/v={batch_id - 1}") if batch_id > 0 else None
        merged = arrivals if prev is None else prev.unionByName(arrivals)
        current = merged.groupBy("sample").agg(F.max(F.struct("uploaded_at", "file_name")).alias("b")).select(
            "sample", F.col("b.uploaded_at").alias("uploaded_at"), F.col("b.file_name").alias("file_name")
        )
        current.write.mode("overwrite").parquet(f"{state_dir}/current/v={batch_id}")
        current = spark.read.parquet(f"{state_dir}/current/v={batch_id}")
        # Samples whose current upload arrived in this batch.
        changed = current.join(arrivals.select("sample", "file_name"), ["sample", "file_name"], "left_semi")
        carriers = VR.carrier_calls(vcf, chromosomes, aaf).where(F.col("alternate").isNotNull())
        fresh = (
            carriers.join(changed.select("file_name", "sample"), "file_name")
            .groupBy(*KEY, "sample")
            .agg(F.max((F.col("adjusted_calls") == F.array(F.lit(1), F.lit(1))).cast("int")).alias("hom"))
            .persist()  # for the delta and the contributions
        )
        delta_path = f"{state_dir}/deltas/v={batch_id}"
        if not _exists(spark, f"{delta_path}/_SUCCESS"):
            contrib = _read_by_sample(spark, f"{state_dir}/contrib")
            plus = fresh.select(*KEY, F.lit(1).alias("d_carriers"), F.col("hom").alias("d_hom"))
            if contrib is not None:
                withdrawn = contrib.where("chromosome IS NOT NULL").join(changed.select("sample"), "sample", "left_semi")
                minus = withdrawn.select(*KEY, F.lit(-1).alias("d_carriers"), (-F.col("hom")).alias("d_hom"))
                plus = plus.unionByName(minus)
            delta = plus.groupBy(*KEY).agg(
                F.sum("d_carriers").cast("bigint").alias("d_carriers"), F.sum("d_hom").cast("bigint").alias("d_hom")
            )
            delta.write.mode("overwrite").parquet(delta_path)
        # A row without a key marks an upload that carries nothing, so that it
        # too replaces what the sample's earlier upload contributed.
        marker = changed.select("sample")
        _replace_samples(fresh.unionByName(marker, allowMissingColumns=True), f"{state_dir}/contrib")
        fresh.unpersist()
        vcf.lines.unpersist()

    return _run(manifest_stream.writeStream.foreachBatch(handle), checkpoint_dir, available_now)


def latest_counts(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Current counts: the sum of every batch's deltas; keys whose count fell
    to zero are absent."""
    deltas = _read_parquet(spark, f"{state_dir.rstrip('/')}/deltas")
    if deltas is None:
        return None
    counts = deltas.groupBy(*KEY).agg(
        F.sum("d_carriers").cast("bigint").alias("n_carriers"), F.sum("d_hom").cast("bigint").alias("n_homozygous")
    )
    return counts.where(F.col("n_carriers") > 0)


def upload_windows(
    manifest_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 90,
    width_days: int = 7,
    available_now: bool = True,
):
    """Uploaded files per study and sequencing week, dropping late rows.

    A row is late when its sequenced_at is more than ``lateness_days`` before
    the greatest sequenced_at of the rows that arrived before it.  Spark's own
    watermark drops whole windows (by window end) and only between
    micro-batches, so the high-water mark is kept as explicit state instead:
    batch N stores the greatest sequenced_at of each of its upload days, and
    that of all earlier batches, as version N.  The marks of earlier days and
    the order of arrival (uploaded_at, file_name) within a day then give each
    row's mark, so that no task orders more than one day.  A replayed batch
    rewrites the same version, so a restart gives the same result.  Windows
    are tumbling ``width_days`` intervals of sequenced_at aligned to
    1970-01-01 UTC."""
    out_dir = out_dir.rstrip("/")
    lateness = F.make_dt_interval(F.lit(lateness_days))
    before_all = F.lit(-(2**63)).cast("bigint")  # the day of what came in earlier batches

    def handle(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        day = F.floor(F.unix_seconds("uploaded_at") / 86400)
        rows = batch.where(F.col("sequenced_at").isNotNull()).withColumn("_day", F.coalesce(day, before_all + 1))
        marks = rows.select("_day", F.col("sequenced_at").alias("mark"))
        earlier = f"{out_dir}/mark/v={batch_id - 1}"
        if batch_id > 0 and _exists(spark, earlier):
            marks = marks.unionByName(spark.read.schema("mark timestamp").parquet(earlier).select(before_all.alias("_day"), "mark"))
        current = f"{out_dir}/mark/v={batch_id}"
        marks.groupBy("_day").agg(F.max("mark").alias("mark")).coalesce(1).write.mode("overwrite").parquet(current)

        def before(window):
            return window.rowsBetween(Window.unboundedPreceding, -1)

        # One row per day: a short list.
        days = spark.read.schema("_day bigint, mark timestamp").parquet(current).select(
            "_day", F.max("mark").over(before(Window.orderBy("_day"))).alias("_earlier_days")
        )
        same_day = F.max("sequenced_at").over(before(Window.partitionBy("_day").orderBy("uploaded_at", "file_name")))
        marked = rows.withColumn("_same_day", same_day).join(F.broadcast(days), "_day")
        mark = F.greatest("_same_day", "_earlier_days")
        marked.where(mark.isNull() | (F.col("sequenced_at") >= mark - lateness)).select(
            "study_id",
            F.window("sequenced_at", f"{width_days} days").start.alias("window_start"),
            "biospecimen_id",
            "file_name",
        ).write.mode("overwrite").parquet(f"{out_dir}/kept/batch_id={batch_id}")

    return _run(manifest_stream.writeStream.foreachBatch(handle), checkpoint_dir, available_now)


def read_upload_windows(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Counts of the kept rows per (study, window)."""
    kept = _read_parquet(spark, f"{out_dir.rstrip('/')}/kept")
    if kept is None:
        return None
    return kept.groupBy("study_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_files"), F.countDistinct("biospecimen_id").alias("n_samples")
    )


def upsert_sample_reports(
    manifest_stream: DataFrame,
    lines: DataFrame,
    annotations: Annotations,
    table_dir: str,
    checkpoint_dir: str,
    params: FilterParams = FilterParams(),
    available_now: bool = True,
):
    """A cohort report table, partitioned by sample, in which each merged
    valid upload replaces all earlier rows of its sample.

    Each batch writes, for every sample whose newest upload it carries, that
    upload's report rows plus one marker row (even when the report is empty)
    into the sample's partition with dynamic partition overwrite; partitions
    of other samples are untouched.  An upload older than the sample's
    current one (by uploaded_at, then file name) changes nothing.  A replayed
    batch rewrites the same partitions with the same rows."""
    table_dir = table_dir.rstrip("/")
    variants = P.reportable_variants(annotations, params).persist()  # for all batches

    def handle(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        vcf = _batch_vcf(lines, batch, f"{table_dir}/_status/batch_id={batch_id}")
        V.quarantine_vcf_lines(vcf).write.mode("overwrite").parquet(f"{table_dir}/_quarantine/batch_id={batch_id}")
        valid = batch.join(vcf.status.where(F.col("status") == "valid").select("file_name"), "file_name", "left_semi")
        newest = valid.groupBy("biospecimen_id").agg(F.max(F.struct("uploaded_at", "file_name")).alias("b")).select(
            F.col("biospecimen_id").alias("sample"), F.col("b.uploaded_at").alias("_uploaded_at"), F.col("b.file_name").alias("file_name")
        )
        data = f"{table_dir}/data"
        existing = _read_by_sample(spark, data)
        if existing is not None:
            markers = existing.where(F.col("_marker")).select(
                "sample", F.col("_uploaded_at").alias("cur_at"), F.col("file_name").alias("cur_file")
            )
            newer = F.struct("_uploaded_at", "file_name") > F.struct("cur_at", "cur_file")
            newest = newest.join(markers, "sample", "left").where(F.col("cur_at").isNull() | newer).drop(
                "cur_at", "cur_file"
            )
        report = P.report_annotated(P.pipeline_calls(vcf, params), variants, params)
        rows = report.join(newest.select("file_name", "sample", "_uploaded_at"), "file_name").withColumn(
            "_marker", F.lit(False)
        )
        marker_rows = newest.select(
            "file_name", "sample", "_uploaded_at", *[F.lit(None).cast(report.schema[c].dataType).alias(c) for c in report.columns if c != "file_name"]
        ).withColumn("_marker", F.lit(True))
        _replace_samples(rows.unionByName(marker_rows), data)
        vcf.lines.unpersist()

    try:
        return _run(manifest_stream.writeStream.foreachBatch(handle), checkpoint_dir, available_now)
    finally:
        variants.unpersist()


def read_sample_reports(spark: SparkSession, table_dir: str, columns) -> DataFrame | None:
    df = _read_by_sample(spark, f"{table_dir.rstrip('/')}/data")
    if df is None:
        return None
    return df.where(~F.col("_marker")).select(*columns)


__all__ = [
    "MANIFEST_SCHEMA",
    "stream_reports",
    "read_stream_reports",
    "stream_carrier_counts",
    "latest_counts",
    "upload_windows",
    "read_upload_windows",
    "upsert_sample_reports",
    "read_sample_reports",
]
