"""Raw text sources: VCF files (plain or gzip/BGZF compressed) and gene-list
files, read from storage into numbered lines.

Spark's text reader splits plain files into blocks read in parallel and reads
a gzip file (including multi-member BGZF) with Hadoop's codec as one task.
Lines keep their file order inside a block, so exact 1-based line numbers come
from per-block line counts: a small table of one row per (file, block) gives
each block's offset, which is joined back to its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genesieve.session import bounded_broadcast, materialize

# First line of every VCF file.
VCF_SIGNATURE = "##fileformat=VCF"
# Most blocks of files whose line offsets (a name and three numbers each) are
# broadcast; beyond it the lines are shuffled to their offsets.
OFFSET_BROADCAST_ROWS = 200_000


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """(file_name, line_no, value) for every line of the given files.

    ``file_name`` is the file's full path.  The position within a read task
    comes from ``monotonically_increasing_id``, which is a pure function of the
    task's input split, so re-running a lost task reproduces it."""
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    return _number_lines(raw)


def _number_lines(raw: DataFrame, offsets_path: str | None = None) -> DataFrame:
    """Line numbers from the position of each line in its block of a file.  With
    ``offsets_path``, a new folder, the offsets of the blocks are stored there
    and the text itself is not shuffled."""
    blocks = raw.groupBy("file_name", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "block", "first_pos", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset")
    )
    if offsets_path is not None:
        offsets = bounded_broadcast(materialize(offsets, offsets_path), OFFSET_BROADCAST_ROWS)
    return raw.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"), "value"
    )


def stage_vcf_files(spark: SparkSession, path: str, staged: str) -> DataFrame:
    """Every file below the folder ``path``, or one file, as (file_name,
    line_no, value) lines; ``file_name`` is the path below the folder.

    No list of files is needed.  The text is read once and stored in the new
    folder ``staged``.  A compressed file has to be read by one task; from the
    stored lines, any number of tasks can go on.  Lines end at a line feed and
    are kept as they are, a carriage return included."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
    root = location if fs.getFileStatus(location).isDirectory() else location.getParent()
    root = fs.makeQualified(root).toUri().getPath().rstrip("/")
    # the path of a file is reported as a URI: encoded, behind scheme and host
    decoded = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        decoded.substr(F.lit(len(root) + 2), F.length("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    raw.write.parquet(staged)
    return _number_lines(spark.read.parquet(staged), f"{staged.rstrip('/')}-offsets")


def read_vcf_text(spark: SparkSession, paths) -> DataFrame:
    """VCF files as (file_name, line_no, value) lines, ready for
    :func:`genesieve.operators.vcf.prepare_vcf`.  A file whose first line is not
    a VCF signature (for example a compressed file under a name the codec does
    not recognise, which reads as binary garbage) is classified 'not_vcf' there
    and quarantined, never parsed."""
    return read_numbered_lines(spark, paths)


def read_gene_lists(spark: SparkSession, paths) -> DataFrame:
    """Gene-list files, one symbol per line and no header, as
    (panel_name, line_no, value) with the file's base name as panel_name."""
    lines = read_numbered_lines(spark, paths)
    return lines.select(
        F.regexp_extract("file_name", r"([^/]+?)(\.[^./]*)?$", 1).alias("panel_name"), "line_no", "value"
    )


def read_vcf(spark: SparkSession, path) -> DataFrame:
    """Same as :func:`read_vcf_text`."""
    return read_vcf_text(spark, path)


def read_gene_list(spark: SparkSession, path) -> DataFrame:
    """One gene list file as (panel_name, line_no, value)."""
    return read_gene_lists(spark, path)
