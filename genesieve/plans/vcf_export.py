"""Valid VCF files made from tables of variants or kept lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.operators.vcf import FILEFORMAT_PREFIX

# Variants per file; a larger table gives several files in genomic order.
SITES_PER_FILE = 5_000_000
SITES_HEADER = f"{FILEFORMAT_PREFIX}v4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"


def _site(variant: DataFrame) -> Column:
    missing = F.lit(".")
    return F.concat_ws("\t", "chromosome", F.col("start").cast("string"), missing, "reference", "alternate", missing, missing, missing)


def write_sites(variants: DataFrame, path: str, per_file: int = SITES_PER_FILE) -> int:
    """Writes variant keys as gzipped VCF without samples into the new folder
    ``path``, sorted, and returns the number of files.  Every file has its own
    header, also the only file of an empty table."""
    files = max(1, -(-variants.count() // per_file))
    order = [C.genomic_sort_key("chromosome"), F.col("chromosome"), F.col("start"), F.col("reference"), F.col("alternate")]
    ordered = variants.repartitionByRange(files, *order).sortWithinPartitions(*order)
    # the low bits of this number count the rows of a partition
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    line = _site(variants)
    lines = ordered.select(F.when(first, F.concat(F.lit(SITES_HEADER + "\n"), line)).otherwise(line).alias("value"))
    if variants.isEmpty():
        lines = variants.sparkSession.range(0, 1, 1, 1).select(F.lit(SITES_HEADER).alias("value"))
    lines.write.option("compression", "gzip").text(path)
    return files


def write_vcf_files(lines: DataFrame, path: str) -> None:
    """Writes (file_name, line_no, value) lines as one gzipped VCF per file, in
    a folder ``file_name=<name>`` below ``path``, ordered by line number.  Signs
    such as '/' in a name are percent-encoded.

    Spark moves each folder into place as a whole, and a rerun replaces it, so
    that every file is there once."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartition(parts, "file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "value")
    writer = ordered.write.partitionBy("file_name").mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("compression", "gzip").option("maxRecordsPerFile", 0).text(path)
