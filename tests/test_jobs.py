"""Jobs that write: reports, the ingested call table and the text readers."""

import datetime as dt
import glob
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.sources.text import read_gene_lists, read_vcf_text


def _read_report(path):
    with gzip.open(path.replace("file:", ""), "rt") as fh:
        return fh.read().splitlines()


def test_text_reader_numbers_lines_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="vcf-text-")
    path = os.path.join(folder, "sample.vcf")
    # Made-up records for the test.
    lines = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"]
    lines += [f"chr1\t{i}\t.\tA\tG\t50\tPASS\t.\tGT:AD\t0/1:{i % 7},{i % 5}" for i in range(1, 3000)]
    with open(path, "w") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_vcf_text(spark, path)
        rows = got.select("line_no", "value").collect()
        assert got.rdd.getNumPartitions() >= 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_no = {r["line_no"]: r["value"] for r in rows}
    assert sorted(by_no) == list(range(1, len(lines) + 1))
    assert all(by_no[i + 1] == text for i, text in enumerate(lines))


def test_gene_list_reader(spark):
    folder = tempfile.mkdtemp(prefix="genes-")
    path = os.path.join(folder, "cardio.txt")
    # Made-up gene list with a byte-order mark, CRLF ends and a no-break space.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffGENEA\r\nGENEB\u00a0\r\nGENEC \r\n")
    rows = read_gene_lists(spark, path).select("panel_name", "line_no", C.clean_gene_symbol("value").alias("s")).orderBy("line_no").collect()
    assert [r["panel_name"] for r in rows] == ["cardio"] * 3
    assert [r["s"] for r in rows] == ["GENEA", "GENEB", "GENEC "]


def test_staged_text_is_not_shuffled_to_number_its_lines(spark, tmp_path):
    from genesieve.sources.text import stage_vcf_files

    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / name).write_text("".join(f"{name}{i}\n" for i in range(1, 4)))
    lines = stage_vcf_files(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
    assert sorted(map(tuple, lines.collect())) == [(n, i, f"{n}{i}") for n in "ab" for i in (1, 2, 3)]
    assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
