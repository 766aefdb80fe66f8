"""The stored variant and call tables, VCF folders and exported VCF files."""

import glob
import gzip
import os
import tempfile
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from genesieve.model import KEY, FilterParams
from genesieve.operators import variant_table as VT
from genesieve.operators.missed import genes_at
from genesieve.plans import queries as Q
from genesieve.plans.vcf_export import write_sites
from genesieve.sources.tables import load_cohort
from genesieve.sources.text import stage_vcf_files


def _same(a, b):
    return spark_rows(a, a.columns) == spark_rows(b, a.columns)


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, base):
    path = tempfile.mkdtemp(prefix="variants-") + "/table"
    return path, VT.write_variant_table(load_cohort(spark, base).annotations, path, bucket_rows=500)


def test_combinations_are_the_rows_of_the_joins(spark, base, stored):
    from genesieve.operators import annotations as A
    from genesieve.operators import prioritize as P

    annotations = load_cohort(spark, base).annotations
    for sources in (("ClinVar", "HGMD"), ("HGMD",), ()):
        params = FilterParams(known_sources=sources)
        joined = P.annotate_variants(A.canonical_consequences(annotations.consequences), annotations, params)
        assert _same(joined, VT.annotation_rows(stored[1], params))


def test_the_stored_table_is_joined_in_place(spark, stored):
    """Only the carried keys are shuffled, also after the table was opened anew."""
    path, table = stored
    spark.sql(f"DROP TABLE {VT._table_name(path)}")  # the catalog entry alone: the files lie elsewhere
    opened = VT.open_variant_table(spark, path)
    assert opened.count() == spark.read.parquet(f"{path}/data").count() > 0
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        carried = spark.read.parquet(f"{path}/data").select(*KEY).distinct()
        joined = opened.join(carried, KEY, "left_semi")
        assert joined.count() == opened.count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    catalogue = plan[plan.index("SortMergeJoin") :].split("FileScan")
    assert "Exchange" not in catalogue[0] and "Bucketed: true" in catalogue[1]


def _write_made_up_files(folder):
    """Made-up VCF files: plain and gzipped, with and without carriage returns, under odd names."""
    head = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"]
    records = [f"chr1\t{i}\t.\tA\tG\t50\tPASS\t.\tGT:AD\t0/1:{i % 7},{i % 5}" for i in range(1, 800)]
    files = {"a/x.vcf": "\n", "a/x.vcf.gz": "\n", "b c/y+1%20é.vcf": "\r\n", "z.vcf.gz": "\r\n"}
    for name, end in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with (gzip.open if name.endswith(".gz") else open)(path, "wb") as out:
            out.write((end.join([*head, *records, "lone \r return"]) + end).encode())
    return files, [*head, *records, "lone \r return"]


def test_files_below_a_folder(spark):
    folder, out = tempfile.mkdtemp(prefix="vcf-"), tempfile.mkdtemp(prefix="lines-")
    files, lines = _write_made_up_files(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = stage_vcf_files(spark, folder, f"{out}/all").collect()
        one = stage_vcf_files(spark, os.path.join(folder, "a/x.vcf.gz"), f"{out}/one").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {(name, i): line + end.removesuffix("\n") for name, end in files.items() for i, line in enumerate(lines, 1)}
    assert len(rows) == len(expected) and {(r["file_name"], r["line_no"]): r["value"] for r in rows} == expected
    assert {r["file_name"] for r in one} == {"x.vcf.gz"} and len(one) == len(lines)


def test_one_compressed_file_goes_on_in_several_tasks(spark):
    folder, out = tempfile.mkdtemp(prefix="vcf-"), tempfile.mkdtemp(prefix="lines-")
    with gzip.open(os.path.join(folder, "x.vcf.gz"), "wt") as text:
        text.writelines(f"chr1\t{i}\t{i * 7919 % 100_003}\n" for i in range(200_000))
    settings = {"spark.sql.files.maxPartitionBytes": "262144", "parquet.block.size": "262144"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines = stage_vcf_files(spark, folder, f"{out}/all")
        assert lines.where("value is not null").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _sites(folder):
    files = sorted(glob.glob(f"{folder}/part-*.gz"))
    return [gzip.open(f, "rt").read().splitlines() for f in files]


def test_exported_variants_are_valid_vcf(spark):
    variants = spark.createDataFrame([(c, i, "A", "G") for c in ("X", "2", "10", "1") for i in range(30, 0, -1)], "chromosome string, start bigint, reference string, alternate string").repartition(6)
    out = tempfile.mkdtemp(prefix="sites-")
    assert write_sites(variants, f"{out}/one") == 1 and write_sites(variants, f"{out}/more", per_file=40) == 3
    write_sites(variants.limit(0), f"{out}/none")
    expected = [f"{c}\t{i}\t.\tA\tG\t.\t.\t." for c in ("1", "2", "10", "X") for i in range(1, 31)]
    for name, files in (("one", 1), ("more", 3), ("none", 1)):
        texts = _sites(f"{out}/{name}")
        assert len(texts) == files
        assert all(t[0] == "##fileformat=VCFv4.2" and t[1].startswith("#CHROM\tPOS\t") for t in texts)
        assert [line for t in texts for line in t[2:]] == (expected if name != "none" else [])


def test_genes_at_positions(spark):
    key = "chromosome string, start bigint, reference string, alternate string"
    starts = [1, 5, 9, 10, 11, 25, 99, 100, 101]
    variants = spark.createDataFrame([(c, s, "A", "G", s) for c in "12" for s in starts], key + ", n_files bigint")
    genes = [("1", "LONG", 5, 100), ("1", "DOT", 10, 10), ("1", "EDGE", 9, 11), ("2", "OTHER", 0, 1000)]
    found = genes_at(variants, spark.createDataFrame(genes, "chromosome string, symbol string, first bigint, last bigint"), block=10)
    expected = {(c, s): sorted(g for where, g, a, b in genes if where == c and a <= s <= b) for c in "12" for s in starts}
    assert {(r["chromosome"], r["start"]): r["symbols"] for r in found.collect()} == expected
    assert all(r["n_files"] == r["start"] for r in found.collect())


def test_an_exported_vcf_gives_the_same_report(spark, base):
    """The written files are read back: ordered, one per valid sample file, and enough for the whole report."""
    from genesieve.operators import prioritize as P
    from genesieve.operators import vcf as V
    from genesieve.plans.vcf_export import write_vcf_files

    lines = Q.export_reported_vcf(spark, base)
    out = tempfile.mkdtemp(prefix="reported-")
    write_vcf_files(lines, out)
    write_vcf_files(lines, out)  # a rerun replaces its files
    want: dict = {}
    for r in sorted(lines.collect(), key=lambda r: (r["file_name"], r["line_no"])):
        want.setdefault(r["file_name"], []).append(r["value"])
    found = {}
    for path in glob.glob(f"{out}/file_name=*/*.gz"):
        name = unquote(os.path.basename(os.path.dirname(path)).removeprefix("file_name="))
        assert name not in found
        with gzip.open(path, "rt", encoding="utf-8", newline="\n") as file:
            found[name] = file.read().removesuffix("\n").split("\n")
    assert found == want
    numbered = [(name, i + 1, value) for name, values in found.items() for i, value in enumerate(values)]
    again = V.prepare_vcf(spark.createDataFrame(numbered, "file_name string, line_no long, value string"))
    report = P.filter_genome_wide(again, load_cohort(spark, base).annotations, Q.BOTH_SOURCES)
    assert _same(Q.filter_genome_wide(spark, base), report)
