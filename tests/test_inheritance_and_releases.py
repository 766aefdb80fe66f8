"""Trio inheritance and ClinVar releases on records that are made up here."""

import itertools

import pytest
from pyspark.sql import functions as F

from genesieve.model import KEY, FilterParams
from genesieve.operators import releases, trios
from genesieve.operators import vcf as V
from genesieve.sources.tables import Annotations

KEYS = "chromosome string, start bigint, reference string, alternate string"
GENOTYPES = ["0/0", "0/1", "1|0", "1/1", "./.", "1", "0/2"]


def _trio(spark, names, swapped=False):
    """One record per combination of genotypes; the proband has no depths, so its call stands."""
    head = ["##fileformat=VCFv4.2", "\t".join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", *names])]
    lines = []
    for i, (child, a, b) in enumerate(itertools.product(GENOTYPES, repeat=3), 1):
        people = (child, b, a) if swapped else (child, a, b)
        lines.append("\t".join([f"chr{1 + i % 3}", str(i), ".", "A", "G", "50", "PASS", ".", "GT", *people]))
    rows = [("trio.vcf", n, text) for n, text in enumerate(head + lines, 1)]
    return V.prepare_vcf(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"))


def test_mendelian_errors(spark):
    checked = errors = first = second = 0
    alleles = {"0/0": "00", "0/1": "01", "1|0": "10", "1/1": "11"}
    for child, a, b in itertools.product(alleles.values(), repeat=3):
        checked += 1
        errors += not any({x, y} <= set("01") and sorted(x + y) == sorted(child) for x in a for y in b)
        first += not set(child) & set(a)
        second += not set(child) & set(b)
    row = trios.mendelian_errors(_trio(spark, ["C", "P1", "P2"])).first()
    assert tuple(row) == ("trio.vcf", checked, errors, first, second, errors / checked)
    assert tuple(trios.mendelian_errors(_trio(spark, ["C", "P1", "P2"], swapped=True)).first())[3:5] == (second, first)
    assert trios.mendelian_errors(_trio(spark, ["C", "P1"])).count() == 0


def test_recessive_candidates(spark):
    vcf, swapped = (_trio(spark, ["C", "P1", "P2"], s) for s in (False, True))
    places = {c: i for i, c in enumerate(itertools.product(GENOTYPES, repeat=3), 1)}
    genes = {  # the genotypes of each gene's reported variants
        "BOTH": [("1/1", "0/1", "1|0")], "EACH": [("0/1", "0/1", "0/0"), ("0/1", "0/0", "1/1")],
        "ONE": [("0/1", "0/1", "0/0"), ("0/1", "1/1", "0/0")], "UNKNOWN": [("0/1", "0/1", "./."), ("0/1", "0/0", "0/1")],
    }
    key = lambda g: (str(1 + places[g] % 3), places[g], "A", "G")
    report = spark.createDataFrame([("trio.vcf", *key(g), gene) for gene, found in genes.items() for g in found], f"file_name string, {KEYS}, symbol string")
    text = lambda g: ":".join(map(str, key(g)))
    rows = {r["symbol"]: tuple(r[2:]) for r in trios.recessive_candidates(vcf, report).collect()}
    assert rows == {"BOTH": ([text(genes["BOTH"][0])], [], []), "EACH": ([], [text(genes["EACH"][0])], [text(genes["EACH"][1])])}
    # the same variant again in another record with other genotypes: it must fit in both
    again = vcf.lines.unionByName(vcf.lines.where(F.col("value").startswith(f"chr{key(genes['BOTH'][0])[0]}\t{places[genes['BOTH'][0]]}\t")).select(
        "file_name", (F.col("line_no") + 5000).alias("line_no"), F.regexp_replace("value", "1/1", "0/1").alias("value")))
    assert {r["symbol"] for r in trios.recessive_candidates(V.prepare_vcf(again), report).collect()} == {"EACH"}


@pytest.fixture
def clinvar(spark):
    rows = [("1", 1, "A", "G", "10", ["Pathogenic"]), ("1", 2, "A", "G", "20", ["Benign"]), ("1", 3, "A", "G", None, ["Pathogenic"]), ("1", 4, "A", "G", "41", ["Likely_pathogenic"]), ("1", 4, "A", "G", "40", ["Pathogenic"])]
    return spark.createDataFrame([(*r, None) for r in rows], f"{KEYS}, name string, clin_sig array<string>, conditions array<string>")


def test_changed_variants(spark, clinvar):
    newer = clinvar.where("start <> 1").withColumn("clin_sig", F.when(F.col("start") == 2, F.array(F.lit("Pathogenic"))).otherwise(F.col("clin_sig")))
    rows = lambda old, new: sorted((r["start"], r["change"], r["variation_ids"]) for r in releases.changed_variants(old, new).collect())
    assert rows(clinvar, newer) == [(1, "lost", ["10"]), (2, "gained", ["20"])]
    assert rows(clinvar.limit(0), clinvar) == [(1, "gained", ["10"]), (4, "gained", ["40", "41"])]
    assert rows(clinvar, clinvar) == []


def test_report_changes(spark, clinvar):
    head = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"]
    # common variants, so only a catalogue can report them; the one at 4 is in HGMD as well
    lines = [f"1\t{i}\t.\tA\tG\t50\tPASS\tgnomad_3_1_1_AF=0.3\tGT\t0/1" for i in range(1, 5)]
    vcf = V.prepare_vcf(spark.createDataFrame([("s.vcf", n, t) for n, t in enumerate(head + lines, 1)], "file_name string, line_no bigint, value string"))
    variants = [("1", i, "A", "G") for i in range(1, 5)]
    consequences = spark.createDataFrame([(*v, True, ["x"], "LOW", "G", "E", "R", "c", "p") for v in variants], f"{KEYS}, original_canonical boolean, consequence array<string>, vep_impact string, symbol string, ensembl_gene_id string, refseq_mrna_id string, hgvsc string, hgvsp string")
    dbnsfp = spark.createDataFrame([], f"{KEYS}, DamagePredCount string, TWINSUK_AF double, ALSPAC_AF double, UK10K_AF double")
    hgmd = spark.createDataFrame([("1", 4, "A", "G", "CM1", "DM", "p")], f"{KEYS}, id string, variant_class string, phen string")
    latest = spark.createDataFrame([("s.vcf", "SAMPLE")], "file_name string, sample string")
    rows = lambda old, new: [tuple(r) for r in releases.report_changes(vcf, latest, old, Annotations(consequences, dbnsfp, new, hgmd), FilterParams()).collect()]
    assert rows(clinvar.limit(0), clinvar) == [("SAMPLE", "1", 1, "A", "G", "gained", ["10"])]
    assert rows(clinvar, clinvar.limit(0)) == [("SAMPLE", "1", 1, "A", "G", "lost", ["10"])]
    assert rows(clinvar, clinvar) == []
