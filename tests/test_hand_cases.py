"""Hand-worked records that pin each filtering rule.

Every record, annotation row and gene-list line below is made up for the
test.  Each case is one VCF record at POS = 100 x case with REF 'A'; the
annotation rows use the record's key with alternate 'G'.  The expected counts
are report rows at default thresholds for three runs: genome-wide with both
known sources (all), gene panel with both sources (panel) and genome-wide with
no known source (none).
"""

import pytest
from pyspark.sql import functions as F

from genesieve.model import FilterParams
from genesieve.operators import prioritize as P
from genesieve.operators import vcf as V
from genesieve.sources.tables import Annotations

HEADER = [
    "##fileformat=VCFv4.2",
    '##INFO=<ID=gnomad_3_1_1_AF,Number=A,Type=Float,Description="Population frequency">',
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
    '##FORMAT=<ID=AD,Number=R,Type=Integer,Description="Allele depths">',
    '##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">',
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tSAMPLE_1\tSAMPLE_2",
]

# case: (CHROM, ALT, AF, GT, AD, consequences, dbnsfp, clinvar, hgmd, all, panel, none)
# '-' is absent; '!' marks a non-canonical consequence; clinvar is
# label@genes in gene-info order; hgmd is class@symbol; ';' separates rows.
CASES = {
    1: ("chr1", "G", "0.00001", "0/1", "10,10", "GENEA", "8_10", "-", "-", 1, 1, 1),
    2: ("chr1", "G", "0.0001", "0/1", "10,10", "GENEA", "8_10", "-", "-", 0, 0, 0),
    3: ("chr1", "G", "-", "0/1", "10,10", "GENEA", "-", "-", "-", 1, 1, 1),
    4: ("chr1", "G", "0.00001", "0/1", "10,10", "GENEA", "5_10", "-", "-", 1, 1, 1),
    5: ("chr1", "G", "0.00001", "0/1", "10,10", "GENEA", "4_10", "-", "-", 0, 0, 0),
    6: ("chr1", "G", "0.00001", "0/1", "10,10", "GENEA", "0_0", "-", "-", 1, 1, 1),
    7: ("chr1", "G", "0.00001", "0/1", "10,10", "GENEA", ".", "-", "-", 1, 1, 1),
    8: ("chr1", "G", "0.00001", "0/1", "8,2", "GENEA", "10_10", "-", "-", 1, 1, 1),
    9: ("chr1", "G", "0.00001", "1/1", "2,8", "GENEA", "-", "-", "-", 1, 1, 1),
    10: ("chr1", "G", "0.00001", "0/1", "1,9", "GENEA", "-", "-", "-", 1, 1, 1),
    11: ("chr1", "G", "0.00001", "0/1", "9,1", "GENEA", "-", "Pathogenic@GENEA", "-", 0, 0, 0),
    12: ("chr1", "G", "0.00001", "0/0", "5,5", "GENEA", "-", "-", "-", 1, 1, 1),
    13: ("chr1", "G", "0.00001", "./.", "0,0", "GENEA", "-", "-", "-", 1, 1, 1),
    14: ("chr1", "G", "0.00001", "0/0", ".", "GENEA", "-", "-", "-", 0, 0, 0),
    15: ("chr1", "G,T", "0.00001,0.2", "1/2", "1,5,5", "GENEA", "-", "-", "-", 0, 0, 0),
    16: ("chr1", "G", "0.3", "0/1", "10,10", "GENEA", "1_10", "Likely_pathogenic@GENEA", "-", 1, 1, 0),
    17: ("chr1", "G", "0.3", "0/1", "10,10", "GENEA", "-", "Pathogenic@GENEZ,GENEA", "-", 1, 0, 0),
    18: ("chr1", "G", "0.3", "0/1", "10,10", "GENEA", "-", "Pathogenic/Likely_pathogenic@GENEA", "-", 0, 0, 0),
    19: ("chr1", "G", "0.3", "0/1", "10,10", "GENEA", "-", "-", "DM?@GENEA", 1, 1, 0),
    20: ("chr1", "G", "0.3", "0/1", "10,10", "GENEA", "-", "-", "DP@GENEA", 0, 0, 0),
    21: ("chr1", "G", "0.00001", "0/1", "10,10", "!GENEA", "-", "-", "DM@GENEA", 0, 0, 0),
    22: ("chr1", "G", "0.00001", "0/1", "10,10", "GENEA;GENEZ", "-", "-", "DM@GENEA;DM?@GENEA", 4, 2, 2),
    23: ("chrX", "G", "0.00001", "1", "0,9", "GENEB", "-", "-", "-", 1, 1, 1),
    24: ("chrM", "G", "0.00001", "0/1", "10,10", "GENEC", "-", "-", "-", 1, 0, 1),
    25: ("chr10", "G", "0.00001", "0/1", "10,10", "GENEA", "-", "-", "-", 1, 1, 1),
    26: ("2", "G", "0.00001", "0/1", "10,10", "GENEB", "-", "-", "-", 1, 1, 1),
}

# Panel lines as typed: a trailing no-break space is cleaned away, an
# ordinary trailing space is not.
PANEL = ["GENEA", "GENEB\u00a0", "GENEC "]


def _chrom(c):
    return c[3:] if c.lower().startswith("chr") else c


def _record(case, row):
    chrom, alt, af, gt, ad, *_ = row
    dp = "." if ad == "." else str(sum(int(x) for x in ad.split(",")))
    info = "." if af == "-" else f"gnomad_3_1_1_AF={af}"
    flt = "LowQual" if case == 23 else "PASS"
    return "\t".join([chrom, str(100 * case), ".", "A", alt, "50", flt, info, "GT:AD:DP", f"{gt}:{ad}:{dp}", "1/1:0,30:30"])


@pytest.fixture(scope="module")
def inputs(spark):
    lines = [("cases.vcf", i + 1, text) for i, text in enumerate(HEADER)]
    lines += [("cases.vcf", len(HEADER) + i + 1, _record(case, row)) for i, (case, row) in enumerate(sorted(CASES.items()))]
    vcf_lines = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    csq, scores, clin, hg = [], [], [], []
    for case, row in CASES.items():
        key = (_chrom(row[0]), 100 * case, "A", "G")
        for gene in row[5].split(";"):
            canonical = not gene.startswith("!")
            g = gene.lstrip("!")
            csq.append((*key, g, f"ENSG_{g}", canonical, ["missense_variant"], "MODERATE", None, "c.1A>G", "p.X"))
        if row[6] != "-":
            scores.append((*key, row[6], None, None, None))
        if row[7] != "-":
            label, genes = row[7].split("@")
            info = "|".join(f"{g}:{i}" for i, g in enumerate(genes.split(",")))
            clin.append((*key, str(1000 + case), info, [label], ["condition"]))
        if row[8] != "-":
            for i, entry in enumerate(row[8].split(";")):
                cls, sym = entry.split("@")
                hg.append((*key, f"CM{case}{i}", sym, cls, "phenotype"))
    key_schema = "chromosome string, start bigint, reference string, alternate string"
    annotations = Annotations(
        consequences=spark.createDataFrame(
            csq,
            key_schema + ", symbol string, ensembl_gene_id string, original_canonical boolean, "
            "consequence array<string>, vep_impact string, refseq_mrna_id string, hgvsc string, hgvsp string",
        ),
        dbnsfp=spark.createDataFrame(
            scores, key_schema + ", DamagePredCount string, TWINSUK_AF double, ALSPAC_AF double, UK10K_AF double"
        ),
        clinvar=spark.createDataFrame(
            clin, key_schema + ", name string, geneinfo string, clin_sig array<string>, conditions array<string>"
        ),
        hgmd=spark.createDataFrame(hg, key_schema + ", id string, symbol string, variant_class string, phen string"),
    )
    panels = spark.createDataFrame(
        [("panel", i + 1, v) for i, v in enumerate(PANEL)], "panel_name string, line_no bigint, value string"
    )
    return V.prepare_vcf(vcf_lines), annotations, panels


def _per_case(df):
    counts = {r["case"]: r["n"] for r in df.groupBy((F.col("start") / 100).cast("int").alias("case")).count().withColumnRenamed("count", "n").collect()}
    return {case: counts.get(case, 0) for case in CASES}


def test_genome_wide_both_sources(inputs):
    vcf, ann, _ = inputs
    got = _per_case(P.filter_genome_wide(vcf, ann, FilterParams()))
    assert got == {c: row[9] for c, row in CASES.items()}
    assert sum(got.values()) == 21


def test_gene_panel(inputs):
    vcf, ann, panels = inputs
    got = _per_case(P.filter_gene_panel(vcf, ann, panels, FilterParams()))
    assert got == {c: row[10] for c, row in CASES.items()}
    assert sum(got.values()) == 17


def test_no_known_source(inputs):
    vcf, ann, _ = inputs
    got = _per_case(P.filter_genome_wide(vcf, ann, FilterParams(known_sources=())))
    assert got == {c: row[11] for c, row in CASES.items()}
    assert sum(got.values()) == 16


def test_second_sample_never_matters(inputs, spark):
    vcf, ann, _ = inputs
    rows = P.filter_genome_wide(vcf, ann, FilterParams()).where(F.col("start") == 1200).collect()
    assert [r["adjusted_calls"] for r in rows] == [[0, 1]]
    assert rows[0]["biospecimen_id"] == "SAMPLE_1"


def test_known_source_names(inputs):
    assert FilterParams(known_sources=["clinvar", "HGMD"]).known_sources == ("ClinVar", "HGMD")
    with pytest.raises(ValueError):
        FilterParams(known_sources=["Clinvar", "dbSNP"])
