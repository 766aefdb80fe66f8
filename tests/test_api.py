"""Smaller building blocks on rows made up here."""

import datetime as dt
import gzip
import glob
import os
import tempfile

import pytest

from genesieve.operators import annotations as A
from genesieve.operators import prioritize as P
from genesieve.operators import variants as VR
from genesieve.operators import vcf as V


def test_standardize_frequency(spark):
    arr = spark.createDataFrame([([0.25, 0.5],), (None,), ([],)], "INFO_gnomad_3_1_1_AF array<double>")
    assert [r[0] for r in VR.standardize_frequency(arr).collect()] == [0.25, None, None]
    text = spark.createDataFrame([("1e-5",), (".",)], "INFO_gnomad_3_1_1_AF string")
    assert [r[0] for r in VR.standardize_frequency(text).collect()] == [1e-5, None]
    with pytest.raises(ValueError):
        VR.standardize_frequency(spark.createDataFrame([(1,)], "x int"))


def test_restrict_to_genes_and_rescues(spark):
    rows = spark.createDataFrame(
        [("GENEA", None, None, 0), ("GENEB", "123", None, 0), (None, None, "CM1", 0), ("GENEA", None, None, 1)],
        "symbol string, VariationID string, HGMDID string, flag int",
    )
    genes = A.clean_gene_symbols(spark.createDataFrame([("GENEA",), ("GENEA",), ("GENEZ",)], "value string"))
    assert A.restrict_to_genes(rows, genes, "symbol").count() == 2
    flags = [r["flag"] for r in P.rescue_hgmd(P.rescue_clinvar(rows)).collect()]
    assert flags == [0, 1, 1, 1]


def test_info_columns_follow_declarations(spark):
    # A made-up VCF header and records for the test.
    header = [
        "##fileformat=VCFv4.2",
        '##INFO=<ID=DB,Number=0,Type=Flag,Description="x">',
        '##INFO=<ID=DP,Number=1,Type=Integer,Description="a, b=c">',
        '##INFO=<ID=AF,Number=A,Type=Float,Description="x">',
        '##INFO=<ID=NOTE,Number=.,Type=String,Description="x">',
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
    ]
    records = ["1\t10\t.\tA\tG,T\t5\tPASS\tDB;DP=7;AF=0.1,0.2;NOTE=a|b\tGT\t0/1", "1\t20\t.\tA\tG\t5\tPASS\tDP=.;AF=x\tGT\t0/1"]
    lines = spark.createDataFrame(
        [("f", i + 1, t) for i, t in enumerate(header + records)], "file_name string, line_no bigint, value string"
    )
    vcf = V.prepare_vcf(lines)
    assert V.info_declarations(vcf) == [("AF", ".", "Float"), ("DB", "0", "Flag"), ("DP", "1", "Integer"), ("NOTE", ".", "String")]
    rows = V.vcf_info_columns(vcf).orderBy("line_no").collect()
    assert (rows[0]["INFO_DB"], rows[0]["INFO_DP"], rows[0]["INFO_AF"], rows[0]["INFO_NOTE"]) == (True, 7, [0.1, 0.2], ["a|b"])
    assert (rows[1]["INFO_DB"], rows[1]["INFO_DP"], rows[1]["INFO_AF"], rows[1]["INFO_NOTE"]) == (False, None, [None], None)
