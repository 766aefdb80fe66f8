"""Properties that must hold whatever the data: monotonicity in the known
sources and in the frequency threshold, panel results inside genome-wide
results, and plans without Python evaluation or cartesian products."""

import os

import pytest
from pyspark.sql import functions as F

from genesieve.model import KEY, FilterParams
from genesieve.operators import prioritize as P
from genesieve.plans import queries as Q


@pytest.fixture(scope="module")
def cohort(spark, data_root):
    return Q.open_cohort(spark, os.path.join(data_root, "sf0.001"))


def _keys(df):
    return {tuple(r) for r in df.select("file_name", *KEY).distinct().collect()}


def test_adding_a_source_never_loses_a_variant(cohort):
    tables, vcf = cohort
    none = _keys(P.filter_genome_wide(vcf, tables.annotations, FilterParams(known_sources=())))
    clinvar = _keys(P.filter_genome_wide(vcf, tables.annotations, FilterParams(known_sources=("ClinVar",))))
    hgmd = _keys(P.filter_genome_wide(vcf, tables.annotations, FilterParams(known_sources=("HGMD",))))
    both = _keys(P.filter_genome_wide(vcf, tables.annotations, FilterParams()))
    assert none <= clinvar <= both
    assert none <= hgmd <= both


def test_raising_maf_never_loses_a_variant(cohort):
    tables, vcf = cohort
    previous = set()
    for maf in (0.00001, 0.0001, 0.001, 0.01):
        keys = _keys(P.filter_genome_wide(vcf, tables.annotations, FilterParams(maf=maf)))
        assert previous <= keys
        previous = keys


def test_panel_rows_come_from_genome_wide_calls(cohort):
    tables, vcf = cohort
    panel = _keys(P.filter_gene_panel(vcf, tables.annotations, tables.gene_panels, FilterParams()))
    genome = _keys(P.filter_genome_wide(vcf, tables.annotations, FilterParams()))
    assert panel <= genome


def test_threshold_sweep_is_monotone(spark, data_root):
    rows = Q.threshold_sweep(spark, os.path.join(data_root, "sf0.001")).orderBy("file_name", "maf").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append((r["n_rows"], r["n_variants"]))
    for counts in by_file.values():
        assert len(counts) == 4
        assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(counts, counts[1:]))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for name in ("filter_genome_wide", "filter_gene_panel", "cohort_carrier_counts", "parse_vcf_records"):
        plan = _plan(getattr(Q, name)(spark, path))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(Q.canonical_consequences(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(original_canonical,true)" in plan
    plan = _plan(Q.disease_mutations(spark, os.path.join(data_root, "sf0.001")))
    assert "StringStartsWith(variant_class,DM)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(Q.canonical_consequences(spark, os.path.join(data_root, "sf0.001")))
    assert "biotype" not in plan and "ensembl_transcript_id" not in plan


def test_repartitioning_does_not_change_rows(spark, cohort):
    tables, vcf = cohort
    base = P.filter_genome_wide(vcf, tables.annotations, FilterParams())
    from genesieve.operators.vcf import VcfInput

    shuffled = VcfInput(vcf.lines.repartition(7), vcf.status)
    other = P.filter_genome_wide(shuffled, tables.annotations, FilterParams())
    assert base.count() == other.count()
    cols = [c for c in base.columns]
    assert base.select(*cols).exceptAll(other.select(*cols)).count() == 0
