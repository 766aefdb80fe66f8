"""Physical plans that large inputs depend on."""

import os

import pytest
from pyspark.sql import functions as F

from genesieve.model import KEY, FilterParams
from genesieve.operators import annotations as A
from genesieve.operators import prioritize as P
from genesieve.operators import vcf as V
from genesieve.plans import queries as Q
from genesieve.sources.tables import load_cohort

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_partitions(spark):
    """Settings under which small inputs are shuffled and split like large ones."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_common_variant_is_split_over_tasks(spark, data_root, small_partitions):
    """Made-up calls of which half carry one variant."""
    annotations = load_cohort(spark, os.path.join(data_root, "sf0.001")).annotations
    variants = A.canonical_consequences(annotations.consequences).select(*KEY).distinct().orderBy(*KEY).limit(200).collect()
    key = F.get(F.array(*[F.struct(*[F.lit(v[c]).alias(c) for c in KEY]) for v in variants]), F.col("n").cast("int"))
    n = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % len(variants))
    calls = spark.range(0, 60_000, 1, 8).select(F.col("id").alias("line_no"), n.alias("n")).select("line_no", key.alias("key")).select(
        F.lit("s.vcf").alias("file_name"), "line_no", "key.*", F.array(F.lit(10), F.lit(10)).alias("ad"), F.lit(20).alias("dp"),
        F.lit(0.5).alias("variant_allele_fraction"), F.array(F.lit(0), F.lit(1)).alias("calls"), F.array(F.lit(0), F.lit(1)).alias("adjusted_calls"),
        F.array(F.lit("PASS")).alias("filters"), F.sha2(F.col("line_no").cast("string"), 256).alias("biospecimen_id"),
        F.lit(0.0).alias("INFO_gnomad_3_1_1_AF"), F.lit(0.0).alias("max_gnomad_topmed"),
    )
    flagged = P.prioritize(calls, annotations, FilterParams())
    flagged.collect()
    assert "skew=true" in _plan(flagged)


def test_lines_are_counted_without_sorting_them(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "vcf_lines.parquet"))
    counts = V.file_status(lines).select("file_name", "n_records", "n_malformed")
    whole = _plan(V.file_status(lines))
    assert "HashAggregate(keys=[file_name" in whole
    # only the header lines, found by a filter that reaches the scan, are compared as text
    assert whole.count("SortAggregate") <= 2 and "StringStartsWith(value,#CHROM)" in whole
    assert counts.where("n_malformed > n_records").isEmpty()


def test_superseded_files_are_dropped_before_the_report_joins(spark, data_root):
    plan = Q.filter_latest_uploads(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    report_join = plan.index("_variant")
    assert "LeftSemi" in plan[report_join:]
