"""The four annotation tables as one row per variant.

Combined once, the table serves any number of samples.  It is stored bucketed
by the variant key, so a filter joins it in place: only the keys that samples
carry are shuffled, never the catalogues."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.model import CLINVAR_COLUMNS, CONSEQUENCE_COLUMNS, HGMD_COLUMNS, KEY, SCORE_COLUMNS, FilterParams
from genesieve.operators import annotations as A
from genesieve.operators import prioritize as P
from genesieve.sources.tables import Annotations

# The array column of each table, with its fields in report order.
PARTS = {"consequences": CONSEQUENCE_COLUMNS, "scores": SCORE_COLUMNS, "clinvar": CLINVAR_COLUMNS, "hgmd": HGMD_COLUMNS}
CATALOGUE_FIELDS = {
    "clinvar": "VariationID:string,clin_sig:array<string>,conditions:array<string>",
    "hgmd": "HGMDID:string,variant_class:string,phen:string",
}
# Variants per bucket: one task reads a bucket whole.
BUCKET_ROWS = 2_000_000


def _per_key(df: DataFrame, name: str) -> DataFrame:
    """All rows of each key as one sorted array; repeated rows stay repeated."""
    return df.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(*PARTS[name]))).alias(name))


def combine_annotations(annotations: Annotations) -> DataFrame:
    """One row per key with a canonical consequence: ``consequences``,
    ``scores``, ``clinvar`` (pathogenic) and ``hgmd`` (disease mutations) hold
    one element per row of that key, an empty array where there is none or the
    catalogue is absent.  Every table is grouped by the key, so the joins need
    no shuffle of their own."""
    combined = _per_key(A.canonical_consequences(annotations.consequences), "consequences")
    combined = combined.join(_per_key(A.damage_scores(annotations.dbnsfp), "scores"), KEY, "left")
    for name, table, rows in (("clinvar", annotations.clinvar, A.pathogenic_clinvar), ("hgmd", annotations.hgmd, A.disease_mutations)):
        if table is None:
            combined = combined.withColumn(name, F.array().cast(f"array<struct<{CATALOGUE_FIELDS[name]}>>"))
        else:
            combined = combined.join(_per_key(rows(table), name), KEY, "left")
    return combined.select(*KEY, *(F.coalesce(name, F.array()).alias(name) for name in PARTS))


def _table_name(path: str) -> str:
    return f"variant_annotations_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def write_variant_table(annotations: Annotations, path: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Stores the combined table in the new folder ``path`` and opens it.  The
    number of buckets follows from the number of consequence rows, but is never
    below the session's shuffle partitions: Spark would deal out a table with
    fewer anew.  It is noted beside the data once these are complete."""
    spark = annotations.consequences.sparkSession
    path = path.rstrip("/")
    buckets = max(1 + annotations.consequences.count() // bucket_rows, int(spark.conf.get("spark.sql.shuffle.partitions")))
    name = _table_name(path)
    combined = combine_annotations(annotations).repartition(buckets, *KEY)
    writer = combined.write.format("parquet").bucketBy(buckets, *KEY).sortBy(*KEY)
    writer.option("path", f"{path}/data").mode("errorifexists").saveAsTable(name)
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/layout")
    return spark.table(name)


def open_variant_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that :func:`write_variant_table` stored, in this or an earlier
    session.  Spark learns its buckets from the catalog, so it is declared
    there first if this session does not know it."""
    path = path.rstrip("/")
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(f"{path}/data").schema)
        key = ", ".join(KEY)
        location = f"{path}/data".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def annotation_rows(variants: DataFrame, params: FilterParams) -> DataFrame:
    """Combined variants as the rows that the filters test: every combination
    of a key's elements, an empty array giving NULLs."""
    rows = variants
    parts = ["consequences", "scores"] + ["clinvar"] * params.use_clinvar + ["hgmd"] * params.use_hgmd
    for name in parts:
        rows = rows.withColumn(name, F.explode_outer(name))
    return rows.select(*KEY, *(f"{name}.{column}" for name in parts for column in PARTS[name]))


def report_with_table(calls: DataFrame, table: DataFrame, params: FilterParams) -> DataFrame:
    """The rows of :func:`genesieve.operators.prioritize.report_calls`, from the
    combined table.

    The distinct keys that ``calls`` carry look up their variants first.  So
    the stored table is read in place, and what meets the calls in the second
    join has no more rows than the samples need; that join can split a variant
    carried by many.  ``calls`` is read twice and should be stored."""
    carried = calls.select(*KEY).where(F.col("alternate").isNotNull()).distinct()
    variants = table.join(carried, KEY, "left_semi")
    annotated = P.reportable(annotation_rows(variants, params), params)
    return P.keep_flagged(P.flag_reported(P.join_annotated(calls, annotated), params)).select(*P.report_columns(params))


def variant_facts(annotations: Annotations, params: FilterParams) -> DataFrame:
    """What decides about a call, one row per key with a canonical consequence:
    whether the variant counts as ``damaging`` and is known ``in_clinvar`` or
    ``in_hgmd``.  A carrier call is reported if it is rare and the variant
    damaging, or if a chosen catalogue knows the variant."""
    facts = A.canonical_consequences(annotations.consequences).select(*KEY).distinct()
    scores = A.damage_scores(annotations.dbnsfp).groupBy(*KEY).agg(F.max(P.is_damaging(params)).alias("damaging"))
    facts = facts.join(scores, KEY, "left").withColumn("damaging", F.coalesce("damaging", F.lit(True)))
    for name, chosen, table, rows, known in (
        ("in_clinvar", params.use_clinvar, annotations.clinvar, A.pathogenic_clinvar, "VariationID"),
        ("in_hgmd", params.use_hgmd, annotations.hgmd, A.disease_mutations, "HGMDID"),
    ):
        if chosen:
            keys = rows(table).where(F.col(known).isNotNull()).select(*KEY).distinct().withColumn(name, F.lit(True))
            facts = facts.join(keys, KEY, "left")
        facts = facts.withColumn(name, F.coalesce(F.col(name), F.lit(False)) if chosen else F.lit(False))
    return facts


def reported_calls(calls: DataFrame, facts: DataFrame, params: FilterParams) -> DataFrame:
    """The carrier calls that give at least one report row, each once.
    ``facts`` comes from :func:`variant_facts` with the same parameters."""
    known = F.col("in_clinvar") | F.col("in_hgmd")
    rare = F.col("max_gnomad_topmed") < params.maf
    found = P.join_annotated(calls, facts.where(F.col("damaging") | known))
    return found.where((rare & F.col("damaging")) | known).select(*calls.columns)
