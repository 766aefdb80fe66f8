"""What a new release of a catalogue changes in the samples' reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.model import KEY, FilterParams
from genesieve.operators import annotations as A
from genesieve.operators import cohort as CO
from genesieve.operators import prioritize as P
from genesieve.operators import vcf as V
from genesieve.operators.variant_table import variant_facts
from genesieve.session import materialize, scratch_path
from genesieve.sources.tables import Annotations


def _known(clinvar: DataFrame, name: str) -> DataFrame:
    """Keys with a pathogenic assertion, and the ids of all of them."""
    rows = A.pathogenic_clinvar(clinvar).where(F.col("VariationID").isNotNull())
    return rows.groupBy(*KEY).agg(F.sort_array(F.collect_set("VariationID")).alias(name))


def changed_variants(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys that only one of two ClinVar releases calls pathogenic: ``change``
    is 'gained' for the new one and 'lost' for the old one, ``variation_ids``
    are the ids in the release that does."""
    both = _known(old, "_old").join(_known(new, "_new"), KEY, "full_outer").where(F.col("_old").isNull() | F.col("_new").isNull())
    change = F.when(F.col("_old").isNull(), "gained").otherwise("lost")
    return both.select(*KEY, change.alias("change"), F.coalesce("_new", "_old").alias("variation_ids"))


def report_changes(vcf: V.VcfInput, latest: DataFrame, old_clinvar: DataFrame, annotations: Annotations, params: FilterParams = FilterParams()) -> DataFrame:
    """Per sample, the variants that enter or leave its report when
    ``annotations.clinvar`` replaces ``old_clinvar``.

    ClinVar only ever rescues calls, so nothing changes for a variant that both
    releases know or neither does.  The calls therefore meet the few changed
    variants alone; those reported for another reason are left out."""
    spark = old_clinvar.sparkSession
    changed = materialize(changed_variants(old_clinvar, annotations.clinvar), scratch_path(spark, "changed-variants"))
    few = lambda table: None if table is None else table.join(changed, KEY, "left_semi")
    others = replace(params, known_sources=[s for s in params.known_sources if s != "ClinVar"])
    rest = Annotations(few(annotations.consequences), few(annotations.dbnsfp), None, few(annotations.hgmd))
    variants = variant_facts(rest, others).join(changed, KEY).withColumn("_variant", F.xxhash64(*KEY))
    calls = P.pipeline_calls(CO.only_files(vcf, latest), params).where(F.col("alternate").isNotNull())
    calls = calls.select("file_name", *KEY, F.xxhash64(*KEY).alias("_variant"), (F.col("max_gnomad_topmed") < params.maf).alias("rare"))
    found = calls.join(variants, ["_variant", *KEY]).groupBy("file_name", *KEY).agg(
        F.max((F.col("rare") & F.col("damaging")) | F.col("in_hgmd")).alias("reported"),
        F.first("change").alias("change"), F.first("variation_ids").alias("variation_ids"),
    )
    return found.where(~F.col("reported")).join(latest, "file_name").select("sample", *KEY, "change", "variation_ids")
