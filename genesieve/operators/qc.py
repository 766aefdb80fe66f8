"""Quality-control operators over parsed VCF records and carrier calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.model import KEY
from genesieve.operators import variants as VR
from genesieve.operators import vcf as V

# Purine-purine and pyrimidine-pyrimidine substitutions.
TRANSITIONS = ["A>G", "G>A", "C>T", "T>C"]
BASES = ["A", "C", "G", "T"]


def sample_qc_summary(vcf: V.VcfInput, aaf: float = 0.2) -> DataFrame:
    """Per valid file: records, multi-allelic records, PASS records, re-called
    heterozygous and homozygous-alternate first-sample genotypes, mean depth and
    the transition/transversion ratio of single-base substitutions."""
    calls = VR.variant_calls(vcf, aaf, extra={"alt_text": F.get(F.col("fields"), 4)})
    alt = F.col("alt_text")
    ref = F.col("reference")
    adj = F.col("adjusted_calls")
    n_alts = F.when(alt == ".", 0).otherwise(F.size(F.split(alt, ",")))
    snv = (n_alts == 1) & ref.isin(*BASES) & alt.isin(*BASES)
    ti = snv & F.concat_ws(">", ref, alt).isin(*TRANSITIONS)
    per = calls.select(
        "file_name",
        (n_alts >= 2).cast("long").alias("multi"),
        F.coalesce(F.col("filters") == F.array(F.lit("PASS")), F.lit(False)).cast("long").alias("pass"),
        F.coalesce(adj == F.array(F.lit(0), F.lit(1)), F.lit(False)).cast("long").alias("het"),
        F.coalesce(adj == F.array(F.lit(1), F.lit(1)), F.lit(False)).cast("long").alias("hom"),
        "dp",
        ti.cast("long").alias("ti"),
        (snv & ~ti).cast("long").alias("tv"),
    )
    agg = per.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("multi").alias("n_multiallelic"),
        F.sum("pass").alias("n_pass"),
        F.sum("het").alias("n_het"),
        F.sum("hom").alias("n_hom_alt"),
        F.avg("dp").alias("mean_depth"),
        F.sum("ti").alias("ti"),
        F.sum("tv").alias("tv"),
    )
    files = vcf.status.where(F.col("status") == "valid").select("file_name")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return files.join(agg, "file_name", "left").select(
        "file_name",
        z("n_records"),
        z("n_multiallelic"),
        z("n_pass"),
        z("n_het"),
        z("n_hom_alt"),
        F.col("mean_depth").cast("double"),
        F.when(F.col("tv") > 0, F.col("ti") / F.col("tv")).alias("ti_tv"),
    )


def unannotated_calls(vcf: V.VcfInput, consequences: DataFrame, aaf: float = 0.2) -> DataFrame:
    """Per file: carrier calls with an alternate, and how many of them match no
    consequence at all or no canonical one (silent key mismatches)."""
    calls = VR.variant_calls(vcf, aaf, carriers_only=True).where(F.col("alternate").isNotNull())
    canonical = F.coalesce(F.col("original_canonical").cast("boolean"), F.lit(False))
    keys = consequences.groupBy(*KEY).agg(F.max(canonical.cast("int")).alias("has_canonical"))
    joined = calls.select("file_name", *KEY).join(keys, KEY, "left")
    return joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(F.col("has_canonical").isNull().cast("long")).cast("bigint").alias("n_no_consequence"),
        F.sum((F.coalesce("has_canonical", F.lit(0)) == 0).cast("long")).cast("bigint").alias("n_no_canonical"),
    )


def most_severe_impact(carriers: DataFrame, consequences: DataFrame) -> DataFrame:
    """Per (file, carried variant): the most severe impact over all its
    transcripts and the number of distinct transcripts.  Consequences are
    aggregated per key before the join."""
    per_key = consequences.groupBy(*KEY).agg(
        F.min(C.impact_rank("vep_impact")).alias("best"),
        F.countDistinct("ensembl_transcript_id").alias("n_transcripts"),
    )
    calls = carriers.where(F.col("alternate").isNotNull()).select("file_name", *KEY).distinct()
    return calls.join(per_key, KEY, "left").select(
        "file_name",
        *KEY,
        C.impact_name("best").alias("most_severe_impact"),
        F.coalesce("n_transcripts", F.lit(0)).cast("bigint").alias("n_transcripts"),
    )


def de_novo_candidates(vcf: V.VcfInput, chromosomes: DataFrame | None, aaf: float = 0.2) -> DataFrame:
    """Trio files (three samples, proband first): proband carrier calls where
    both parents are called homozygous reference by their GT (not re-called)."""
    trio = V.VcfInput(vcf.lines, vcf.status.where(F.col("n_samples") == 3))
    fmt = F.split(F.get(F.col("fields"), 8), ":")
    p1 = C.decode_sample(F.get(F.col("fields"), V.FIXED_FIELDS + 1), fmt)
    p2 = C.decode_sample(F.get(F.col("fields"), V.FIXED_FIELDS + 2), fmt)
    extra = {"c1": p1["calls"], "c2": p2["calls"], "parent1_depth": p1["depth"], "parent2_depth": p2["depth"]}
    ref = F.array(F.lit(0), F.lit(0))
    calls = VR.carrier_calls(trio, chromosomes, aaf, extra)
    parents_ref = F.coalesce((F.col("c1") == ref) & (F.col("c2") == ref), F.lit(False))
    return calls.where(F.col("alternate").isNotNull() & parents_ref).select(
        "file_name", "line_no", *KEY, "adjusted_calls", "variant_allele_fraction", "parent1_depth", "parent2_depth"
    )
