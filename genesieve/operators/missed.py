"""Carried variants that the filters never test, or test under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.model import KEY, FilterParams
from genesieve.operators import annotations as A
from genesieve.operators import variants as VR
from genesieve.operators import vcf as V
from genesieve.operators.variant_table import reported_calls, variant_facts
from genesieve.sources.tables import Annotations

# Width of the position blocks in which genes are looked up.  Most genes span
# one or two of them.
GENE_BLOCK = 1_000_000


def gene_spans(consequences: DataFrame) -> DataFrame:
    """Per chromosome and gene symbol, its smallest and greatest known start."""
    known = consequences.where(F.col("symbol").isNotNull())
    return known.groupBy("chromosome", "symbol").agg(F.min("start").alias("first"), F.max("start").alias("last"))


def genes_at(variants: DataFrame, spans: DataFrame, block: int = GENE_BLOCK) -> DataFrame:
    """``variants`` with ``symbols``, the genes whose span contains ``start``,
    in text order.  A span is entered in every block that it touches, and a
    position looks into its own block alone."""
    blocks = F.sequence(F.floor(F.col("first") / block), F.floor(F.col("last") / block))
    entered = spans.select(F.col("chromosome").alias("_chromosome"), "symbol", "first", "last", F.explode(blocks).alias("_block"))
    here = (F.col("chromosome") == F.col("_chromosome")) & (F.floor(F.col("start") / block) == F.col("_block"))
    found = variants.join(entered, here & F.col("start").between(F.col("first"), F.col("last")), "left")
    others = [c for c in variants.columns if c not in KEY]
    return found.groupBy(*KEY).agg(*(F.first(c).alias(c) for c in others), F.sort_array(F.collect_set("symbol")).alias("symbols"))


def variants_to_annotate(vcf: V.VcfInput, consequences: DataFrame, aaf: float = 0.2) -> DataFrame:
    """Carried variants without any row in ``consequences``: one row per key
    with the number of files that carry it and the genes around it.  Each
    alternate allele of a multi-allelic record counts on its own."""
    calls = VR.calls_with_split_sites(vcf, aaf).where(F.col("alternate").isNotNull() & F.array_contains("adjusted_calls", 1))
    calls = VR.restrict_to_chromosomes(calls, A.annotated_chromosomes(consequences))
    # per file first, so that a variant carried by many is counted in parts
    per_key = calls.select("file_name", *KEY).distinct().groupBy(*KEY).agg(F.count("*").alias("n_files"))
    unknown = per_key.join(consequences.select(*KEY), KEY, "left_anti")
    return genes_at(unknown, gene_spans(consequences)).select(*KEY, "n_files", "symbols")


def multiallelic_missed_findings(vcf: V.VcfInput, annotations: Annotations, params: FilterParams = FilterParams()) -> DataFrame:
    """Variants of multi-allelic records that would be reported if their site
    were written as one record per allele, with the reasons; those that the
    same file reports from another record are left out.

    Both kinds of calls meet what is known of their variant in one join."""
    calls = VR.calls_with_split_sites(vcf, params.aaf).where(F.col("alternate").isNotNull() & C.is_carrier("adjusted_calls"))
    calls = calls.select("file_name", *KEY, F.col("splitFromMultiAllelic").alias("split"), (F.col("max_gnomad_topmed") < params.maf).alias("rare"))
    # few distinct rows per file and variant, however often records repeat
    calls = calls.groupBy("file_name", *KEY).agg(
        F.max(F.col("split") & F.col("rare")).alias("split_rare"), F.max("split").alias("split"),
        F.max(~F.col("split") & F.col("rare")).alias("whole_rare"), F.max(~F.col("split")).alias("whole"),
    )
    found = calls.join(variant_facts(annotations, params), KEY)
    known = F.col("in_clinvar") | F.col("in_hgmd")
    reported = (F.col("whole_rare") & F.col("damaging")) | (F.col("whole") & known)
    rare_damaging = F.col("split_rare") & F.col("damaging")
    missed = found.where(F.col("split") & (rare_damaging | known) & ~reported)
    return missed.select("file_name", *KEY, rare_damaging.alias("rare_damaging"), "in_clinvar", "in_hgmd")


def with_trimmed_keys(annotations: Annotations) -> Annotations:
    """The annotation tables under the shortest form of each variant's alleles."""
    key = C.trimmed_key("start", "reference", "alternate")
    tables = (annotations.consequences, annotations.dbnsfp, annotations.clinvar, annotations.hgmd)
    return Annotations(*(table and table.withColumns(key) for table in tables))


def padded_allele_findings(calls: DataFrame, annotations: Annotations, params: FilterParams = FilterParams()) -> DataFrame:
    """Carried variants that are reported only once shared letters are trimmed
    from the alleles of calls and annotations, with both forms of their key.

    ``calls`` are carrier calls.  A variant that a file reports as written is
    left out, also if another of its calls there is not reported."""
    # of several calls of a variant in a file, the rarest decides
    written = calls.groupBy("file_name", *KEY).agg(F.min("max_gnomad_topmed").alias("max_gnomad_topmed"))
    original = [F.col(c).alias(f"written_{c}") for c in KEY]
    trimmed = written.select("*", *original).withColumns(C.trimmed_key("start", "reference", "alternate"))
    found = reported_calls(trimmed, variant_facts(with_trimmed_keys(annotations), params), params)
    found = found.select(
        "file_name", *(F.col(f"written_{c}").alias(c) for c in KEY), *(F.col(c).alias(f"trimmed_{c}") for c in KEY if c != "chromosome")
    )
    reported = reported_calls(written, variant_facts(annotations, params), params)
    return found.join(reported, ["file_name", *KEY], "left_anti")
