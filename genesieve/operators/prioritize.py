"""The prioritisation joins and the end-to-end filters.

The annotation tables are joined to each other first, on the variant key, and
rows that no call could be reported for are dropped.  The calls meet the result
in one last join.  It has a shuffle of its own on both sides, so adaptive
execution can split a variant that a large share of all samples carries.

Nothing is de-duplicated: a call matched by k consequences and m ClinVar rows
gives k x m rows, as the report promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.model import (
    CALL_COLUMNS,
    CLINVAR_COLUMNS,
    CONSEQUENCE_COLUMNS,
    HGMD_COLUMNS,
    KEY,
    SCORE_COLUMNS,
    FilterParams,
)
from genesieve.operators import annotations as A
from genesieve.operators import variants as VR
from genesieve.operators import vcf as V
from genesieve.sources.tables import Annotations

JOINED_COLUMNS = ["file_name", "line_no", *KEY, *CONSEQUENCE_COLUMNS, *CALL_COLUMNS]
SCORED_COLUMNS = JOINED_COLUMNS + SCORE_COLUMNS


def join_consequences(calls: DataFrame, csq: DataFrame, extra_keys=()) -> DataFrame:
    """Inner join of carrier calls and canonical consequences on the key (plus
    ``extra_keys``, such as panel_name, present on ``csq`` only); a call with no
    canonical consequence is lost, one with k gets k rows."""
    extra = list(extra_keys)
    joined = csq.join(calls, KEY)
    return joined.select(*extra, "file_name", "line_no", *KEY, *CONSEQUENCE_COLUMNS, *CALL_COLUMNS)


def join_damage_scores(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join to damage scores: NULL score columns when there is none, one
    row per score row otherwise."""
    return df.join(scores, KEY, "left").select(*df.columns, *SCORE_COLUMNS)


def is_damaging(params: FilterParams) -> F.Column:
    """Whether the damage ratio is NULL or within [dpc_l, dpc_u] (inclusive)."""
    ratio = F.col("PredCountRatio_D2T")
    return ratio.isNull() | ratio.between(F.lit(params.dpc_l), F.lit(params.dpc_u))


def flag_rare_damaging(df: DataFrame, params: FilterParams) -> DataFrame:
    """flag = 1 when the population frequency is below ``maf`` (strict) and the
    damage ratio is NULL or within [dpc_l, dpc_u] (inclusive); else 0."""
    rare = F.col("max_gnomad_topmed") < F.lit(params.maf)
    flag = F.when(rare & is_damaging(params), 1).otherwise(0)
    return df.withColumn("flag", flag)


def _rescue(df: DataFrame, known: DataFrame, id_col: str, columns, keys) -> DataFrame:
    joined = df.join(known, list(keys), "left")
    flag = F.when(F.col(id_col).isNotNull(), 1).otherwise(F.col("flag"))
    return joined.select(*[c for c in df.columns if c != "flag"], flag.alias("flag"), *columns)


def join_clinvar(df: DataFrame, clinvar_rows: DataFrame, keys=KEY) -> DataFrame:
    """Left join to pathogenic ClinVar rows; a matched VariationID sets flag 1."""
    return _rescue(df, clinvar_rows, "VariationID", CLINVAR_COLUMNS, keys)


def join_hgmd(df: DataFrame, hgmd_rows: DataFrame, keys=KEY) -> DataFrame:
    """Left join to HGMD disease mutations; a matched HGMDID sets flag 1."""
    return _rescue(df, hgmd_rows, "HGMDID", HGMD_COLUMNS, keys)


def keep_flagged(df: DataFrame) -> DataFrame:
    return df.where(F.col("flag") == 1).drop("flag")


def report_columns(params: FilterParams, leading=("file_name",)) -> list[str]:
    cols = [*leading, *KEY, *CONSEQUENCE_COLUMNS, *CALL_COLUMNS, *SCORE_COLUMNS]
    if params.use_clinvar:
        cols += CLINVAR_COLUMNS
    if params.use_hgmd:
        cols += HGMD_COLUMNS
    return cols


def _known_columns(params: FilterParams) -> list[str]:
    """Id columns of the chosen known sources; a value in one rescues the row."""
    return ["VariationID"] * params.use_clinvar + ["HGMDID"] * params.use_hgmd


def annotate_variants(csq: DataFrame, annotations: Annotations, params: FilterParams, panels: DataFrame | None = None) -> DataFrame:
    """The given consequences with damage scores and the chosen known sources,
    a row per combination.  With ``panels``, ``csq`` has a panel_name and the
    known sources are limited to each panel's genes."""
    if params.use_clinvar and annotations.clinvar is None:
        raise ValueError("ClinVar is a chosen known source but no ClinVar table was given")
    if params.use_hgmd and annotations.hgmd is None:
        raise ValueError("HGMD is a chosen known source but no HGMD table was given")
    df = join_damage_scores(csq, A.damage_scores(annotations.dbnsfp))
    keys = KEY if panels is None else ["panel_name", *KEY]
    if params.use_clinvar:
        clinvar = annotations.clinvar
        known = A.pathogenic_clinvar(clinvar) if panels is None else A.panel_pathogenic_clinvar(clinvar, panels)
        df = df.join(known, keys, "left").select(*df.columns, *CLINVAR_COLUMNS)
    if params.use_hgmd:
        hgmd = annotations.hgmd
        known = A.disease_mutations(hgmd) if panels is None else A.panel_disease_mutations(hgmd, panels)
        df = df.join(known, keys, "left").select(*df.columns, *HGMD_COLUMNS)
    return df


def reportable(annotated: DataFrame, params: FilterParams) -> DataFrame:
    """Annotated variants that are damaging or known, so that a call can pass."""
    test = is_damaging(params)
    for column in _known_columns(params):
        test = test | F.col(column).isNotNull()
    return annotated.where(test)


def join_annotated(calls: DataFrame, annotated: DataFrame) -> DataFrame:
    """Inner join of calls and annotated variants on the variant key.

    The hash of the key is a join column too.  ``annotated`` comes partitioned
    by the key alone, and Spark would join it in place, in a stage where it
    can't split a common variant; with the hash, both sides are shuffled for
    this join.  Rows are also sorted faster by a number than by text."""
    variant = F.xxhash64(*KEY).alias("_variant")
    return annotated.select("*", variant).join(calls.select("*", variant), ["_variant", *KEY]).drop("_variant")


def flag_reported(df: DataFrame, params: FilterParams) -> DataFrame:
    """The rare-damaging flag, raised where a chosen known source matched."""
    df = flag_rare_damaging(df, params)
    if params.use_clinvar:
        df = rescue_clinvar(df)
    return rescue_hgmd(df) if params.use_hgmd else df


def prioritize(calls: DataFrame, annotations: Annotations, params: FilterParams) -> DataFrame:
    """Carrier calls with their annotations and flag, before the final filter."""
    annotated = annotate_variants(A.canonical_consequences(annotations.consequences), annotations, params)
    return flag_reported(join_annotated(calls, annotated), params)


def pipeline_calls(vcf: V.VcfInput, params: FilterParams) -> DataFrame:
    """Carrier calls feeding the filters.  The restriction to annotated
    chromosomes is left out: the inner join with canonical consequences on the
    key (which includes the chromosome) already implies it."""
    return VR.carrier_calls(vcf, None, params.aaf)


def reportable_variants(annotations: Annotations, params: FilterParams) -> DataFrame:
    """All annotated variants, genome-wide, with which a call can pass."""
    return reportable(annotate_variants(A.canonical_consequences(annotations.consequences), annotations, params), params)


def report_annotated(calls: DataFrame, variants: DataFrame, params: FilterParams) -> DataFrame:
    """:func:`report_calls` with the reportable variants at hand."""
    flagged = flag_reported(join_annotated(calls, variants), params)
    return keep_flagged(flagged).select(*report_columns(params))


def report_calls(calls: DataFrame, annotations: Annotations, params: FilterParams) -> DataFrame:
    """The given carrier calls that are rare and predicted damaging, or rescued
    by a chosen known source."""
    return report_annotated(calls, reportable_variants(annotations, params), params)


def filter_genome_wide(vcf: V.VcfInput, annotations: Annotations, params: FilterParams = FilterParams()) -> DataFrame:
    """Carrier calls of every valid file that are rare and predicted damaging,
    or rescued by a chosen known source, across all genes."""
    return report_calls(pipeline_calls(vcf, params), annotations, params)


def filter_gene_panel(
    vcf: V.VcfInput,
    annotations: Annotations,
    gene_panels: DataFrame,
    params: FilterParams = FilterParams(),
    panels: DataFrame | None = None,
) -> DataFrame:
    """As :func:`filter_genome_wide`, once per gene panel: consequences,
    ClinVar (by its first listed gene) and HGMD (by symbol) are each limited to
    the panel's cleaned symbols on their own, so a rescue's gene need not be
    the row's symbol."""
    if panels is None:
        panels = A.panel_symbols(gene_panels)
    csq = A.panel_consequences(annotations.consequences, panels)
    annotated = reportable(annotate_variants(csq, annotations, params, panels), params)
    flagged = flag_reported(join_annotated(pipeline_calls(vcf, params), annotated), params)
    return keep_flagged(flagged).select(*report_columns(params, leading=("file_name", "panel_name")))


def rescue_clinvar(df: DataFrame) -> DataFrame:
    """flag = 1 where a ClinVar assertion matched (VariationID not NULL)."""
    return df.withColumn("flag", F.when(F.col("VariationID").isNotNull(), 1).otherwise(F.col("flag")))


def rescue_hgmd(df: DataFrame) -> DataFrame:
    """flag = 1 where an HGMD disease mutation matched (HGMDID not NULL)."""
    return df.withColumn("flag", F.when(F.col("HGMDID").isNotNull(), 1).otherwise(F.col("flag")))
