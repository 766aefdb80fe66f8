"""Annotation-table operators: canonical consequences, damage scores, known
pathogenic variants and gene-panel restriction.

Each filter runs on its input table before any join, where Parquet can apply
it during the scan (``original_canonical`` and the HGMD class prefix are pushed
down); after a left join the same predicates would mean something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.session import bounded_broadcast
from genesieve.model import CLINVAR_COLUMNS, CONSEQUENCE_COLUMNS, HGMD_COLUMNS, KEY, SCORE_COLUMNS

# Most rows of distinct panel symbols broadcast to every task.  A panel is a
# list of gene symbols, so this comfortably covers every gene of a genome in
# many panels at once; beyond it the panel join falls back to a shuffle join.
PANEL_BROADCAST_ROWS = 2_000_000


def canonical_consequences(consequences: DataFrame) -> DataFrame:
    """Consequences on canonical transcripts (NULL is not canonical), narrowed
    to the key and the seven reported columns; duplicates stay."""
    canonical = F.col("original_canonical")
    if dict(consequences.dtypes)["original_canonical"] == "string":
        canonical = F.lower(canonical) == "true"
    return consequences.where(canonical).select(*KEY, *CONSEQUENCE_COLUMNS)


def annotated_chromosomes(consequences: DataFrame) -> DataFrame:
    """Distinct chromosomes carrying at least one canonical consequence."""
    return canonical_consequences(consequences).select("chromosome").distinct()


def damage_scores(dbnsfp: DataFrame) -> DataFrame:
    """dbNSFP rows with PredCountRatio_D2T, the share of damaging votes."""
    return dbnsfp.select(
        *KEY,
        "DamagePredCount",
        C.damage_ratio("DamagePredCount").alias("PredCountRatio_D2T"),
        "TWINSUK_AF",
        "ALSPAC_AF",
        "UK10K_AF",
    ).select(*KEY, *SCORE_COLUMNS)


def pathogenic_clinvar(clinvar: DataFrame) -> DataFrame:
    """ClinVar rows with a whole 'Pathogenic' or 'Likely_pathogenic' label,
    'name' renamed VariationID."""
    return clinvar.where(C.is_pathogenic("clin_sig")).select(
        *KEY, F.col("name").alias("VariationID"), "clin_sig", "conditions"
    )


def clinvar_primary_gene(clinvar: DataFrame) -> DataFrame:
    return clinvar.select(
        *KEY, F.col("name").alias("VariationID"), C.clinvar_primary_gene("geneinfo").alias("primary_symbol")
    )


def disease_mutations(hgmd: DataFrame) -> DataFrame:
    """HGMD rows of the disease-causing classes DM and DM?, 'id' renamed HGMDID."""
    return hgmd.where(C.is_disease_mutation("variant_class")).select(
        *KEY, F.col("id").alias("HGMDID"), "variant_class", "phen"
    )


def read_gene_panels(gene_panels: DataFrame) -> DataFrame:
    """Cleaned symbols of every panel line (empty and repeated lines stay)."""
    return gene_panels.select("panel_name", "line_no", C.clean_gene_symbol("value").alias("symbol"))


def panel_symbols(gene_panels: DataFrame, broadcast_rows: int = PANEL_BROADCAST_ROWS) -> DataFrame:
    """Distinct (panel_name, symbol) pairs, broadcast when of bounded size."""
    distinct = read_gene_panels(gene_panels).select("panel_name", "symbol").distinct()
    return bounded_broadcast(distinct, broadcast_rows)


def restrict_to_panels(df: DataFrame, panels: DataFrame, gene_col) -> DataFrame:
    """Rows whose gene is on a panel, once per such panel, with panel_name first.
    ``panels`` holds distinct (panel_name, symbol) pairs, so a symbol listed twice
    does not double rows; matching is exact and a NULL gene never matches."""
    gene = F.col(gene_col) if isinstance(gene_col, str) else gene_col
    joined = df.withColumn("_gene", gene).join(
        panels.withColumnRenamed("symbol", "_panel_symbol"), F.col("_gene") == F.col("_panel_symbol")
    )
    return joined.select("panel_name", *df.columns)


def panel_consequences(consequences: DataFrame, panels: DataFrame) -> DataFrame:
    """Canonical consequences whose symbol is on each panel."""
    return restrict_to_panels(canonical_consequences(consequences), panels, "symbol")


def panel_pathogenic_clinvar(clinvar: DataFrame, panels: DataFrame) -> DataFrame:
    """Pathogenic ClinVar rows whose first listed gene is on each panel."""
    rows = clinvar.where(C.is_pathogenic("clin_sig")).select(
        *KEY,
        F.col("name").alias("VariationID"),
        "clin_sig",
        "conditions",
        C.clinvar_primary_gene("geneinfo").alias("_primary"),
    )
    return restrict_to_panels(rows, panels, "_primary").select("panel_name", *KEY, *CLINVAR_COLUMNS)


def panel_disease_mutations(hgmd: DataFrame, panels: DataFrame) -> DataFrame:
    """HGMD disease mutations whose symbol is on each panel."""
    rows = hgmd.where(C.is_disease_mutation("variant_class")).select(
        *KEY, F.col("id").alias("HGMDID"), "variant_class", "phen", F.col("symbol").alias("_symbol")
    )
    return restrict_to_panels(rows, panels, "_symbol").select("panel_name", *KEY, *HGMD_COLUMNS)


def unmatched_panel_genes(gene_panels: DataFrame, consequences: DataFrame) -> DataFrame:
    """Distinct panel symbols equal to no consequence symbol (typos, stray
    whitespace, wrong case)."""
    symbols = read_gene_panels(gene_panels).select("panel_name", "symbol").distinct()
    known = consequences.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return symbols.join(known, "symbol", "left_anti").select("panel_name", "symbol")


def clinvar_conflicts(clinvar: DataFrame) -> DataFrame:
    """Variant keys with both pathogenic and benign ClinVar rows."""
    counts = clinvar.groupBy(*KEY).agg(
        F.sum(C.is_pathogenic("clin_sig").cast("long")).alias("n_pathogenic"),
        F.sum(C.is_benign("clin_sig").cast("long")).alias("n_benign"),
    )
    return counts.where((F.col("n_pathogenic") > 0) & (F.col("n_benign") > 0))


def gene_known_variant_summary(clinvar: DataFrame, hgmd: DataFrame) -> DataFrame:
    """Per gene, pathogenic ClinVar rows (by first listed gene) and HGMD disease
    mutations available for rescue."""
    cv = (
        clinvar.where(C.is_pathogenic("clin_sig"))
        .select(C.clinvar_primary_gene("geneinfo").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_clinvar"))
    )
    hg = (
        hgmd.where(C.is_disease_mutation("variant_class") & F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_hgmd"))
    )
    return cv.join(hg, "symbol", "full_outer").select(
        "symbol",
        F.coalesce("n_clinvar", F.lit(0)).cast("bigint").alias("n_clinvar"),
        F.coalesce("n_hgmd", F.lit(0)).cast("bigint").alias("n_hgmd"),
    )


def annotation_duplicate_keys(consequences, dbnsfp, clinvar, hgmd) -> DataFrame:
    """Key repetition and exact duplicate rows of each annotation table."""

    def stats(name, df, key):
        # Whole rows first (array columns compare as values), then keys: each
        # step is a partially aggregated shuffle, and no step holds a key's rows.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = per_row.groupBy(*key).agg(
            F.sum("copies").alias("n"), F.count(F.lit(1)).alias("distinct_rows")
        )
        totals = per_key.agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.sum((F.col("n") > 1).cast("long")).alias("n_repeated_keys"),
            F.sum("distinct_rows").alias("n_distinct"),
        )
        return totals.select(
            F.lit(name).alias("table_name"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.col("n_keys").cast("bigint"),
            F.coalesce("n_repeated_keys", F.lit(0)).cast("bigint").alias("n_repeated_keys"),
            (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_distinct", F.lit(0)))
            .cast("bigint")
            .alias("n_exact_duplicates"),
        )

    parts = [
        stats("consequences", consequences, KEY + ["ensembl_transcript_id"]),
        stats("dbnsfp", dbnsfp, KEY),
        stats("clinvar", clinvar, KEY),
        stats("hgmd", hgmd, KEY),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_gene_symbols(genes: DataFrame, column: str = "value") -> DataFrame:
    """A one-column gene list (as read from text) with cleaned symbols."""
    return genes.select(C.clean_gene_symbol(column).alias("symbol"))


def restrict_to_genes(df: DataFrame, genes: DataFrame, gene_col: str, broadcast_rows: int = PANEL_BROADCAST_ROWS) -> DataFrame:
    """Rows whose ``gene_col`` equals a symbol of ``genes`` (column
    ``symbol``), exactly; a semi-join, so a symbol listed twice does not
    double rows."""
    symbols = bounded_broadcast(genes.select(F.col("symbol").alias("_gene_symbol")).distinct(), broadcast_rows)
    return df.join(symbols, F.col(gene_col) == F.col("_gene_symbol"), "left_semi")


def project_annotations(df: DataFrame, kind: str) -> DataFrame:
    """Narrows an annotation input to the key and its report columns, renaming
    ClinVar 'name' to VariationID and HGMD 'id' to HGMDID."""
    if kind == "consequences":
        return df.select(*KEY, *CONSEQUENCE_COLUMNS)
    if kind == "dbnsfp":
        return damage_scores(df)
    if kind == "clinvar":
        return df.select(*KEY, F.col("name").alias("VariationID"), "clin_sig", "conditions")
    if kind == "hgmd":
        return df.select(*KEY, F.col("id").alias("HGMDID"), "variant_class", "phen")
    raise ValueError(f"unknown annotation kind {kind!r}")
