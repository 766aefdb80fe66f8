"""Column lists, parameters and input validation shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# The variant key: chromosome without a ``chr`` prefix, 1-based position and
# the two alleles exactly as written.  Every annotation join uses it.
KEY = ["chromosome", "start", "reference", "alternate"]

# Consequence columns carried into the report, in report order.
CONSEQUENCE_COLUMNS = [
    "consequence",
    "vep_impact",
    "symbol",
    "ensembl_gene_id",
    "refseq_mrna_id",
    "hgvsc",
    "hgvsp",
]

# Call columns carried into the report, in report order.
CALL_COLUMNS = [
    "ad",
    "dp",
    "variant_allele_fraction",
    "calls",
    "adjusted_calls",
    "filters",
    "biospecimen_id",
    "INFO_gnomad_3_1_1_AF",
    "max_gnomad_topmed",
]

# Damage-prediction columns carried into the report.
SCORE_COLUMNS = ["DamagePredCount", "PredCountRatio_D2T", "TWINSUK_AF", "ALSPAC_AF", "UK10K_AF"]

# Known-variant columns, one block per catalogue.
CLINVAR_COLUMNS = ["VariationID", "clin_sig", "conditions"]
HGMD_COLUMNS = ["HGMDID", "variant_class", "phen"]

# Columns each annotation table must have before any record is read.
REQUIRED_COLUMNS = {
    "consequences": KEY + ["original_canonical"] + CONSEQUENCE_COLUMNS,
    "dbnsfp": KEY + ["DamagePredCount", "TWINSUK_AF", "ALSPAC_AF", "UK10K_AF"],
    "clinvar": KEY + ["name", "geneinfo", "clin_sig", "conditions"],
    "hgmd": KEY + ["id", "symbol", "variant_class", "phen"],
}

# Catalogues that may rescue a variant regardless of frequency and damage.
KNOWN_SOURCES = {"clinvar": "ClinVar", "hgmd": "HGMD"}

DEFAULT_BASENAME = "gene-based-variant-filtering"


def normalize_known_sources(names) -> tuple[str, ...]:
    """Map catalogue names, matched case-insensitively, to their canonical
    spelling; reject any name that is not a known catalogue."""
    if names is None:
        return ()
    if isinstance(names, str):
        names = [names]
    out = []
    for name in names:
        canonical = KNOWN_SOURCES.get(str(name).strip().lower())
        if canonical is None:
            raise ValueError(
                f"unknown known-variant source {name!r}; expected any of {sorted(KNOWN_SOURCES.values())}"
            )
        if canonical not in out:
            out.append(canonical)
    return tuple(out)


@dataclass(frozen=True)
class FilterParams:
    """Thresholds of the prioritisation.

    maf: exclusive upper bound on the population frequency.
    dpc_l, dpc_u: inclusive bounds on the share of damaging predictor votes.
    aaf: alternate allele fraction threshold for re-calling the genotype.
    known_sources: catalogues whose matches rescue a call.
    """

    maf: float = 0.0001
    dpc_l: float = 0.5
    dpc_u: float = 1.0
    aaf: float = 0.2
    known_sources: tuple = field(default=("ClinVar", "HGMD"))

    def __post_init__(self):
        for name in ("maf", "dpc_l", "dpc_u", "aaf"):
            object.__setattr__(self, name, float(getattr(self, name)))
        object.__setattr__(self, "known_sources", normalize_known_sources(self.known_sources))

    @property
    def use_clinvar(self) -> bool:
        return "ClinVar" in self.known_sources

    @property
    def use_hgmd(self) -> bool:
        return "HGMD" in self.known_sources


def require_columns(df: DataFrame, table: str, columns=None) -> DataFrame:
    """Fail fast, on the driver and before any job runs, when an input lacks a
    column the jobs need.  Only the schema is inspected."""
    needed = REQUIRED_COLUMNS[table] if columns is None else columns
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}")
    return df
