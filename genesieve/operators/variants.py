"""Per-record variant operators: the variant key, the first sample's fields,
genotype re-calling and the carrier filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.model import CALL_COLUMNS, KEY
from genesieve.operators import vcf as V
from genesieve.session import bounded_broadcast

# Longest list of chromosome and contig names that is broadcast.
MAX_CHROMOSOMES = 100_000


def normalize_variants(records: DataFrame) -> DataFrame:
    """The 1-based variant key of parsed records: contig without its 'chr'
    prefix, POS, REF as written, the single ALT (NULL when there is not exactly
    one, so multi-allelic records never join an annotation)."""
    return records.select(
        "file_name",
        "line_no",
        C.normalize_contig("contigName").alias("chromosome"),
        C.one_based_start("start").alias("start"),
        F.col("referenceAllele").alias("reference"),
        C.biallelic_alternate("alternateAlleles").alias("alternate"),
    )


def normalize_contig_names(records: DataFrame) -> DataFrame:
    """Each distinct contig name with its normalised chromosome and record count."""
    return records.groupBy("contigName").agg(
        C.normalize_contig(F.first("contigName")).alias("chromosome"),
        F.count(F.lit(1)).alias("n_records"),
    )


def first_sample_fields(records: DataFrame) -> DataFrame:
    """Identifier, calls, allele depths and read depth of the header's first sample."""
    g = F.get(F.col("genotypes"), 0)
    return records.select(
        "file_name",
        "line_no",
        g["sampleId"].alias("biospecimen_id"),
        g["calls"].alias("calls"),
        g["alleleDepths"].alias("ad"),
        g["depth"].alias("dp"),
    )


def variant_allele_fraction(records: DataFrame) -> DataFrame:
    ad = F.get(F.col("genotypes"), 0)["alleleDepths"]
    return records.select("file_name", "line_no", C.variant_allele_fraction(ad).alias("variant_allele_fraction"))


def recall_genotypes(records: DataFrame, aaf: float = 0.2) -> DataFrame:
    g = F.get(F.col("genotypes"), 0)
    vaf = C.variant_allele_fraction(g["alleleDepths"])
    return records.select(
        "file_name",
        "line_no",
        vaf.alias("variant_allele_fraction"),
        g["calls"].alias("calls"),
        C.adjusted_calls(vaf, g["calls"], aaf).alias("adjusted_calls"),
    )


def max_population_frequency(records: DataFrame) -> DataFrame:
    af = F.col("INFO_gnomad_3_1_1_AF")
    return records.select(
        "file_name", "line_no", af, C.max_population_frequency(af).alias("max_gnomad_topmed")
    )


def variant_calls(
    vcf: V.VcfInput, aaf: float = 0.2, extra: dict | None = None, carriers_only: bool = False
) -> DataFrame:
    """Every well-formed record of a valid file as a normalised first-sample call:
    file_name, line_no, the key, the report's call columns and
    splitFromMultiAllelic.  Decoded straight from the record text, so only the
    first sample column is ever parsed.  ``extra`` maps further output names to
    expressions over the record's ``fields``, evaluated in the same pass.

    With ``carriers_only`` the re-called carrier test runs on the decoded
    sample text itself, so Spark applies it right after the scan, before the
    per-file header join; a file with no sample never has a carrier."""
    extra = extra or {}
    recs = V.well_formed_records(vcf)
    if extra:
        recs = recs.select("*", *[expr.alias(name) for name, expr in extra.items()])
    typed = V.record_fields(recs, keep=list(extra))
    if carriers_only:
        raw_vaf = C.variant_allele_fraction("_ad_raw")
        typed = typed.where(C.is_recalled_carrier(raw_vaf, "_calls", aaf) & F.col("_has_sample"))
    keyed = typed.select(
        "file_name",
        "line_no",
        C.normalize_contig("contigName").alias("chromosome"),
        F.col("pos").alias("start"),
        "reference",
        F.col("_single_alt").alias("alternate"),
        "ad",
        "dp",
        C.variant_allele_fraction("ad").alias("variant_allele_fraction"),
        "calls",
        "filters",
        "biospecimen_id",
        "INFO_gnomad_3_1_1_AF",
        *extra.keys(),
    )
    return keyed.select(
        "file_name",
        "line_no",
        *KEY,
        "ad",
        "dp",
        "variant_allele_fraction",
        "calls",
        C.adjusted_calls("variant_allele_fraction", "calls", aaf).alias("adjusted_calls"),
        "filters",
        "biospecimen_id",
        "INFO_gnomad_3_1_1_AF",
        C.max_population_frequency("INFO_gnomad_3_1_1_AF").alias("max_gnomad_topmed"),
        F.lit(False).alias("splitFromMultiAllelic"),
        *extra.keys(),
    )


def keep_carriers(calls: DataFrame, aaf: float | None = None) -> DataFrame:
    """Calls that are not split from a multi-allelic site and whose re-called
    genotype is neither NULL nor [0,0]; a no-call [-1,-1] or a haploid [0] with
    no depths stays.  Given the ``aaf`` the calls were re-called with, the test
    reads the fraction and the original calls instead of the re-called array."""
    if aaf is None:
        carrier = C.is_carrier("adjusted_calls")
    else:
        carrier = C.is_recalled_carrier("variant_allele_fraction", "calls", aaf)
    return exclude_split_multiallelic(calls).where(carrier)


def restrict_to_chromosomes(df: DataFrame, chromosomes: DataFrame) -> DataFrame:
    """Rows whose chromosome is one of ``chromosomes`` (a one-column DataFrame).
    The list is broadcast behind a check of its size, so the calls are not
    shuffled on a few chromosome names."""
    known = bounded_broadcast(chromosomes.select("chromosome").distinct(), MAX_CHROMOSOMES)
    return df.join(known, "chromosome", "left_semi")


def carrier_calls(
    vcf: V.VcfInput, chromosomes: DataFrame | None, aaf: float = 0.2, extra: dict | None = None
) -> DataFrame:
    """First-sample carrier calls of valid files with the report's call columns,
    limited to ``chromosomes`` when given."""
    calls = variant_calls(vcf, aaf, extra, carriers_only=True)
    if chromosomes is not None:
        calls = restrict_to_chromosomes(calls, chromosomes)
    return calls.select("file_name", "line_no", *KEY, *CALL_COLUMNS, *(extra or {}).keys())


def _split_alleles(vcf: V.VcfInput) -> DataFrame:
    """One row per alternate allele of each multi-allelic record, with the
    allele's own depths and calls and the record's other first-sample fields."""
    recs = V.well_formed_records(vcf).where(F.get(F.col("fields"), 4).contains(","))
    recs = recs.select(
        "*", F.split(C.info_value(F.get(F.col("fields"), 7), V.FREQUENCY_KEY), ",").alias("afs")
    )
    typed = V.record_fields(recs, keep=["afs"])
    exploded = typed.select(
        "file_name",
        "line_no",
        "contigName",
        "pos",
        "reference",
        "afs",
        "dp",
        "filters",
        "biospecimen_id",
        F.col("ad").alias("ad0"),
        F.col("calls").alias("calls0"),
        F.posexplode("alternateAlleles").alias("i0", "allele"),
    )
    i = (F.col("i0") + 1).cast("int")
    ad = F.col("ad0")
    return exploded.select(
        "file_name",
        "line_no",
        i.alias("allele_index"),
        C.normalize_contig("contigName").alias("chromosome"),
        F.col("pos").alias("start"),
        "reference",
        F.col("allele").alias("alternate"),
        F.lit(True).alias("splitFromMultiAllelic"),
        C.parse_decimal(F.get(F.col("afs"), F.col("i0").cast("int"))).alias("INFO_gnomad_3_1_1_AF"),
        F.when(F.size(ad) > i, F.array(F.get(ad, 0), F.get(ad, i))).alias("ad"),
        F.transform(
            "calls0", lambda a: F.when(a == -1, -1).when(a == i, 1).when(a.isNotNull(), 0)
        ).alias("calls"),
        "dp",
        "filters",
        "biospecimen_id",
    )


def split_multiallelic_records(vcf: V.VcfInput) -> DataFrame:
    """One biallelic row per alternate allele of each multi-allelic record.

    The frequency is the allele's element of the INFO list, AD keeps the
    reference depth and the allele's depth, and the calls map the allele to 1,
    a missing allele stays -1 and every other allele becomes 0."""
    return _split_alleles(vcf).drop("dp", "filters", "biospecimen_id")


def calls_with_split_sites(vcf: V.VcfInput, aaf: float = 0.2) -> DataFrame:
    """All first-sample calls, with each alternate allele of a multi-allelic
    record as a call of its own, re-called from its own depths.
    ``splitFromMultiAllelic`` tells them apart."""
    whole = variant_calls(vcf, aaf, extra={"_alt_text": F.get(F.col("fields"), 4)})
    whole = whole.where(~F.col("_alt_text").contains(",")).drop("_alt_text")
    split = _split_alleles(vcf).withColumn("variant_allele_fraction", C.variant_allele_fraction("ad"))
    split = split.withColumn("adjusted_calls", C.adjusted_calls("variant_allele_fraction", "calls", aaf))
    split = split.withColumn("max_gnomad_topmed", C.max_population_frequency("INFO_gnomad_3_1_1_AF"))
    return whole.unionByName(split.select(*whole.columns))


def table_calls(records: DataFrame, aaf: float = 0.2) -> DataFrame:
    """Carrier calls from stored records with nested ``genotypes``: the first
    sample's, re-called, with the report's call columns."""
    first = F.get("genotypes", F.lit(0))
    calls = records.select(
        "file_name", "line_no", *KEY, first["alleleDepths"].alias("ad"), first["depth"].alias("dp"), first["calls"].alias("calls"),
        "filters", first["sampleId"].alias("biospecimen_id"), "INFO_gnomad_3_1_1_AF",
    )
    calls = calls.withColumn("variant_allele_fraction", C.variant_allele_fraction("ad"))
    calls = calls.where(C.is_recalled_carrier("variant_allele_fraction", "calls", aaf))
    calls = calls.withColumn("adjusted_calls", C.adjusted_calls("variant_allele_fraction", "calls", aaf))
    calls = calls.withColumn("max_gnomad_topmed", C.max_population_frequency("INFO_gnomad_3_1_1_AF"))
    return calls.select("file_name", "line_no", *KEY, *CALL_COLUMNS)


def sample_label(status: DataFrame, carriers: DataFrame) -> DataFrame:
    """Report label of each valid or header-only file: the smallest sample id
    among its carrier calls, or 'unknown'."""
    files = status.where(F.col("status").isin("valid", "header_only")).select("file_name")
    smallest = carriers.groupBy("file_name").agg(F.min("biospecimen_id").alias("label"))
    return files.join(smallest, "file_name", "left").select(
        "file_name", F.coalesce("label", F.lit("unknown")).alias("label")
    )


def standardize_frequency(df: DataFrame, column: str = "INFO_gnomad_3_1_1_AF") -> DataFrame:
    """The frequency column as a double: the first element of a list, or the
    scalar cast to double; a missing column is an error, not a silent NULL."""
    from pyspark.sql import types as T

    if column not in df.columns:
        raise ValueError(f"frequency column {column!r} is missing")
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.ArrayType):
        value = F.get(F.col(column), 0).try_cast("double")
    else:
        value = F.col(column).try_cast("double")
    return df.withColumn(column, value)


def exclude_split_multiallelic(calls: DataFrame) -> DataFrame:
    """Calls of sites that were never split; an unknown (NULL) flag counts as
    split, because such a call may be one of several at its site."""
    return calls.where(~F.col("splitFromMultiAllelic"))
