"""Cohort-level operators: latest uploads, carrier counts, frequencies,
burden summaries and sample relationships.

Aggregations are two-level where a group could be hot (one variant carried by
a large share of samples, one sample with many rows): the first level groups by
a finer key and is partially aggregated before its shuffle, so no task ever
receives a whole hot group's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.model import KEY, FilterParams
from genesieve.operators import prioritize as P
from genesieve.operators import vcf as V
from genesieve.sources.tables import Annotations

# Groups whose estimated distinct count is below this get an exact count.
EXACT_BELOW = 1000
# Buckets spreading one group's candidates in the first step of a top-k.
TOP_K_BUCKETS = 64


def latest_uploads(manifest: DataFrame, status: DataFrame) -> DataFrame:
    """Per manifest biospecimen_id, its valid file with the greatest
    (uploaded_at, file_name); earlier uploads are superseded.
    Columns: file_name, sample."""
    valid = status.where(F.col("status") == "valid").select("file_name")
    files = manifest.join(valid, "file_name", "left_semi")
    best = files.groupBy("biospecimen_id").agg(F.max(F.struct("uploaded_at", "file_name")).alias("b"))
    return best.select(F.col("b.file_name").alias("file_name"), F.col("biospecimen_id").alias("sample"))


def only_files(vcf: V.VcfInput, files: DataFrame) -> V.VcfInput:
    """The input limited to ``files``, so that records of others are dropped
    before they are decoded or joined."""
    return V.VcfInput(vcf.lines, vcf.status.join(files.select("file_name"), "file_name", "left_semi"))


def tag_samples(calls: DataFrame, latest: DataFrame) -> DataFrame:
    """Calls of latest-upload files only, with the manifest sample id."""
    return calls.join(latest, "file_name")


def latest_upload_rows(report: DataFrame, latest: DataFrame) -> DataFrame:
    """Report rows of latest uploads with ``sample`` after file_name."""
    cols = [c for c in report.columns if c != "file_name"]
    return report.join(latest, "file_name").select("file_name", "sample", *cols)


def count_scalar(df: DataFrame) -> int:
    """Row count of a small table (one row per file), as a plain number."""
    return int(df.count())


def _alt_count(adjusted) -> F.Column:
    """Number of elements equal to 1."""
    a = F.col(adjusted) if isinstance(adjusted, str) else adjusted
    return F.size(a) - F.size(F.array_remove(a, 1))


def _per_sample(calls: DataFrame) -> DataFrame:
    """One row per (variant, sample): homozygous if any call is [1,1], allele
    count the largest number of 1s over its calls, and the largest INFO frequency."""
    return (
        calls.where(F.col("alternate").isNotNull())
        .groupBy(*KEY, "sample")
        .agg(
            F.max((F.col("adjusted_calls") == F.array(F.lit(1), F.lit(1))).cast("int")).alias("hom"),
            F.max(_alt_count("adjusted_calls")).alias("ac"),
            F.max("INFO_gnomad_3_1_1_AF").alias("pop_af"),
        )
    )


def cohort_carrier_counts(calls: DataFrame) -> DataFrame:
    """Per variant: distinct carrier samples and distinct homozygous samples."""
    return _per_sample(calls).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_carriers"),
        F.sum(F.coalesce("hom", F.lit(0))).cast("bigint").alias("n_homozygous"),
    )


def cohort_allele_frequency(calls: DataFrame, latest: DataFrame) -> DataFrame:
    """Per variant: alternate allele count over samples, 2 x N alleles where N
    is the number of latest uploads, and their ratio."""
    n_files = count_scalar(latest)
    an = F.lit(2 * n_files).cast("bigint")
    agg = _per_sample(calls).groupBy(*KEY).agg(F.sum("ac").cast("bigint").alias("allele_count"))
    return agg.select(
        *KEY,
        "allele_count",
        an.alias("allele_number"),
        F.when(an > 0, F.col("allele_count") / an).alias("allele_frequency"),
    )


def frequency_outliers(calls: DataFrame, latest: DataFrame, min_count: int = 3, fold: float = 10.0, floor: float = 0.00001) -> DataFrame:
    """Variants at least ``fold`` times more common in the cohort than in the
    population (whose frequency is floored at ``floor``), with at least
    ``min_count`` alternate alleles: a sign of sequencing artefacts."""
    n_files = count_scalar(latest)
    an = F.lit(2 * n_files).cast("bigint")
    agg = _per_sample(calls).groupBy(*KEY).agg(
        F.sum("ac").cast("bigint").alias("allele_count"), F.max("pop_af").alias("population_af")
    )
    freq = F.when(an > 0, F.col("allele_count") / an)
    out = agg.select(*KEY, "allele_count", freq.alias("allele_frequency"), "population_af")
    threshold = F.lit(fold) * F.greatest(F.coalesce("population_af", F.lit(0.0)), F.lit(floor))
    return out.where((F.col("allele_count") >= min_count) & (F.col("allele_frequency") > threshold))


def _exact_when_small(df: DataFrame, group: str, value_cols: list, out: str, rsd: float = 0.01) -> DataFrame:
    """Per ``group``, an HyperLogLog estimate of distinct ``value_cols``; groups
    estimated below EXACT_BELOW are counted exactly in a second, small pass."""
    value = F.struct(*value_cols) if len(value_cols) > 1 else F.col(value_cols[0])
    est = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select(group)
    exact = (
        df.join(small, group, "left_semi")
        .select(group, *value_cols)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, group, "left").select(
        group, F.coalesce(F.col("exact"), F.col("est")).cast("double").alias(out)
    )


def approx_distinct_variants(carriers: DataFrame) -> DataFrame:
    """Estimated distinct variant keys carried per chromosome."""
    calls = carriers.where(F.col("alternate").isNotNull()).select(*KEY)
    return _exact_when_small(calls, "chromosome", ["start", "reference", "alternate"], "approx_distinct")


def approx_gene_sample_counts(calls: DataFrame, consequences: DataFrame) -> DataFrame:
    """Estimated distinct samples carrying a variant in each gene (any transcript)."""
    pairs = calls.where(F.col("alternate").isNotNull()).select(*KEY, "sample").distinct()
    genes = consequences.where(F.col("symbol").isNotNull()).select(*KEY, "symbol").distinct()
    per_gene = pairs.join(genes, KEY).select("symbol", "sample")
    return _exact_when_small(per_gene, "symbol", ["sample"], "approx_samples")


def approx_depth_quantiles(first_fields: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per file, the estimated median and 90th percentile of the first sample's
    read depth (mergeable quantile sketches, partially aggregated)."""
    q = F.percentile_approx(F.col("dp").cast("double"), [0.5, 0.9], accuracy)
    agg = first_fields.where(F.col("dp").isNotNull()).groupBy("file_name").agg(q.alias("q"))
    return agg.select(
        "file_name", F.get("q", 0).cast("double").alias("depth_p50"), F.get("q", 1).cast("double").alias("depth_p90")
    )


def gene_burden_counts(rows: DataFrame) -> DataFrame:
    """Per gene: distinct samples, distinct variants and rows reported."""
    r = rows.where(F.col("symbol").isNotNull())
    return r.groupBy("symbol").agg(
        F.countDistinct("sample").alias("n_samples"),
        F.countDistinct(*KEY).alias("n_variants"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def top_burden_genes(burden: DataFrame, k: int = 20) -> DataFrame:
    """The k genes with reported variants in the most samples."""
    order = [F.col("n_samples").desc(), F.col("n_variants").desc(), F.col("symbol").asc()]
    top = burden.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "n_samples", "n_variants")


def recurrent_reported_variants(rows: DataFrame, min_samples: int = 2) -> DataFrame:
    """Variants reported in at least ``min_samples`` samples, with their genes."""
    # Samples and genes are counted apart: a variant carried by many samples
    # still has only the few genes that overlap it.
    samples = rows.select(*KEY, "sample").distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_samples"))
    recurrent = samples.where(F.col("n_samples") >= min_samples)
    genes = (
        rows.where(F.col("symbol").isNotNull())
        .select(*KEY, "symbol")
        .distinct()
        .join(recurrent.select(*KEY), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_list("symbol")).alias("symbols"))
    )
    return recurrent.join(genes, KEY, "left").select(
        *KEY, "n_samples", F.coalesce("symbols", F.array().cast("array<string>")).alias("symbols")
    )


def compound_het_candidates(report: DataFrame) -> DataFrame:
    """Genes with two or more distinct heterozygous reported variants per file."""
    het = report.where(
        F.col("symbol").isNotNull() & (F.col("adjusted_calls") == F.array(F.lit(0), F.lit(1)))
    ).select("file_name", "symbol", C.variant_text().alias("v")).distinct()
    agg = het.groupBy("file_name", "symbol").agg(
        F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("v")).alias("variants")
    )
    return agg.where(F.col("n_variants") >= 2)


def impact_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("file_name", "vep_impact").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(*KEY).alias("n_variants")
    )


def top_k_per_group(df: DataFrame, group: list, order: list, k: int, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The first k rows of each group in ``order`` with rank 1..k.

    Two steps: rows are first spread over ``buckets`` sub-groups by a hash of
    the whole row and each keeps its own first k, so a hot group is cut down in
    parallel; only the survivors (at most k x buckets per group) meet in one task."""
    bucket = F.abs(F.xxhash64(*df.columns)) % buckets
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pre = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = pre.drop("_bucket", "_r").withColumn("rank", F.row_number().over(w2).cast("int"))
    return ranked.where(F.col("rank") <= k)


def rarest_variants_per_sample(report: DataFrame, k: int = 10) -> DataFrame:
    """Each file's k reported variants with the lowest population frequency."""
    distinct = report.select("file_name", *KEY, "max_gnomad_topmed").distinct()
    order = [
        F.col("max_gnomad_topmed").asc(),
        C.genomic_sort_key("chromosome").asc(),
        F.col("start").asc(),
        F.col("reference").asc(),
        F.col("alternate").asc(),
    ]
    top = top_k_per_group(distinct, ["file_name"], order, k)
    return top.select("file_name", "rank", *KEY, "max_gnomad_topmed")


def known_pathogenic_carriers(carriers: DataFrame, clinvar_rows: DataFrame, hgmd_rows: DataFrame) -> DataFrame:
    """Carrier calls matching a pathogenic ClinVar assertion or an HGMD disease
    mutation, whatever their frequency or consequence."""
    known = clinvar_rows.select(*KEY, F.lit("ClinVar").alias("source"), F.col("VariationID").alias("known_id")).unionByName(
        hgmd_rows.select(*KEY, F.lit("HGMD").alias("source"), F.col("HGMDID").alias("known_id"))
    ).where(F.col("known_id").isNotNull()).distinct()
    calls = carriers.groupBy("file_name", *KEY).agg(F.min("adjusted_calls").alias("adjusted_calls"))
    return calls.join(known, KEY).select("file_name", *KEY, "source", "known_id", "adjusted_calls")


def threshold_sweep(vcf: V.VcfInput, annotations: Annotations, params: FilterParams, mafs) -> DataFrame:
    """Report size per valid file at each population frequency threshold.

    The joins run once, and their rows are counted once for all thresholds (a
    rescue keeps a row at every threshold)."""
    flagged = P.prioritize(P.pipeline_calls(vcf, params), annotations, params)
    known = F.lit(False)
    if params.use_clinvar:
        known = known | F.col("VariationID").isNotNull()
    if params.use_hgmd:
        known = known | F.col("HGMDID").isNotNull()
    mafs = [F.lit(float(m)) for m in mafs]
    reported = [((F.col("max_gnomad_topmed") < m) & P.is_damaging(params)) | known for m in mafs]
    rows = [f"rows_{i}" for i in range(len(mafs))]
    per_variant = flagged.groupBy("file_name", *KEY).agg(*[F.count_if(r).alias(n) for r, n in zip(reported, rows)])
    totals = [c for n in rows for c in (F.sum(n).alias(n), F.count_if(F.col(n) > 0).alias(f"variants_{n}"))]
    per_file = per_variant.groupBy("file_name").agg(*totals)
    counts = F.array(*[
        F.struct(m.alias("maf"), F.coalesce(n, F.lit(0)).alias("n_rows"), F.coalesce(f"variants_{n}", F.lit(0)).alias("n_variants"))
        for m, n in zip(mafs, rows)
    ])
    files = vcf.status.where(F.col("status") == "valid").select("file_name")
    return files.join(per_file, "file_name", "left").select("file_name", F.inline(counts))


def _two_latest(manifest: DataFrame, status: DataFrame) -> DataFrame:
    """Per sample with two or more valid files: its latest and previous files.
    Columns: file_name, sample, role ('latest' or 'previous')."""
    valid = status.where(F.col("status") == "valid").select("file_name")
    files = manifest.join(valid, "file_name", "left_semi").select(
        "file_name", F.col("biospecimen_id").alias("sample"), "uploaded_at"
    )
    latest = files.groupBy("sample").agg(F.max(F.struct("uploaded_at", "file_name")).alias("b")).select(
        "sample", F.col("b.file_name").alias("file_name")
    )
    rest = files.join(latest, ["sample", "file_name"], "left_anti")
    previous = rest.groupBy("sample").agg(F.max(F.struct("uploaded_at", "file_name")).alias("b")).select(
        "sample", F.col("b.file_name").alias("file_name")
    )
    both = latest.join(previous.select("sample"), "sample", "left_semi")
    return both.select("file_name", "sample", F.lit("latest").alias("role")).unionByName(
        previous.select("file_name", "sample", F.lit("previous").alias("role"))
    )


def reupload_report_diff(report: DataFrame, manifest: DataFrame, status: DataFrame) -> DataFrame:
    """Reported variants gained or lost by each sample's latest upload against
    the one before."""
    roles = _two_latest(manifest, status)
    keys = report.select("file_name", *KEY).distinct().join(roles, "file_name")
    agg = keys.groupBy("sample", *KEY).agg(
        F.max((F.col("role") == "latest").cast("int")).alias("in_latest"),
        F.max((F.col("role") == "previous").cast("int")).alias("in_previous"),
    )
    change = F.when((F.col("in_latest") == 1) & (F.col("in_previous") == 0), "gained").when(
        (F.col("in_latest") == 0) & (F.col("in_previous") == 1), "lost"
    )
    return agg.select("sample", *KEY, change.alias("change")).where(F.col("change").isNotNull())


def panel_diagnostic_yield(panel_rows: DataFrame, latest: DataFrame, gene_panels: DataFrame) -> DataFrame:
    """Per panel: latest-upload samples with a reported variant, their share of
    all latest uploads, and distinct reported variants."""
    n_files = count_scalar(latest)
    rows = panel_rows.join(latest.select("file_name"), "file_name", "left_semi")
    agg = rows.groupBy("panel_name").agg(
        F.countDistinct("file_name").alias("n_samples"), F.countDistinct(*KEY).alias("n_variants")
    )
    panels = gene_panels.select("panel_name").distinct()
    n = F.coalesce("n_samples", F.lit(0)).cast("bigint")
    return panels.join(agg, "panel_name", "left").select(
        "panel_name",
        n.alias("n_samples"),
        (n / F.lit(n_files) if n_files > 0 else F.lit(0.0)).cast("double").alias("diagnostic_yield"),
        F.coalesce("n_variants", F.lit(0)).cast("bigint").alias("n_variants"),
    )


def study_report_summary(manifest: DataFrame, status: DataFrame, latest_rows: DataFrame, late_days: int = 90) -> DataFrame:
    """Per study: manifest rows, valid files, samples, late uploads and
    distinct variants reported for its samples' latest uploads."""
    m = manifest.join(status.select("file_name", "status"), "file_name", "left")
    late = F.col("sequenced_at").isNotNull() & (
        F.col("uploaded_at") > F.col("sequenced_at") + F.make_dt_interval(F.lit(late_days))
    )
    base = m.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum((F.col("status") == "valid").cast("long")).alias("n_valid"),
        F.countDistinct("biospecimen_id").alias("n_samples"),
        F.sum(late.cast("long")).alias("n_late"),
    )
    members = manifest.select("study_id", F.col("biospecimen_id").alias("sample")).distinct()
    reported = (
        latest_rows.select("sample", *KEY).distinct().join(members, "sample")
        .groupBy("study_id")
        .agg(F.countDistinct(*KEY).alias("n_reported_variants"))
    )
    return base.join(reported, "study_id", "left").select(
        "study_id",
        F.col("n_files").cast("bigint"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.col("n_samples").cast("bigint"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        F.coalesce("n_reported_variants", F.lit(0)).cast("bigint").alias("n_reported_variants"),
    )


def report_composition(flagged: DataFrame, params: FilterParams) -> DataFrame:
    """Per valid file, why its report rows are there: rows and distinct
    variants reported, rows that are rare and not predicted benign, and rows
    rescued by a ClinVar or an HGMD match (a row may count in several)."""
    ratio = F.col("PredCountRatio_D2T")
    rare = (F.col("max_gnomad_topmed") < F.lit(params.maf)) & (
        ratio.isNull() | ratio.between(F.lit(params.dpc_l), F.lit(params.dpc_u))
    )
    clinvar = F.col("VariationID").isNotNull() if params.use_clinvar else F.lit(False)
    hgmd = F.col("HGMDID").isNotNull() if params.use_hgmd else F.lit(False)
    kept = flagged.where(F.col("flag") == 1)
    return kept.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(*KEY).alias("n_variants"),
        F.sum(rare.cast("long")).alias("n_rare_damaging"),
        F.sum(clinvar.cast("long")).alias("n_clinvar_rescued"),
        F.sum(hgmd.cast("long")).alias("n_hgmd_rescued"),
    )
