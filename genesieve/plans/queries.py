"""Named queries over a cohort folder.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the
cohort's tables as ``<name>.parquet`` (vcf_lines, vcf_files, consequences,
dbnsfp, clinvar, hgmd, gene_panels), and returns a lazy DataFrame.  Building a
query runs at most the small per-file status job, whose result is written to
the session's shared checkpoint folder when one is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.model import CALL_COLUMNS, KEY, FilterParams
from genesieve.operators import annotations as A
from genesieve.operators import cohort as CO
from genesieve.operators import missed as M
from genesieve.operators import prioritize as P
from genesieve.operators import qc as Q
from genesieve.operators import trios as T
from genesieve.operators import variant_table as VT
from genesieve.operators import variants as VR
from genesieve.operators import vcf as V
from genesieve.session import materialize, scratch_path
from genesieve.sources.tables import CohortTables, load_cohort

# Known-source choices of the genome-wide variants.
BOTH_SOURCES = FilterParams(known_sources=("ClinVar", "HGMD"))
NO_SOURCES = FilterParams(known_sources=())
CLINVAR_ONLY = FilterParams(known_sources=("ClinVar",))
HGMD_ONLY = FilterParams(known_sources=("HGMD",))


# Written file status tables, by the identity of the input files they were
# computed from (path, size and modification time of every input file).
_STATUS_TABLES: dict = {}


def _input_signature(spark: SparkSession, df: DataFrame) -> tuple:
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        out.append((f, st.getLen(), st.getModificationTime()))
    return tuple(out)


def open_cohort(spark: SparkSession, base_dir: str) -> tuple[CohortTables, V.VcfInput]:
    """The cohort's tables and its VCF lines with their per-file status.

    The status table is written once to the shared checkpoint folder and
    reused by later queries of the same session for as long as the line and
    manifest files are unchanged (same paths, sizes and modification times)."""
    tables = load_cohort(spark, base_dir)
    key = None
    path = scratch_path(spark, "file-status")
    if path is not None:
        key = (base_dir, _input_signature(spark, tables.vcf_lines), _input_signature(spark, tables.vcf_files))
        known = _STATUS_TABLES.get(key)
        if known is not None:
            from pyspark.errors import AnalysisException

            try:
                status = spark.read.parquet(known)
                return tables, V.VcfInput(tables.vcf_lines.select("file_name", "line_no", "value"), status)
            except AnalysisException:
                _STATUS_TABLES.pop(key, None)
    vcf = V.prepare_vcf(tables.vcf_lines, tables.vcf_files, path)
    if key is not None:
        _STATUS_TABLES[key] = path
    return tables, vcf


# --- VCF files -------------------------------------------------------------


def validate_vcf_files(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.validate_vcf_files(vcf)


def quarantine_vcf_lines(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.quarantine_vcf_lines(vcf)


def vcf_header_declarations(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.vcf_header_declarations(vcf)


def vcf_sample_names(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.vcf_sample_names(vcf)


def vcf_info_frequency(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.vcf_info_frequency(vcf)


def decode_genotypes(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.decode_genotypes(vcf)


def parse_vcf_records(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.parse_vcf_records(vcf)


def duplicate_vcf_records(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return V.duplicate_vcf_records(vcf)


# --- records and calls -----------------------------------------------------


def normalize_variants(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return VR.normalize_variants(V.parse_vcf_records(vcf))


def normalize_contig_names(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return VR.normalize_contig_names(V.parse_vcf_records(vcf))


def first_sample_fields(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return VR.first_sample_fields(V.parse_vcf_records(vcf))


def variant_allele_fraction(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return VR.variant_allele_fraction(V.parse_vcf_records(vcf))


def recall_genotypes(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return VR.recall_genotypes(V.parse_vcf_records(vcf))


def max_population_frequency(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return VR.max_population_frequency(V.parse_vcf_records(vcf))


def split_multiallelic_records(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return VR.split_multiallelic_records(vcf)


def carrier_calls(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    return VR.carrier_calls(vcf, A.annotated_chromosomes(tables.consequences))


def sample_label(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    carriers = VR.carrier_calls(vcf, A.annotated_chromosomes(tables.consequences))
    return VR.sample_label(vcf.status, carriers)


def sample_qc_summary(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return Q.sample_qc_summary(vcf)


def unannotated_calls(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    return Q.unannotated_calls(vcf, tables.consequences)


def most_severe_impact(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    carriers = VR.carrier_calls(vcf, A.annotated_chromosomes(tables.consequences))
    return Q.most_severe_impact(carriers, tables.consequences)


def de_novo_candidates(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    return Q.de_novo_candidates(vcf, A.annotated_chromosomes(tables.consequences))


# --- annotation tables -----------------------------------------------------


def _annotations(spark, base_dir):
    return load_cohort(spark, base_dir)


def canonical_consequences(spark, base_dir):
    return A.canonical_consequences(_annotations(spark, base_dir).consequences)


def annotated_chromosomes(spark, base_dir):
    return A.annotated_chromosomes(_annotations(spark, base_dir).consequences)


def damage_ratio(spark, base_dir):
    return A.damage_scores(_annotations(spark, base_dir).dbnsfp)


def restrict_to_chromosomes(spark, base_dir):
    t = _annotations(spark, base_dir)
    return VR.restrict_to_chromosomes(A.damage_scores(t.dbnsfp), A.annotated_chromosomes(t.consequences))


def pathogenic_clinvar(spark, base_dir):
    return A.pathogenic_clinvar(_annotations(spark, base_dir).clinvar)


def clinvar_primary_gene(spark, base_dir):
    return A.clinvar_primary_gene(_annotations(spark, base_dir).clinvar)


def disease_mutations(spark, base_dir):
    return A.disease_mutations(_annotations(spark, base_dir).hgmd)


def read_gene_panels(spark, base_dir):
    return A.read_gene_panels(_annotations(spark, base_dir).gene_panels)


def panel_consequences(spark, base_dir):
    t = _annotations(spark, base_dir)
    return A.panel_consequences(t.consequences, A.panel_symbols(t.gene_panels))


def unmatched_panel_genes(spark, base_dir):
    t = _annotations(spark, base_dir)
    return A.unmatched_panel_genes(t.gene_panels, t.consequences)


def clinvar_conflicts(spark, base_dir):
    return A.clinvar_conflicts(_annotations(spark, base_dir).clinvar)


def gene_known_variant_summary(spark, base_dir):
    t = _annotations(spark, base_dir)
    return A.gene_known_variant_summary(t.clinvar, t.hgmd)


def annotation_duplicate_keys(spark, base_dir):
    t = _annotations(spark, base_dir)
    return A.annotation_duplicate_keys(t.consequences, t.dbnsfp, t.clinvar, t.hgmd)


# --- prioritisation --------------------------------------------------------


def join_consequences(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    calls = VR.carrier_calls(vcf, A.annotated_chromosomes(tables.consequences))
    return P.join_consequences(calls, A.canonical_consequences(tables.consequences))


def join_damage_scores(spark, base_dir):
    df = join_consequences(spark, base_dir)
    t = _annotations(spark, base_dir)
    return P.join_damage_scores(df, A.damage_scores(t.dbnsfp))


def flag_rare_damaging(spark, base_dir, params: FilterParams = NO_SOURCES):
    return P.flag_rare_damaging(join_damage_scores(spark, base_dir), params)


def join_clinvar(spark, base_dir):
    t = _annotations(spark, base_dir)
    return P.join_clinvar(flag_rare_damaging(spark, base_dir), A.pathogenic_clinvar(t.clinvar))


def join_hgmd(spark, base_dir):
    t = _annotations(spark, base_dir)
    return P.join_hgmd(flag_rare_damaging(spark, base_dir), A.disease_mutations(t.hgmd))


def _genome_wide(spark, base_dir, params):
    tables, vcf = open_cohort(spark, base_dir)
    return P.filter_genome_wide(vcf, tables.annotations, params)


def filter_genome_wide(spark, base_dir):
    return _genome_wide(spark, base_dir, BOTH_SOURCES)


def filter_genome_wide_rare_damaging(spark, base_dir):
    return _genome_wide(spark, base_dir, NO_SOURCES)


def filter_genome_wide_clinvar_only(spark, base_dir):
    return _genome_wide(spark, base_dir, CLINVAR_ONLY)


def filter_genome_wide_hgmd_only(spark, base_dir):
    return _genome_wide(spark, base_dir, HGMD_ONLY)


def filter_gene_panel(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    return P.filter_gene_panel(vcf, tables.annotations, tables.gene_panels, BOTH_SOURCES)


# --- cohort ----------------------------------------------------------------


def _cohort_calls(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    latest = CO.latest_uploads(tables.vcf_files, vcf.status)
    carriers = VR.carrier_calls(CO.only_files(vcf, latest), A.annotated_chromosomes(tables.consequences))
    return tables, vcf, latest, CO.tag_samples(carriers, latest)


def cohort_carrier_counts(spark, base_dir):
    _, _, _, calls = _cohort_calls(spark, base_dir)
    return CO.cohort_carrier_counts(calls)


def cohort_allele_frequency(spark, base_dir):
    _, _, latest, calls = _cohort_calls(spark, base_dir)
    return CO.cohort_allele_frequency(calls, latest)


def frequency_outliers(spark, base_dir):
    _, _, latest, calls = _cohort_calls(spark, base_dir)
    return CO.frequency_outliers(calls, latest)


def approx_distinct_variants(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    carriers = VR.carrier_calls(vcf, A.annotated_chromosomes(tables.consequences))
    return CO.approx_distinct_variants(carriers)


def approx_gene_sample_counts(spark, base_dir):
    tables, _, _, calls = _cohort_calls(spark, base_dir)
    return CO.approx_gene_sample_counts(calls, tables.consequences)


def approx_depth_quantiles(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return CO.approx_depth_quantiles(VR.first_sample_fields(V.parse_vcf_records(vcf)))


def filter_latest_uploads(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    latest = CO.latest_uploads(tables.vcf_files, vcf.status)
    report = P.filter_genome_wide(CO.only_files(vcf, latest), tables.annotations, BOTH_SOURCES)
    return CO.latest_upload_rows(report, latest)


def gene_burden_counts(spark, base_dir):
    return CO.gene_burden_counts(filter_latest_uploads(spark, base_dir))


def top_burden_genes(spark, base_dir):
    return CO.top_burden_genes(gene_burden_counts(spark, base_dir))


def recurrent_reported_variants(spark, base_dir):
    return CO.recurrent_reported_variants(filter_latest_uploads(spark, base_dir))


def compound_het_candidates(spark, base_dir):
    return CO.compound_het_candidates(filter_genome_wide(spark, base_dir))


def impact_summary(spark, base_dir):
    return CO.impact_summary(filter_genome_wide(spark, base_dir))


def rarest_variants_per_sample(spark, base_dir):
    return CO.rarest_variants_per_sample(filter_genome_wide(spark, base_dir))


def known_pathogenic_carriers(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    carriers = VR.carrier_calls(vcf, A.annotated_chromosomes(tables.consequences))
    return CO.known_pathogenic_carriers(
        carriers, A.pathogenic_clinvar(tables.clinvar), A.disease_mutations(tables.hgmd)
    )


def threshold_sweep(spark, base_dir, mafs=(0.00001, 0.0001, 0.001, 0.01)):
    tables, vcf = open_cohort(spark, base_dir)
    return CO.threshold_sweep(vcf, tables.annotations, BOTH_SOURCES, mafs)


def reupload_report_diff(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    report = P.filter_genome_wide(vcf, tables.annotations, BOTH_SOURCES)
    return CO.reupload_report_diff(report, tables.vcf_files, vcf.status)


def panel_diagnostic_yield(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    latest = CO.latest_uploads(tables.vcf_files, vcf.status)
    panel_rows = P.filter_gene_panel(CO.only_files(vcf, latest), tables.annotations, tables.gene_panels, BOTH_SOURCES)
    return CO.panel_diagnostic_yield(panel_rows, latest, tables.gene_panels)


def study_report_summary(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    return CO.study_report_summary(tables.vcf_files, vcf.status, filter_latest_uploads(spark, base_dir))


def pathogenicity_classifier(spark, base_dir):
    from genesieve.operators import classifier as CL

    t = _annotations(spark, base_dir)
    return CL.pathogenicity_scores(t.clinvar, t.dbnsfp, t.consequences)


def report_composition(spark, base_dir):
    """Per file: report rows and variants, rare-damaging rows and rows rescued
    by each catalogue, with both known sources."""
    tables, vcf = open_cohort(spark, base_dir)
    flagged = P.prioritize(P.pipeline_calls(vcf, BOTH_SOURCES), tables.annotations, BOTH_SOURCES)
    return CO.report_composition(flagged, BOTH_SOURCES)


def vcf_info_columns(spark, base_dir):
    """Every INFO key of the valid files as a typed INFO_<id> column."""
    _, vcf = open_cohort(spark, base_dir)
    return V.vcf_info_columns(vcf)


def exclude_split_multiallelic(spark, base_dir):
    """Carrier calls of a call set whose multi-allelic sites were split, without
    any call of such a site."""
    tables, vcf = open_cohort(spark, base_dir)
    carriers = VR.keep_carriers(VR.calls_with_split_sites(vcf))
    carriers = VR.restrict_to_chromosomes(carriers, A.annotated_chromosomes(tables.consequences))
    return carriers.select("file_name", "line_no", *KEY, *CALL_COLUMNS)


def multiallelic_missed_findings(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    return M.multiallelic_missed_findings(vcf, tables.annotations, BOTH_SOURCES)


def trio_recessive_candidates(spark, base_dir):
    tables, vcf = open_cohort(spark, base_dir)
    trios = V.VcfInput(vcf.lines, T.trio_files(vcf))
    return T.recessive_candidates(trios, P.filter_genome_wide(trios, tables.annotations, BOTH_SOURCES))


def trio_mendelian_errors(spark, base_dir):
    _, vcf = open_cohort(spark, base_dir)
    return T.mendelian_errors(vcf)


# --- jobs that write -------------------------------------------------------


def _job_dir(spark, name):
    path = scratch_path(spark, name)
    if path is None:
        raise ValueError("set spark.checkpoint.dir to a shared folder for jobs that write tables")
    return path


def variant_annotation_table(spark, base_dir):
    """Stores the four annotation tables as one row per variant and returns
    the stored table."""
    return VT.write_variant_table(_annotations(spark, base_dir).annotations, _job_dir(spark, "variants"))


def variants_to_annotate(spark, base_dir):
    """Lists carried variants without a consequence and exports them as VCF."""
    from genesieve.plans.vcf_export import write_sites

    tables, vcf = open_cohort(spark, base_dir)
    out = _job_dir(spark, "to-annotate")
    variants = materialize(M.variants_to_annotate(vcf, tables.consequences), f"{out}/variants")
    write_sites(variants, f"{out}/vcf")
    return variants


def export_reported_vcf(spark, base_dir):
    """Writes for every valid file a smaller VCF with its header and the records
    that its genome-wide report rests on, and returns the written lines."""
    from genesieve.plans.vcf_export import write_vcf_files

    tables, vcf = open_cohort(spark, base_dir)
    out = _job_dir(spark, "reported-vcf")
    calls = P.pipeline_calls(vcf, BOTH_SOURCES).select("file_name", "line_no", *KEY, "max_gnomad_topmed")
    reported = VT.reported_calls(calls, VT.variant_facts(tables.annotations, BOTH_SOURCES), BOTH_SOURCES)
    reported = materialize(reported.select("file_name", "line_no"), f"{out}/records")
    lines = materialize(V.excerpt(vcf, reported), f"{out}/lines")
    write_vcf_files(lines, f"{out}/vcf")
    return lines
