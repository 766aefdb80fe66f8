"""VCF text to typed records, as Spark jobs.

The input is a table of text lines, ``(file_name, line_no, value)``, holding
any number of VCF files.  A file's header decides how its records are read (its
sample names), so the header facts are gathered first with one aggregation per
file and joined back to the record lines by ``file_name``.  That per-file table
has one small row per file; it is materialised when a shared folder is given,
so the planner sees its real size and broadcasts it, and Spark's adaptive
skew-join splitting covers a file holding a large share of all lines otherwise.

No line of one file ever needs a line of another, and no file is gathered into
one task: a file's lines are spread over as many tasks as the scan produces.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.session import bounded_broadcast, materialize

# Text a valid VCF file's first line starts with.
FILEFORMAT_PREFIX = "##fileformat=VCF"
# Text the column-header line starts with.
HEADER_PREFIX = "#CHROM"
# Fixed columns before the first sample: CHROM POS ID REF ALT QUAL FILTER INFO FORMAT.
FIXED_FIELDS = 9
# A record needs its fixed columns and at least one sample column.
MIN_RECORD_FIELDS = 10
# Most valid files whose header facts (name and sample names, a few hundred
# bytes each) are broadcast to the record scan; beyond it the record lines are
# shuffled by file name instead, with adaptive skew-join splitting.
STATUS_BROADCAST_ROWS = 200_000
# The INFO key holding the population allele frequency.
FREQUENCY_KEY = "gnomad_3_1_1_AF"

GENOTYPE_TYPE = "array<struct<sampleId:string,calls:array<int>,alleleDepths:array<int>,depth:int>>"


# A record line with at least ten tab-separated fields whose POS (field 2) is
# a positive integer.  One pattern over the raw text, so testing a line never
# splits it; a trailing carriage return cannot change the outcome.
WELL_FORMED_PATTERN = r"^[^\t]*\t0*[1-9][0-9]*\t([^\t]*\t){7}"


@dataclass
class VcfInput:
    """Raw VCF lines (file_name, line_no, value) together with the per-file
    status table.  Lines are cleaned of a trailing carriage return only where
    their text is used, after the cheap filters have run."""

    lines: DataFrame
    status: DataFrame


def clean_lines(lines: DataFrame) -> DataFrame:
    """Removes the trailing carriage return of files written with CRLF endings;
    nothing else is changed."""
    return lines.select("file_name", "line_no", C.strip_carriage_return("value").alias("value"))


def _is_record(value) -> F.Column:
    """A non-empty line not starting with '#' (on raw or cleaned text)."""
    return ~value.isin("", "\r") & ~value.startswith("#")


def _is_well_formed(value) -> F.Column:
    return F.coalesce(value.rlike(WELL_FORMED_PATTERN), F.lit(False))


def file_status(lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """One row per file found in the lines or registered in the manifest.

    status: 'missing' (no lines), 'not_vcf' (line 1 is not a fileformat line or
    there is no #CHROM line), 'header_only' (no record lines) or 'valid'.
    Also counts record and malformed lines and keeps the header's sample names.
    Works on raw lines.  They are counted with numbers and flags alone, so Spark
    aggregates by hash, without sorting text, and partially before the shuffle:
    a file holding many lines costs no single task more than its share of the
    scan.  Header lines, a few per file, are gathered apart."""
    v = F.col("value")
    record = _is_record(v)
    per_file = lines.groupBy("file_name").agg(
        F.max((F.col("line_no") == 1) & v.startswith(FILEFORMAT_PREFIX)).alias("has_format_line"),
        F.count_if(record).alias("n_records"),
        F.count_if(record & ~_is_well_formed(v)).alias("n_malformed"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    headers = lines.where(v.startswith(HEADER_PREFIX)).groupBy("file_name").agg(F.min(F.struct("line_no", "value")).alias("header"))
    per_file = per_file.join(headers, "file_name", "left")
    if manifest is not None:
        registered = manifest.select("file_name").distinct()
        per_file = per_file.join(registered, "file_name", "full_outer")
    header_fields = F.split(C.strip_carriage_return(F.col("header.value")), "\t")
    status = (
        F.when(F.coalesce(F.col("n_lines"), F.lit(0)) == 0, "missing")
        .when(
            ~F.coalesce("has_format_line", F.lit(False))
            | F.col("header").isNull(),
            "not_vcf",
        )
        .when(F.col("n_records") == 0, "header_only")
        .otherwise("valid")
    )
    return per_file.select(
        "file_name",
        status.alias("status"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_malformed", F.lit(0)).cast("bigint").alias("n_malformed"),
        F.when(
            F.col("header").isNotNull(), F.greatest(F.size(header_fields) - FIXED_FIELDS, F.lit(0))
        ).cast("int").alias("n_samples"),
        F.when(
            F.col("header").isNotNull(),
            F.slice(header_fields, FIXED_FIELDS + 1, F.greatest(F.size(header_fields), F.lit(1))),
        ).alias("sample_names"),
    )


def prepare_vcf(lines: DataFrame, manifest: DataFrame | None = None, status_path: str | None = None) -> VcfInput:
    """Builds the file status table, written to ``status_path`` (a shared
    folder) when one is given, and pairs it with the raw lines."""
    lines = lines.select("file_name", "line_no", "value")
    status = materialize(file_status(lines, manifest), status_path)
    return VcfInput(lines, status)


def validate_vcf_files(vcf: VcfInput) -> DataFrame:
    """The file status table: file_name, status, n_records, n_malformed, n_samples."""
    return vcf.status.select("file_name", "status", "n_records", "n_malformed", "n_samples")


def _files_with_status(vcf: VcfInput, *statuses: str) -> DataFrame:
    return vcf.status.where(F.col("status").isin(*statuses))


def vcf_sample_names(vcf: VcfInput) -> DataFrame:
    """Samples of each valid or header-only file, in header order."""
    return _files_with_status(vcf, "valid", "header_only").select(
        "file_name", F.posexplode("sample_names").alias("sample_index", "sample_id")
    ).select("file_name", F.col("sample_index").cast("int"), "sample_id")


def vcf_header_declarations(vcf: VcfInput) -> DataFrame:
    """INFO and FORMAT declarations (ID, Number, Type as written) of each valid
    or header-only file; the first declaration of a repeated id wins."""
    files = _files_with_status(vcf, "valid", "header_only").select("file_name")
    v = F.col("value")
    meta = clean_lines(vcf.lines.where(v.startswith("##INFO=<") | v.startswith("##FORMAT=<")))
    # Quoted texts (descriptions) may contain commas and '=' of their own.
    body = F.regexp_replace(v, r'"[^"]*"', '""')

    def attribute(name):
        return F.regexp_extract(body, "[<,]" + name + "=([^,>]*)", 1)

    def present(name):
        return F.when(body.rlike("[<,]" + name + "="), attribute(name))

    decl = meta.select(
        "file_name",
        "line_no",
        F.when(v.startswith("##INFO=<"), "INFO").otherwise("FORMAT").alias("section"),
        present("ID").alias("field_id"),
        present("Number").alias("number"),
        present("Type").alias("type"),
    ).join(files, "file_name", "left_semi")
    first = decl.groupBy("file_name", "section", "field_id").agg(
        F.min(F.struct("line_no", "number", "type")).alias("d")
    )
    return first.select("file_name", "section", "field_id", "d.number", "d.type")


def _valid_record_lines(vcf: VcfInput, well_formed: bool) -> DataFrame:
    v = F.col("value")
    valid = bounded_broadcast(_files_with_status(vcf, "valid").select("file_name", "sample_names"), STATUS_BROADCAST_ROWS)
    test = _is_well_formed(v) if well_formed else ~_is_well_formed(v)
    return vcf.lines.where(_is_record(v) & test).join(valid, "file_name")


def well_formed_records(vcf: VcfInput) -> DataFrame:
    """Record lines of valid files with at least ten fields and a positive
    integer POS: file_name, line_no, value (cleaned), fields, sample_names."""
    rows = _valid_record_lines(vcf, True)
    cleaned = rows.select("file_name", "line_no", C.strip_carriage_return("value").alias("value"), "sample_names")
    return cleaned.select("file_name", "line_no", "value", F.split("value", "\t").alias("fields"), "sample_names")


def malformed_records(vcf: VcfInput) -> DataFrame:
    """Record lines of valid files that are not well formed (cleaned value)."""
    return clean_lines(_valid_record_lines(vcf, False).select("file_name", "line_no", "value"))


def quarantine_vcf_lines(vcf: VcfInput) -> DataFrame:
    """Lines no downstream job may use: every non-empty line of a file that is
    not VCF, and every malformed record line of a valid file."""
    v = F.col("value")
    not_vcf_files = _files_with_status(vcf, "not_vcf").select("file_name")
    from_bad_files = (
        clean_lines(vcf.lines.where(~v.isin("", "\r")).join(not_vcf_files, "file_name", "left_semi"))
        .select("file_name", "line_no", "value", F.lit("not_vcf_file").alias("reason"))
    )
    malformed = malformed_records(vcf).select(
        "file_name", "line_no", "value", F.lit("malformed_record").alias("reason")
    )
    return from_bad_files.unionByName(malformed)


def duplicate_vcf_records(vcf: VcfInput) -> DataFrame:
    """Record lines repeated within a file (the filters would report them twice)."""
    return (
        well_formed_records(vcf)
        .groupBy("file_name", "value")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n_copies") > 1)
    )


def _field(i: int):
    return F.get(F.col("fields"), i)


def _format_keys():
    return F.split(_field(8), ":")


def info_frequency_column():
    return C.info_first_number(_field(7), FREQUENCY_KEY)


def with_genotypes(records: DataFrame) -> DataFrame:
    """Adds ``genotypes``: one struct per header sample (sampleId from the
    header; calls, alleleDepths and depth decoded from the record's sample
    column, matched to the record's FORMAT by position).

    Staged so that each record's FORMAT positions are found once and each
    sample column is split once; the per-sample steps are small lambdas."""
    fmt = F.split(_field(8), ":")
    staged = records.select(
        "*",
        F.array_position(fmt, "GT").cast("int").alias("_gi"),
        F.array_position(fmt, "AD").cast("int").alias("_ai"),
        F.array_position(fmt, "DP").cast("int").alias("_di"),
        F.transform("sample_names", lambda n, i: F.split(F.get(F.col("fields"), i + FIXED_FIELDS), ":")).alias(
            "_parts"
        ),
    )

    def pick(idx):
        return lambda p: F.get(p, F.col(idx) - 1)

    decoded = staged.select(
        "*",
        F.transform("_parts", lambda p: C.decode_calls(pick("_gi")(p))).alias("_gcalls"),
        F.transform("_parts", lambda p: C.decode_depths(pick("_ai")(p))).alias("_gad"),
        F.transform("_parts", lambda p: C.decode_depth(pick("_di")(p))).alias("_gdp"),
    )
    # Zipped by position, then the struct fields are named by a cast.
    genotypes = F.arrays_zip("sample_names", "_gcalls", "_gad", "_gdp").cast(GENOTYPE_TYPE)
    return decoded.select(*records.columns, genotypes.alias("genotypes"))


def record_fields(records: DataFrame, keep=()) -> DataFrame:
    """Well-formed records (with ``fields``) decoded into typed columns, the
    first sample straight from its text.

    The work is staged as successive projections, each naming its results, so
    no large expression is repeated inside another (which would both re-run it
    per row and overflow the generated code).  Columns: file_name, line_no,
    ``keep``, contigName, pos, reference, alternateAlleles, qual, filters,
    INFO_gnomad_3_1_1_AF, biospecimen_id, calls, ad, dp, and the first sample
    column decoded regardless of the header (``_calls``, ``_ad_raw``,
    ``_dp_raw``) with ``_has_sample``, for tests that must not depend on the
    per-file header."""
    keep = list(keep)
    f = F.col("fields")
    s1 = records.select(
        "file_name",
        "line_no",
        *keep,
        F.get(f, 0).alias("contigName"),
        F.get(f, 1).try_cast("bigint").alias("pos"),
        F.get(f, 3).alias("reference"),
        F.get(f, 4).alias("_alt"),
        F.get(f, 5).alias("_qual"),
        F.get(f, 6).alias("_filter"),
        C.info_value(F.get(f, 7), FREQUENCY_KEY).alias("_af_text"),
        F.split(F.get(f, 8), ":").alias("_fmt"),
        F.split(F.get(f, FIXED_FIELDS), ":").alias("_s0"),
        (F.size("sample_names") > 0).alias("_has_sample"),
        F.get(F.col("sample_names"), 0).alias("biospecimen_id"),
    )
    s2 = s1.select(
        "*",
        F.array_position("_fmt", "GT").cast("int").alias("_gi"),
        F.array_position("_fmt", "AD").cast("int").alias("_ai"),
        F.array_position("_fmt", "DP").cast("int").alias("_di"),
        F.substring_index("_af_text", ",", 1).alias("_af_first"),
    )

    def sub(idx):
        # Index 0 (key absent from FORMAT) reads position -1, which is NULL.
        return F.get(F.col("_s0"), F.col(idx) - 1)

    s3 = s2.select("*", sub("_gi").alias("_gt"), sub("_ai").alias("_ad"), sub("_di").alias("_dp"))
    # Every decoded value comes out of a one-row generator.  Filters on decoded
    # values (the carrier test, and the not-NULL checks Spark infers from the
    # key joins) are then evaluated on those values instead of being pushed
    # below and re-expanded into the text expressions once per reference,
    # which would split each line several times and overflow generated code.
    decoded = F.struct(
        "contigName",
        "pos",
        "reference",
        "_alt",
        "_qual",
        "_filter",
        "_af_first",
        "biospecimen_id",
        "_has_sample",
        C.decode_calls("_gt").alias("_calls"),
        C.decode_depths("_ad").alias("_ad_raw"),
        C.decode_depth("_dp").alias("_dp_raw"),
    )
    s4 = s3.select("file_name", "line_no", *keep, F.inline(F.array(decoded)))
    return s4.select(
        "file_name",
        "line_no",
        *keep,
        "contigName",
        "pos",
        "reference",
        F.when(F.col("_alt") == ".", F.array().cast("array<string>"))
        .otherwise(F.split("_alt", ","))
        .alias("alternateAlleles"),
        F.when(~F.col("_alt").contains(",") & (F.col("_alt") != "."), F.col("_alt")).alias("_single_alt"),
        F.col("_qual").try_cast("double").alias("qual"),
        F.when(F.col("_filter") != ".", F.split("_filter", ";")).alias("filters"),
        C.parse_decimal("_af_first").alias("INFO_gnomad_3_1_1_AF"),
        "biospecimen_id",
        "_has_sample",
        "_calls",
        "_ad_raw",
        "_dp_raw",
        # A file whose header names no sample has no first-sample fields.
        F.when(F.col("_has_sample"), F.col("_calls")).alias("calls"),
        F.when(F.col("_has_sample"), F.col("_ad_raw")).alias("ad"),
        F.when(F.col("_has_sample"), F.col("_dp_raw")).alias("dp"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Typed records from :func:`well_formed_records` rows."""
    typed = record_fields(with_genotypes(records), keep=["genotypes"])
    return typed.select(
        "file_name",
        "line_no",
        "contigName",
        (F.col("pos") - 1).alias("start"),
        F.col("reference").alias("referenceAllele"),
        "alternateAlleles",
        "qual",
        "filters",
        F.lit(False).alias("splitFromMultiAllelic"),
        "INFO_gnomad_3_1_1_AF",
        "genotypes",
    )


def parse_vcf_records(vcf: VcfInput) -> DataFrame:
    """One typed row per well-formed record line of every valid file, samples
    nested in header order."""
    return parse_records(well_formed_records(vcf))


def vcf_info_frequency(vcf: VcfInput) -> DataFrame:
    """The population allele frequency of each record from its INFO text."""
    return record_fields(well_formed_records(vcf)).select("file_name", "line_no", "INFO_gnomad_3_1_1_AF")


def decode_genotypes(vcf: VcfInput) -> DataFrame:
    """One row per (record, header sample) with the decoded sample column."""
    recs = with_genotypes(well_formed_records(vcf)).select("file_name", "line_no", F.col("genotypes").alias("g"))
    # The outer form keeps Spark from inferring a non-empty-array filter and
    # pushing that decoding down into the scan; header-less rows are dropped after.
    exploded = recs.select("file_name", "line_no", F.posexplode_outer("g").alias("sample_index", "s"))
    return exploded.where(F.col("sample_index").isNotNull()).select(
        "file_name",
        "line_no",
        F.col("sample_index").cast("int"),
        "s.sampleId",
        "s.calls",
        "s.alleleDepths",
        "s.depth",
    )


# INFO Type declarations and the Spark type of one value.
INFO_VALUE_TYPES = {"Integer": "int", "Float": "double", "String": "string", "Character": "string"}


def info_declarations(vcf: VcfInput) -> list[tuple[str, str, str]]:
    """(id, Number, Type) of every INFO key declared by a valid file, one
    entry per id.  When files disagree on an id, the value type widens to
    text and the shape to a list.  Headers are small: this collects one row
    per declared key."""
    decl = vcf_header_declarations(vcf).where(F.col("section") == "INFO").select("field_id", "number", "type").distinct()
    merged: dict[str, tuple[str, str]] = {}
    for row in decl.collect():
        key = row["field_id"]
        if key is None:
            continue
        shape = "1" if row["number"] == "1" else ("0" if row["number"] == "0" else ".")
        kind = row["type"] or "String"
        if key in merged and merged[key] != (shape, kind):
            old_shape, old_kind = merged[key]
            shape = old_shape if old_shape == shape else "."
            kind = old_kind if old_kind == kind else "String"
        merged[key] = (shape, kind)
    return sorted((k, n, t) for k, (n, t) in merged.items())


def info_column(info, key: str, number: str, type_: str):
    """One INFO key as a typed column: a Flag is a boolean (present or not), a
    Number=1 key a scalar, any other Number a list split on ','."""
    text = C.info_value(info, key)
    if type_ == "Flag" or number == "0":
        pattern = r"(^|;)" + re.escape(key) + r"(=[^;]*)?(;|$)"
        return info.rlike(pattern)
    value_type = INFO_VALUE_TYPES.get(type_, "string")
    if number == "1":
        first = F.nullif(F.nullif(text, F.lit("")), F.lit("."))
        return first.try_cast(value_type) if value_type != "string" else first
    items = F.split(F.nullif(text, F.lit("")), ",")
    return items.try_cast(f"array<{value_type}>") if value_type != "string" else items


def vcf_info_columns(vcf: VcfInput, declarations=None) -> DataFrame:
    """file_name, line_no and one ``INFO_<id>`` column per declared INFO key,
    typed as the headers declare (see :func:`info_declarations`)."""
    declarations = info_declarations(vcf) if declarations is None else declarations
    recs = well_formed_records(vcf).select("file_name", "line_no", F.get(F.col("fields"), 7).alias("_info"))
    cols = [info_column(F.col("_info"), k, n, t).alias(f"INFO_{k}") for k, n, t in declarations]
    return recs.select("file_name", "line_no", *cols)


def vcf_genotypes(records: DataFrame) -> DataFrame:
    """Well-formed records with their nested ``genotypes`` (see :func:`with_genotypes`)."""
    return with_genotypes(records)


def excerpt(vcf: VcfInput, kept: DataFrame) -> DataFrame:
    """The header lines of every valid file and the lines that ``kept`` names by
    file_name and line_no, without a trailing carriage return.

    ``kept`` should be a stored table: if it is small, Spark then broadcasts it
    and the text is not shuffled."""
    valid = bounded_broadcast(_files_with_status(vcf, "valid").select("file_name"), STATUS_BROADCAST_ROWS)
    header = vcf.lines.where(F.col("value").startswith("#")).join(valid, "file_name", "left_semi")
    records = vcf.lines.where(_is_record(F.col("value"))).join(kept.select("file_name", "line_no"), ["file_name", "line_no"], "left_semi")
    return clean_lines(header.unionByName(records))
