"""Column-level building blocks.

Each function maps Columns to a Column with Spark built-ins only, so the
expressions stay inside whole-stage code generation and work under ANSI mode
(``try_cast``, ``get`` and explicit zero checks instead of lenient casts).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent notation, as VCF and annotation text
# write frequencies and vote counts.  Anything else (".", "", "NaN") is no number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A leading "chr" in any letter case and everything after it up to the first
# digit or X, Y or M of either case.
CONTIG_PREFIX_PATTERN = r"^[Cc][Hh][Rr][^0-9XYMxym]*"

# ClinVar significance labels that count as pathogenic or benign; whole
# elements, case-sensitive.
PATHOGENIC_LABELS = ["Pathogenic", "Likely_pathogenic"]
BENIGN_LABELS = ["Benign", "Likely_benign", "Benign/Likely_benign"]

# Predicted impact, most severe first.
IMPACT_ORDER = ["HIGH", "MODERATE", "LOW", "MODIFIER"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col) -> Column:
    """The text read as a double, or NULL when it is not a decimal number."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strip_carriage_return(col) -> Column:
    """Drops one trailing carriage return (files written with CRLF endings)."""
    return F.regexp_replace(_c(col), r"\r\z", "")


def normalize_contig(col) -> Column:
    """VCF contig name to the annotation tables' chromosome name: 'chr7' and
    'CHR7' give '7', 'chrM' gives 'M'; names without the prefix are kept."""
    return F.regexp_replace(_c(col), CONTIG_PREFIX_PATTERN, "")


def biallelic_alternate(alternate_alleles) -> Column:
    """The only alternate allele, or NULL unless there is exactly one."""
    a = _c(alternate_alleles)
    return F.when(F.size(a) == 1, F.get(a, 0))


def one_based_start(start) -> Column:
    """The VCF POS from a 0-based start."""
    return _c(start) + F.lit(1)


def info_value(info, key: str) -> Column:
    """Value text of the first INFO entry whose key is exactly ``key``.

    Entries are separated by ';' and are 'key=value' or a bare 'key'.  A bare
    key, an absent key or INFO '.' give the empty text."""
    pattern = r"(?:^|;)" + re.escape(key) + r"(?:=([^;]*))?(?:;|$)"
    return F.regexp_extract(_c(info), pattern, 1)


def info_first_number(info, key: str) -> Column:
    """First comma-separated element of an INFO value read as a double.

    The header's Number and Type declarations are deliberately ignored: a
    scalar, a per-allele list and an undeclared key all give the same value."""
    return parse_decimal(F.substring_index(info_value(info, key), ",", 1))


def format_field(sample_parts, format_keys, key: str) -> Column:
    """The sample sub-field named ``key`` by the record's FORMAT, matched by
    position; NULL when FORMAT lacks the key or the sample drops trailing fields."""
    # array_position gives 0 for an absent key, and get() of index -1 is NULL.
    idx = F.array_position(_c(format_keys), key).cast("int")
    return F.get(_c(sample_parts), idx - 1)


def decode_calls(gt) -> Column:
    """GT text to allele indexes: split on '/' or '|', a missing allele '.' is
    -1, so './.' gives [-1,-1] and a haploid '1' gives [1]."""
    g = F.nullif(_c(gt), F.lit(""))
    return F.split(F.regexp_replace(g, r"\.", "-1"), "[/|]").try_cast("array<int>")


def decode_depths(ad) -> Column:
    """AD text to integers; a '.' element is NULL, AD '.' is NULL."""
    a = F.nullif(F.nullif(_c(ad), F.lit(".")), F.lit(""))
    return F.split(a, ",").try_cast("array<int>")


def decode_depth(dp) -> Column:
    """DP text to an integer; '.' is NULL."""
    return _c(dp).try_cast("int")


def decode_sample(sample_text, format_keys) -> dict[str, Column]:
    """calls, alleleDepths and depth of one sample column of a record."""
    parts = F.split(_c(sample_text), ":")
    return {
        "calls": decode_calls(format_field(parts, format_keys, "GT")),
        "alleleDepths": decode_depths(format_field(parts, format_keys, "AD")),
        "depth": decode_depth(format_field(parts, format_keys, "DP")),
    }


def variant_allele_fraction(ad) -> Column:
    """ad[1] / (ad[0] + ad[1]) as a double; NULL when a depth is missing or
    the two depths sum to zero.  DP and later depths are ignored."""
    a = _c(ad)
    alt = F.get(a, 1).cast("double")
    return F.try_divide(alt, F.get(a, 0).cast("double") + alt)


def adjusted_calls(vaf, calls, aaf: float) -> Column:
    """Genotype re-called from the alternate fraction: [0,0] below ``aaf``,
    [0,1] from ``aaf`` to ``1 - aaf`` inclusive, [1,1] above; the original calls
    when the fraction is NULL.  ``1 - aaf`` is a binary double, as the fraction."""
    v = _c(vaf)
    aaf = float(aaf)
    upper = 1.0 - aaf
    return (
        F.when(v < aaf, F.array(F.lit(0), F.lit(0)))
        .when(v <= upper, F.array(F.lit(0), F.lit(1)))
        .when(v > upper, F.array(F.lit(1), F.lit(1)))
        .otherwise(_c(calls))
    )


def is_carrier(adjusted) -> Column:
    """True unless the re-called genotype is NULL or exactly [0,0]."""
    a = _c(adjusted)
    return F.coalesce(a != F.array(F.lit(0), F.lit(0)), F.lit(False))


def is_recalled_carrier(vaf, calls, aaf: float) -> Column:
    """Same truth as ``is_carrier(adjusted_calls(vaf, calls, aaf))`` without
    building the array: a fraction at or above ``aaf`` is re-called as a
    carrier, one below as [0,0], and a NULL fraction keeps the original calls."""
    return F.coalesce(_c(vaf) >= float(aaf), _c(calls) != F.array(F.lit(0), F.lit(0)), F.lit(False))


def max_population_frequency(af) -> Column:
    """The frequency the rarity test uses: the larger of AF and 0, so a missing
    frequency counts as 0."""
    return F.greatest(_c(af), F.lit(0.0))


def damage_ratio(pred_count) -> Column:
    """'d_t' predictor votes to d / t; NULL for NULL text, a missing or
    non-numeric part, or t = 0."""
    parts = F.split(_c(pred_count), "_")
    damaging = parse_decimal(F.get(parts, 0))
    total = parse_decimal(F.get(parts, 1))
    return F.when(total != 0, damaging / total)


def clinvar_primary_gene(geneinfo) -> Column:
    """Symbol of the first 'SYMBOL:id' entry of a '|'-separated gene list."""
    return F.substring_index(F.substring_index(_c(geneinfo), "|", 1), ":", 1)


def has_any_label(labels, wanted) -> Column:
    """True when the array holds one of ``wanted`` as a whole element."""
    return F.coalesce(
        F.arrays_overlap(_c(labels), F.array(*[F.lit(w) for w in wanted])), F.lit(False)
    )


def is_pathogenic(clin_sig) -> Column:
    return has_any_label(clin_sig, PATHOGENIC_LABELS)


def is_benign(clin_sig) -> Column:
    return has_any_label(clin_sig, BENIGN_LABELS)


def is_disease_mutation(variant_class) -> Column:
    """HGMD classes 'DM' and 'DM?' (case-sensitive prefix); NULL for a NULL
    class, which a filter drops.  Left as a plain prefix test so that Parquet
    applies it during the scan."""
    return _c(variant_class).startswith("DM")


def clean_gene_symbol(value) -> Column:
    """Gene-list line to a symbol: drop a leading byte-order mark and every
    no-break space, carriage return and line feed.  Ordinary spaces and letter
    case are kept, so matching stays exact."""
    v = F.regexp_replace(_c(value), "^\ufeff", "")
    return F.regexp_replace(v, "[\u00a0\r\n]", "")


def genomic_sort_key(chromosome) -> Column:
    """Two-character chromosome key of the report order: X and Y (either case)
    padded with '2', others with '0', longer names cut to two characters, giving
    1-9, M, 10-22, X, Y, MT."""
    c = _c(chromosome)
    return F.when(c.isin("X", "Y", "x", "y"), F.lpad(c, 2, "2")).otherwise(F.lpad(c, 2, "0"))


def impact_rank(vep_impact) -> Column:
    """1 for HIGH through 4 for MODIFIER; NULL for other values."""
    c = _c(vep_impact)
    expr = None
    for i, name in enumerate(IMPACT_ORDER, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def impact_name(rank) -> Column:
    """Inverse of :func:`impact_rank`."""
    c = _c(rank)
    expr = None
    for i, name in enumerate(IMPACT_ORDER, start=1):
        expr = F.when(c == i, F.lit(name)) if expr is None else expr.when(c == i, F.lit(name))
    return expr


def variant_text(prefix: str = "") -> Column:
    """'chromosome:start:reference:alternate' of the key columns."""
    return F.concat_ws(
        ":",
        F.col(prefix + "chromosome"),
        F.col(prefix + "start").cast("string"),
        F.col(prefix + "reference"),
        F.col(prefix + "alternate"),
    )


def trimmed_key(start, reference, alternate) -> dict:
    """A variant key without the letters that both alleles share at their ends:
    first at the right, then at the left, where ``start`` moves on.  Each allele
    keeps one letter.  Alleles with other signs than letters stay as they are."""
    start, reference, alternate = (F.col(c) if isinstance(c, str) else c for c in (start, reference, alternate))
    both = F.concat(reference, F.lit(" "), alternate)
    # the shortest beginning whose rest also ends the other allele
    ends = r"^([A-Za-z]+?)([A-Za-z]*) ([A-Za-z]+)\2$"
    left = F.regexp_replace(both, ends, "$1 $3")
    beginnings = r"^([A-Za-z]*)([A-Za-z]+) \1([A-Za-z]+)$"
    part = lambda i: F.regexp_extract(left, beginnings, i)
    # most variants are single letters, which need no pattern
    long = (F.length(reference) > 1) & (F.length(alternate) > 1) & both.rlike("^[A-Za-z]+ [A-Za-z]+$")
    return {
        "start": F.when(long, start + F.length(part(1))).otherwise(start),
        "reference": F.when(long, part(2)).otherwise(reference),
        "alternate": F.when(long, part(3)).otherwise(alternate),
    }
