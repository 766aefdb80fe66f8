"""The same results stated in plain SQL for DuckDB, as independent checks.

Each statement runs over the cohort tables registered as views under their own
names (vcf_lines, vcf_files, consequences, dbnsfp, clinvar, hgmd,
gene_panels).  The SQL is written from the rules, not from the Spark code: it
splits INFO into entries and decodes genotypes element by element, where the
Spark jobs use single patterns and staged projections.
"""

from __future__ import annotations

# A decimal number in plain or exponent notation.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

KEY_EQ = (
    "{a}.chromosome = {b}.chromosome AND {a}.start = {b}.start "
    "AND {a}.reference = {b}.reference AND {a}.alternate = {b}.alternate"
)


def _key_eq(a, b):
    return KEY_EQ.format(a=a, b=b)


# Cleaned lines, the file status table, record decoding, carrier calls and the
# annotation inputs, as one chain of common table expressions.
VCF_CTES = r"""
WITH
lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM vcf_lines
),
line_facts AS (
  SELECT file_name, line_no, value,
         value <> '' AND NOT starts_with(value, '#') AS is_record,
         string_split(value, chr(9)) AS f
  FROM lines
),
line_checks AS (
  SELECT *, is_record AND len(f) >= 10 AND coalesce(regexp_matches(f[2], '^0*[1-9][0-9]*$'), false) AS well_formed
  FROM line_facts
),
per_file AS (
  SELECT file_name,
         max(value) FILTER (WHERE line_no = 1) AS first_line,
         arg_min(value, line_no) FILTER (WHERE starts_with(value, '#CHROM')) AS header,
         count(*) FILTER (WHERE is_record) AS n_records,
         count(*) FILTER (WHERE is_record AND NOT well_formed) AS n_malformed
  FROM line_checks GROUP BY file_name
),
file_status AS (
  SELECT n.file_name,
         CASE WHEN p.file_name IS NULL THEN 'missing'
              WHEN p.first_line IS NULL OR NOT starts_with(p.first_line, '##fileformat=VCF') OR p.header IS NULL
                THEN 'not_vcf'
              WHEN p.n_records = 0 THEN 'header_only'
              ELSE 'valid' END AS status,
         coalesce(p.n_records, 0)::BIGINT AS n_records,
         coalesce(p.n_malformed, 0)::BIGINT AS n_malformed,
         CASE WHEN p.header IS NOT NULL THEN greatest(len(string_split(p.header, chr(9))) - 9, 0) END::INTEGER AS n_samples,
         CASE WHEN p.header IS NOT NULL THEN string_split(p.header, chr(9))[10:] END AS sample_names
  FROM (SELECT file_name FROM per_file UNION SELECT file_name FROM vcf_files) n
  LEFT JOIN per_file p ON p.file_name = n.file_name
),
records AS (
  SELECT c.file_name, c.line_no, c.value, c.f, s.sample_names
  FROM line_checks c JOIN file_status s ON s.file_name = c.file_name
  WHERE s.status = 'valid' AND c.well_formed
),
first_text AS (
  SELECT file_name, line_no, value, f, sample_names,
         string_split(f[9], ':') AS fmt,
         CASE WHEN len(sample_names) > 0 THEN string_split(f[10], ':') END AS s0,
         list_filter(string_split(f[8], ';'), lambda e: e = 'gnomad_3_1_1_AF' OR starts_with(e, 'gnomad_3_1_1_AF='))[1] AS af_entry
  FROM records
),
decoded AS (
  SELECT file_name, line_no, value, f,
         sample_names[1] AS biospecimen_id,
         s0[list_position(fmt, 'GT')] AS gt_t,
         s0[list_position(fmt, 'AD')] AS ad_t,
         s0[list_position(fmt, 'DP')] AS dp_t,
         split_part(substr(af_entry, length('gnomad_3_1_1_AF') + 2), ',', 1) AS af_text
  FROM first_text
),
parsed AS (
  SELECT file_name, line_no, value, f, biospecimen_id,
         CASE WHEN gt_t <> '' THEN list_transform(regexp_split_to_array(gt_t, '[/|]'),
              lambda x: CASE WHEN x = '.' THEN -1 ELSE TRY_CAST(x AS INTEGER) END) END AS calls,
         CASE WHEN ad_t NOT IN ('.', '') THEN list_transform(string_split(ad_t, ','), lambda x: TRY_CAST(x AS INTEGER)) END AS ad,
         TRY_CAST(dp_t AS INTEGER) AS dp,
         CASE WHEN regexp_matches(af_text, '""" + DECIMAL + r"""') THEN TRY_CAST(af_text AS DOUBLE) END AS INFO_gnomad_3_1_1_AF
  FROM decoded
),
normalized AS (
  SELECT file_name, line_no,
         regexp_replace(f[1], '^[Cc][Hh][Rr][^0-9XYMxym]*', '') AS chromosome,
         TRY_CAST(f[2] AS BIGINT) AS start,
         f[4] AS reference,
         CASE WHEN f[5] <> '.' AND NOT contains(f[5], ',') THEN f[5] END AS alternate,
         ad, dp,
         CASE WHEN ad[1]::DOUBLE + ad[2]::DOUBLE <> 0 THEN ad[2]::DOUBLE / (ad[1]::DOUBLE + ad[2]::DOUBLE) END
           AS variant_allele_fraction,
         calls,
         CASE WHEN f[7] <> '.' THEN string_split(f[7], ';') END AS filters,
         biospecimen_id,
         INFO_gnomad_3_1_1_AF
  FROM parsed
),
recalled AS (
  SELECT *,
         CASE WHEN variant_allele_fraction < 2e-1 THEN [0, 0]
              WHEN variant_allele_fraction <= 1e0 - 2e-1 THEN [0, 1]
              WHEN variant_allele_fraction > 1e0 - 2e-1 THEN [1, 1]
              ELSE calls END AS adjusted_calls,
         greatest(coalesce(INFO_gnomad_3_1_1_AF, 0e0), 0e0) AS max_gnomad_topmed
  FROM normalized
),
canonical AS (
  SELECT chromosome, start, reference, alternate, consequence, vep_impact, symbol, ensembl_gene_id,
         refseq_mrna_id, hgvsc, hgvsp
  FROM consequences WHERE original_canonical
),
annotated_chromosomes AS (SELECT DISTINCT chromosome FROM canonical),
carriers AS (
  SELECT file_name, line_no, chromosome, start, reference, alternate, ad, dp, variant_allele_fraction, calls,
         adjusted_calls, filters, biospecimen_id, INFO_gnomad_3_1_1_AF, max_gnomad_topmed
  FROM recalled
  WHERE chromosome IN (SELECT chromosome FROM annotated_chromosomes)
    AND adjusted_calls IS NOT NULL AND adjusted_calls <> [0, 0]
),
vote_parts AS (
  SELECT *, string_split(DamagePredCount, '_') AS p FROM dbnsfp
),
scores AS (
  SELECT chromosome, start, reference, alternate, DamagePredCount,
         CASE WHEN regexp_matches(p[1], '""" + DECIMAL + r"""') AND regexp_matches(p[2], '""" + DECIMAL + r"""')
                   AND TRY_CAST(p[2] AS DOUBLE) <> 0
              THEN TRY_CAST(p[1] AS DOUBLE) / TRY_CAST(p[2] AS DOUBLE) END AS PredCountRatio_D2T,
         TWINSUK_AF, ALSPAC_AF, UK10K_AF
  FROM vote_parts
),
clinvar_pathogenic AS (
  SELECT chromosome, start, reference, alternate, name AS VariationID, clin_sig, conditions,
         split_part(split_part(geneinfo, '|', 1), ':', 1) AS primary_symbol
  FROM clinvar
  WHERE list_contains(clin_sig, 'Pathogenic') OR list_contains(clin_sig, 'Likely_pathogenic')
),
hgmd_disease AS (
  SELECT chromosome, start, reference, alternate, id AS HGMDID, variant_class, phen, symbol
  FROM hgmd WHERE starts_with(variant_class, 'DM')
),
panel_symbols AS (
  SELECT DISTINCT panel_name,
         regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '[\x{00A0}\r\n]', '', 'g') AS symbol
  FROM gene_panels
),
j1 AS (
  SELECT c.file_name, c.line_no, c.chromosome, c.start, c.reference, c.alternate,
         q.consequence, q.vep_impact, q.symbol, q.ensembl_gene_id, q.refseq_mrna_id, q.hgvsc, q.hgvsp,
         c.ad, c.dp, c.variant_allele_fraction, c.calls, c.adjusted_calls, c.filters, c.biospecimen_id,
         c.INFO_gnomad_3_1_1_AF, c.max_gnomad_topmed
  FROM carriers c JOIN canonical q ON """ + _key_eq("q", "c") + r"""
),
j2 AS (
  SELECT j1.*, s.DamagePredCount, s.PredCountRatio_D2T, s.TWINSUK_AF, s.ALSPAC_AF, s.UK10K_AF
  FROM j1 LEFT JOIN scores s ON """ + _key_eq("s", "j1") + r"""
),
flagged AS (
  SELECT *, CASE WHEN max_gnomad_topmed < {maf}
                      AND (PredCountRatio_D2T IS NULL OR (PredCountRatio_D2T >= 5e-1 AND PredCountRatio_D2T <= 1e0))
                 THEN 1 ELSE 0 END AS flag
  FROM j2
),
with_clinvar AS (
  SELECT f.* EXCLUDE (flag), CASE WHEN v.VariationID IS NOT NULL THEN 1 ELSE f.flag END AS flag,
         v.VariationID, v.clin_sig, v.conditions
  FROM flagged f LEFT JOIN clinvar_pathogenic v ON """ + _key_eq("v", "f") + r"""
),
with_hgmd AS (
  SELECT f.* EXCLUDE (flag), CASE WHEN h.HGMDID IS NOT NULL THEN 1 ELSE f.flag END AS flag,
         h.HGMDID, h.variant_class, h.phen
  FROM flagged f LEFT JOIN hgmd_disease h ON """ + _key_eq("h", "f") + r"""
),
with_both AS (
  SELECT f.* EXCLUDE (flag), CASE WHEN h.HGMDID IS NOT NULL THEN 1 ELSE f.flag END AS flag,
         h.HGMDID, h.variant_class, h.phen
  FROM with_clinvar f LEFT JOIN hgmd_disease h ON """ + _key_eq("h", "f") + r"""
),
latest AS (
  SELECT arg_max(m.file_name, (m.uploaded_at, m.file_name)) AS file_name, m.biospecimen_id AS sample
  FROM vcf_files m JOIN file_status s ON s.file_name = m.file_name AND s.status = 'valid'
  GROUP BY m.biospecimen_id
)
"""

REPORT_KEY = "file_name, chromosome, start, reference, alternate"
CONSEQUENCE_COLS = "consequence, vep_impact, symbol, ensembl_gene_id, refseq_mrna_id, hgvsc, hgvsp"
CALL_COLS = (
    "ad, dp, variant_allele_fraction, calls, adjusted_calls, filters, biospecimen_id, "
    "INFO_gnomad_3_1_1_AF, max_gnomad_topmed"
)
SCORE_COLS = "DamagePredCount, PredCountRatio_D2T, TWINSUK_AF, ALSPAC_AF, UK10K_AF"
REPORT_COLS = f"{REPORT_KEY}, {CONSEQUENCE_COLS}, {CALL_COLS}, {SCORE_COLS}"


def _ctes(maf: str = "1e-4") -> str:
    return VCF_CTES.replace("{maf}", maf)


# --- VCF files -------------------------------------------------------------

VALIDATE_VCF_FILES_SQL = _ctes() + """
SELECT file_name, status, n_records, n_malformed, n_samples FROM file_status
"""

VCF_SAMPLE_NAMES_SQL = _ctes() + """
SELECT file_name, (i - 1)::INTEGER AS sample_index, sample_names[i] AS sample_id
FROM file_status, range(1, len(sample_names) + 1) t(i)
WHERE status IN ('valid', 'header_only')
"""

QUARANTINE_VCF_LINES_SQL = _ctes() + """
SELECT l.file_name, l.line_no, l.value, 'not_vcf_file' AS reason
FROM lines l JOIN file_status s ON s.file_name = l.file_name
WHERE s.status = 'not_vcf' AND l.value <> ''
UNION ALL
SELECT c.file_name, c.line_no, c.value, 'malformed_record' AS reason
FROM line_checks c JOIN file_status s ON s.file_name = c.file_name
WHERE s.status = 'valid' AND c.is_record AND NOT c.well_formed
"""

VCF_INFO_FREQUENCY_SQL = _ctes() + """
SELECT file_name, line_no, INFO_gnomad_3_1_1_AF FROM parsed
"""

DUPLICATE_VCF_RECORDS_SQL = _ctes() + """
SELECT file_name, value, count(*) AS n_copies, min(line_no) AS first_line_no
FROM records GROUP BY file_name, value HAVING count(*) > 1
"""

# --- records ---------------------------------------------------------------

NORMALIZE_VARIANTS_SQL = _ctes() + """
SELECT file_name, line_no, chromosome, start, reference, alternate FROM normalized
"""

FIRST_SAMPLE_FIELDS_SQL = _ctes() + """
SELECT file_name, line_no, biospecimen_id, calls, ad, dp FROM parsed
"""

VARIANT_ALLELE_FRACTION_SQL = _ctes() + """
SELECT file_name, line_no, variant_allele_fraction FROM normalized
"""

RECALL_GENOTYPES_SQL = _ctes() + """
SELECT file_name, line_no, variant_allele_fraction, calls, adjusted_calls FROM recalled
"""

MAX_POPULATION_FREQUENCY_SQL = _ctes() + """
SELECT file_name, line_no, INFO_gnomad_3_1_1_AF, max_gnomad_topmed FROM recalled
"""

CARRIER_CALLS_SQL = _ctes() + """
SELECT * FROM carriers
"""

SAMPLE_LABEL_SQL = _ctes() + """
SELECT s.file_name, coalesce(min(c.biospecimen_id), 'unknown') AS label
FROM file_status s LEFT JOIN carriers c ON c.file_name = s.file_name
WHERE s.status IN ('valid', 'header_only')
GROUP BY s.file_name
"""

NORMALIZE_CONTIG_NAMES_SQL = _ctes() + """
SELECT f[1] AS contigName, regexp_replace(f[1], '^[Cc][Hh][Rr][^0-9XYMxym]*', '') AS chromosome,
       count(*) AS n_records
FROM records GROUP BY f[1]
"""

# --- annotation tables -----------------------------------------------------

CANONICAL_CONSEQUENCES_SQL = _ctes() + "SELECT * FROM canonical"

ANNOTATED_CHROMOSOMES_SQL = _ctes() + "SELECT chromosome FROM annotated_chromosomes"

DAMAGE_RATIO_SQL = _ctes() + "SELECT * FROM scores"

RESTRICT_TO_CHROMOSOMES_SQL = _ctes() + """
SELECT * FROM scores WHERE chromosome IN (SELECT chromosome FROM annotated_chromosomes)
"""

PATHOGENIC_CLINVAR_SQL = _ctes() + """
SELECT chromosome, start, reference, alternate, VariationID, clin_sig, conditions FROM clinvar_pathogenic
"""

CLINVAR_PRIMARY_GENE_SQL = """
SELECT chromosome, start, reference, alternate, name AS VariationID,
       split_part(split_part(geneinfo, '|', 1), ':', 1) AS primary_symbol
FROM clinvar
"""

DISEASE_MUTATIONS_SQL = _ctes() + """
SELECT chromosome, start, reference, alternate, HGMDID, variant_class, phen FROM hgmd_disease
"""

READ_GENE_PANELS_SQL = r"""
SELECT panel_name, line_no,
       regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '[\x{00A0}\r\n]', '', 'g') AS symbol
FROM gene_panels
"""

PANEL_CONSEQUENCES_SQL = _ctes() + """
SELECT p.panel_name, c.* FROM canonical c JOIN panel_symbols p ON p.symbol = c.symbol
"""

UNMATCHED_PANEL_GENES_SQL = _ctes() + """
SELECT panel_name, symbol FROM panel_symbols
WHERE symbol NOT IN (SELECT symbol FROM consequences WHERE symbol IS NOT NULL)
"""

CLINVAR_CONFLICTS_SQL = """
SELECT chromosome, start, reference, alternate,
       count(*) FILTER (WHERE list_contains(clin_sig, 'Pathogenic') OR list_contains(clin_sig, 'Likely_pathogenic'))
         AS n_pathogenic,
       count(*) FILTER (WHERE list_contains(clin_sig, 'Benign') OR list_contains(clin_sig, 'Likely_benign')
                          OR list_contains(clin_sig, 'Benign/Likely_benign')) AS n_benign
FROM clinvar GROUP BY chromosome, start, reference, alternate
HAVING n_pathogenic > 0 AND n_benign > 0
"""

GENE_KNOWN_VARIANT_SUMMARY_SQL = _ctes() + """
SELECT symbol, sum(n_clinvar)::BIGINT AS n_clinvar, sum(n_hgmd)::BIGINT AS n_hgmd FROM (
  SELECT primary_symbol AS symbol, 1 AS n_clinvar, 0 AS n_hgmd FROM clinvar_pathogenic WHERE primary_symbol IS NOT NULL
  UNION ALL
  SELECT symbol, 0, 1 FROM hgmd_disease WHERE symbol IS NOT NULL
) GROUP BY symbol
"""

ANNOTATION_DUPLICATE_KEYS_SQL = """
SELECT 'consequences' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT chromosome, start, reference, alternate, ensembl_transcript_id FROM consequences)) AS n_keys,
       (SELECT count(*) FROM (SELECT 1 FROM consequences GROUP BY chromosome, start, reference, alternate, ensembl_transcript_id HAVING count(*) > 1)) AS n_repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM consequences)) AS n_exact_duplicates
FROM consequences
UNION ALL
SELECT 'dbnsfp', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT chromosome, start, reference, alternate FROM dbnsfp)),
       (SELECT count(*) FROM (SELECT 1 FROM dbnsfp GROUP BY chromosome, start, reference, alternate HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dbnsfp))
FROM dbnsfp
UNION ALL
SELECT 'clinvar', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT chromosome, start, reference, alternate FROM clinvar)),
       (SELECT count(*) FROM (SELECT 1 FROM clinvar GROUP BY chromosome, start, reference, alternate HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clinvar))
FROM clinvar
UNION ALL
SELECT 'hgmd', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT chromosome, start, reference, alternate FROM hgmd)),
       (SELECT count(*) FROM (SELECT 1 FROM hgmd GROUP BY chromosome, start, reference, alternate HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hgmd))
FROM hgmd
"""

# --- prioritisation --------------------------------------------------------

JOIN_CONSEQUENCES_SQL = _ctes() + "SELECT * FROM j1"

JOIN_DAMAGE_SCORES_SQL = _ctes() + "SELECT * FROM j2"

FLAG_RARE_DAMAGING_SQL = _ctes() + "SELECT * FROM flagged"

JOIN_CLINVAR_SQL = _ctes() + "SELECT * FROM with_clinvar"

JOIN_HGMD_SQL = _ctes() + "SELECT * FROM with_hgmd"

FILTER_GENOME_WIDE_SQL = _ctes() + f"""
SELECT {REPORT_COLS}, VariationID, clin_sig, conditions, HGMDID, variant_class, phen
FROM with_both WHERE flag = 1
"""

FILTER_GENOME_WIDE_RARE_DAMAGING_SQL = _ctes() + f"""
SELECT {REPORT_COLS} FROM flagged WHERE flag = 1
"""

FILTER_GENOME_WIDE_CLINVAR_ONLY_SQL = _ctes() + f"""
SELECT {REPORT_COLS}, VariationID, clin_sig, conditions FROM with_clinvar WHERE flag = 1
"""

FILTER_GENOME_WIDE_HGMD_ONLY_SQL = _ctes() + f"""
SELECT {REPORT_COLS}, HGMDID, variant_class, phen FROM with_hgmd WHERE flag = 1
"""

FILTER_GENE_PANEL_SQL = _ctes() + f"""
, panel_j1 AS (
  SELECT p.panel_name, j1.* FROM j1 JOIN panel_symbols p ON p.symbol = j1.symbol
),
panel_flagged AS (
  SELECT j.*, s.DamagePredCount, s.PredCountRatio_D2T, s.TWINSUK_AF, s.ALSPAC_AF, s.UK10K_AF,
         CASE WHEN j.max_gnomad_topmed < 1e-4 AND (s.PredCountRatio_D2T IS NULL
              OR (s.PredCountRatio_D2T >= 5e-1 AND s.PredCountRatio_D2T <= 1e0)) THEN 1 ELSE 0 END AS flag
  FROM panel_j1 j LEFT JOIN scores s ON {_key_eq("s", "j")}
),
panel_clinvar AS (
  SELECT p.panel_name, v.* FROM clinvar_pathogenic v JOIN panel_symbols p ON p.symbol = v.primary_symbol
),
panel_hgmd AS (
  SELECT p.panel_name, h.* FROM hgmd_disease h JOIN panel_symbols p ON p.symbol = h.symbol
),
panel_rescued AS (
  SELECT f.*, v.VariationID, v.clin_sig, v.conditions, h.HGMDID, h.variant_class, h.phen
  FROM panel_flagged f
  LEFT JOIN panel_clinvar v ON v.panel_name = f.panel_name AND {_key_eq("v", "f")}
  LEFT JOIN panel_hgmd h ON h.panel_name = f.panel_name AND {_key_eq("h", "f")}
)
SELECT file_name, panel_name, chromosome, start, reference, alternate, {CONSEQUENCE_COLS}, {CALL_COLS},
       {SCORE_COLS}, VariationID, clin_sig, conditions, HGMDID, variant_class, phen
FROM panel_rescued WHERE flag = 1 OR VariationID IS NOT NULL OR HGMDID IS NOT NULL
"""

GENOMIC_SORT_SQL = _ctes() + """
, positions AS (
  SELECT DISTINCT file_name, chromosome, start,
         CASE WHEN chromosome IN ('X', 'Y', 'x', 'y') THEN lpad(chromosome, 2, '2') ELSE lpad(chromosome, 2, '0') END AS sort_key
  FROM with_both WHERE flag = 1
)
SELECT file_name, chromosome, start, sort_key,
       (dense_rank() OVER (PARTITION BY file_name ORDER BY sort_key, start))::INTEGER AS position_rank
FROM positions
"""

# --- cohort ----------------------------------------------------------------

LATEST_ROWS = f"""
, report AS (SELECT * FROM with_both WHERE flag = 1),
latest_rows AS (
  SELECT r.file_name, l.sample, r.* EXCLUDE (file_name, line_no, flag)
  FROM report r JOIN latest l ON l.file_name = r.file_name
)
"""

COHORT_CALLS = """
, cohort_calls AS (
  SELECT c.*, l.sample FROM carriers c JOIN latest l ON l.file_name = c.file_name WHERE c.alternate IS NOT NULL
),
per_sample AS (
  SELECT chromosome, start, reference, alternate, sample,
         max(CASE WHEN adjusted_calls = [1, 1] THEN 1 ELSE 0 END) AS hom,
         max(len(list_filter(adjusted_calls, lambda x: x = 1))) AS ac,
         max(INFO_gnomad_3_1_1_AF) AS pop_af
  FROM cohort_calls GROUP BY ALL
)
"""

COHORT_CARRIER_COUNTS_SQL = _ctes() + COHORT_CALLS + """
SELECT chromosome, start, reference, alternate, count(*) AS n_carriers, sum(hom)::BIGINT AS n_homozygous
FROM per_sample GROUP BY ALL
"""

COHORT_ALLELE_FREQUENCY_SQL = _ctes() + COHORT_CALLS + """
SELECT chromosome, start, reference, alternate, sum(ac)::BIGINT AS allele_count,
       (2 * (SELECT count(*) FROM latest))::BIGINT AS allele_number,
       sum(ac) / (2 * (SELECT count(*) FROM latest)) AS allele_frequency
FROM per_sample GROUP BY ALL
"""

FREQUENCY_OUTLIERS_SQL = _ctes() + COHORT_CALLS + """
SELECT * FROM (
  SELECT chromosome, start, reference, alternate, sum(ac)::BIGINT AS allele_count,
         sum(ac) / (2 * (SELECT count(*) FROM latest)) AS allele_frequency,
         max(pop_af) AS population_af
  FROM per_sample GROUP BY ALL
) WHERE allele_count >= 3 AND allele_frequency > 10 * greatest(coalesce(population_af, 0e0), 1e-5)
"""

FILTER_LATEST_UPLOADS_SQL = _ctes() + LATEST_ROWS + "SELECT * FROM latest_rows"

GENE_BURDEN_COUNTS_SQL = _ctes() + LATEST_ROWS + """
SELECT symbol, count(DISTINCT sample) AS n_samples,
       count(DISTINCT (chromosome, start, reference, alternate)) AS n_variants, count(*) AS n_rows
FROM latest_rows WHERE symbol IS NOT NULL GROUP BY symbol
"""

TOP_BURDEN_GENES_SQL = _ctes() + LATEST_ROWS + """
, burden AS (
  SELECT symbol, count(DISTINCT sample) AS n_samples,
         count(DISTINCT (chromosome, start, reference, alternate)) AS n_variants
  FROM latest_rows WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY n_samples DESC, n_variants DESC, symbol ASC))::INTEGER AS rank,
         symbol, n_samples, n_variants FROM burden
) WHERE rank <= 20
"""

RECURRENT_REPORTED_VARIANTS_SQL = _ctes() + LATEST_ROWS + """
SELECT chromosome, start, reference, alternate, count(DISTINCT sample) AS n_samples,
       coalesce(list_sort(list_distinct(list(symbol) FILTER (WHERE symbol IS NOT NULL))), []::VARCHAR[]) AS symbols
FROM latest_rows GROUP BY ALL HAVING count(DISTINCT sample) >= 2
"""

COMPOUND_HET_CANDIDATES_SQL = _ctes() + """
, het AS (
  SELECT DISTINCT file_name, symbol, concat_ws(':', chromosome, start::VARCHAR, reference, alternate) AS v
  FROM with_both WHERE flag = 1 AND symbol IS NOT NULL AND adjusted_calls = [0, 1]
)
SELECT file_name, symbol, count(*) AS n_variants, list_sort(list(v)) AS variants
FROM het GROUP BY ALL HAVING count(*) >= 2
"""

IMPACT_SUMMARY_SQL = _ctes() + """
SELECT file_name, vep_impact, count(*) AS n_rows,
       count(DISTINCT (chromosome, start, reference, alternate)) AS n_variants
FROM with_both WHERE flag = 1 GROUP BY ALL
"""

RAREST_VARIANTS_PER_SAMPLE_SQL = _ctes() + """
, d AS (
  SELECT DISTINCT file_name, chromosome, start, reference, alternate, max_gnomad_topmed,
         CASE WHEN chromosome IN ('X', 'Y', 'x', 'y') THEN lpad(chromosome, 2, '2') ELSE lpad(chromosome, 2, '0') END AS sk
  FROM with_both WHERE flag = 1
)
SELECT file_name, rank, chromosome, start, reference, alternate, max_gnomad_topmed FROM (
  SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY max_gnomad_topmed, sk, start, reference, alternate))::INTEGER AS rank
  FROM d
) WHERE rank <= 10
"""

KNOWN_PATHOGENIC_CARRIERS_SQL = _ctes() + """
, known AS (
  SELECT chromosome, start, reference, alternate, 'ClinVar' AS source, VariationID AS known_id FROM clinvar_pathogenic
  UNION
  SELECT chromosome, start, reference, alternate, 'HGMD', HGMDID FROM hgmd_disease
)
SELECT c.file_name, c.chromosome, c.start, c.reference, c.alternate, k.source, k.known_id, min(c.adjusted_calls) AS adjusted_calls
FROM carriers c JOIN known k ON """ + _key_eq("k", "c") + """
WHERE k.known_id IS NOT NULL GROUP BY ALL
"""

IMPACT_RANK = (
    "CASE vep_impact WHEN 'HIGH' THEN 1 WHEN 'MODERATE' THEN 2 WHEN 'LOW' THEN 3 WHEN 'MODIFIER' THEN 4 END"
)

MOST_SEVERE_IMPACT_SQL = _ctes() + f"""
, per_key AS (
  SELECT chromosome, start, reference, alternate, min({IMPACT_RANK}) AS best,
         count(DISTINCT ensembl_transcript_id) AS n_transcripts
  FROM consequences GROUP BY ALL
),
calls AS (SELECT DISTINCT file_name, chromosome, start, reference, alternate FROM carriers WHERE alternate IS NOT NULL)
SELECT c.file_name, c.chromosome, c.start, c.reference, c.alternate,
       CASE p.best WHEN 1 THEN 'HIGH' WHEN 2 THEN 'MODERATE' WHEN 3 THEN 'LOW' WHEN 4 THEN 'MODIFIER' END AS most_severe_impact,
       coalesce(p.n_transcripts, 0) AS n_transcripts
FROM calls c LEFT JOIN per_key p ON {_key_eq("p", "c")}
"""

UNANNOTATED_CALLS_SQL = _ctes() + f"""
, calls AS (
  SELECT * FROM recalled WHERE alternate IS NOT NULL AND adjusted_calls IS NOT NULL AND adjusted_calls <> [0, 0]
),
keys AS (
  SELECT chromosome, start, reference, alternate, max(CASE WHEN original_canonical THEN 1 ELSE 0 END) AS has_canonical
  FROM consequences GROUP BY ALL
)
SELECT c.file_name, count(*) AS n_calls,
       count(*) FILTER (WHERE k.has_canonical IS NULL) AS n_no_consequence,
       count(*) FILTER (WHERE coalesce(k.has_canonical, 0) = 0) AS n_no_canonical
FROM calls c LEFT JOIN keys k ON {_key_eq("k", "c")}
GROUP BY c.file_name
"""

THRESHOLD_SWEEP_SQL = "SELECT * FROM (" + ") UNION ALL SELECT * FROM (".join(
    [
        (_ctes(maf) + f"""
, kept AS (SELECT * FROM with_both WHERE flag = 1)
SELECT s.file_name, {maf}::DOUBLE AS maf, count(k.file_name) AS n_rows,
       count(DISTINCT CASE WHEN k.file_name IS NOT NULL THEN (k.chromosome, k.start, k.reference, k.alternate) END) AS n_variants
FROM file_status s LEFT JOIN kept k ON k.file_name = s.file_name
WHERE s.status = 'valid' GROUP BY s.file_name""")
        for maf in ("1e-5", "1e-4", "1e-3", "1e-2")
    ]
) + ")"

PANEL_DIAGNOSTIC_YIELD_SQL = FILTER_GENE_PANEL_SQL.replace(
    "SELECT file_name, panel_name, chromosome, start, reference, alternate,",
    ", panel_report AS (SELECT file_name, panel_name, chromosome, start, reference, alternate,",
    1,
).replace(
    "FROM panel_rescued WHERE flag = 1 OR VariationID IS NOT NULL OR HGMDID IS NOT NULL\n",
    """FROM panel_rescued WHERE flag = 1 OR VariationID IS NOT NULL OR HGMDID IS NOT NULL)
SELECT p.panel_name, count(DISTINCT r.file_name) AS n_samples,
       CASE WHEN (SELECT count(*) FROM latest) = 0 THEN 0e0
            ELSE count(DISTINCT r.file_name) / (SELECT count(*) FROM latest) END AS diagnostic_yield,
       count(DISTINCT CASE WHEN r.file_name IS NOT NULL THEN (r.chromosome, r.start, r.reference, r.alternate) END) AS n_variants
FROM (SELECT DISTINCT panel_name FROM gene_panels) p
LEFT JOIN (SELECT * FROM panel_report WHERE file_name IN (SELECT file_name FROM latest)) r ON r.panel_name = p.panel_name
GROUP BY p.panel_name
""",
)

STUDY_REPORT_SUMMARY_SQL = _ctes() + LATEST_ROWS + """
, base AS (
  SELECT m.study_id, count(*) AS n_files, count(*) FILTER (WHERE s.status = 'valid') AS n_valid,
         count(DISTINCT m.biospecimen_id) AS n_samples,
         count(*) FILTER (WHERE m.sequenced_at IS NOT NULL AND m.uploaded_at > m.sequenced_at + INTERVAL 90 DAY) AS n_late
  FROM vcf_files m LEFT JOIN file_status s ON s.file_name = m.file_name GROUP BY m.study_id
),
reported AS (
  SELECT m.study_id, count(DISTINCT (r.chromosome, r.start, r.reference, r.alternate)) AS n
  FROM (SELECT DISTINCT study_id, biospecimen_id FROM vcf_files) m JOIN latest_rows r ON r.sample = m.biospecimen_id
  GROUP BY m.study_id
)
SELECT b.study_id, b.n_files, b.n_valid, b.n_samples, b.n_late, coalesce(r.n, 0) AS n_reported_variants
FROM base b LEFT JOIN reported r ON r.study_id = b.study_id
"""

REUPLOAD_REPORT_DIFF_SQL = _ctes() + """
, valid_files AS (
  SELECT m.file_name, m.biospecimen_id AS sample,
         row_number() OVER (PARTITION BY m.biospecimen_id ORDER BY m.uploaded_at DESC, m.file_name DESC) AS r
  FROM vcf_files m JOIN file_status s ON s.file_name = m.file_name AND s.status = 'valid'
),
pairs AS (
  SELECT a.sample, a.file_name AS latest_file, b.file_name AS previous_file
  FROM valid_files a JOIN valid_files b ON a.sample = b.sample AND a.r = 1 AND b.r = 2
),
keys AS (SELECT DISTINCT file_name, chromosome, start, reference, alternate FROM with_both WHERE flag = 1),
kl AS (SELECT p.sample, k.chromosome, k.start, k.reference, k.alternate FROM pairs p JOIN keys k ON k.file_name = p.latest_file),
kp AS (SELECT p.sample, k.chromosome, k.start, k.reference, k.alternate FROM pairs p JOIN keys k ON k.file_name = p.previous_file)
SELECT *, 'gained' AS change FROM (SELECT * FROM kl EXCEPT SELECT * FROM kp)
UNION ALL
SELECT *, 'lost' AS change FROM (SELECT * FROM kp EXCEPT SELECT * FROM kl)
"""

SAMPLE_QC_SUMMARY_SQL = _ctes() + """
, rec AS (
  SELECT r.file_name, r.dp, r.adjusted_calls, r.filters, p.f[4] AS ref, p.f[5] AS alt
  FROM recalled r JOIN parsed p ON p.file_name = r.file_name AND p.line_no = r.line_no
),
agg AS (
  SELECT file_name, count(*) AS n_records,
         count(*) FILTER (WHERE alt <> '.' AND len(string_split(alt, ',')) >= 2) AS n_multiallelic,
         count(*) FILTER (WHERE filters = ['PASS']) AS n_pass,
         count(*) FILTER (WHERE adjusted_calls = [0, 1]) AS n_het,
         count(*) FILTER (WHERE adjusted_calls = [1, 1]) AS n_hom_alt,
         avg(dp) AS mean_depth,
         count(*) FILTER (WHERE ref IN ('A','C','G','T') AND alt IN ('A','C','G','T')
                          AND (ref || alt) IN ('AG','GA','CT','TC')) AS ti,
         count(*) FILTER (WHERE ref IN ('A','C','G','T') AND alt IN ('A','C','G','T')
                          AND (ref || alt) NOT IN ('AG','GA','CT','TC')) AS tv
  FROM rec GROUP BY file_name
)
SELECT s.file_name, coalesce(a.n_records, 0) AS n_records, coalesce(a.n_multiallelic, 0) AS n_multiallelic,
       coalesce(a.n_pass, 0) AS n_pass, coalesce(a.n_het, 0) AS n_het, coalesce(a.n_hom_alt, 0) AS n_hom_alt,
       a.mean_depth, CASE WHEN a.tv > 0 THEN a.ti / a.tv END AS ti_tv
FROM file_status s LEFT JOIN agg a ON a.file_name = s.file_name WHERE s.status = 'valid'
"""

SAMPLE_CONCORDANCE_PAIRS_SQL = _ctes() + """
, sets AS (
  SELECT DISTINCT file_name, concat_ws(':', chromosome, start::VARCHAR, reference, alternate) AS tok
  FROM carriers WHERE alternate IS NOT NULL
),
sizes AS (SELECT file_name, count(*) AS n FROM sets GROUP BY file_name),
shared AS (
  SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared
  FROM sets a JOIN sets b ON a.tok = b.tok AND a.file_name < b.file_name GROUP BY ALL
)
SELECT s.file_a, s.file_b, s.shared, s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM shared s JOIN sizes na ON na.file_name = s.file_a JOIN sizes nb ON nb.file_name = s.file_b
WHERE s.shared / (na.n + nb.n - s.shared) >= 5e-1
"""

SAMPLE_RELATEDNESS_COMPONENTS_SQL = _ctes().replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, rare_sets AS (
  SELECT DISTINCT l.sample, concat_ws(':', c.chromosome, c.start::VARCHAR, c.reference, c.alternate) AS tok
  FROM carriers c JOIN latest l ON l.file_name = c.file_name
  WHERE c.alternate IS NOT NULL AND c.max_gnomad_topmed < 1e-3
),
links AS (
  SELECT a.sample AS a, b.sample AS b FROM rare_sets a JOIN rare_sets b ON a.tok = b.tok AND a.sample < b.sample
  GROUP BY ALL HAVING count(*) >= 3
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, r) AS (
  SELECT DISTINCT sample, sample FROM latest
  UNION
  SELECT w.b, reach.r FROM reach JOIN both_ways w ON w.a = reach.node
)
SELECT node AS sample, min(r) AS component FROM reach GROUP BY node
"""


GENOTYPE_ROWS = """
, gen AS (
  SELECT file_name, line_no, i - 1 AS sample_index, sample_names[i] AS sampleId,
         string_split(f[9], ':') AS fmt, string_split(f[9 + i], ':') AS sp
  FROM (SELECT *, unnest(range(1, len(sample_names) + 1)) AS i FROM records)
),
gen_text AS (
  SELECT *, sp[list_position(fmt, 'GT')] AS gt_t, sp[list_position(fmt, 'AD')] AS ad_t,
         sp[list_position(fmt, 'DP')] AS dp_t
  FROM gen
),
genotype_rows AS (
  SELECT file_name, line_no, sample_index::INTEGER AS sample_index, sampleId,
         CASE WHEN gt_t <> '' THEN list_transform(regexp_split_to_array(gt_t, '[/|]'),
              lambda x: CASE WHEN x = '.' THEN -1 ELSE TRY_CAST(x AS INTEGER) END) END AS calls,
         CASE WHEN ad_t NOT IN ('.', '') THEN list_transform(string_split(ad_t, ','), lambda x: TRY_CAST(x AS INTEGER)) END
           AS alleleDepths,
         TRY_CAST(dp_t AS INTEGER) AS depth
  FROM gen_text
)
"""

DECODE_GENOTYPES_SQL = _ctes() + GENOTYPE_ROWS + "SELECT * FROM genotype_rows"

PARSE_VCF_RECORDS_SQL = _ctes() + GENOTYPE_ROWS + """
, nested AS (
  SELECT file_name, line_no,
         list({'sampleId': sampleId, 'calls': calls, 'alleleDepths': alleleDepths, 'depth': depth} ORDER BY sample_index)
           AS genotypes
  FROM genotype_rows GROUP BY file_name, line_no
)
SELECT p.file_name, p.line_no, p.f[1] AS contigName, TRY_CAST(p.f[2] AS BIGINT) - 1 AS start, p.f[4] AS referenceAllele,
       CASE WHEN p.f[5] = '.' THEN []::VARCHAR[] ELSE string_split(p.f[5], ',') END AS alternateAlleles,
       TRY_CAST(p.f[6] AS DOUBLE) AS qual,
       CASE WHEN p.f[7] <> '.' THEN string_split(p.f[7], ';') END AS filters,
       false AS splitFromMultiAllelic,
       p.INFO_gnomad_3_1_1_AF,
       coalesce(n.genotypes, []) AS genotypes
FROM parsed p LEFT JOIN nested n ON n.file_name = p.file_name AND n.line_no = p.line_no
"""

SPLIT_ROWS = """
, multi AS (
  SELECT p.file_name, p.line_no, p.f, p.calls, p.ad, string_split(p.f[5], ',') AS alts,
         string_split(substr(t.af_entry, length('gnomad_3_1_1_AF') + 2), ',') AS afs
  FROM parsed p JOIN first_text t ON t.file_name = p.file_name AND t.line_no = p.line_no
  WHERE p.f[5] <> '.' AND contains(p.f[5], ',')
),
alleles AS (SELECT *, unnest(range(1, len(alts) + 1)) AS i FROM multi),
split_rows AS (
  SELECT file_name, line_no, i::INTEGER AS allele_index,
         regexp_replace(f[1], '^[Cc][Hh][Rr][^0-9XYMxym]*', '') AS chromosome,
         TRY_CAST(f[2] AS BIGINT) AS start, f[4] AS reference, alts[i] AS alternate, true AS splitFromMultiAllelic,
         CASE WHEN regexp_matches(afs[i], '""" + DECIMAL + r"""') THEN TRY_CAST(afs[i] AS DOUBLE) END AS INFO_gnomad_3_1_1_AF,
         CASE WHEN len(ad) > i THEN [ad[1], ad[i + 1]] END AS ad,
         list_transform(calls, lambda a: CASE WHEN a = -1 THEN -1 WHEN a = i THEN 1 WHEN a IS NOT NULL THEN 0 END) AS calls
  FROM alleles
),
split_fractions AS (
  SELECT *, CASE WHEN ad[1] + ad[2] <> 0 THEN ad[2]::DOUBLE / (ad[1]::DOUBLE + ad[2]::DOUBLE) END AS vaf FROM split_rows
),
split_calls AS (
  SELECT *, CASE WHEN vaf < 2e-1 THEN [0, 0] WHEN vaf <= 1e0 - 2e-1 THEN [0, 1] WHEN vaf > 1e0 - 2e-1 THEN [1, 1]
                 ELSE calls END AS adjusted_calls
  FROM split_fractions
)
"""

SPLIT_MULTIALLELIC_RECORDS_SQL = _ctes() + SPLIT_ROWS + "SELECT * FROM split_rows"

EXCLUDE_SPLIT_MULTIALLELIC_SQL = _ctes() + """
SELECT c.* FROM carriers c JOIN records r ON r.file_name = c.file_name AND r.line_no = c.line_no
WHERE NOT contains(r.f[5], ',')
"""

MULTIALLELIC_MISSED_FINDINGS_SQL = _ctes() + SPLIT_ROWS + f"""
, tested AS (
  SELECT c.file_name, c.chromosome, c.start, c.reference, c.alternate,
         bool_or((c.INFO_gnomad_3_1_1_AF IS NULL OR c.INFO_gnomad_3_1_1_AF < 1e-4)
                 AND (NOT EXISTS (SELECT 1 FROM scores s WHERE {_key_eq("s", "c")})
                      OR EXISTS (SELECT 1 FROM scores s WHERE {_key_eq("s", "c")}
                                 AND (s.PredCountRatio_D2T IS NULL OR s.PredCountRatio_D2T BETWEEN 5e-1 AND 1e0)))) AS rare_damaging,
         bool_or(EXISTS (SELECT 1 FROM clinvar_pathogenic v WHERE {_key_eq("v", "c")} AND v.VariationID IS NOT NULL)) AS in_clinvar,
         bool_or(EXISTS (SELECT 1 FROM hgmd_disease h WHERE {_key_eq("h", "c")})) AS in_hgmd
  FROM split_calls c
  WHERE adjusted_calls IS NOT NULL AND adjusted_calls <> [0, 0]
    AND EXISTS (SELECT 1 FROM canonical q WHERE {_key_eq("q", "c")})
  GROUP BY ALL
)
SELECT * FROM tested t
WHERE (rare_damaging OR in_clinvar OR in_hgmd)
  AND NOT EXISTS (SELECT 1 FROM with_both w WHERE w.flag = 1 AND w.file_name = t.file_name AND {_key_eq("w", "t")})
"""

EXPORT_REPORTED_VCF_SQL = _ctes() + """
SELECT l.file_name, l.line_no, l.value FROM lines l JOIN file_status s ON s.file_name = l.file_name AND s.status = 'valid'
WHERE starts_with(l.value, '#')
   OR EXISTS (SELECT 1 FROM with_both w WHERE w.flag = 1 AND w.file_name = l.file_name AND w.line_no = l.line_no)
"""

VARIANTS_TO_ANNOTATE_SQL = _ctes() + SPLIT_ROWS + f"""
, carried AS (
  SELECT file_name, chromosome, start, reference, alternate, adjusted_calls FROM recalled WHERE alternate IS NOT NULL
  UNION ALL
  SELECT file_name, chromosome, start, reference, alternate, adjusted_calls FROM split_calls
),
unknown AS (
  SELECT chromosome, start, reference, alternate, count(DISTINCT file_name) AS n_files FROM carried c
  WHERE list_contains(adjusted_calls, 1) AND chromosome IN (SELECT chromosome FROM annotated_chromosomes)
    AND NOT EXISTS (SELECT 1 FROM consequences q WHERE {_key_eq("q", "c")})
  GROUP BY ALL
),
spans AS (
  SELECT chromosome, symbol, min(start) AS first, max(start) AS last FROM consequences WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT u.*, coalesce((SELECT list(g.symbol ORDER BY g.symbol) FROM spans g
                      WHERE g.chromosome = u.chromosome AND u.start BETWEEN g.first AND g.last), []) AS symbols
FROM unknown u
"""


def _elements(table: str, columns: str) -> str:
    """A list of all rows of a key, sorted by their fields."""
    fields = [c.strip() for c in columns.split(",")]
    struct = ", ".join(f"'{c}': {c}" for c in fields)
    order = ", ".join(f"{c} NULLS FIRST" for c in fields)
    return f"SELECT chromosome, start, reference, alternate, list({{{struct}}} ORDER BY {order}) AS elements FROM {table} GROUP BY ALL"


VARIANT_ANNOTATION_TABLE_SQL = _ctes() + f"""
, q AS ({_elements("canonical", CONSEQUENCE_COLS)}),
s AS ({_elements("scores", SCORE_COLS)}),
v AS ({_elements("clinvar_pathogenic", "VariationID, clin_sig, conditions")}),
h AS ({_elements("hgmd_disease", "HGMDID, variant_class, phen")})
SELECT q.chromosome, q.start, q.reference, q.alternate, q.elements AS consequences, coalesce(s.elements, []) AS scores,
       coalesce(v.elements, []) AS clinvar, coalesce(h.elements, []) AS hgmd
FROM q LEFT JOIN s ON {_key_eq("s", "q")} LEFT JOIN v ON {_key_eq("v", "q")} LEFT JOIN h ON {_key_eq("h", "q")}
"""

# The genotypes of each record of a trio: the proband's re-called, the parents' as called.
TRIO_GENOTYPES = GENOTYPE_ROWS + """
, trio AS (
  SELECT r.file_name, r.line_no, r.chromosome, r.start, r.reference, r.alternate, r.adjusted_calls AS proband,
         a.calls AS parent1, b.calls AS parent2
  FROM recalled r
  JOIN file_status s ON s.file_name = r.file_name AND s.n_samples = 3
  JOIN genotype_rows a ON a.file_name = r.file_name AND a.line_no = r.line_no AND a.sample_index = 1
  JOIN genotype_rows b ON b.file_name = r.file_name AND b.line_no = r.line_no AND b.sample_index = 2
  WHERE r.alternate IS NOT NULL
)
"""

TRIO_RECESSIVE_CANDIDATES_SQL = _ctes() + TRIO_GENOTYPES + f"""
, parents AS (
  SELECT *, coalesce(list_contains(parent1, 1), false) AS has1, coalesce(list_contains(parent2, 1), false) AS has2,
         coalesce(len(parent1) > 0 AND len(list_filter(parent1, lambda x: x IS DISTINCT FROM 0)) = 0, false) AS lacks1,
         coalesce(len(parent2) > 0 AND len(list_filter(parent2, lambda x: x IS DISTINCT FROM 0)) = 0, false) AS lacks2
  FROM trio
),
inherited AS (
  SELECT file_name, chromosome, start, reference, alternate,
         bool_and(proband IS NOT DISTINCT FROM [1, 1] AND has1 AND has2) AS hom,
         bool_and(proband IS NOT DISTINCT FROM [0, 1] AND has1 AND lacks2) AS from1,
         bool_and(proband IS NOT DISTINCT FROM [0, 1] AND lacks1 AND has2) AS from2
  FROM parents GROUP BY ALL
),
pairs AS (
  SELECT DISTINCT i.file_name, w.symbol, hom, from1, from2, concat_ws(':', i.chromosome, i.start::VARCHAR, i.reference, i.alternate) AS v
  FROM inherited i JOIN with_both w ON w.flag = 1 AND w.symbol IS NOT NULL AND w.file_name = i.file_name AND {_key_eq("w", "i")}
)
SELECT file_name, symbol, coalesce(list(v ORDER BY v) FILTER (WHERE hom), []) AS homozygous_variants,
       coalesce(list(v ORDER BY v) FILTER (WHERE from1), []) AS parent1_variants,
       coalesce(list(v ORDER BY v) FILTER (WHERE from2), []) AS parent2_variants
FROM pairs GROUP BY ALL
HAVING bool_or(hom) OR (bool_or(from1) AND bool_or(from2))
"""

TRIO_MENDELIAN_ERRORS_SQL = _ctes() + TRIO_GENOTYPES + """
, checked AS (
  SELECT * FROM trio
  WHERE chromosome IN (SELECT i::VARCHAR FROM range(1, 23) t(i))
    AND (proband IN ([0, 0], [0, 1], [1, 0], [1, 1])) AND (parent1 IN ([0, 0], [0, 1], [1, 0], [1, 1]))
    AND (parent2 IN ([0, 0], [0, 1], [1, 0], [1, 1]))
),
counts AS (
  SELECT file_name, count(*) AS n_checked,
         count(*) FILTER (WHERE NOT ((list_contains(parent1, proband[1]) AND list_contains(parent2, proband[2]))
                                     OR (list_contains(parent1, proband[2]) AND list_contains(parent2, proband[1])))) AS n_errors,
         count(*) FILTER (WHERE NOT list_has_any(proband, parent1)) AS n_parent1_errors,
         count(*) FILTER (WHERE NOT list_has_any(proband, parent2)) AS n_parent2_errors
  FROM checked GROUP BY file_name
)
SELECT s.file_name, coalesce(n_checked, 0) AS n_checked, coalesce(n_errors, 0) AS n_errors,
       coalesce(n_parent1_errors, 0) AS n_parent1_errors, coalesce(n_parent2_errors, 0) AS n_parent2_errors,
       CASE WHEN n_checked > 0 THEN n_errors / n_checked END AS error_rate
FROM file_status s LEFT JOIN counts c ON c.file_name = s.file_name WHERE s.status = 'valid' AND s.n_samples = 3
"""

VCF_HEADER_DECLARATIONS_SQL = _ctes() + """
, meta AS (
  SELECT l.file_name, l.line_no, l.value, regexp_replace(l.value, '"[^"]*"', '""', 'g') AS body
  FROM lines l JOIN file_status s ON s.file_name = l.file_name AND s.status IN ('valid', 'header_only')
  WHERE starts_with(l.value, '##INFO=<') OR starts_with(l.value, '##FORMAT=<')
),
decl AS (
  SELECT file_name, line_no,
         CASE WHEN starts_with(value, '##INFO=<') THEN 'INFO' ELSE 'FORMAT' END AS section,
         CASE WHEN regexp_matches(body, '[<,]ID=') THEN regexp_extract(body, '[<,]ID=([^,>]*)', 1) END AS field_id,
         CASE WHEN regexp_matches(body, '[<,]Number=') THEN regexp_extract(body, '[<,]Number=([^,>]*)', 1) END AS number,
         CASE WHEN regexp_matches(body, '[<,]Type=') THEN regexp_extract(body, '[<,]Type=([^,>]*)', 1) END AS type
  FROM meta
)
SELECT file_name, section, field_id, number, type FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, section, field_id ORDER BY line_no) AS r FROM decl
) WHERE r = 1
"""

DE_NOVO_CANDIDATES_SQL = _ctes() + """
, trio AS (
  SELECT r.file_name, r.line_no, string_split(r.f[9], ':') AS fmt, string_split(r.f[11], ':') AS p1,
         string_split(r.f[12], ':') AS p2
  FROM records r JOIN file_status s ON s.file_name = r.file_name WHERE s.n_samples = 3
),
parents AS (
  SELECT file_name, line_no, p1[list_position(fmt, 'GT')] AS g1, p2[list_position(fmt, 'GT')] AS g2,
         TRY_CAST(p1[list_position(fmt, 'DP')] AS INTEGER) AS parent1_depth,
         TRY_CAST(p2[list_position(fmt, 'DP')] AS INTEGER) AS parent2_depth
  FROM trio
)
SELECT c.file_name, c.line_no, c.chromosome, c.start, c.reference, c.alternate, c.adjusted_calls,
       c.variant_allele_fraction, p.parent1_depth, p.parent2_depth
FROM carriers c JOIN parents p ON p.file_name = c.file_name AND p.line_no = c.line_no
WHERE c.alternate IS NOT NULL AND p.g1 IN ('0/0', '0|0') AND p.g2 IN ('0/0', '0|0')
"""

REPORT_COMPOSITION_SQL = _ctes() + """
SELECT file_name, count(*) AS n_rows,
       count(DISTINCT (chromosome, start, reference, alternate)) AS n_variants,
       count(*) FILTER (WHERE max_gnomad_topmed < 1e-4
                        AND (PredCountRatio_D2T IS NULL OR (PredCountRatio_D2T >= 5e-1 AND PredCountRatio_D2T <= 1e0)))
         AS n_rare_damaging,
       count(*) FILTER (WHERE VariationID IS NOT NULL) AS n_clinvar_rescued,
       count(*) FILTER (WHERE HGMDID IS NOT NULL) AS n_hgmd_rescued
FROM with_both WHERE flag = 1 GROUP BY file_name
"""

# Query name -> SQL stating its result.
ORACLE_SQL: dict[str, str] = {
    "validate_vcf_files": VALIDATE_VCF_FILES_SQL,
    "vcf_sample_names": VCF_SAMPLE_NAMES_SQL,
    "quarantine_vcf_lines": QUARANTINE_VCF_LINES_SQL,
    "vcf_info_frequency": VCF_INFO_FREQUENCY_SQL,
    "duplicate_vcf_records": DUPLICATE_VCF_RECORDS_SQL,
    "normalize_variants": NORMALIZE_VARIANTS_SQL,
    "normalize_contig_names": NORMALIZE_CONTIG_NAMES_SQL,
    "first_sample_fields": FIRST_SAMPLE_FIELDS_SQL,
    "variant_allele_fraction": VARIANT_ALLELE_FRACTION_SQL,
    "recall_genotypes": RECALL_GENOTYPES_SQL,
    "max_population_frequency": MAX_POPULATION_FREQUENCY_SQL,
    "carrier_calls": CARRIER_CALLS_SQL,
    "sample_label": SAMPLE_LABEL_SQL,
    "canonical_consequences": CANONICAL_CONSEQUENCES_SQL,
    "annotated_chromosomes": ANNOTATED_CHROMOSOMES_SQL,
    "damage_ratio": DAMAGE_RATIO_SQL,
    "restrict_to_chromosomes": RESTRICT_TO_CHROMOSOMES_SQL,
    "pathogenic_clinvar": PATHOGENIC_CLINVAR_SQL,
    "clinvar_primary_gene": CLINVAR_PRIMARY_GENE_SQL,
    "disease_mutations": DISEASE_MUTATIONS_SQL,
    "read_gene_panels": READ_GENE_PANELS_SQL,
    "panel_consequences": PANEL_CONSEQUENCES_SQL,
    "unmatched_panel_genes": UNMATCHED_PANEL_GENES_SQL,
    "clinvar_conflicts": CLINVAR_CONFLICTS_SQL,
    "gene_known_variant_summary": GENE_KNOWN_VARIANT_SUMMARY_SQL,
    "annotation_duplicate_keys": ANNOTATION_DUPLICATE_KEYS_SQL,
    "join_consequences": JOIN_CONSEQUENCES_SQL,
    "join_damage_scores": JOIN_DAMAGE_SCORES_SQL,
    "flag_rare_damaging": FLAG_RARE_DAMAGING_SQL,
    "join_clinvar": JOIN_CLINVAR_SQL,
    "join_hgmd": JOIN_HGMD_SQL,
    "filter_genome_wide": FILTER_GENOME_WIDE_SQL,
    "filter_genome_wide_rare_damaging": FILTER_GENOME_WIDE_RARE_DAMAGING_SQL,
    "filter_genome_wide_clinvar_only": FILTER_GENOME_WIDE_CLINVAR_ONLY_SQL,
    "filter_genome_wide_hgmd_only": FILTER_GENOME_WIDE_HGMD_ONLY_SQL,
    "filter_gene_panel": FILTER_GENE_PANEL_SQL,
    "cohort_carrier_counts": COHORT_CARRIER_COUNTS_SQL,
    "cohort_allele_frequency": COHORT_ALLELE_FREQUENCY_SQL,
    "frequency_outliers": FREQUENCY_OUTLIERS_SQL,
    "filter_latest_uploads": FILTER_LATEST_UPLOADS_SQL,
    "gene_burden_counts": GENE_BURDEN_COUNTS_SQL,
    "top_burden_genes": TOP_BURDEN_GENES_SQL,
    "recurrent_reported_variants": RECURRENT_REPORTED_VARIANTS_SQL,
    "compound_het_candidates": COMPOUND_HET_CANDIDATES_SQL,
    "impact_summary": IMPACT_SUMMARY_SQL,
    "rarest_variants_per_sample": RAREST_VARIANTS_PER_SAMPLE_SQL,
    "known_pathogenic_carriers": KNOWN_PATHOGENIC_CARRIERS_SQL,
    "most_severe_impact": MOST_SEVERE_IMPACT_SQL,
    "unannotated_calls": UNANNOTATED_CALLS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "panel_diagnostic_yield": PANEL_DIAGNOSTIC_YIELD_SQL,
    "study_report_summary": STUDY_REPORT_SUMMARY_SQL,
    "reupload_report_diff": REUPLOAD_REPORT_DIFF_SQL,
    "sample_qc_summary": SAMPLE_QC_SUMMARY_SQL,
    "decode_genotypes": DECODE_GENOTYPES_SQL,
    "parse_vcf_records": PARSE_VCF_RECORDS_SQL,
    "split_multiallelic_records": SPLIT_MULTIALLELIC_RECORDS_SQL,
    "vcf_header_declarations": VCF_HEADER_DECLARATIONS_SQL,
    "de_novo_candidates": DE_NOVO_CANDIDATES_SQL,
    "report_composition": REPORT_COMPOSITION_SQL,
    "exclude_split_multiallelic": EXCLUDE_SPLIT_MULTIALLELIC_SQL,
    "multiallelic_missed_findings": MULTIALLELIC_MISSED_FINDINGS_SQL,
    "variants_to_annotate": VARIANTS_TO_ANNOTATE_SQL,
    "export_reported_vcf": EXPORT_REPORTED_VCF_SQL,
    "variant_annotation_table": VARIANT_ANNOTATION_TABLE_SQL,
    "trio_recessive_candidates": TRIO_RECESSIVE_CANDIDATES_SQL,
    "trio_mendelian_errors": TRIO_MENDELIAN_ERRORS_SQL,
}
