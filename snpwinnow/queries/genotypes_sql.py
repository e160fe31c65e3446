"""DuckDB SQL for the genotype queries, computed per call and per variant pair to favor clarity over speed."""

CALL_CTES = """
entries AS (
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY line_no) - 1 AS ordinal,
           row_number() OVER (PARTITION BY variant_id ORDER BY shard, line_no) = 1
           AND variant_id IS NOT NULL AS is_first
    FROM (SELECT DISTINCT * FROM map_lines)),
measured AS (SELECT variant_id, shard, ordinal, chrom, pos FROM entries WHERE is_first),
tokenized AS (
    SELECT shard, line_no, sample_id, typed_at,
           list_filter(string_split(coalesce(alleles, ''), ' '), lambda t: t != '') AS tokens,
           len(tokens) AS n_tokens,
           (SELECT 2 * count(*) FROM entries WHERE entries.shard = ped.shard) AS n_expected
    FROM (SELECT DISTINCT * FROM ped_lines) AS ped),
statuses AS (
    SELECT *, CASE WHEN n_expected = 0 THEN 'no_map' WHEN n_tokens < n_expected THEN 'short'
                   WHEN n_tokens > n_expected THEN 'long'
                   WHEN line_no < max(if(n_tokens = n_expected, line_no, NULL)) OVER (PARTITION BY shard, sample_id)
                       THEN 'superseded'
                   ELSE 'current' END AS status
    FROM tokenized),
sound_calls AS (
    SELECT shard, line_no, sample_id, status, unnest(range(n_tokens // 2)) AS ordinal,
           unnest(tokens[1:-1:2]) AS a1, unnest(tokens[2:-1:2]) AS a2
    FROM statuses WHERE status IN ('current', 'superseded')),
calls AS (
    SELECT variant_id, sample_id, shard, line_no, a1, a2
    FROM sound_calls JOIN measured USING (shard, ordinal) WHERE status = 'current'),
presence AS (SELECT shard, sample_id, line_no FROM statuses WHERE status = 'current'),
cohort AS (SELECT DISTINCT sample_id FROM presence),
attendance AS (
    SELECT shard, sample_id, line_no IS NOT NULL AS present,
           bool_and(present) OVER (PARTITION BY sample_id ORDER BY shard DESC) AS present_onwards
    FROM (FROM (SELECT DISTINCT shard FROM presence), cohort) LEFT JOIN presence USING (shard, sample_id)),
counted AS (
    SELECT variant_id, shard, ordinal, min(alt_allele) AS allele, count(DISTINCT alt_allele)::INT AS n_alts
    FROM measured JOIN snp_catalog USING (variant_id) WHERE alt_allele IS NOT NULL GROUP BY ALL),
dosages AS (
    SELECT variant_id, sample_id, calls.shard, line_no,
           CASE WHEN a1 = allele THEN 2 WHEN a2 = allele THEN 1 ELSE 0 END AS ordered,
           if('0' IN (a1, a2), NULL, (a1 = allele)::INT + (a2 = allele)::INT) AS additive
    FROM calls JOIN counted USING (variant_id)),
left_merged AS (
    SELECT variant_id, sample_id, if(present_onwards, ordered, NULL) AS dosage
    FROM (SELECT DISTINCT variant_id, shard FROM dosages) JOIN attendance USING (shard)
    LEFT JOIN dosages USING (variant_id, sample_id)
    WHERE sample_id IN (SELECT sample_id FROM attendance WHERE present_onwards)),
complete_calls AS (SELECT * FROM calls WHERE '0' NOT IN (a1, a2)),
allele_copies AS (
    SELECT variant_id, allele, count(*) AS copies
    FROM (SELECT variant_id, unnest([a1, a2]) AS allele FROM complete_calls) GROUP BY ALL),
frequencies AS (
    SELECT variant_id, alleles[1] AS major, alleles[2] AS minor,
           coalesce(copies[2], 0) / nullif(2 * n_called, 0) AS maf,
           coalesce(len(alleles), 0)::INT AS n_alleles, n_called, n_missing
    FROM (SELECT variant_id, count(*) FILTER ('0' NOT IN (a1, a2)) AS n_called,
                 count(*) FILTER ('0' IN (a1, a2)) AS n_missing FROM calls GROUP BY ALL)
    LEFT JOIN (SELECT variant_id, list(allele ORDER BY copies DESC, allele DESC) AS alleles,
                      list(copies ORDER BY copies DESC) AS copies
               FROM allele_copies GROUP BY ALL) USING (variant_id))"""

BLOCK_CTES = f"""{CALL_CTES},
eligible AS (
    SELECT variant_id, chrom, pos, minor, row_number() OVER (ORDER BY chrom, pos, variant_id) AS place
    FROM measured JOIN frequencies USING (variant_id) WHERE pos > 0 AND n_alleles = 2 AND maf >= 0.05),
minor_dosages AS MATERIALIZED (
    SELECT place, (a1 = minor)::INT + (a2 = minor)::INT AS dosage, list(sample_id) AS samples
    FROM complete_calls JOIN eligible USING (variant_id) GROUP BY ALL),
nearby AS MATERIALIZED (
    SELECT a.variant_id AS v1, b.variant_id AS v2, a.chrom, b.pos - a.pos AS distance, a.place AS i, b.place AS j
    FROM eligible a JOIN eligible b ON a.chrom = b.chrom AND a.place < b.place AND b.pos <= a.pos + 200000),
joint AS (
    SELECT i, j, sum(m)::BIGINT AS n, map(list(3 * x + y), list(m)) AS cells,
           sum(m * x) / nullif(2 * n, 0) AS p, sum(m * y) / nullif(2 * n, 0) AS q,
           n * sum(m * x * y) - sum(m * x) * sum(m * y) AS covariance,
           (n * sum(m * x * x) - sum(m * x) ^ 2) * (n * sum(m * y * y) - sum(m * y) ^ 2) AS variances
    FROM (SELECT i, j, a.dosage AS x, b.dosage AS y, len(list_intersect(a.samples, b.samples)) AS m
          FROM nearby JOIN minor_dosages a ON a.place = i JOIN minor_dosages b ON b.place = j)
    GROUP BY i, j),
pairs AS (
    SELECT nearby.*, coalesce(n, 0) AS n, p, q, covariance, covariance ^ 2 / nullif(variances, 0) AS r2,
           list_transform(range(9), lambda cell: coalesce(cells[cell::INT], 0)::BIGINT) AS c
    FROM nearby LEFT JOIN joint USING (i, j)),
likelihoods AS (
    SELECT i, j, d,
           d / 100 * if(covariance >= 0, least(p * (1 - q), (1 - p) * q), -least(p * q, (1 - p) * (1 - q))) AS shift,
           greatest(p * q + shift, 1e-10) AS h11, greatest(p * (1 - q) - shift, 1e-10) AS h10,
           greatest((1 - p) * q - shift, 1e-10) AS h01, greatest((1 - p) * (1 - q) + shift, 1e-10) AS h00,
           c[1] * ln(h00 * h00) + c[2] * ln(2 * h00 * h01) + c[3] * ln(h01 * h01)
           + c[4] * ln(2 * h00 * h10) + c[5] * ln(2 * h00 * h11 + 2 * h01 * h10) + c[6] * ln(2 * h01 * h11)
           + c[7] * ln(h10 * h10) + c[8] * ln(2 * h10 * h11) + c[9] * ln(h11 * h11) AS log_likelihood
    FROM pairs, range(101) AS grid(d) WHERE p > 0 AND p < 1 AND q > 0 AND q < 1),
bounds AS (
    SELECT i, j, min(d) FILTER (reached >= 0.05)::INT AS ci_low, min(d) FILTER (reached >= 0.95)::INT AS ci_high
    FROM (SELECT i, j, d, sum(l) OVER (PARTITION BY i, j ORDER BY d) / sum(l) OVER (PARTITION BY i, j) AS reached
          FROM (SELECT i, j, d, exp(log_likelihood - max(log_likelihood) OVER (PARTITION BY i, j)) AS l
                FROM likelihoods))
    GROUP BY i, j),
linkage AS (
    SELECT *, CASE WHEN ci_low >= 70 AND ci_high >= 98 THEN 'strong' WHEN ci_high < 90 THEN 'recombinant'
                   ELSE 'uninformative' END AS ld_class
    FROM nearby JOIN bounds USING (i, j)),
candidates AS (
    SELECT span.i, span.j, row_number() OVER (ORDER BY span.distance DESC, span.i, span.j DESC) AS turn
    FROM linkage span JOIN linkage pair ON pair.i BETWEEN span.i AND span.j AND pair.j <= span.j
    WHERE span.ld_class = 'strong' GROUP BY span.i, span.j, span.distance
    HAVING 100 * count(*) FILTER (pair.ld_class = 'strong') >= 95 * count(*) FILTER (pair.ld_class != 'uninformative')),
choosing(i, j, turn, taken) AS (
    SELECT i, j, turn, false FROM candidates
    UNION ALL
    (WITH remaining AS (
        SELECT * FROM choosing a WHERE NOT EXISTS (FROM choosing b WHERE b.taken AND a.i <= b.j AND b.i <= a.j))
     SELECT i, j, turn, NOT EXISTS (FROM remaining b WHERE b.turn < a.turn AND a.i <= b.j AND b.i <= a.j)
     FROM remaining a)),
members AS (
    SELECT eligible.*, first(variant_id) OVER (PARTITION BY i ORDER BY place) AS tag
    FROM choosing JOIN eligible ON place BETWEEN i AND j WHERE taken),
blocks AS (
    SELECT tag, chrom, min(pos) AS bp1, max(pos) AS bp2, (bp2 - bp1 + 1) / 1000 AS kb, count(*)::INT AS n_variants,
           string_agg(variant_id, '|' ORDER BY place) AS variant_ids
    FROM members GROUP BY tag, chrom)"""

MAP_ENTRIES = f"WITH {CALL_CTES} SELECT shard, ordinal, chrom, variant_id, cm, pos, is_first FROM entries"

CALLS = f"WITH {CALL_CTES} SELECT variant_id, sample_id, shard, a1, a2 FROM calls"

LINE_STATUSES = f"WITH {CALL_CTES} SELECT shard, line_no, sample_id, n_tokens, n_expected, status FROM statuses"

SAMPLE_GAPS = f"""WITH {CALL_CTES}
SELECT sample_id, count(*) FILTER (present) AS n_present, count(*) FILTER (NOT present) AS n_absent,
       max(shard) FILTER (NOT present) AS last_absent_shard,
       count(*) FILTER (present AND NOT present_onwards) AS n_lost, bool_or(present_onwards) AS kept
FROM attendance GROUP BY sample_id"""

REPEAT_CONCORDANCE = f"""WITH {CALL_CTES}
SELECT sample_id, count(DISTINCT (shard, line_no)) AS n_repeats, count(*) FILTER (compared) AS n_compared,
       count(*) FILTER (compared AND differs) AS n_discordant, n_discordant / nullif(n_compared, 0) AS discordance
FROM (SELECT sample_id, shard, a.line_no, '0' NOT IN (a.a1, a.a2, b.a1, b.a2) AS compared,
             list_sort([a.a1, a.a2]) != list_sort([b.a1, b.a2]) AS differs
      FROM sound_calls a JOIN sound_calls b USING (shard, sample_id, ordinal)
      WHERE a.status = 'superseded' AND b.status = 'current')
GROUP BY sample_id"""

CATALOG_AUDIT = f"""WITH {CALL_CTES}
SELECT variant_id, m.chrom, pos,
       count(DISTINCT (c.chrom, start_pos)) FILTER (start_pos IS NOT NULL)::INT AS n_sites,
       count(DISTINCT alt_allele)::INT AS n_alts,
       CASE WHEN n_sites = 0 THEN 'unknown' WHEN pos <= 0 THEN 'unplaced'
            WHEN NOT bool_or(start_pos = pos AND c.chrom = 'chr' || m.chrom) THEN 'moved'
            WHEN variant_id IN (
                SELECT variant_id FROM (SELECT DISTINCT variant_id, unnest([a1, a2]) AS token FROM calls) seen
                WHERE token != '0' AND NOT EXISTS (
                    FROM snp_catalog k WHERE k.variant_id = seen.variant_id AND token IN (k.ref_allele, k.alt_allele)))
                THEN 'allele_mismatch'
            ELSE 'ok' END AS status
FROM measured m LEFT JOIN snp_catalog c USING (variant_id) GROUP BY variant_id, m.chrom, pos"""

COUNTED_ALLELES = f"WITH {CALL_CTES} SELECT * FROM counted"

ORDERED_DOSAGES = (
    f"WITH {CALL_CTES} SELECT variant_id, sample_id, ordered AS dosage FROM dosages"
)

ADDITIVE_DOSAGES = (
    f"WITH {CALL_CTES} SELECT variant_id, sample_id, additive AS dosage FROM dosages"
)

CODING_AUDIT = f"""WITH {CALL_CTES}
SELECT variant_id, count(*) AS n_calls, count(*) FILTER (additive IS NULL) AS n_hidden,
       count(*) FILTER (additive != ordered) AS n_inflated, allele = minor AS counted_is_minor
FROM dosages JOIN counted USING (variant_id) JOIN frequencies USING (variant_id) GROUP BY ALL"""

LEFT_MERGED_DOSAGES = f"WITH {CALL_CTES} SELECT * FROM left_merged"

FULL_MATRIX_ROWS = f"""WITH {CALL_CTES}
SELECT variant_id, string_agg(coalesce(additive::VARCHAR, ''), chr(9) ORDER BY sample_id) AS cells,
       count(*)::INT AS n_samples, count(*) FILTER (additive IS NULL)::INT AS n_missing
FROM (SELECT * FROM (SELECT DISTINCT variant_id FROM dosages), cohort) LEFT JOIN dosages USING (variant_id, sample_id)
GROUP BY variant_id"""

ALLELE_FREQUENCIES = f"WITH {CALL_CTES} SELECT * FROM frequencies"

PAIR_COUNTS = f"""WITH RECURSIVE {BLOCK_CTES}
SELECT v1, v2, chrom, distance, n, array_to_string(c, ',') AS counts, r2 FROM pairs"""

D_PRIME_BOUNDS = (
    f"WITH RECURSIVE {BLOCK_CTES} SELECT v1, v2, ci_low, ci_high, ld_class FROM linkage"
)

HAPLOTYPE_BLOCKS = f"WITH RECURSIVE {BLOCK_CTES} SELECT * FROM blocks"

TAG_ASSIGNMENTS = f"""WITH RECURSIVE {BLOCK_CTES}
SELECT variant_id, tag, CASE WHEN tag = variant_id THEN 'tag' WHEN tag IS NOT NULL THEN 'member'
                             WHEN variant_id IN (SELECT variant_id FROM eligible) THEN 'outside'
                             ELSE 'ineligible' END AS status
FROM measured LEFT JOIN members USING (variant_id)"""
