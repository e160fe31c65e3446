"""DuckDB SQL equivalents of the study queries. LASSO and random forests have no unique result and are omitted."""

_STUDY_FILE_CTE_TEMPLATE = """
{name}_rows AS (
    SELECT study_id, line_no, string_split(line_text, chr(9)) AS fields,
           line_no = min(line_no) OVER (PARTITION BY study_id) AS is_header
    FROM (SELECT DISTINCT * FROM {name}_lines)),
{name}_headers AS (SELECT study_id, fields[2:] AS ids FROM {name}_rows WHERE is_header),
{name}_columns AS (
    SELECT study_id, sample_id, min(place) AS place
    FROM (SELECT study_id, unnest(ids) AS sample_id, generate_subscripts(ids, 1) AS place FROM {name}_headers)
    GROUP BY ALL),
{name}_kept AS (
    SELECT study_id, fields[1] AS label, arg_min(fields[2:], line_no) AS cells,
           (row_number() OVER (PARTITION BY study_id ORDER BY min(line_no)) - 1)::INT AS idx
    FROM {name}_rows JOIN {name}_headers USING (study_id)
    WHERE NOT is_header AND len(fields) = len(ids) + 1 GROUP BY study_id, label),
{name}_cells AS (
    SELECT study_id, label, sample_id, idx, cell
    FROM (SELECT study_id, label, idx, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM {name}_kept)
    JOIN {name}_columns USING (study_id, place))"""

STUDY_CTES = f"""{_STUDY_FILE_CTE_TEMPLATE.format(name="matrix")}, {_STUDY_FILE_CTE_TEMPLATE.format(name="phenotype")},
dosages AS (
    SELECT study_id, label AS variant_id, sample_id, idx,
           if(cell IN ('0', '1', '2', '0.0', '1.0', '2.0'), cell[1]::INT, NULL) AS dosage
    FROM matrix_cells),
phenotypes AS (
    SELECT study_id, label AS trait_id, sample_id,
           if(regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS y
    FROM phenotype_cells),
features AS (
    SELECT study_id, sample_id, list(value ORDER BY idx) AS features
    FROM (SELECT *, coalesce(dosage, avg(dosage) OVER (PARTITION BY study_id, idx), 0) AS value FROM dosages)
    GROUP BY ALL),
vectors AS (
    SELECT study_id, trait_id, sample_id, y, features FROM phenotypes JOIN features USING (study_id, sample_id)
    WHERE y IS NOT NULL),
fits AS (
    SELECT study_id, trait_id, count(*) AS n, count(DISTINCT y) <= 10 AS discrete, stddev_samp(y) AS deviation
    FROM vectors GROUP BY ALL),
differences AS (
    SELECT study_id, a.sample_id AS anchor, b.sample_id AS other,
           list_filter(range(len(a.features)), lambda i: a.features[i + 1] != b.features[i + 1]) AS differing
    FROM features a JOIN features b USING (study_id) WHERE anchor != other),
nearest AS (
    SELECT d.study_id, a.trait_id, anchor, other, if(discrete, a.y = b.y, abs(a.y - b.y) < deviation) AS hit
    FROM differences d
    JOIN vectors a ON a.study_id = d.study_id AND a.sample_id = anchor
    JOIN vectors b ON b.study_id = d.study_id AND b.sample_id = other AND b.trait_id = a.trait_id
    JOIN fits f ON f.study_id = d.study_id AND f.trait_id = a.trait_id
    QUALIFY row_number() OVER (PARTITION BY d.study_id, a.trait_id, anchor, hit ORDER BY len(differing), other) <= 100),
votes AS (
    SELECT study_id, trait_id, idx, fsum(vote) AS total
    FROM (SELECT study_id, trait_id, vote, unnest(differing) AS idx
          FROM (SELECT *, if(hit, -1, 1) / count(*) OVER (PARTITION BY study_id, trait_id, anchor, hit) AS vote
                FROM nearest)
          JOIN differences USING (study_id, anchor, other))
    GROUP BY ALL),
scores AS (
    SELECT study_id, trait_id, idx, variant_id, round(coalesce(total, 0) / n, 14) AS score,
           avg(abs(score)) OVER (PARTITION BY study_id, trait_id) AS cutoff, abs(score) > cutoff + 1e-15 AS selected,
           CASE WHEN variant_id IN ('snp156', 'snp615') THEN 'additive'
                WHEN variant_id IN ('snp420', 'snp583') THEN 'epistatic' ELSE 'false' END AS outcome
    FROM fits JOIN (SELECT DISTINCT study_id, idx, variant_id FROM dosages) USING (study_id)
    LEFT JOIN votes USING (study_id, trait_id, idx)),
rates AS (
    SELECT study_id, trait_id, count(*) FILTER (selected)::INT AS n_selected,
           count(*) FILTER (selected AND outcome = 'additive') / 2 AS tpr_add,
           count(*) FILTER (selected AND outcome = 'epistatic') / 2 AS tpr_epi,
           count(*) FILTER (selected AND outcome = 'false') / greatest(n_selected, 1) AS fpr
    FROM scores GROUP BY study_id, trait_id)"""

MATRIX_CELLS = f"WITH {STUDY_CTES} SELECT * FROM dosages"

PHENOTYPE_CELLS = f"WITH {STUDY_CTES} SELECT * FROM phenotypes"

STUDY_SHAPES = f"""WITH {STUDY_CTES}
SELECT study_id,
       (SELECT count(*) FROM matrix_kept WHERE study_id = s.study_id)::INT AS n_variants,
       (SELECT count(*) FROM phenotype_kept WHERE study_id = s.study_id)::INT AS n_traits,
       (n_lines - (SELECT count(*) FROM (FROM matrix_kept UNION ALL FROM phenotype_kept)
                   WHERE study_id = s.study_id))::INT AS n_dropped,
       (SELECT count(*) FROM matrix_columns WHERE study_id = s.study_id)::INT AS n_samples,
       (SELECT count(*) FROM phenotype_columns WHERE study_id = s.study_id)::INT AS n_phenotyped,
       (SELECT count(*) FROM matrix_columns JOIN phenotype_columns USING (study_id, sample_id)
        WHERE study_id = s.study_id)::INT AS n_shared,
       study_id IN (SELECT study_id FROM matrix_headers JOIN phenotype_headers USING (study_id, ids)) AS same_order
FROM (SELECT study_id, count(*) FILTER (NOT is_header) AS n_lines
      FROM (FROM matrix_rows UNION ALL FROM phenotype_rows) GROUP BY study_id) s"""

SAMPLE_VECTORS = f"WITH {STUDY_CTES} SELECT * FROM vectors"

SAMPLE_TABLE = f"""WITH {STUDY_CTES}
SELECT study_id, sample_id,
       max(dosage) FILTER (variant_id = 'snp156') AS snp156, max(dosage) FILTER (variant_id = 'snp420') AS snp420,
       max(dosage) FILTER (variant_id = 'snp583') AS snp583, max(dosage) FILTER (variant_id = 'snp615') AS snp615
FROM dosages GROUP BY ALL"""

SCALED_DOSAGES = f"""WITH {STUDY_CTES}
SELECT study_id, variant_id, sample_id,
       dosage / nullif(sqrt(sum(dosage * dosage) OVER (PARTITION BY study_id, variant_id)), 0) AS scaled
FROM dosages"""

RELIEFF_SCORES = (
    f"WITH {STUDY_CTES} SELECT study_id, trait_id, variant_id, score FROM scores"
)

SCORES_ABOVE_MEAN = f"""WITH {STUDY_CTES}
SELECT study_id, trait_id, variant_id, score, cutoff, outcome FROM scores WHERE selected"""

SCORES_ABOVE_THRESHOLD = f"""WITH {STUDY_CTES}
SELECT study_id, trait_id, variant_id, idx, score, score > 0.08 AS above_high FROM scores WHERE score > 0.07"""

SCORES_AT_POSITIONS = f"""WITH {STUDY_CTES}
SELECT study_id, trait_id, idx, variant_id, score FROM scores WHERE idx IN (0, 27, 63, 105, 278, 434, 590)"""

SCORE_SUMMARIES = f"""WITH {STUDY_CTES}
SELECT study_id, trait_id, count(*) AS n, avg(size) AS mean_score, stddev_samp(size) AS std_score,
       min(size) AS min_score, quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.5) AS q2,
       quantile_cont(size, 0.75) AS q3, max(size) AS max_score
FROM (SELECT *, abs(score) AS size FROM scores) GROUP BY ALL"""

FIT_METRICS = f"WITH {STUDY_CTES} SELECT * FROM rates"

STUDY_METRICS = f"""WITH {STUDY_CTES}
SELECT study_id, count(*)::INT AS n_traits, avg(tpr_add) AS tpr_add, avg(tpr_epi) AS tpr_epi, avg(fpr) AS fpr
FROM rates GROUP BY study_id"""

SELECTION_FREQUENCIES = f"""WITH {STUDY_CTES}
SELECT *, rank() OVER (ORDER BY selected_share DESC) AS variant_rank
FROM (SELECT variant_id, count(*) AS n_fits, count(*) FILTER (selected) AS n_selected,
             count(DISTINCT study_id) FILTER (selected) AS n_studies, n_selected / n_fits AS selected_share,
             avg(score) AS mean_score
      FROM scores GROUP BY variant_id)"""
