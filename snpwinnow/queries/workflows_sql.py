"""DuckDB SQL equivalents of the variant filtering workflow's outputs."""

from snpwinnow.queries.annotation_sql import ANNOTATION_CTES
from snpwinnow.queries.genotypes_sql import BLOCK_CTES, CALL_CTES
from snpwinnow.queries.network_sql import KEYWORD_WALK_CTES

WORKFLOW_CTES = f"""{BLOCK_CTES}, {ANNOTATION_CTES},
annotation_lines AS (SELECT region, gene, resolved.* FROM resolved JOIN annotated USING (variant_id, chrom, start_pos)),
tag_lines AS (SELECT * FROM annotation_lines WHERE variant_id IN (SELECT tag FROM blocks)),
exonic_tags AS (SELECT * FROM tag_lines WHERE starts_with(region, 'exonic')),
selected_tags AS (SELECT variant_id FROM exonic_tags JOIN listed USING (gene)),
tag_cells AS (SELECT * FROM left_merged SEMI JOIN selected_tags USING (variant_id))"""

GENE_LIST = f"""WITH {ANNOTATION_CTES}
SELECT DISTINCT chrom AS chromosome_name, gene AS external_gene_name FROM keyword_genes WHERE keyword = 'immune'"""

TAG_ANNOTATIONS = f"WITH RECURSIVE {WORKFLOW_CTES} SELECT * FROM tag_lines"

EXONIC_MATRIX_CELLS = f"""WITH RECURSIVE {WORKFLOW_CTES}
SELECT * FROM left_merged WHERE variant_id IN (
    SELECT variant_id FROM annotation_lines JOIN listed USING (gene) WHERE starts_with(region, 'exonic'))"""

TAG_MATRIX_CELLS = f"WITH RECURSIVE {WORKFLOW_CTES} SELECT * FROM tag_cells"

TAG_MATRIX_SUMMARY = f"""WITH RECURSIVE {WORKFLOW_CTES}
SELECT variant_id, count(*) AS n_samples, count(*) - count(dosage) AS n_missing,
       coalesce(sum(dosage), 0)::BIGINT AS dosage_sum
FROM tag_cells GROUP BY variant_id"""

KEYWORD_MATRIX_CELLS = f"""WITH {CALL_CTES}, {ANNOTATION_CTES}
SELECT keyword, variant_id, sample_id, additive AS dosage
FROM (SELECT * FROM (SELECT DISTINCT keyword, variant_id FROM exonic_genes JOIN keyword_genes USING (gene)), cohort)
LEFT JOIN dosages USING (variant_id, sample_id) WHERE variant_id IN (SELECT variant_id FROM dosages)"""

EXPANDED_MATRIX_CELLS = f"""WITH RECURSIVE {CALL_CTES}, {KEYWORD_WALK_CTES},
wider AS (
    SELECT gene FROM listed
    UNION ALL (SELECT gene FROM gene_scores WHERE score > 0 AND NOT is_start ORDER BY rounded DESC, gene LIMIT 20))
SELECT variant_id, sample_id, additive AS dosage, variant_id NOT IN (SELECT variant_id FROM selected) AS added
FROM dosages WHERE variant_id IN (SELECT variant_id FROM exonic_genes JOIN wider USING (gene))"""

FILTER_FUNNEL = f"""WITH RECURSIVE {WORKFLOW_CTES}
SELECT *, n_variants * (n_variants - 1) // 2 AS n_pairs, 0.05e0 / nullif(n_pairs, 0) AS p_threshold
FROM (SELECT 1 AS stage_no, 'measured' AS stage, count(*) AS n_variants FROM measured
      UNION ALL SELECT 2, 'resolved', count(DISTINCT variant_id) FROM resolved
      UNION ALL SELECT 3, 'tagged', count(DISTINCT variant_id) FROM tag_lines
      UNION ALL SELECT 4, 'exonic', count(DISTINCT variant_id) FROM exonic_tags
      UNION ALL SELECT 5, 'selected', count(DISTINCT variant_id) FROM selected_tags)"""

CASE_STATUS = f"""WITH {CALL_CTES}
SELECT sample_id, max(phenotype)::INT - 1 AS y
FROM ped_lines SEMI JOIN (SELECT shard, line_no FROM statuses WHERE status = 'current') USING (shard, line_no)
WHERE phenotype IN ('1', '2') GROUP BY sample_id HAVING count(DISTINCT phenotype) = 1"""
