"""DuckDB SQL for the expected final state of the incremental tables, computed over the full input."""

from snpwinnow.queries.annotation_sql import ANNOTATION_CTES
from snpwinnow.queries.genotypes_sql import CALL_CTES

_LINE_CTES = f"""{CALL_CTES},
line_totals AS (
    SELECT shard, line_no, count(*) AS n_calls, count(*) FILTER ('0' IN (a1, a2)) AS n_missing
    FROM sound_calls GROUP BY ALL)"""

STORED_LINES = f"""WITH {_LINE_CTES}
SELECT shard, sample_id, line_no,
       CASE WHEN early THEN 'kept' WHEN bool_or(early) OVER (PARTITION BY shard, sample_id) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       n_missing
FROM (SELECT *, typed_at < TIMESTAMPTZ '2025-02-10 00:00:00+00' AS early FROM statuses)
JOIN line_totals USING (shard, line_no) QUALIFY status = 'current'"""

RELEASE_CHANGES = f"""WITH {ANNOTATION_CTES},
catalog_entries AS (
    SELECT variant_id, is_final, min(alt_allele) AS allele, count(DISTINCT (chrom, start_pos))::INT AS n_sites,
           bool_or(starts_with(region, 'exonic')) AS exonic
    FROM snp_catalog JOIN annotated USING (variant_id, chrom, start_pos), unnest([false, true]) AS versions(is_final)
    WHERE is_final OR build < 138 GROUP BY ALL)
SELECT b.variant_id, b.allele, b.n_sites, b.exonic,
       CASE WHEN a.variant_id IS NULL THEN 'inserted'
            WHEN a.allele IS DISTINCT FROM b.allele OR a.n_sites != b.n_sites OR a.exonic != b.exonic THEN 'updated'
            ELSE 'kept' END AS outcome
FROM catalog_entries b LEFT JOIN catalog_entries a ON a.variant_id = b.variant_id AND NOT a.is_final
WHERE b.is_final AND b.variant_id IN (SELECT variant_id FROM snp_catalog WHERE build >= 138)"""

SELECTED_DOSAGES = f"""WITH {CALL_CTES}, {ANNOTATION_CTES}
SELECT variant_id, sample_id, additive AS dosage, line_no FROM dosages SEMI JOIN selected USING (variant_id)"""

ALLELE_COPIES = f"""WITH {CALL_CTES}
SELECT *, copies / sum(copies) OVER (PARTITION BY variant_id) AS frequency FROM allele_copies"""

DAILY_INTAKE = f"""WITH {_LINE_CTES}
SELECT make_timestamp(epoch_us(typed_at))::DATE AS typed_on, count(*) AS n_lines,
       count(*) - count(n_calls) AS n_unsound,
       coalesce(sum(n_calls), 0)::BIGINT AS n_calls, coalesce(sum(n_missing), 0)::BIGINT AS n_missing
FROM statuses LEFT JOIN line_totals USING (shard, line_no) WHERE typed_at IS NOT NULL GROUP BY typed_on"""

NODE_DEGREES = """
SELECT layer, node, count(DISTINCT nullif(other, node)) AS degree
FROM (SELECT layer, unnest([src, dst]) AS node, unnest([dst, src]) AS other FROM network_edges)
WHERE layer IN ('ppi', 'pathway', 'coexpression', 'disease') GROUP BY ALL"""
