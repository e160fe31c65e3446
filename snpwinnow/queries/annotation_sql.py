"""DuckDB SQL reference implementations of the annotation queries."""

from snpwinnow.operators.annotation.consequences import AMINO_ACIDS, BASES
from snpwinnow.queries.genotypes_sql import BLOCK_CTES

ANNOTATION_CTES = """
resolved AS (
    SELECT DISTINCT chrom, start_pos, end_pos, ref_allele, alt_allele, variant_id FROM snp_catalog
    WHERE alt_allele IS NOT NULL AND variant_id IN (SELECT variant_id FROM map_lines)),
sites AS (SELECT DISTINCT variant_id, chrom, start_pos FROM snp_catalog),
meetings AS (
    SELECT *, start_pos AS p,
           len(list_filter(exons, lambda e: e.exon_start < start_pos AND start_pos <= e.exon_end)) > 0 AS in_exon,
           len(list_filter(exons, lambda e: e.exon_start - 2 < start_pos AND start_pos <= e.exon_end + 2)) > 0 AS beside
    FROM sites JOIN transcripts USING (chrom) WHERE tx_start - 1000 < start_pos AND start_pos <= tx_end + 1000),
regions AS (
    SELECT DISTINCT variant_id, chrom, start_pos, gene, transcript_id,
           CASE WHEN p <= tx_start OR p > tx_end THEN if((p <= tx_start) != (strand = '-'), 'upstream', 'downstream')
                WHEN cds_start >= cds_end
                    THEN CASE WHEN in_exon THEN 'ncRNA_exonic' WHEN beside THEN 'ncRNA_splicing'
                              ELSE 'ncRNA_intronic' END
                WHEN in_exon AND cds_start < p AND p <= cds_end THEN 'exonic'
                WHEN in_exon THEN if((p <= cds_start) != (strand = '-'), 'UTR5', 'UTR3')
                WHEN beside THEN 'splicing' ELSE 'intronic' END AS region
    FROM meetings),
precedence(region, tier, turn) AS (
    VALUES ('exonic', 1, 1), ('splicing', 1, 2), ('ncRNA_exonic', 2, 1), ('ncRNA_splicing', 2, 2),
           ('ncRNA_intronic', 3, 1), ('UTR5', 4, 1), ('UTR3', 4, 2), ('intronic', 5, 1),
           ('upstream', 6, 1), ('downstream', 6, 2)),
genic AS (
    SELECT variant_id, chrom, start_pos,
           concat_ws(';', min(region) FILTER (turn = 1), min(region) FILTER (turn = 2)) AS region,
           string_agg(DISTINCT gene, ',' ORDER BY gene) AS gene
    FROM (SELECT * FROM regions JOIN precedence USING (region)
          QUALIFY tier = min(tier) OVER (PARTITION BY variant_id, chrom, start_pos))
    GROUP BY ALL),
annotated AS (
    SELECT * FROM genic
    UNION ALL
    SELECT s.*, 'intergenic', coalesce(l.gene, 'NONE') || ',' || coalesce(r.gene, 'NONE')
    FROM (SELECT * FROM sites ANTI JOIN genic USING (variant_id, chrom, start_pos)) s
    ASOF LEFT JOIN (SELECT chrom, tx_end, min(gene) AS gene FROM transcripts GROUP BY ALL) l
        ON s.chrom = l.chrom AND s.start_pos > l.tx_end
    ASOF LEFT JOIN (SELECT chrom, tx_start, min(gene) AS gene FROM transcripts GROUP BY ALL) r
        ON s.chrom = r.chrom AND s.start_pos < r.tx_start),
named_genes AS (SELECT * EXCLUDE (gene), gene AS field, unnest(string_split(gene, ',')) AS gene FROM genic),
variant_genes AS (
    SELECT variant_id, gene, bool_or(starts_with(region, 'exonic')) AS exonic,
           count(DISTINCT (chrom, start_pos))::INT AS n_sites
    FROM named_genes WHERE variant_id IN (SELECT variant_id FROM map_lines) GROUP BY ALL),
term_texts AS (
    SELECT term_id, term_label, turn,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM (SELECT term_id, term_label, 1 AS turn, term_label AS text FROM ontology_terms
          UNION ALL SELECT term_id, term_label, 2, description FROM ontology_terms
          UNION ALL SELECT term_id, term_label, 3, unnest(synonyms) FROM ontology_terms)),
matches AS (
    SELECT keyword, term_id, term_label, ['label', 'description', 'synonym'][min(turn)] AS matched_in
    FROM term_texts, unnest(['immune', 'lipid', 'synapse', 'DNA repair']) AS asked(keyword)
    WHERE contains(text, lower(keyword)) GROUP BY ALL),
keyword_genes AS (SELECT keyword, term_id, chrom, gene FROM matches JOIN gene_terms USING (term_id) WHERE gene != ''),
listed AS (SELECT DISTINCT gene FROM keyword_genes WHERE keyword = 'immune'),
exonic_genes AS (
    SELECT variant_id, field, gene FROM named_genes SEMI JOIN resolved USING (variant_id, chrom, start_pos)
    WHERE starts_with(region, 'exonic')),
selected AS (
    SELECT variant_id, string_agg(DISTINCT gene, ',' ORDER BY gene) AS genes,
           bool_or(field IN (SELECT gene FROM listed)) AS whole_match
    FROM exonic_genes JOIN listed USING (gene) GROUP BY variant_id)"""

RESOLVED_IDS = f"WITH {ANNOTATION_CTES} SELECT * FROM resolved"

TRANSCRIPT_REGIONS = f"WITH {ANNOTATION_CTES} SELECT * FROM regions"

ANNOTATED_SITES = f"WITH {ANNOTATION_CTES} SELECT * FROM annotated"

VARIANT_GENE_LINKS = f"WITH {ANNOTATION_CTES} SELECT * FROM variant_genes"

MATCHING_TERMS = f"WITH {ANNOTATION_CTES} SELECT * FROM matches"

KEYWORD_GENES = f"""WITH {ANNOTATION_CTES}
SELECT keyword, gene, count(DISTINCT term_id)::INT AS n_terms, string_agg(DISTINCT chrom, ',' ORDER BY chrom) AS chroms
FROM keyword_genes GROUP BY ALL"""

SELECTED_VARIANTS = f"WITH {ANNOTATION_CTES} SELECT * FROM selected"

DATASET_COUNTS = """
SELECT (SELECT count(DISTINCT shard) FROM map_lines) AS n_shards,
       (SELECT count(DISTINCT sample_id) FROM ped_lines) AS n_samples,
       (SELECT count(DISTINCT variant_id) FROM map_lines) AS n_measured,
       (SELECT count(DISTINCT variant_id) FROM snp_catalog) AS n_cataloged,
       (SELECT count(DISTINCT gene) FROM transcripts) AS n_genes,
       (SELECT count(DISTINCT study_id) FROM matrix_lines) AS n_studies"""

SELECTION_LOSSES = f"""WITH RECURSIVE {BLOCK_CTES}, {ANNOTATION_CTES}
SELECT variant_id, genes, tag,
       CASE WHEN tag IN (SELECT variant_id FROM selected WHERE whole_match)
                THEN if(tag = variant_id, 'kept', 'represented')
            WHEN tag IS NOT NULL THEN if(tag = variant_id, 'several_genes', 'dropped_tag')
            WHEN variant_id IN (SELECT variant_id FROM eligible) THEN 'outside' ELSE 'ineligible' END AS fate
FROM selected LEFT JOIN members USING (variant_id)"""

BLOCK_GENES = f"""WITH RECURSIVE {BLOCK_CTES}
SELECT tag, gene, count(DISTINCT transcript_id)::INT AS n_transcripts,
       bool_or(len(list_filter(exons, lambda e: greatest(bp1, tx_start + 1, cds_start + 1, e.exon_start + 1)
                                                <= least(bp2, tx_end, cds_end, e.exon_end))) > 0) AS coding
FROM blocks JOIN transcripts ON transcripts.chrom = 'chr' || blocks.chrom
WHERE greatest(bp1, tx_start + 1) <= least(bp2, tx_end) GROUP BY ALL"""

REGULATORY_VARIANTS = f"""WITH {ANNOTATION_CTES},
non_coding AS (
    SELECT variant_id, chrom, start_pos FROM annotated SEMI JOIN resolved USING (variant_id, chrom, start_pos)
    WHERE NOT starts_with(region, 'exonic')),
evidence AS (
    SELECT variant_id, gene, true AS exonic FROM exonic_genes
    UNION ALL BY NAME
    SELECT variant_id, gene, region FROM regions JOIN non_coding USING (variant_id, chrom, start_pos)
    WHERE region IN ('upstream', 'UTR5', 'UTR3', 'splicing')
    UNION ALL BY NAME
    SELECT variant_id, target_gene AS gene, element_id, coalesce(element_type, 'untyped') AS kind
    FROM regulatory_elements JOIN non_coding USING (chrom) WHERE element_start < start_pos AND start_pos <= element_end)
SELECT variant_id, gene, count(exonic) > 0 AS exonic,
       coalesce(string_agg(DISTINCT region, ',' ORDER BY region), '') AS regions,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS element_types,
       count(DISTINCT element_id) AS n_elements
FROM evidence JOIN listed USING (gene) GROUP BY variant_id, gene"""

CODON_CHANGES = f"""WITH
models AS (
    SELECT *, count(*) OVER (PARTITION BY transcript_id, chrom) > 1 AS ambiguous,
           list_sort(list_distinct(flatten([range(greatest(e.exon_start, cds_start) + 1, least(e.exon_end, cds_end) + 1)
                                            FOR e IN exons IF e.exon_start < e.exon_end]))) AS ascending,
           if(strand = '-', list_reverse(ascending), ascending) AS positions
    FROM (SELECT DISTINCT * FROM transcripts)),
code AS (
    SELECT '{BASES}'[n // 16 + 1] || '{BASES}'[n // 4 % 4 + 1] || '{BASES}'[n % 4 + 1] AS codon,
           '{AMINO_ACIDS}'[n + 1] AS aa
    FROM range(64) AS numbers(n)),
changes AS (
    SELECT * EXCLUDE (ascending, positions, bases, exons),
           len([p FOR p IN positions IF p BETWEEN start_pos AND end_pos]) AS n_coding,
           if(ref_allele = '-', 0, len(ref_allele)) AS n_ref, if(alt_allele = '-', 0, len(alt_allele)) AS n_alt,
           list_position(positions, start_pos) - 1 AS place,
           if(len(bases) = len(positions), upper(substring(bases, place - place % 3 + 1, 3)), NULL) AS old_codon,
           old_codon[:place % 3] || translate(upper(alt_allele), 'ACGT', if(strand = '-', 'TGCA', 'ACGT'))
                                 || old_codon[place % 3 + 2:] AS new_codon
    FROM snp_catalog JOIN models USING (chrom) LEFT JOIN coding_sequences USING (transcript_id, chrom)
    WHERE alt_allele IS NOT NULL AND start_pos <= cds_end AND cds_start < end_pos),
classed AS (
    SELECT changes.*, was.aa AS old_aa, becomes.aa AS new_aa,
           CASE WHEN ambiguous THEN 'ambiguous' WHEN n_coding < end_pos - start_pos + 1 THEN 'border'
                WHEN n_ref % 3 != n_alt % 3 THEN 'frameshift' WHEN n_ref * n_alt != 1 THEN 'inframe'
                WHEN old_aa IS NULL OR new_aa IS NULL THEN 'unknown' END AS untranslated
    FROM changes LEFT JOIN code was ON was.codon = old_codon LEFT JOIN code becomes ON becomes.codon = new_codon
    WHERE n_coding > 0)
SELECT DISTINCT variant_id, chrom, start_pos, end_pos, ref_allele, alt_allele, gene, transcript_id,
       coalesce(untranslated, CASE WHEN old_aa = new_aa THEN 'synonymous' WHEN new_aa = '*' THEN 'stopgain'
                                   WHEN old_aa = '*' THEN 'stoploss' ELSE 'missense' END) AS consequence,
       if(untranslated IS NULL, place // 3 + 1, NULL)::INT AS codon_no,
       if(untranslated IS NULL, old_aa, NULL) AS ref_aa, if(untranslated IS NULL, new_aa, NULL) AS alt_aa
FROM classed"""
