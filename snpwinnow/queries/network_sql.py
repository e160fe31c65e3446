"""DuckDB SQL for the network queries."""

from snpwinnow.queries.annotation_sql import ANNOTATION_CTES

NETWORK_CTES = f"""{ANNOTATION_CTES},
layers(layer, layer_no) AS (VALUES ('ppi', 1), ('pathway', 2), ('coexpression', 3), ('disease', 0)),
edge_rows AS (SELECT * FROM network_edges JOIN layers USING (layer)),
genes AS (SELECT DISTINCT unnest([src, dst]) AS gene FROM edge_rows WHERE layer_no > 0),
diseases AS (SELECT DISTINCT unnest([src, dst]) AS disease FROM edge_rows WHERE layer_no = 0),
gene_copies AS (SELECT gene, layer_no FROM genes, layers WHERE layer_no > 0),
neighbours AS (
    SELECT layer, layer_no, src, dst FROM edge_rows WHERE src != dst
    UNION SELECT layer, layer_no, dst, src FROM edge_rows WHERE src != dst),
links AS (
    SELECT DISTINCT gene, disease FROM gene_diseases JOIN genes ON gene = hgnc_symbol
    JOIN diseases ON disease = mim_morbid),
contacts AS (
    SELECT * FROM variant_contacts
    WHERE variant_a != variant_b AND probability > 0 AND probability <= 1
      AND variant_a IN (SELECT variant_id FROM map_lines) AND variant_b IN (SELECT variant_id FROM map_lines)),
variant_rows AS (
    SELECT 'contact' AS kind, src, dst, max(probability) AS weight
    FROM (SELECT *, unnest([variant_a, variant_b]) AS src, unnest([variant_b, variant_a]) AS dst FROM contacts)
    GROUP BY ALL
    UNION ALL SELECT 'link', variant_id, gene, 1 FROM variant_genes JOIN genes USING (gene)),
named_starts AS (
    SELECT run_id, node, node IN (SELECT gene FROM genes) AS is_gene,
           node IN (SELECT disease FROM diseases) AS is_disease
    FROM (SELECT DISTINCT run_id, unnest(start_nodes) AS node FROM walk_runs) WHERE node IS NOT NULL),
checked_runs AS (
    SELECT run_id, count(*) FILTER (is_gene)::INT AS n_genes, count(*) FILTER (is_disease)::INT AS n_diseases,
           count(*) FILTER (NOT is_gene AND NOT is_disease)::INT AS n_unknown,
           CASE WHEN (r > 0 AND r <= 1 AND delta BETWEEN 0 AND 1 AND lam BETWEEN 0 AND 1 AND eta BETWEEN 0 AND 1
                      AND k >= 1) IS NOT TRUE THEN 'bad_parameter'
                WHEN (len(tau) = 3 AND len(list_filter(tau, lambda t: isfinite(t) AND t >= 0)) = 3
                      AND list_sum(tau) > 0) IS NOT TRUE THEN 'bad_tau'
                WHEN n_genes + n_diseases = 0 THEN 'no_start' ELSE 'ok' END AS status
    FROM walk_runs LEFT JOIN named_starts USING (run_id) GROUP BY run_id, r, delta, lam, eta, k, tau)"""

# Requires the `runs`, `starts` (seed nodes) and `extra_rows` (variant layer edges) CTEs to be defined first.
_RANDOM_WALK_CTES = """
states AS (
    SELECT gene AS node, layer_no FROM gene_copies UNION SELECT disease, 0 FROM diseases
    UNION SELECT src, -1 FROM extra_rows),
crossings AS (
    SELECT gene, layer_no, disease AS other, 0 AS other_layer FROM links JOIN gene_copies USING (gene)
    UNION ALL SELECT gene, layer_no, src, -1 FROM extra_rows JOIN gene_copies ON kind = 'link' AND gene = dst),
weights(run_id, src, src_layer, dst, dst_layer, crosses, weight) AS (
    SELECT run_id, src, layer_no, dst, layer_no, false, if(layer_no = 0, 1, 1 - delta) FROM runs, neighbours
    UNION ALL SELECT run_id, gene, a.layer_no, gene, b.layer_no, false, delta / 2
    FROM runs, gene_copies a JOIN gene_copies b USING (gene) WHERE a.layer_no != b.layer_no
    UNION ALL SELECT run_id, src, -1, dst, -1, false, weight FROM runs, extra_rows WHERE kind = 'contact'
    UNION ALL SELECT run_id, gene, layer_no, other, other_layer, true, 1 FROM runs, crossings
    UNION ALL SELECT run_id, other, other_layer, gene, layer_no, true, 1 FROM runs, crossings),
moves AS MATERIALIZED (
    SELECT run_id, src, src_layer, dst, dst_layer, r,
           weight / sum(weight) OVER (PARTITION BY run_id, src, src_layer, crosses)
           * if(count(DISTINCT crosses) OVER (PARTITION BY run_id, src, src_layer) = 1, 1, if(crosses, lam, 1 - lam))
           AS probability
    FROM weights JOIN runs USING (run_id) WHERE weight > 0),
restarts AS (
    SELECT run_id, node, layer_no,
           if(layer_no = 0, 1, tau[layer_no] / list_sum(tau))
           * if(count(DISTINCT layer_no = 0) OVER (PARTITION BY run_id) = 1, 1, if(layer_no = 0, eta, 1 - eta))
           / count(*) OVER (PARTITION BY run_id, layer_no) AS mass
    FROM starts JOIN states USING (node) JOIN runs USING (run_id)
    WHERE (is_gene AND layer_no > 0) OR (is_disease AND layer_no = 0)),
visits(run_id, node, layer_no, mass, step) AS (
    SELECT *, 0 FROM restarts
    UNION ALL
    SELECT v.run_id, dst, dst_layer, sum(mass * (1 - r) * probability), step + 1
    FROM visits v JOIN moves m ON m.run_id = v.run_id AND src = node AND src_layer = layer_no
    WHERE (1 - r) ^ step > 1e-40 GROUP BY v.run_id, dst, dst_layer, step),
stationary AS (
    SELECT run_id, node, layer_no, sum(mass) / sum(sum(mass)) OVER (PARTITION BY run_id) AS p
    FROM (SELECT run_id, node, layer_no, mass FROM visits
          UNION ALL SELECT run_id, node, layer_no, 0 FROM (SELECT DISTINCT run_id FROM restarts), states)
    GROUP BY run_id, node, layer_no),
scores AS (
    SELECT run_id, CASE sign(layer_no) WHEN 1 THEN 'gene' WHEN 0 THEN 'disease' ELSE 'variant' END AS kind, node,
           printf('%.11e', product(p) ^ (1 / count(*)))::DOUBLE AS score
    FROM stationary GROUP BY ALL),
gene_scores AS (
    SELECT run_id, node AS gene, score, printf('%.5e', score)::DOUBLE AS rounded,
           (run_id, node) IN (SELECT (run_id, node) FROM starts) AS is_start
    FROM scores WHERE kind = 'gene'),
ranking AS (
    SELECT run_id, gene, row_number() OVER (PARTITION BY run_id ORDER BY rounded DESC, gene)::INT AS gene_rank,
           score, is_start
    FROM gene_scores JOIN runs USING (run_id) WHERE score > 0 QUALIFY gene_rank <= k)"""

_KEYWORD_RUN_CTE = """
runs AS (SELECT 0 AS run_id, 0.7e0 AS r, 0.5e0 AS delta, [1, 1, 1] AS tau, 20 AS k, 0.5e0 AS lam, 0.5e0 AS eta),
starts AS (SELECT 0 AS run_id, gene AS node, true AS is_gene, false AS is_disease FROM listed)"""

_EMPTY_VARIANT_LAYER_CTE = (
    "extra_rows AS (SELECT '' AS kind, '' AS src, '' AS dst, 0e0 AS weight WHERE false)"
)

REQUEST_WALK_CTES = f"""{NETWORK_CTES}, {_EMPTY_VARIANT_LAYER_CTE},
runs AS (SELECT walk_runs.* FROM walk_runs JOIN checked_runs USING (run_id) WHERE status = 'ok'),
starts AS (SELECT * FROM named_starts), {_RANDOM_WALK_CTES}"""

KEYWORD_WALK_CTES = f"{NETWORK_CTES}, {_EMPTY_VARIANT_LAYER_CTE}, {_KEYWORD_RUN_CTE}, {_RANDOM_WALK_CTES}"

SIMPLE_EDGES = f"""WITH {NETWORK_CTES}
SELECT layer, least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS n_rows
FROM edge_rows WHERE src != dst GROUP BY ALL"""

LAYER_ADJACENCY = f"WITH {NETWORK_CTES} SELECT layer, src, dst FROM neighbours"

NODE_INDEX = f"""WITH {NETWORK_CTES}
SELECT gene, layer_no, gene || '_' || layer_no AS node_label, row_number() OVER (ORDER BY layer_no, gene) AS idx
FROM gene_copies"""

GENE_DISEASE_LINKS = (
    f"WITH {NETWORK_CTES} SELECT gene, disease, 1e0 AS weight FROM links"
)

LINK_REPORT = f"""WITH {NETWORK_CTES}
SELECT 'MIM_CODE' AS kind, mim_morbid AS node, 'MIM_CODE;' || mim_morbid || ';0;No phenotype found' AS message
FROM gene_diseases JOIN genes ON gene = hgnc_symbol
WHERE mim_morbid IS NOT NULL AND mim_morbid NOT IN (SELECT disease FROM diseases)
UNION ALL
SELECT 'HGNC_Symbol', gene, 'HGNC_Symbol;' || gene || ';No HGNC found'
FROM genes ANTI JOIN gene_diseases ON gene = hgnc_symbol"""

NETWORK_COUNTS = f"""WITH {NETWORK_CTES},
parts AS (
    SELECT layer AS network, src, dst FROM edge_rows
    UNION ALL SELECT 'genes', src, dst FROM edge_rows WHERE layer_no > 0),
degrees AS (
    SELECT network, node, count(DISTINCT nullif(other, node)) AS degree
    FROM (SELECT network, unnest([src, dst]) AS node, unnest([dst, src]) AS other FROM parts) GROUP BY ALL)
SELECT network, (SELECT count(*) FROM parts WHERE parts.network = names.network) AS n_rows, count(node) AS n_nodes,
       coalesce(sum(degree) // 2, 0)::BIGINT AS n_edges, coalesce(max(degree), 0) AS max_degree,
       count(*) FILTER (degree = 0) AS n_isolated
FROM (SELECT layer AS network FROM layers UNION ALL SELECT 'genes') names LEFT JOIN degrees USING (network)
GROUP BY network"""

COMPONENTS = f"""WITH RECURSIVE {NETWORK_CTES},
ties AS MATERIALIZED (
    SELECT if(layer_no = 0, 'disease:', 'gene:') || src AS a, if(layer_no = 0, 'disease:', 'gene:') || dst AS b
    FROM neighbours
    UNION SELECT unnest(['gene:' || gene, 'disease:' || disease]), unnest(['disease:' || disease, 'gene:' || gene])
    FROM links),
nodes AS (SELECT 'gene' AS kind, gene AS node FROM genes UNION ALL SELECT 'disease', disease FROM diseases),
reach(name, origin) AS (
    SELECT kind || ':' || node AS name, name FROM nodes WHERE name NOT IN (SELECT a FROM ties WHERE b < a)
    UNION SELECT b, origin FROM reach JOIN ties ON a = name WHERE b > origin)
SELECT kind, node, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS n_nodes
FROM nodes JOIN reach ON name = kind || ':' || node GROUP BY kind, node"""

NETWORK_MATRICES = f"""WITH {NETWORK_CTES}
SELECT 'multiplex' AS matrix_name, src || '_' || layer_no AS row_label, dst || '_' || layer_no AS col_label,
       0.5e0 AS weight
FROM neighbours WHERE layer_no > 0
UNION ALL SELECT 'multiplex', gene || '_' || a.layer_no, gene || '_' || b.layer_no, 0.25
FROM gene_copies a JOIN gene_copies b USING (gene) WHERE a.layer_no != b.layer_no
UNION ALL SELECT 'disease', src, dst, 1 FROM neighbours WHERE layer_no = 0
UNION ALL SELECT 'bipartite', gene || '_' || layer_no, disease, 1 FROM links JOIN gene_copies USING (gene)"""

TRANSITION_PROBABILITIES = f"""WITH RECURSIVE {KEYWORD_WALK_CTES}
SELECT src, src_layer, dst, dst_layer, probability FROM moves"""

VARIANT_LAYER = f"WITH {NETWORK_CTES} SELECT * FROM variant_rows"

VALIDATED_RUNS = f"WITH {NETWORK_CTES} SELECT * FROM checked_runs"

WALK_SCORES = f"WITH RECURSIVE {REQUEST_WALK_CTES} SELECT * FROM scores"

GENE_RANKING = f"WITH RECURSIVE {REQUEST_WALK_CTES} SELECT * FROM ranking"

REQUEST_OUTCOMES = f"""WITH RECURSIVE {REQUEST_WALK_CTES}
SELECT run_id, status, coalesce(gene_rank, 0) AS gene_rank, gene, score, is_start
FROM checked_runs LEFT JOIN ranking USING (run_id)"""

RANKED_SUBNETWORK = f"""WITH RECURSIVE {REQUEST_WALK_CTES}
SELECT a.run_id, layer, src, dst, a.gene_rank AS src_rank, b.gene_rank AS dst_rank
FROM neighbours JOIN ranking a ON a.gene = src JOIN ranking b ON b.gene = dst AND a.run_id = b.run_id WHERE src < dst"""

KEYWORD_GENE_SCORES = f"WITH RECURSIVE {KEYWORD_WALK_CTES} SELECT gene, score, is_start AS listed FROM gene_scores"

VARIANT_RANKING = f"""WITH RECURSIVE {KEYWORD_WALK_CTES}
SELECT variant_id, max(score) AS score, count(*)::INT AS n_genes, first(gene ORDER BY score DESC, gene) AS best_gene,
       dense_rank() OVER (ORDER BY max(score) DESC) AS variant_rank
FROM variant_genes JOIN gene_scores USING (gene) GROUP BY variant_id"""

VARIANT_SCORES = f"""WITH RECURSIVE {NETWORK_CTES}, extra_rows AS (FROM variant_rows), {_KEYWORD_RUN_CTE}, {_RANDOM_WALK_CTES}
SELECT node AS variant_id, score, count(*) FILTER (extra_rows.kind = 'contact')::INT AS n_contacts,
       count(*) FILTER (extra_rows.kind = 'link')::INT AS n_genes
FROM scores JOIN extra_rows ON src = node WHERE scores.kind = 'variant' GROUP BY ALL"""

NEIGHBOR_GENES = f"""WITH {NETWORK_CTES}
SELECT src AS gene, count(DISTINCT listed.gene) AS n_listed, count(DISTINCT dst) AS n_neighbors,
       count(DISTINCT layer) FILTER (listed.gene IS NOT NULL)::INT AS n_layers
FROM neighbours LEFT JOIN listed ON listed.gene = dst
WHERE layer_no > 0 AND src NOT IN (SELECT gene FROM listed) GROUP BY src HAVING n_listed > 0"""

CANDIDATE_PAIRS = f"""WITH {NETWORK_CTES},
chosen AS (SELECT variant_id, unnest(string_split(genes, ',')) AS gene FROM selected)
SELECT v1, v2, coalesce(n_layers, 0)::INT AS n_layers, contact
FROM (SELECT a.variant_id AS v1, b.variant_id AS v2, count(DISTINCT layer) AS n_layers
      FROM neighbours JOIN chosen a ON a.gene = src JOIN chosen b ON b.gene = dst WHERE layer_no > 0 GROUP BY ALL)
FULL JOIN (SELECT src AS v1, dst AS v2, weight AS contact FROM variant_rows
           WHERE kind = 'contact' AND src IN (SELECT variant_id FROM chosen)
             AND dst IN (SELECT variant_id FROM chosen)) USING (v1, v2)
WHERE v1 < v2"""
