"""Tests for shuffle volume and edge deduplication when building a random walk from raw edge lists."""

import numpy as np
import pytest

from snpwinnow.operators.network.graph import GENE_LAYERS
from snpwinnow.operators.network.variants import variant_layer
from snpwinnow.queries import network as queries
from tests.support import write_tables
from tests.traffic import measure_shuffle_bytes

N_GENES, N_EDGES, K = 500, 50_000, 20
MAX_BYTES_PER_EDGE = 35


@pytest.fixture(scope="module")
def edges() -> list[tuple[str, str, str]]:
    endpoints = np.random.default_rng(1).integers(N_GENES, size=(N_EDGES, 2))
    return [
        (GENE_LAYERS[index % 3], f"g{src}", f"g{dst}")
        for index, (src, dst) in enumerate(endpoints)
    ]


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory, edges) -> str:
    runs = [(1, ["g7"], 0.7, 0.5, [1.0] * 3, K, 0.5, 0.5)]
    return write_tables(
        tmp_path_factory.mktemp("dense"), {"network_edges": edges, "walk_runs": runs}
    )


def test_scoring_stays_within_shuffle_budget(spark, dense_dir):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: queries.walk_scores(spark, dense_dir).collect()
    )
    assert sum(row.score > 0 for row in rows) == N_GENES
    assert shuffle_bytes / N_EDGES < MAX_BYTES_PER_EDGE


def test_top_gene_subnetwork_stays_within_shuffle_budget(spark, dense_dir, edges):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: queries.top_gene_subnetwork(spark, dense_dir).collect()
    )
    top_genes = {gene for row in rows for gene in (row.src, row.dst)}
    expected_edges = {
        (layer, min(endpoints), max(endpoints))
        for layer, *endpoints in edges
        if len(top_genes.intersection(endpoints)) == 2
    }
    assert len(top_genes) == K
    assert sorted((row.layer, row.src, row.dst) for row in rows) == sorted(
        expected_edges
    )
    assert shuffle_bytes / N_EDGES < MAX_BYTES_PER_EDGE


def test_ranking_with_reports_stays_within_shuffle_budget(spark, dense_dir):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: queries.rank_genes_by_walk(spark, dense_dir).collect()
    )
    assert sorted((row.gene_rank, row.is_start) for row in rows) == [
        (rank, rank == 1) for rank in range(1, K + 1)
    ]
    assert shuffle_bytes / N_EDGES < MAX_BYTES_PER_EDGE
