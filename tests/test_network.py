"""Tests for the gene-disease network against a hand-computed example and dense linear algebra solutions."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from snpwinnow.operators.network import ranking
from snpwinnow.operators.network.components import network_components
from snpwinnow.operators.network.graph import Network
from snpwinnow.operators.network.krylov import ResidualMinimizer
from snpwinnow.plans import gene_ranking
from snpwinnow.queries import network as queries
from snpwinnow.queries.network_sql import GENE_DISEASE_LINKS, TRANSITION_PROBABILITIES
from snpwinnow.queries.settings import DIFFUSION_RESTARTS
from tests.support import make_df, lines_of_parts, collect_sorted_rows, run_sql

LAYERS = {
    "ppi": ["AB", "BA", "BC", "CC"],
    "pathway": ["AC"],
    "coexpression": ["CD"],
    "disease": ["PQ"],
}
LINKS = [("A", "P"), ("A", "P"), ("B", None), ("C", "X"), ("Z", "P")]
SCORES_FROM_B_AND_Q = {
    "A": 0.010615,
    "B": 0.152743,
    "C": 0.003589,
    "D": 0.000044,
    "P": 0.115837,
    "Q": 0.367376,
}


@pytest.fixture
def network(spark):
    edges = [(layer, *edge) for layer, edges in LAYERS.items() for edge in edges]
    return Network(
        make_df(spark, "network_edges", edges), make_df(spark, "gene_diseases", LINKS)
    )


def _make_chain_network(spark, length: int) -> Network:
    edges = [("only", f"g{n:04d}", f"g{n + 1:04d}") for n in range(length - 1)]
    return Network(
        make_df(spark, "network_edges", edges),
        make_df(spark, "gene_diseases", []),
        ["only"],
    )


def _build_transition_matrix(
    steps: list,
) -> tuple[dict[tuple[str, int], int], np.ndarray]:
    """Return the state-to-index mapping and transition matrix. Each gene has a state in all three layers."""
    states = {
        (step["src"], layer)
        for step in steps
        for layer in ((1, 2, 3) if step["src_layer"] else (0,))
    }
    state_index = {state: n for n, state in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    for step in steps:
        matrix[
            state_index[step["src"], step["src_layer"]],
            state_index[step["dst"], step["dst_layer"]],
        ] = step["probability"]
    return state_index, matrix


def _stationary_distributions(
    transitions: np.ndarray, restart_prob: float
) -> np.ndarray:
    """Compute the stationary distribution for each start state by power iteration on the dense transition matrix."""
    distributions = restarts = restart_prob * np.eye(len(transitions))
    for _ in range(120):
        distributions = restarts + (1 - restart_prob) * distributions @ transitions
    return distributions


def test_builds_matrices_and_link_report(network):
    entries = collect_sorted_rows(network.matrices())
    multiplex = {
        (row, column): weight
        for name, row, column, weight in entries
        if name == "multiplex"
    }
    assert Counter(name for name, *_ in entries) == {
        "multiplex": 32,
        "disease": 2,
        "bipartite": 3,
    }
    assert sum(multiplex.values()) == 10
    assert multiplex == {
        (column, row): weight for (row, column), weight in multiplex.items()
    }
    messages = [("HGNC_Symbol;D;No HGNC found",), ("MIM_CODE;X;0;No phenotype found",)]
    assert collect_sorted_rows(network.link_report(), "message") == messages


def test_scores_runs_across_multiple_walk_batches(spark, network, monkeypatch):
    monkeypatch.setattr(ranking, "RUNS_PER_WALK", 2)
    runs = make_df(
        spark,
        "walk_runs",
        [(n, ["B", "Q"], 0.7, 0.5, [1.0] * 3, 20, 0.5, 0.5) for n in range(3)],
    )
    scores = ranking.walk_scores(
        network, runs, ranking.validate_runs(runs, network)
    ).collect()
    for run_id in range(3):
        actual = {row.node: row.score for row in scores if row.run_id == run_id}
        assert actual == pytest.approx(SCORES_FROM_B_AND_Q, abs=1e-6)


def test_krylov_falls_back_when_power_iteration_is_faster():
    minimizer = ResidualMinimizer(0, shrink=0.5)
    assert [
        minimizer.helps(residual) for residual in (1, 0.9, 0.1, 0.09, 0.08, 0.07)
    ] == [True] * 5 + [False]


def test_keyword_diffusion_matches_direct_solution(spark, awkward_dir):
    state_index, transitions = _build_transition_matrix(
        run_sql(TRANSITION_PROBABILITIES, awkward_dir).to_pylist()
    )
    rows = queries.keyword_diffusion(spark, awkward_dir).collect()
    restarts = np.zeros(len(state_index))
    restarts[
        [
            state_index[row.node, layer]
            for row in rows
            if row.is_start
            for layer in (1, 2, 3)
        ]
    ] = 1
    masses = np.linalg.solve(
        np.eye(len(state_index)) - (1 - DIFFUSION_RESTARTS) * transitions.T, restarts
    )
    for kind, node, score, _ in rows:
        layers = (1, 2, 3) if kind == "gene" else (0,)
        layer_scores = [
            (
                masses[state_index[node, layer]] / masses.sum()
                if (node, layer) in state_index
                else 0
            )
            for layer in layers
        ]
        assert score == pytest.approx(
            np.prod(layer_scores) ** (1 / len(layer_scores)), abs=1e-10, rel=0
        )


def test_ranking_reports_rejected_runs_and_unknown_start_nodes(
    spark, network, tmp_path
):
    runs = [
        (1, ["B", "Q", "typo"], 0.7, 0.5, [1.0] * 3, 2, 0.5, 0.5),
        (2, ["B"], 7.0, 0.5, [1.0] * 3, 2, 0.5, 0.5),
    ]
    ranked = gene_ranking.rank_genes_by_walk(
        network, make_df(spark, "walk_runs", runs), str(tmp_path / "out")
    )
    assert collect_sorted_rows(ranked, "gene_rank", "gene", "is_start") == [
        (1, "B", True),
        (2, "A", False),
    ]
    assert "1\tppi\tA\tB\t2\t1" in lines_of_parts(tmp_path / "out" / "subnetwork")
    assert "2\t1\t0\t0\tbad_parameter" in lines_of_parts(
        tmp_path / "out" / "rejected_runs"
    )
    assert "1\ttypo" in lines_of_parts(tmp_path / "out" / "unknown_start_nodes")


def test_ranking_from_files_reports_malformed_input(spark, tmp_path):
    settings = "name\tvalue\na\t{}\nb\t.5\nc\t1\nd\t2\ne\t.5\nf\t.5\n"
    # The malformed lines are synthetic test data.
    files = {
        "a.gr": "A\tB\nB   C\nbroken\n",
        "d.gr": "",
        "links": "hgnc_symbol\tmim_morbid\n",
        "seeds": "A\nA\n B\n",
    }
    for name, text in {
        **files,
        "empty": "",
        "good": settings.format(0.7),
        "bad": settings.format("high"),
    }.items():
        (tmp_path / name).write_text(text)
    requests = [
        ("seeds", "good"),
        ("seeds", "bad"),
        ("empty", "good"),
        ("empty", "empty"),
    ]
    requests = {
        n: tuple(f"{tmp_path}/{name}" for name in names)
        for n, names in enumerate(requests)
    }
    paths = {"a": f"{tmp_path}/a.gr"}, f"{tmp_path}/d.gr", f"{tmp_path}/links"
    ranked = gene_ranking.rank_genes_from_files(
        spark, *paths, requests, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(ranked, "run_id", "status", "gene_rank", "gene") == [
        (0, "ok", 1, "A"),
        (0, "ok", 2, "B"),
        (1, "bad_parameter", 0, None),
        (2, "no_start", 0, None),
        (3, "bad_parameter", 0, None),
    ]
    assert {"NA\ta\tbroken", '1\tNA\t"a\thigh"'} < set(
        lines_of_parts(tmp_path / "out" / "unreadable_lines")
    )
    assert "0\t B" in lines_of_parts(tmp_path / "out" / "unknown_start_nodes")


def test_long_chain_is_single_connected_component(spark, tight):
    components = (
        network_components(_make_chain_network(spark, 1500))
        .groupBy("component", "n_nodes")
        .count()
    )
    assert collect_sorted_rows(components) == [("gene:g0000", 1500, 1500)]


def test_disease_candidates_match_dense_solution_within_tolerance(spark, data_dir):
    state_index, transitions = _build_transition_matrix(
        run_sql(TRANSITION_PROBABILITIES, data_dir).to_pylist()
    )
    distributions = _stationary_distributions(transitions, 0.7)
    expected = {
        (disease, gene): np.cbrt(
            np.prod(
                [
                    distributions[
                        state_index[disease, 0], state_index[gene, gene_layer]
                    ]
                    for gene_layer in (1, 2, 3)
                ]
            )
        )
        for disease in (node for node, layer in state_index if layer == 0)
        for gene in (node for node, layer in state_index if layer == 1)
    }
    links = {
        (link["disease"], link["gene"])
        for link in run_sql(GENE_DISEASE_LINKS, data_dir).to_pylist()
    }

    actual = collect_sorted_rows(queries.disease_gene_candidates(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        pair for pair, score in expected.items() if score >= 7e-4
    }
    for disease, gene, score, is_known in actual:
        assert score >= 5e-4
        assert score == pytest.approx(expected[disease, gene], abs=2e-4)
        assert is_known == ((disease, gene) in links)
