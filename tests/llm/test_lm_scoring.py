import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from snpwinnow.llm import lm_scoring, lm_training, queries
from snpwinnow.llm.kernels import gru
from snpwinnow.llm.lm_scoring import score_documents
from snpwinnow.llm.lm_training import ModelSettings, TrainingSchedule
from tests.llm import plain
from tests.llm.corpus import table


@pytest.fixture
def network() -> tuple[gru.RecurrentModel, np.ndarray]:
    model = gru.RecurrentModel(
        np.array([40.0, 20, 9, 5, 4, 2, 1]), end=2, hidden=3, n_classes=3
    )
    return model, np.random.default_rng(0).normal(
        0, 0.7, len(model.initial_parameters(0))
    )


def reference_log_probability(
    model: gru.RecurrentModel, parameters: np.ndarray, symbols: list[int]
) -> float:
    """Compute a document's natural log-probability with the standard GRU equations in double precision."""
    embedding, input_weights, recurrent_weights, class_weights, symbol_weights = (
        model._layers(parameters.astype(np.float64))
    )
    state, log_prob = np.zeros(model.hidden), 0.0
    for previous, symbol in zip([model.end, *symbols], symbols):
        input_proj, state_proj = np.split(
            input_weights @ [*embedding[previous], 1], 3
        ), np.split(recurrent_weights @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_scores = np.exp(class_weights @ [*state, 1])
        symbol_scores = np.exp(symbol_weights @ [*state, 1])
        class_id = model.class_of[symbol]
        log_prob += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / symbol_scores[model.class_of == class_id].sum()
        )
    return log_prob


def test_gradient_matches_finite_differences(network):
    (model, parameters), rng = network, np.random.default_rng(1)
    window = (
        rng.integers(7, size=(6, 4)),
        rng.integers(-1, 7, size=(6, 4)),
        rng.normal(size=(4, 3)),
    )
    steps = 1e-6 * np.eye(len(parameters))
    loss_plus, loss_minus = (
        [model.gradient(parameters + sign * step, *window)[0] for step in steps]
        for sign in (1, -1)
    )
    assert model.gradient(parameters, *window)[1] == pytest.approx(
        np.subtract(loss_plus, loss_minus) / 2e-6, abs=1e-7
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_next_symbol_probabilities_sum_to_one(network, scale):
    model, parameters = network[0], scale * network[1]
    context_log_prob = model.log_likelihoods(
        parameters, np.array([0, 5, 1]), np.array([3])
    )
    continuations = np.array([[0, 5, 1, symbol] for symbol in range(7)])
    log_probs = [
        model.log_likelihoods(parameters, symbols, np.array([4]))
        for symbols in continuations
    ]
    assert np.exp(np.array(log_probs) - context_log_prob).sum() == pytest.approx(1)


def test_scores_are_independent_of_windowing_and_batching(network, monkeypatch):
    (model, parameters), rng = network, np.random.default_rng(2)
    documents = [
        np.append(rng.choice([0, 1, 3, 4, 5, 6], length), 2)
        for length in rng.integers(0, 40, 30)
    ]
    individual_scores = [
        model.log_likelihoods(parameters, document, np.array([len(document)]))[0]
        for document in documents
    ]
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 20)
    batched_scores = model.log_likelihoods(
        parameters, np.concatenate(documents), np.array(list(map(len, documents)))
    )
    assert batched_scores == pytest.approx(individual_scores)


@pytest.mark.parametrize("retention", [0, 8])
def test_hidden_state_propagates_across_chunks_even_with_saturated_update_gate(
    network, monkeypatch, retention
):
    (model, parameters), rng = network, np.random.default_rng(3)
    model._layers(parameters).from_input[
        model.hidden : 2 * model.hidden, -1
    ] += retention
    monkeypatch.setattr(gru, "_PIECE", 8)
    monkeypatch.setattr(gru, "_MAX_LANES", 5)
    documents = [
        [*rng.choice([0, 1, 3, 4, 5, 6], length), 2]
        for length in (0, 6, 7, 8, 15, 16, 300, 1, 99)
    ]
    log_probs = model.log_likelihoods(
        parameters, np.concatenate(documents), np.array(list(map(len, documents)))
    )
    assert log_probs == pytest.approx(
        [
            reference_log_probability(model, parameters, document)
            for document in documents
        ],
        rel=1e-6,
    )


def test_long_document_needs_few_sequential_steps(network, monkeypatch):
    (model, parameters), step_counts = network, []
    original_recur = model._recur
    monkeypatch.setattr(
        model,
        "_recur",
        lambda *args: step_counts.append(len(args[1])) or original_recur(*args),
    )
    symbols = np.random.default_rng(4).choice([0, 1, 3, 4, 5, 6], 200_000)
    model.log_likelihoods(parameters, symbols, np.array([len(symbols)]))
    assert sum(step_counts) < len(symbols) / 50


def test_rounds_scale_with_token_count_and_learning_rate_decays_continuously():
    settings = ModelSettings(lesson_tokens=100)
    schedules = [
        TrainingSchedule.of(n_tokens, settings)
        for n_tokens in (0, 100, 101, 5000, 2 * 10**8)
    ]
    assert schedules == [(1, 1), (1, 1), (2, 2), (50, 10), (2 * 10**6, 2000)]
    start_rates, end_rates = zip(
        *(
            TrainingSchedule(100, 10).rates(round_index, settings)
            for round_index in range(10)
        )
    )
    assert (*start_rates, 0) == pytest.approx((settings.learning_rate, *end_rates))


def test_trained_scores_match_token_by_token_reference(spark, monkeypatch):
    captured = []

    def train_and_capture(documents, n_tokens, model, settings):
        captured.extend(
            [model, lm_training.train_network(documents, n_tokens, model, settings)]
        )
        return captured[1]

    monkeypatch.setattr(lm_scoring, "train_network", train_and_capture)
    rng = random.Random(1)
    words = [f"W{index}é" for index in range(400)]
    lengths = [2500, 0, 1, 1500, *(rng.randrange(80) for _ in range(30))]
    texts = [
        None,
        *(
            " ".join(rng.choices(words, [1 / rank for rank in range(1, 401)], k=n))
            for n in lengths
        ),
    ]
    settings = ModelSettings(
        common_words=20, endings=8, n_classes=4, lesson_tokens=1000
    )
    rows = score_documents(
        table(spark, enumerate(texts)), col("doc_id") % 4 == 0, settings
    ).collect()

    tokens = [
        [word.encode() for word in (*plain.split_words(text, lower=True), "")]
        for text in texts
    ]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokens)
        if doc_id % 4
        for token in doc_tokens
    )
    common_tokens = [
        b"",
        *sorted(filter(None, counts), key=lambda token: (-counts[token], token))[:20],
    ]

    def encode_token(token: bytes) -> int:
        if token in common_tokens:
            return 1 + common_tokens.index(token)
        return 22 + zlib.crc32(token[-3:]) % 8 if counts[token] > 1 else 0

    mass_by_code = Counter({0: 1})
    for token, count in counts.items():
        mass_by_code[encode_token(token)] += count + 1
    ranked_codes = sorted(mass_by_code, key=lambda code: (-mass_by_code[code], code))
    assert len(rows) == len(texts)
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        expected = reference_log_probability(
            *captured, [ranked_codes.index(encode_token(token)) for token in doc_tokens]
        ) / math.log(10)
        expected += sum(
            math.log10((counts[token] + 1) / mass_by_code[encode_token(token)])
            for token in doc_tokens
        )
        assert row.score == pytest.approx(expected, rel=1e-5)
    assert any(row.score != pytest.approx(row.base_score, rel=1e-2) for row in rows)


def test_edge_case_counts_and_untrained_scores_match_unigram_model(odd_table, odd_rows):
    tokens = {row: [*plain.split_words(row[1], lower=True), ""] for row in odd_rows}
    counts = Counter(
        token
        for row in odd_rows
        if row[0] is None or row[0] % 3
        for token in tokens[row]
    )
    settings = ModelSettings(
        common_words=50, endings=8, learning_rate=0, lesson_tokens=10_000
    )
    rows = score_documents(
        odd_table, col("doc_id") % 3 == 0, settings, block_bytes=60_000
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in odd_rows
    )
    for row in rows:
        doc_tokens = tokens[row.doc_id, dict(odd_rows)[row.doc_id]]
        n_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        smoothed_total = counts.total() + len(counts) + 1
        expected = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_learns_word_order_regardless_of_partitioning_and_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_training, "FAN_IN", 2)
    rng = random.Random(0)
    cycle = [f"w{index}" for index in range(12)] * 12
    texts = [cycle[rng.randrange(12) :][: rng.randint(60, 120)] for _ in range(150)]
    documents = table(
        spark,
        enumerate(
            map(" ".join, [texts[0], rng.sample(texts[0], len(texts[0])), *texts[1:]])
        ),
    )
    held_out = col("doc_id") < 2
    settings = ModelSettings(lesson_tokens=2000)
    layouts = [(documents.repartition(1), 1 << 20), (documents.repartition(5), 3000)]
    runs = [
        sorted(score_documents(df, held_out, settings, block_bytes).collect())
        for df, block_bytes in layouts
    ]
    ordered, shuffled = runs[0][:2]
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < 5 * ordered.score
    assert [row[:-1] for row in runs[0]] == [row[:-1] for row in runs[1]]
    assert [row.score for row in runs[0]] == pytest.approx(
        [row.score for row in runs[1]], abs=1e-4
    )


def test_empty_training_set(spark, no_documents):
    assert score_documents(no_documents).collect() == []
    (row,) = score_documents(table(spark, [(1, "all unknown")]), lit(True)).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert row.score == pytest.approx(3 * math.log10(0.5))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
