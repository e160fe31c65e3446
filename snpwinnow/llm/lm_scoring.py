"""Score documents by log-likelihood under a small recurrent language model trained on the corpus itself.

The probability of a word is ``P(class | state) * P(symbol | class, state) * P(word | symbol)``. Each frequent word has
its own symbol. Other words share symbols by suffix, and words seen only once share the out-of-vocabulary symbol. The
last factor comes from add-one smoothed counts. These are stored in a table that grows with the corpus and is accessed
only through joins, while the network has a fixed size. Before training, the model equals the add-one unigram model.

Texts are tokenised map-side, in *blocks* of a few megabytes, and are never shuffled. Each distinct word is looked up
once per block. Blocks only limit memory use: :mod:`~snpwinnow.llm.lm_training` schedules training independently.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
)

from snpwinnow.llm.batches import rebatch_texts, limit_arrow_batch_size
from snpwinnow.llm.documents import get_id_type, text, version_hash
from snpwinnow.llm.kernels.arrays import (
    flag_group_starts,
    group_sizes,
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
)
from snpwinnow.llm.kernels.gru import RecurrentModel
from snpwinnow.llm.kernels.texts import TextBatch, WordBatch
from snpwinnow.llm.lm_training import ModelSettings, train_network
from snpwinnow.partitioning import skew_join, task_count
from snpwinnow.scratch import materialize, releasing_shuffles, temporary_table

# End-of-document token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""

# Record layout for a term seen in training: its index in the block's term list, its corpus count and its code.
_TERM_STATS_DTYPE = np.dtype([("slot", "<i4"), ("count", "<i8"), ("code", "<u2")])

# Bytes of text tokenised at a time, and the number of blocks per task when cogrouping them with their term statistics.
BLOCK_BYTES = 6 << 20
_BLOCKS_PER_TASK = 4


class _CorpusStats(NamedTuple):
    """Corpus statistics of bounded size. A *code* is a symbol's id before symbols are ranked by probability mass."""

    train_tokens: int
    symbol_of_code: np.ndarray
    masses: np.ndarray


def _to_single_row(values: np.ndarray | pa.Array) -> pa.Array:
    """Pack all values into a single row: binary for a NumPy array, a list for an Arrow array."""
    return (
        pa.array([values.tobytes()])
        if isinstance(values, np.ndarray)
        else make_list_array(values, [len(values)])
    )


def _repartition_by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    n_tasks = max(
        min(2 * n_blocks, task_count(rows.sparkSession)),
        n_blocks // _BLOCKS_PER_TASK,
        1,
    )
    return rows.repartition(n_tasks, "block")


def _tokenize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch.of(TextBatch.of(rows["text"]).lower())
    term_ids, terms = words.encode()
    tokens = np.insert(term_ids, words.offsets[1:], len(terms))
    n_tokens = words.counts + 1
    weights = np.repeat(~rows["held_out"].to_numpy(zero_copy_only=False), n_tokens)
    metadata = {name: rows[name] for name in ("doc_id", "version", "held_out")}
    return pa.record_batch(
        {
            "documents": _to_single_row(
                make_struct_array(**metadata, n_tokens=n_tokens)
            ),
            "tokens": _to_single_row(tokens.astype("<i4")),
            "terms": _to_single_row(
                pa.concat_arrays([terms.cast(pa.binary()), pa.array([_END_TOKEN])])
            ),
            "counts": _to_single_row(
                pa.array(np.bincount(tokens, weights).astype(np.int64))
            ),
        }
    )


def _assign_codes(vocabulary: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add ``code``: 0 for words seen once, 1 for the end token, then one per frequent word and per suffix hash bucket."""
    candidates = vocabulary.filter(
        (col("count") > 1) & (col("term") != lit(_END_TOKEN))
    )
    top_terms = (
        candidates.orderBy(desc("count"), "term").limit(settings.common_words).collect()
    )
    terms = [_END_TOKEN, *(bytes(row.term) for row in top_terms)]
    codes = vocabulary.sparkSession.createDataFrame(
        pa.table({"term": terms, "own_code": range(1, len(terms) + 1)})
    )
    suffix_expr = f"{settings.common_words + 2} + crc32(substring(term, -least(3, length(term)))) % {settings.endings}"
    code_expr = f"coalesce(own_code, if(count > 1, {suffix_expr}, 0)) AS code"
    return vocabulary.join(broadcast(codes), "term", "left").selectExpr(
        "term", "count", code_expr
    )


def _count_symbols(vocabulary: DataFrame, settings: ModelSettings) -> _CorpusStats:
    masses = np.zeros(2 + settings.common_words + settings.endings)
    train_tokens = 0
    for code, n_tokens, n_terms in (
        vocabulary.groupBy("code").agg(F.sum("count"), F.count("*")).collect()
    ):
        masses[code] = n_tokens + n_terms
        train_tokens += n_tokens
    # Add-one smoothing gives the unknown word a mass of 1, and likewise the end token if there is no training data.
    masses[:2] = masses[0] + 1, max(masses[1], 1)
    order = np.argsort(-masses, kind="stable")
    return _CorpusStats(
        train_tokens,
        np.argsort(order).astype("<u2"),
        masses[order[: np.count_nonzero(masses)]],
    )


def _pack_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack term statistics into one row per block and batch, so far fewer rows are shuffled back to the blocks."""
    for batch in batches:
        batch = batch.sort_by("block")
        records = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _TERM_STATS_DTYPE.names],
            dtype=_TERM_STATS_DTYPE,
        )
        is_start = flag_group_starts(batch["block"].to_numpy())
        packed = TextBatch(
            records.tobytes(),
            _TERM_STATS_DTYPE.itemsize * lengths_to_offsets(group_sizes(is_start)),
        ).to_arrow()
        yield pa.record_batch(
            {
                "block": batch["block"].filter(is_start),
                "records": packed.cast(pa.binary()),
            }
        )


def _compute_term_stats(
    blocks: DataFrame, settings: ModelSettings
) -> tuple[DataFrame, _CorpusStats]:
    """Count the training tokens and materialise the statistics for each block's distinct terms."""
    train_counts = blocks.selectExpr(
        "inline(arrays_zip(terms, counts)) AS (term, n)"
    ).filter("n > 0")
    with temporary_table(
        train_counts.groupBy("term").agg(F.sum("n").alias("count"))
    ) as vocabulary:
        vocabulary = _assign_codes(vocabulary, settings)
        terms = blocks.selectExpr("block", "posexplode(terms) AS (slot, term)")
        term_stats = skew_join(terms, vocabulary.hint("shuffle_hash"), "term")
        packed = term_stats.drop("term").mapInArrow(
            _pack_term_stats, "block long, records binary"
        )
        return materialize(packed), _count_symbols(vocabulary, settings)


def _encode_block(
    counts: _CorpusStats, block: pa.Table, term_stats: pa.Table
) -> pa.Table:
    """Encode tokens as symbols and sum the count-based metrics for each document."""
    count, code = np.zeros((2, block["n_terms"][0].as_py()), np.int64)
    records = np.frombuffer(
        b"".join(term_stats["records"].to_pylist()), _TERM_STATS_DTYPE
    )
    count[records["slot"]], code[records["slot"]] = records["count"], records["code"]
    symbol = counts.symbol_of_code[code]
    total_mass = counts.masses.sum() if counts.train_tokens else 1
    term_metrics = {
        "n_known": np.minimum(count, 1),
        "base_score": np.log10((count + 1) / total_mass),
        "word_score": np.log10((count + 1) / counts.masses[symbol]),
    }

    documents = block["documents"][0].values
    tokens = np.frombuffer(block["tokens"][0].as_buffer(), "<i4")
    start_offsets = lengths_to_offsets(documents.field("n_tokens").to_numpy())[:-1]
    doc_metrics = {
        name: np.add.reduceat(values[tokens], start_offsets)
        for name, values in term_metrics.items()
    }
    documents = make_struct_array(
        **dict(zip(documents.type.names, documents.flatten())), **doc_metrics
    )
    return pa.table(
        {
            "block": block["block"],
            "documents": _to_single_row(documents),
            "symbols": _to_single_row(symbol[tokens]),
        }
    )


def _encode_corpus(
    rows: DataFrame, block_bytes: int, settings: ModelSettings
) -> tuple[DataFrame, _CorpusStats]:
    """Return one materialised ``block, documents, symbols`` row per block, and the statistics the network needs."""
    doc_fields = (
        f"doc_id: {get_id_type(rows)}, version: long, held_out: boolean, n_tokens: long"
    )
    tokenized = rows.mapInArrow(
        lambda batches: map(_tokenize_block, rebatch_texts(batches, block_bytes)),
        f"documents array<struct<{doc_fields}>>, tokens binary, terms array<binary>, counts array<long>",
    )
    # Materialise the blocks together with their ids, so that a task retry cannot change them.
    with_ids = tokenized.withColumn("block", monotonically_increasing_id())
    with releasing_shuffles(rows.sparkSession), temporary_table(with_ids) as blocks:
        n_blocks, (term_stats, counts) = blocks.count(), _compute_term_stats(
            blocks, settings
        )
        tokens = blocks.selectExpr(
            "block", "documents", "tokens", "size(terms) AS n_terms"
        )
        left, right = (
            _repartition_by_block(df, n_blocks).groupBy("block")
            for df in (tokens, term_stats)
        )
        doc_fields += ", n_known: long, base_score: double, word_score: double"
        schema = f"block long, documents array<struct<{doc_fields}>>, symbols binary"
        encoded = left.cogroup(right).applyInArrow(
            lambda block, stats: _encode_block(counts, block, stats), schema
        )
        return materialize(encoded), counts


def _unpack_blocks(blocks: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    return blocks["documents"].flatten(), np.frombuffer(
        TextBatch.of(blocks["symbols"]).raw, "<u2"
    )


def _iter_training_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for documents, symbols in map(_unpack_blocks, batches):
        texts = TextBatch(
            symbols.tobytes(),
            symbols.itemsize
            * lengths_to_offsets(documents.field("n_tokens").to_numpy()),
        )
        rows = pa.record_batch(
            {
                "version": documents.field("version"),
                "symbols": texts.to_arrow().cast(pa.binary()),
            }
        )
        yield rows.filter(~documents.field("held_out").to_numpy(zero_copy_only=False))


def _score_blocks(
    model: RecurrentModel, parameters: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents, symbols in map(_unpack_blocks, batches):
        log_probs = model.log_likelihoods(
            parameters, symbols, documents.field("n_tokens").to_numpy()
        )
        yield pa.record_batch(
            {"document": documents, "symbol_score": log_probs / math.log(10)}
        )


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document in full.

    Text is split on ASCII whitespace with A to Z lower-cased, and each document gets one end token. Returns one row per
    input row, with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under the add-one unigram model) and ``score`` (under the recurrent model).

    Null text yields only the end token. Duplicate rows are each counted and scored, but are deduplicated to train the
    network. A row is used for training if ``held_out`` is false or null. With no training rows, all tokens are unknown
    and the network keeps its initial parameters. Other columns are ignored.

    ``block_bytes`` limits memory use per task. The model depends on neither this value nor the input partitioning.
    """
    if settings.common_words + settings.endings + 2 > 1 << 16:
        raise ValueError("the common words and endings must fit 16 bits")
    limit_arrow_batch_size(documents.sparkSession)
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    rows = documents.select(
        "doc_id",
        version_hash().alias("version"),
        held_out.alias("held_out"),
        text().alias("text"),
    )
    encoded, counts = _encode_corpus(rows, block_bytes, settings)

    model = RecurrentModel(
        counts.masses,
        int(counts.symbol_of_code[1]),
        settings.hidden,
        settings.n_classes,
    )
    train_df = encoded.mapInArrow(
        _iter_training_documents, "version long, symbols binary"
    )
    score_fn = partial(
        _score_blocks,
        model,
        train_network(train_df, counts.train_tokens, model, settings),
    )
    doc_type = encoded.schema["documents"].dataType.elementType.simpleString()
    scored = encoded.mapInArrow(score_fn, f"document {doc_type}, symbol_score double")
    return scored.selectExpr(
        *(f"document.{name}" for name in ("doc_id", "held_out", "n_tokens", "n_known")),
        f"{counts.train_tokens}L AS train_tokens",
        "document.base_score",
        "symbol_score + document.word_score AS score",
    )
