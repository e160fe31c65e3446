"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is partitioned by document: each *segment* covers a few megabytes of complete documents and has one posting
list per term. Posting lists therefore do not grow with the corpus, even for frequent terms, and segments are searched
independently. The index is a regular table that can be written once and reused for any number of benchmarks.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
)

from snpwinnow.llm.batches import map_text_batches
from snpwinnow.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    get_id_type,
    get_key_schema,
    select_keyed_text,
    text,
)
from snpwinnow.llm.expressions import lower_ascii
from snpwinnow.llm.kernels.arrays import (
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
    segment_sums,
)
from snpwinnow.llm.kernels.postings import IndexSegment
from snpwinnow.llm.kernels.texts import TextBatch, WordBatch
from snpwinnow.operators.numbering import number_rows
from snpwinnow.partitioning import (
    broadcast_if_small,
    skew_join,
    repartition_for_compute,
)
from snpwinnow.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
    temporary_table,
)

# After ASCII lowercasing, a term is a sequence of digits, letters a-z and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATOR_BYTES = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SEGMENT_BYTES = 4 << 20

# Maximum number of benchmark phrases per broadcast block. Each block requires one scan of the index.
BLOCK_PHRASES = 250_000


def _build_index_segment(
    segment_counter: Iterator[int], batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = WordBatch.of(TextBatch.of(batch["text"]).lower(), _SEPARATOR_BYTES)
    term_ids, terms = words.encode()
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype("<u4")
    posting_lists = TextBatch(
        positions.tobytes(), 4 * lengths_to_offsets(np.append(0, np.bincount(term_ids)))
    )
    documents = make_struct_array(
        doc_id=batch["doc_id"], version=batch["version"], n_words=words.counts
    )
    return pa.record_batch(
        {
            "segment": np.full(
                posting_lists.n_texts,
                TaskContext.get().partitionId() << 32 | next(segment_counter),
            ),
            "term": pa.concat_arrays([pa.nulls(1, terms.type), terms]).cast(
                pa.binary()
            ),
            "positions": posting_lists.to_arrow().cast(pa.binary()),
            "documents": make_list_array(
                documents, np.append(len(documents), np.zeros(len(terms), np.int64))
            ),
        }
    )


def build_index(documents: DataFrame) -> DataFrame:
    """Build the inverted index, with columns ``segment, term, positions, documents``, without a shuffle.

    ``positions`` holds ascending 32-bit word offsets into the segment's concatenated documents. Each segment has one
    metadata row with a null term, whose ``documents`` lists the document keys and lengths in concatenation order.
    """
    documents_type = (
        f"array<struct<doc_id: {get_id_type(documents)}, version: long, n_words: long>>"
    )
    schema = f"segment long, term binary, positions binary, documents {documents_type}"
    # Each task gets its own copy of this counter and prefixes it with the partition id to keep segment ids unique.
    segment_counter = iter(range(1 << 32))
    return map_text_batches(
        select_keyed_text(documents),
        partial(_build_index_segment, segment_counter),
        schema,
        SEGMENT_BYTES,
    )


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct ``item_id, terms`` n-grams of length ``window``. A shorter, non-empty item is one phrase."""
    terms = regexp_extract_all(lower_ascii(text()), lit(TERM_PATTERN), 0).cast(
        "array<binary>"
    )
    ngrams_expr = f"transform(sequence(1, greatest(1, size(terms) - {window - 1})), at -> slice(terms, at, {window}))"
    items = benchmark.select("item_id", terms.alias("terms")).filter("size(terms) > 0")
    return items.selectExpr("item_id", f"explode({ngrams_expr}) AS terms").distinct()


def _search_segment(block: Broadcast, slop: int, postings: pa.Table) -> pa.Table:
    documents = postings["documents"].combine_chunks().flatten()
    posting_lists = TextBatch.of(postings["positions"].combine_chunks())
    document_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    segment = IndexSegment(
        np.frombuffer(posting_lists.raw, "<u4"),
        posting_lists.lengths // 4,
        document_offsets,
    )

    phrase_ids, lengths, words = block.value
    word_to_term_id = (
        pc.index_in(words.dictionary, postings["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    term_ids = word_to_term_id.astype(np.int64)[words.indices.to_numpy()]
    offsets = lengths_to_offsets(lengths)
    has_all_terms = segment_sums(term_ids < 0, offsets) == 0
    matches = [np.empty((4, 0), np.int64)]
    for length in np.unique(lengths[has_all_terms]):
        candidates = np.flatnonzero(has_all_terms & (lengths == length))
        for phrase_indices, *locations in segment.search(
            term_ids[offsets[candidates, None] + np.arange(length)], slop
        ):
            matches.append([candidates[phrase_indices], *locations])
    phrase_indices, document_indices, start, end = np.hstack(matches)
    keys = {name: documents.field(name).take(document_indices) for name in DOCUMENT_KEY}
    spans = {
        "start": start,
        "end": end,
        "exact": end - start == lengths[phrase_indices],
    }
    return pa.table({**keys, "number": phrase_ids.take(phrase_indices), **spans})


def _search_block(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    table = phrases.toArrow()
    term_lists = table["terms"].combine_chunks()
    words = term_lists.flatten().dictionary_encode()
    block = index.sparkSession.sparkContext.broadcast(
        (table["number"], term_lists.value_lengths().to_numpy(), words)
    )
    query_terms = phrases.selectExpr(
        "explode(array_append(terms, NULL)) AS wanted"
    ).distinct()
    postings = index.join(
        broadcast_if_small(query_terms, len(words.dictionary)),
        expr("term <=> wanted"),
        "left_semi",
    )
    key_schema = get_key_schema(index.selectExpr("inline(documents)"))
    schema = f"{key_schema}, number long, start long, end long, exact boolean"

    def search(segment: pa.Table) -> pa.Table:
        return _search_segment(block, slop, segment)

    matches = materialize(
        repartition_for_compute(postings, "segment")
        .groupBy("segment")
        .applyInArrow(search, schema)
    )
    block.unpersist()
    return matches


def _find_phrases(
    index: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the matches of each distinct phrase, keyed by ``number``, and a ``number, item_id`` phrase-to-item mapping.

    Phrases are deduplicated, so a phrase shared by several items is searched only once.
    """
    item_phrases = _extract_phrases(benchmark, window)
    phrases, n_phrases = number_rows(
        item_phrases.select("terms").distinct(), [], "number"
    )
    block_matches = (
        _search_block(
            index,
            phrases.filter(col("number").between(start, start + BLOCK_PHRASES - 1)),
            slop,
        )
        for start in range(0, max(n_phrases, 1), BLOCK_PHRASES)
    )
    return reduce(DataFrame.union, block_matches), skew_join(
        item_phrases, phrases, "terms"
    ).drop("terms")


def find_matches(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id, version, item_id, start, end, exact`` for each match of ``window`` consecutive terms of an item.

    ``index`` is the persisted output of :func:`build_index`, and ``benchmark`` has ``item_id`` and ``text``. Up to
    ``slop`` other words may appear between the terms; such a match is the shortest from its start position and is not
    ``exact``. Spans are zero-based term offsets within a document and never cross document boundaries.
    """
    spans, phrase_items = _find_phrases(index, benchmark, window, slop)
    return (
        skew_join(spans, phrase_items, "number")
        .select(*DOCUMENT_KEY, "item_id", "start", "end", "exact")
        .distinct()
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by any match), the sorted matching ``item_ids`` and ``contaminated``.

    Null text is treated as empty in both documents and items. Duplicate items count once. An item with a null id
    contributes to ``n_hit`` but is omitted from ``item_ids``. An empty benchmark flags no documents.
    """
    with releasing_shuffles(documents.sparkSession), temporary_table(
        build_index(documents)
    ) as index:
        spans, phrase_items = _find_phrases(index, benchmark, window, slop)
        document_lengths = materialize(
            index.filter("term IS NULL").selectExpr("inline(documents)")
        )
    covered_words_expr = """aggregate(
        sort_array(collect_set(struct(start, end)) FILTER (WHERE start IS NOT NULL)),
        struct(0L AS n, 0L AS reach),
        (seen, span) -> struct(
            seen.n + greatest(0, span.end - greatest(span.start, seen.reach)), greatest(seen.reach, span.end)
        )
    ).n"""
    matched_items = skew_join(
        spans.select(*DOCUMENT_KEY, "number").distinct(), phrase_items, "number"
    )
    report = (
        document_lengths.unionByName(spans, allowMissingColumns=True)
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            expr(covered_words_expr).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    joined, result_col = join_results(documents, report)
    outputs = {name: col(result_col)[name] for name in ("n_words", "n_hit", "item_ids")}
    return joined.withColumns({**outputs, "contaminated": outputs["n_hit"] > 0}).drop(
        result_col
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag as contaminated, and return the rest unchanged."""
    with releasing_shuffles(documents.sparkSession), temporary_table(
        build_index(documents)
    ) as index:
        keys = (
            _find_phrases(index, benchmark, window, slop)[0]
            .select(*DOCUMENT_KEY)
            .distinct()
        )
        contaminated_keys, metrics = materialize_with_metrics(keys, n_keys="count(*)")
    return join_results(
        documents, broadcast_if_small(contaminated_keys, metrics["n_keys"]), "left_anti"
    )[0]
