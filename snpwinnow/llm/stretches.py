"""Co-locate the identical windows of a corpus without shuffling one row per window.

Each document is split into overlapping *segments* (the ``stretch`` column): runs of windows that share an anchor.
Identical windows have the same anchor, so a segment whose anchor is unique in the corpus has no duplicates and is not
shuffled. The rest are grouped by anchor into *shards* of bounded size, where an operator compares their contents.

An anchor with too many segments is salted across several *parts*. Each part resolves its own duplicates locally and
emits one 128-bit digest per distinct window, which is used to find duplicates across parts.

A periodic passage is resolved within its document and emits two segments regardless of its length.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnull,
    row_number,
    when,
)

from snpwinnow.llm.batches import map_group_batches, map_text_batches
from snpwinnow.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    get_key_schema,
    select_keyed_text,
    text,
)
from snpwinnow.llm.kernels.arrays import (
    flag_group_starts,
    group_sizes,
    merge_spans,
    parent_indices,
    concat_ranges,
)
from snpwinnow.llm.kernels.texts import TextBatch
from snpwinnow.partitioning import skew_join, repartition_for_compute
from snpwinnow.scratch import materialize, releasing_shuffles, temporary_table

# Target number of segments per part (of one anchor) and per shard (across anchors).
PART_STRETCHES = 512
SHARD_STRETCHES = 1024


class TextSegments(NamedTuple):
    """Segments of a batch of texts. ``start`` is a unit offset in the text; byte offsets are relative to the batch.

    The first ``echoed`` units from ``start`` are known duplicates of earlier units, and may extend past the segment.
    """

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    first_byte: np.ndarray
    end_byte: np.ndarray
    echoed: np.ndarray


class WindowComparison(NamedTuple):
    """Result of comparing the windows in a shard. Windows are indexed consecutively across all of its segments."""

    n_windows: np.ndarray
    removed: np.ndarray
    first_of_kind: np.ndarray
    contents: Callable[[np.ndarray], list[bytes]]


class RepeatFinder(Protocol):
    """Interface through which an operator defines its windows and finds the duplicate ones within a shard."""

    window: int
    keeps_first: bool

    def cut(self, texts: TextBatch) -> TextSegments:
        """Split the given documents into segments."""

    def compare(
        self, segments: TextBatch, bucket_sizes: np.ndarray
    ) -> WindowComparison:
        """Compare the segments within each bucket. A bucket is one part of one anchor, sorted in corpus order."""


def _list_anchors(finder: RepeatFinder, batch: pa.RecordBatch) -> pa.RecordBatch:
    segments = finder.cut(TextBatch.of(batch["text"]))
    return (
        batch.select(DOCUMENT_KEY)
        .take(segments.text)
        .append_column("anchor", pa.array(segments.anchor))
    )


def _find_shared_anchors(documents: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Return ``shared`` per document key: its anchors that occur more than once, each with its number of parts."""
    anchor_rows = map_text_batches(
        select_keyed_text(documents),
        partial(_list_anchors, finder),
        f"{get_key_schema(documents)}, anchor long",
    )
    with releasing_shuffles(documents.sparkSession), temporary_table(
        anchor_rows
    ) as anchors:
        counts = anchors.groupBy("anchor").count().filter("count > 1")
        shared_anchors = skew_join(
            anchors,
            counts.selectExpr("anchor", f"ceil(count / {PART_STRETCHES}) AS n_parts"),
            "anchor",
        )
        return materialize(
            shared_anchors.groupBy(*DOCUMENT_KEY).agg(
                expr("collect_set(struct(anchor, n_parts)) AS shared")
            )
        )


def _extract_shared_segments(
    finder: RepeatFinder, last_version: list[int], batch: pa.RecordBatch
) -> pa.RecordBatch:
    # The join makes a document's duplicate rows adjacent, so a task segments it only once however often it repeats.
    versions = [*last_version, *batch["version"].to_pylist()]
    batch, last_version[:] = (
        batch.filter(flag_group_starts(np.array(versions))[len(last_version) :]),
        versions[-1:],
    )
    texts = TextBatch.of(batch["text"])
    shared_anchors = batch["shared"].flatten()
    segments = finder.cut(texts)
    anchor_index = pc.index_in(segments.anchor, shared_anchors.field("anchor"))
    is_shared = anchor_index.is_valid().to_numpy(zero_copy_only=False)
    row, anchor, start, first_byte, end_byte, repeat_length = (
        field[is_shared] for field in segments
    )
    contents = [
        texts.raw[first:end]
        for first, end in zip(first_byte.tolist(), end_byte.tolist())
    ]
    columns = {
        "anchor": anchor,
        "n_parts": shared_anchors.field("n_parts").take(anchor_index.drop_null()),
        "start": start.astype(np.int32),
        "echoed": repeat_length.astype(np.int32),
        "stretch": pa.array(contents, pa.binary()),
    }
    return pa.record_batch(
        {name: batch[name].take(row) for name in DOCUMENT_KEY} | columns
    )


def _search_shard(finder: RepeatFinder, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the spans to remove, plus one ``digest`` row per distinct window for anchors with multiple parts."""
    shard = shard.filter(
        flag_group_starts(
            *(shard[name].to_numpy() for name in ("anchor", "version", "start"))
        )
    )
    bucket_sizes = group_sizes(
        flag_group_starts(shard["anchor"].to_numpy(), shard["part"].to_numpy())
    )
    comparison = finder.compare(TextBatch.of(shard["stretch"]), bucket_sizes)
    row = parent_indices(comparison.n_windows)
    start = concat_ranges(shard["start"].to_numpy(), comparison.n_windows)
    segment_start = shard["start"].to_numpy()
    repeat_length = shard["echoed"].to_numpy()
    periodic_spans = np.stack(
        [np.arange(len(shard)), segment_start, segment_start + repeat_length]
    )[:, repeat_length > 0]
    duplicate_spans = [
        row[comparison.removed],
        start[comparison.removed],
        start[comparison.removed] + finder.window,
    ]
    resolved_spans = merge_spans(*np.hstack([periodic_spans, duplicate_spans]))
    unresolved = np.flatnonzero(
        comparison.first_of_kind & (shard["n_parts"].to_numpy() > 1)[row]
    )
    digests = [None] * len(resolved_spans[0]) + [
        xxhash.xxh3_128_digest(content) for content in comparison.contents(unresolved)
    ]
    rows, starts, ends = np.hstack(
        [
            resolved_spans,
            [row[unresolved], start[unresolved], start[unresolved] + finder.window],
        ]
    )
    columns = {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
        "digest": pa.array(digests, pa.binary()),
    }
    return pa.record_batch(
        {name: shard[name].take(rows) for name in DOCUMENT_KEY} | columns
    )


def find_repeated_spans(documents: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Return ``spans``, the possibly overlapping ranges of units to remove, for each document key with repeats."""
    key_schema = get_key_schema(documents)
    corpus_order = [asc_nulls_last("doc_id"), "version", "start"]
    joined, anchors_col = join_results(
        documents, _find_shared_anchors(documents, finder), "inner"
    )
    segments = map_text_batches(
        joined.select(f"{anchors_col}.*", text().alias("text")),
        partial(_extract_shared_segments, finder, []),
        f"{key_schema}, anchor long, n_parts long, start int, echoed int, stretch binary",
    ).withColumn("part", expr("pmod(xxhash64(version, start), n_parts)"))
    spans = map_group_batches(
        repartition_for_compute(segments, "anchor", "part").sortWithinPartitions(
            "anchor", "part", *corpus_order
        ),
        ["anchor", "part"],
        partial(_search_shard, finder),
        f"{key_schema}, start int, end int, digest binary",
        SHARD_STRETCHES,
    )

    # A digest has at most one row per part. Resolved spans have a null digest, so partition by document to avoid skew.
    digest_window = Window.partitionBy("digest", when(isnull("digest"), col("version")))
    if finder.keeps_first:
        occurrences = row_number().over(digest_window.orderBy(*corpus_order))
    else:
        occurrences = count("*").over(digest_window)
    spans_to_remove = spans.withColumn("occurrences", occurrences).filter(
        "digest IS NULL OR occurrences > 1"
    )
    return spans_to_remove.groupBy(*DOCUMENT_KEY).agg(
        expr("collect_list(struct(start, end)) AS spans")
    )
