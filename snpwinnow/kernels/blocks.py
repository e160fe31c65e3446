"""Haplotype block selection within one window of a chromosome.

All steps share ``BLOCK_RESULT_SCHEMA``: each row spans variant ``first`` at ``bp1`` to variant ``last`` at ``bp2``.

======== ==========================================================================================
kind     meaning
======== ==========================================================================================
pair     two nearby variants, with their ``evidence`` score
span     an unresolved candidate block; ``evidence`` is set if shorter candidates were deferred
block    an accepted candidate, with its ``variant_ids``
variant  a single variant that may still be assigned to an unresolved span
outside  a single variant that belongs to no block
======== ==========================================================================================
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snpwinnow.kernels.linkage import VariantPairs, VariantTile, classify_counts

# A strong-LD pair scores 1 and a recombinant pair -19, so a sum >= 0 means at least 95% of informative pairs are strong.
MIN_STRONG_LD_RATIO = 19

BLOCK_RESULT_SCHEMA = "kind string, first string, bp1 bigint, last string, bp2 bigint, evidence bigint, variant_ids array<string>"

_FREE, _CONTESTED, _TAKEN = 0, 1, 2


def _build_result_table(
    kind: str,
    variants: pa.Table,
    first: np.ndarray,
    last: np.ndarray,
    evidence: np.ndarray | None = None,
    members: list[list[str]] | None = None,
) -> pa.Table:
    ids = variants["variant_id"]
    pos = variants["pos"]
    id_list_type = pa.list_(pa.string())
    return pa.table(
        {
            "kind": pa.repeat(kind, len(first)),
            "first": ids.take(first),
            "bp1": pos.take(first),
            "last": ids.take(last),
            "bp2": pos.take(last),
            "evidence": (
                pa.nulls(len(first), pa.int64()) if evidence is None else evidence
            ),
            "variant_ids": (
                pa.nulls(len(first), id_list_type)
                if members is None
                else pa.array(members, id_list_type)
            ),
        }
    )


def examine(tile: VariantTile, nearby_pairs: VariantPairs) -> pa.Table:
    """Score a tile's pairs. Resolve its blocks immediately if it covers a whole window; otherwise emit the pairs."""
    first, last, counts = nearby_pairs
    is_strong, is_recombinant = classify_counts(counts)
    evidence = is_strong - MIN_STRONG_LD_RATIO * is_recombinant
    owned_indices = np.flatnonzero(tile.variants["pos"].to_numpy() < tile.end)
    variant_rows = _build_result_table(
        "variant", tile.variants, owned_indices, owned_indices
    )
    if not tile.is_whole_window:
        pair_rows = _build_result_table("pair", tile.variants, first, last, evidence)
        return (
            pa.concat_tables([pair_rows, variant_rows])
            if tile.is_one_chunk
            else pair_rows
        )

    evidence_matrix = np.zeros((len(tile.variants),) * 2, np.int64)
    evidence_matrix[first, last] = evidence
    span_evidence = evidence_matrix.cumsum(axis=1)[::-1].cumsum(axis=0)[::-1][
        first, last
    ]
    is_candidate = is_strong & (span_evidence >= 0) & (first < len(owned_indices))
    span_rows = _build_result_table(
        "span", tile.variants, first[is_candidate], last[is_candidate]
    )
    return settle(
        pa.concat_tables([span_rows, variant_rows]), tile.start + tile.max_distance
    )


def settle(results: pa.Table, overlap_end: int) -> pa.Table:
    """Greedily resolve as many as possible of the spans and variants that start in one window, longest span first.

    A span is dropped if it overlaps a block, and accepted if all its variants are free. Otherwise it stays unresolved
    and marks its variants as contested. Variants before position ``overlap_end`` or beyond this window start out
    contested, because spans from other windows may include them. Variants that a deferred span may include are also
    marked as contested.
    """
    span_rows = results.filter(pc.equal(results["kind"], "span"))
    variant_rows = results.filter(pc.equal(results["kind"], "variant"))
    variants = pa.table(
        {"pos": variant_rows["bp1"], "variant_id": variant_rows["first"]}
    )
    variants = variants.sort_by([("pos", "ascending"), ("variant_id", "ascending")])
    ids = variants["variant_id"].combine_chunks()
    first, last = (
        pc.index_in(span_rows[column], ids).fill_null(len(ids)).to_numpy()
        for column in ("first", "last")
    )
    order = np.lexsort(
        (-last, first, span_rows["bp1"].to_numpy() - span_rows["bp2"].to_numpy())
    )

    variant_states = bytearray(
        _CONTESTED if pos < overlap_end else _FREE
        for pos in variants["pos"].to_pylist()
    )
    variant_states.append(_CONTESTED)
    span_states = np.full(len(span_rows), _FREE)
    has_deferred = span_rows["evidence"].is_valid().to_pylist()
    for span_index, start, end in zip(
        order.tolist(), first[order].tolist(), (last[order] + 1).tolist()
    ):
        covered = variant_states[start:end]
        if _TAKEN not in covered:
            span_states[span_index] = span_state = (
                _CONTESTED if _CONTESTED in covered else _TAKEN
            )
            variant_states[start:end] = [span_state] * len(covered)
        elif has_deferred[span_index]:
            variant_states[start : start + covered.index(_TAKEN)] = [
                _CONTESTED
            ] * covered.index(_TAKEN)

    first, last, id_list = (
        first[span_states == _TAKEN],
        last[span_states == _TAKEN],
        ids.to_pylist(),
    )
    tables = [
        _build_result_table(
            "block",
            variants,
            first,
            last,
            members=[id_list[start : end + 1] for start, end in zip(first, last)],
        ),
        span_rows.filter(span_states == _CONTESTED),
    ]
    for kind, state in (("variant", _CONTESTED), ("outside", _FREE)):
        indices = np.flatnonzero(np.frombuffer(variant_states, np.uint8)[:-1] == state)
        tables.append(_build_result_table(kind, variants, indices, indices))
    return pa.concat_tables(tables)
