"""Order MinHash document fingerprints (Marçais et al., 2019), a locality-sensitive hash for edit distance.

A *k-mer* is a sequence of ``k`` consecutive tokens. Each is tagged with its occurrence number, so repeated k-mers count
separately. Each *slot* of the fingerprint applies a random permutation to the tagged k-mers, selects the smallest few,
and hashes them in text order. Two texts match in a slot only if they share those k-mers in the same order.

All permutations come from a single hash ring, with each slot starting at a different point. Each permutation is
uniformly random, but a text needs only two sorts in total rather than one per slot. The implementation uses only
built-in Spark functions and requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    concat,
    expr,
    get,
    least,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from snpwinnow.llm.documents import text

# Tokens are words delimited by ASCII whitespace, split into chunks of up to 32 characters. In scripts written
# without spaces (Thai to Myanmar, Khmer, Chinese and Japanese), each character is a token.
TOKEN_PATTERN = r"[^\s\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}]{1,32}+|\S"

# Fast path: for text with no characters in this range, the second pattern gives the same tokens several times faster.
_MAYBE_UNSPACED = r"[\x{0E00}-\x{9FFF}]"
_SPACED_PATTERN = r"\S{1,32}+"

SLOT_DIGITS = 8

# Each k-mer is packed into a long, with its hash in the high bits and its position in the low bits, to avoid
# sorting structs.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Most k-mers occur at most this many times, and are numbered by checking preceding entries instead of by binary search.
_FEW_OCCURRENCES = 4


@dataclass(frozen=True)
class SketchConfig:
    """Tokens per k-mer, k-mers per slot, and slot count. Fingerprints are comparable only under the same config."""

    k: int = 2
    tuple_size: int = 2
    n_slots: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_slots) < 1:
            raise ValueError("k, tuple_size and n_slots must be positive")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all uses in ``body``. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda x: body(x))[0]


def _bisect_left(sorted_values: Column, target: Column) -> Column:
    """Count the values in a sorted array that are less than ``target``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, candidate - 1) < target, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_values) + 0.5).cast("int"), lit(0)), lit(0), advance
    )


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _kmer_hash(tokens: Column, position: Column, k: int) -> Column:
    return xxhash64(
        tokens[position], *(get(tokens, position + offset) for offset in range(1, k))
    )


def _build_sorted_kmers(tokens: Column, k: int) -> Column:
    """Return the k-mer starting at each token, sorted by hash so that equal k-mers are adjacent and in text order."""
    return sort_array(
        transform(
            tokens,
            lambda _, pos: _pack_hash_and_position(_kmer_hash(tokens, pos, k), pos),
        )
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return the k-mers sorted by a hash of their content and occurrence number."""

    def rehash(kmer: Column, index: Column) -> Column:
        content_hash = kmer.bitwiseAND(~_POSITION_MASK)
        occurrence = when(get(kmers, index - 1) < content_hash, 0)
        for n_previous in range(1, _FEW_OCCURRENCES):
            occurrence = occurrence.when(
                get(kmers, index - (n_previous + 1)) < content_hash, n_previous
            )
        occurrence = occurrence.otherwise(index - _bisect_left(kmers, content_hash))
        return _pack_hash_and_position(
            xxhash64(content_hash, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )

    return sort_array(transform(kmers, rehash))


def _compute_slots(tokens: Column, ring: Column, config: SketchConfig) -> Column:
    def hash_slot(start: Column) -> Column:
        indices = sequence(start, start + least(size(ring), lit(config.tuple_size)) - 1)
        positions = transform(
            indices,
            lambda index: ring[index % size(ring)]
            .bitwiseAND(_POSITION_MASK)
            .cast("int"),
        )
        ordered_hashes = transform(
            sort_array(positions), lambda pos: _kmer_hash(tokens, pos, config.k)
        )
        return lpad(
            F.hex(shiftrightunsigned(xxhash64(ordered_hashes), 64 - 4 * SLOT_DIGITS)),
            SLOT_DIGITS,
            "0",
        )

    ring_points = ", ".join(
        f"{(slot << 64) // config.n_slots - (1 << 63)}L"
        for slot in range(config.n_slots)
    )
    start_indices = transform(
        expr(f"array({ring_points})"), lambda point: _bisect_left(ring, point)
    )
    return lower(array_join(transform(start_indices, hash_slot), ""))


def order_minhash(content: Column, config: SketchConfig = SketchConfig()) -> Column:
    """Fingerprint the full text as :data:`SLOT_DIGITS` lower-case hex digits per slot. Null is treated as empty text.

    An empty start token is prepended and trailing k-mers are truncated, so every text has at least one k-mer.
    """

    def build_sketch(tokens: Column) -> Column:
        return _let(
            _let(_build_sorted_kmers(tokens, config.k), _build_hash_ring),
            lambda ring: _compute_slots(tokens, ring, config),
        )

    content = coalesce(content, lit(""))
    general_tokens, spaced_tokens = (
        regexp_extract_all(content, lit(pattern), 0)
        for pattern in (TOKEN_PATTERN, _SPACED_PATTERN)
    )
    words = when(content.rlike(_MAYBE_UNSPACED), general_tokens).otherwise(
        spaced_tokens
    )
    return _let(concat(array(lit("")), words), build_sketch)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two fingerprints: 1 for identical texts, null if either is null.

    Similarity decreases with edit distance and, unlike a Jaccard estimate, also when passages are only reordered.
    """
    slots = (
        regexp_extract_all(fingerprint, lit(f".{{{SLOT_DIGITS}}}"), 0)
        for fingerprint in (left, right)
    )
    matches = zip_with(*slots, lambda x, y: x.eqNullSafe(y))
    return _let(
        matches,
        lambda flags: try_divide(
            array_size(array_remove(flags, False)), array_size(flags)
        ),
    )


def fingerprint_documents(
    documents: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column with the :func:`order_minhash` of ``text``.

    The fingerprint depends only on a row's tokens, so identical texts, duplicate rows and texts that differ only in
    whitespace get the same one. Null text is treated as empty. If a text has fewer than ``tuple_size`` k-mers, every
    slot uses all of them. Hash ties between k-mers are broken by position.
    """
    return documents.withColumn("fingerprint", order_minhash(text(), config))
