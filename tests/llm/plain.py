"""Brute-force reference implementations of the operators, used to compute expected results."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

import xxhash

from tests.llm.corpus import Document, dedupe_and_sort_documents


def split_words(text: str | None, lower: bool = False) -> list[str]:
    raw = (text or "").encode()
    return [word.decode() for word in (raw.lower() if lower else raw).split()]


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def sliding_windows(sequence: Sequence, width: int) -> list:
    sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def covered_positions(starts: Iterable[int], width: int) -> set[int]:
    return {pos for start in starts for pos in range(start, start + width)}


def contiguous_spans(positions: set[int]) -> tuple[tuple[int, int], ...]:
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return tuple((group[0][1], group[-1][1] + 1) for group in groups)


def find_repeated_positions(words: Sequence[str], width: int) -> set[int]:
    counts = Counter(windows := sliding_windows(words, width))
    return covered_positions(
        (start for start, window in enumerate(windows) if counts[window] > 1), width
    )


def repeated_bytes(
    documents: Iterable[Document], width: int
) -> dict[Document, set[int]]:
    windows_by_doc = {
        document: sliding_windows((document[1] or "").encode(), width)
        for document in documents
    }
    counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    return {
        document: covered_positions(
            (start for start, window in enumerate(windows) if counts[window] > 1), width
        )
        for document, windows in windows_by_doc.items()
    }


def repeated_words(
    documents: Iterable[Document], width: int
) -> dict[Document, set[int]]:
    seen, removed = set(), {}
    for document in dedupe_and_sort_documents(documents):
        removed[document] = set()
        for start, window in enumerate(
            sliding_windows(split_words(document[1]), width)
        ):
            if window in seen:
                removed[document] |= covered_positions([start], width)
            seen.add(window)
    return removed


def simhash(text: str | None, width: int = 4) -> int:
    words = split_words(text, lower=True)
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(values: Iterable[int], max_distance: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def find_phrase_matches(
    text: str | None, items: Iterable[Document], width: int, slop: int = 0
) -> set[tuple]:
    """Return ``item_id, start, end`` for the shortest match of each phrase at each start position."""
    words, matches = extract_terms(text), set()
    for item_id, item_text in items:
        terms = extract_terms(item_text)
        for phrase in (
            set(sliding_windows(terms, min(width, len(terms)))) if terms else ()
        ):
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                n_matched = 0
                for end, word in enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                ):
                    n_matched += word == phrase[n_matched]
                    if n_matched == len(phrase):
                        matches.add((item_id, start, end))
                        break
    return matches


def spelling_groups(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> Counter:
    """Return ``word, form, root, n, n_near, form_n`` rows by enumerating all single-character edits of each word."""
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(vocab))
    neighbours = {}
    forms = {}
    for word, n in vocab.items():
        splits = [
            (word[:pos], word[pos + skipped :])
            for pos in range(len(word) + 1)
            for skipped in (0, 1)
        ]
        neighbours[word] = {
            head + char + tail for head, tail in splits for char in ["", *alphabet]
        } & vocab.keys()
        neighbours[word].discard(word)
        best = min(
            neighbours[word], key=lambda other: (-vocab[other], other), default=word
        )
        forms[word] = best if vocab[best] >= 2 * n else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    rows = (
        (
            word,
            form,
            find_root(word),
            vocab[word],
            len(neighbours[word]),
            vocab.get(form),
        )
        for word, form in forms.items()
    )
    return Counter(rows)


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: Sequence) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _build_merkle_tree(leaves: list[str], fan_in: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof: the left and right siblings of its path at every level."""
    nodes, proofs, positions = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fan_in
            proof.append((nodes[start:pos], nodes[pos + 1 : start + fan_in]))
        nodes = [
            sha256(*nodes[start : start + fan_in])
            for start in range(0, len(nodes), fan_in)
        ]
        positions = [pos // fan_in for pos in positions]
    return nodes[0], proofs


def merkle_proofs(rows: Iterable[Sequence], fan_in: int = 8) -> list[tuple]:
    """Build full trees over ``doc_id, source, lang, n_chars, text``; return ``doc_id, leaf, subroot, root, proof``."""
    partitions = defaultdict(list)
    for row in rows:
        partitions[row[2] is not None, (row[2] or "").encode()].append(
            (row[0] is None, row[0], leaf_of(row))
        )
    partitions = [sorted(partitions[key]) for key in sorted(partitions)]
    subtrees = [
        _build_merkle_tree([leaf for *_, leaf in partition], fan_in)
        for partition in partitions
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_in
    )
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(partition, proofs)
    ]


def compute_root_from_proof(node: str, proof: Iterable[Sequence]) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256(*left_siblings, node, *right_siblings)
    return node


def _chained_hash(values: Iterable[bytes]) -> int:
    """Compute Spark's multi-column ``xxhash64`` as an unsigned integer, using each hash as the seed for the next."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def order_minhash(
    text: str | None, k: int = 2, tuple_size: int = 2, n_slots: int = 64
) -> str:
    """Compute the Order MinHash fingerprint by re-sorting all occurrence-indexed k-mers for every slot."""
    tokens = [
        "",
        *re.findall(
            r"[^\s\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF]{1,32}|\S",
            text or "",
            re.ASCII,
        ),
    ]
    kmers = [
        _chained_hash(token.encode() for token in tokens[start : start + k])
        for start in range(len(tokens))
    ]
    occurrences, indexed_kmers = Counter(), []
    for position, kmer in enumerate(value >> 31 << 31 for value in kmers):
        hashed = _chained_hash(
            [kmer.to_bytes(8, "little"), occurrences[kmer].to_bytes(4, "little")]
        )
        indexed_kmers.append((hashed >> 31 << 31 ^ 1 << 63 | position, position))
        occurrences[kmer] += 1
    fingerprint = ""
    for offset in ((slot << 64) // n_slots for slot in range(n_slots)):
        smallest = sorted(
            ((value - offset) % (1 << 64), position)
            for value, position in indexed_kmers
        )[:tuple_size]
        in_text_order = (
            kmers[position].to_bytes(8, "little")
            for position in sorted(pos for _, pos in smallest)
        )
        fingerprint += f"{_chained_hash(in_text_order) >> 32:08x}"
    return fingerprint
