"""Encode text to byte-level BPE token ids and decode ids back to text. Neither requires a shuffle."""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snpwinnow.llm.batches import add_columns
from snpwinnow.llm.documents import text
from snpwinnow.llm.kernels.arrays import (
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
    segment_sums,
)
from snpwinnow.llm.kernels.byte_pairs import BytePairEncoder
from snpwinnow.llm.kernels.texts import TextBatch

# Byte-level pre-tokenization pattern. It splits text into words, and merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. Tokenizer files are run with that version, which treats them as neither.
_NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479]"
)

# Bytes that a tokenizer file stores unchanged. All other bytes are mapped to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Larger than the default chunk size because each distinct word is encoded only once per chunk.
_CHUNK_BYTES = 3 << 20


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec.get("added_tokens", [])
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _make_pre_tokenizer(column: pa.Array) -> Callable[[str], list[str]]:
    """Return a :data:`WORD_PATTERN` splitter. Excluding newer Unicode characters is slower, so only do it if any occur."""
    if not pc.match_substring_regex(column, _NEWER_UNICODE_PATTERN).true_count:
        return regex.compile(WORD_PATTERN).findall
    unicode16_pattern = regex.sub(
        r"\\p\{.\}", rf"[\g<0>--{_NEWER_UNICODE_PATTERN}]", WORD_PATTERN
    )
    return regex.compile(unicode16_pattern, regex.VERSION1).findall


class Tokenizer:
    """A byte-level BPE tokenizer. Each string in ``special_tokens`` encodes to a single id wherever it occurs."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        special_tokens: Mapping[str, int],
    ):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.byte_pairs = BytePairEncoder(tokens, merges)
        self.special = dict(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def from_file(cls, path: str, match_special: bool = True) -> Self:
        """Load a ``tokenizer.json``. If ``match_special`` is false, special tokens are encoded as ordinary text."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _check_supported(spec)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        vocab = spec["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        id_to_bytes = {
            vocab[token]: token.translate(byte_decoder).encode("latin-1")
            for token in vocab.keys() - special_tokens.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        return cls(tokens, merges, special_tokens if match_special else {})

    def _split(
        self,
        content: str,
        pre_tokenize: Callable[[str], list[str]],
        special_ids: list[int],
    ) -> list[str | None]:
        """Split text into words. Each special token becomes None, and its id is appended to ``special_ids``."""
        first, *rest = self._special.split(content)
        words = pre_tokenize(first)
        for special_token, following_text in zip(rest[::2], rest[1::2]):
            special_ids.append(self.special[special_token])
            words += [None, *pre_tokenize(following_text)]
        return words

    def encode(self, column: pa.Array) -> pa.ListArray:
        special_ids: list[int] = []
        contents = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        pre_tokenize = _make_pre_tokenizer(column)
        word_lists = [
            self._split(content.decode(errors="replace"), pre_tokenize, special_ids)
            for content in contents
        ]
        words = pa.array(
            list(chain.from_iterable(word_lists)), pa.large_string()
        ).dictionary_encode()
        special_encodings = make_list_array(
            np.array(special_ids, np.int32), np.ones(len(special_ids), np.int64)
        )
        encodings = pa.concat_arrays(
            [self.byte_pairs.encode(words.dictionary), special_encodings]
        )

        indices = words.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(words.dictionary) + np.arange(len(special_ids))
        ids_per_word = encodings.take(indices)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, word_lists), np.int64))
        return make_list_array(
            ids_per_word.flatten(),
            segment_sums(ids_per_word.value_lengths().to_numpy(), word_offsets),
        )

    def decode(self, column: pa.Array) -> pa.Array:
        ids = column.flatten().fill_null(-1).to_numpy()
        token_bytes = TextBatch.of(
            self.tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens))))
        )
        offsets = token_bytes.offsets[
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        contents = (
            token_bytes.raw[start:end] for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` with no BOS or EOS added. Null text gives an empty list.

    Words are first tokenized by greedy longest match, and all adjacent token pairs are validated at once. Only words
    with an invalid pair fall back to step-by-step merging. Invalid UTF-8 is replaced with U+FFFD.
    """

    def kernel(column: pa.Array) -> pa.StructArray:
        return make_struct_array(token_ids=tokenizer.encode(column))

    return add_columns(
        documents, kernel, [text()], "token_ids array<int>", _CHUNK_BYTES
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    A null list gives an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def kernel(column: pa.Array) -> pa.StructArray:
        return make_struct_array(decoded=tokenizer.decode(column))

    return add_columns(df, kernel, [col("token_ids")], "decoded string")


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""

    def kernel(column: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(column)
        return make_struct_array(token_ids=ids, decoded=tokenizer.decode(ids))

    return add_columns(
        documents,
        kernel,
        [text()],
        "token_ids array<int>, decoded string",
        _CHUNK_BYTES,
    )
