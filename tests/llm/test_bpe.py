import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from snpwinnow.llm import bpe, queries
from snpwinnow.llm.kernels.byte_pairs import BytePairEncoder
from snpwinnow.llm.kernels.texts import TextBatch
from tests.llm.corpus import prose, count_rows

EDGE_CASE_TEXTS = [
    "it's  they'LL\t\tdon't \n\n x  ",
    "<|endoftext|>",
    "a <|endoftext|><|endoftext|> b<|endoftext",
    "=" * 1000 + " " * 300 + "0" * 777,
    "".join(random.Random(0).choices("abcdefgh", k=60_000)),
    "e\u0301 \U0001f469\u200d\U0001f52c ½ ٣ \u0085x\u001f \ufeff\ufffd",
    "a\u088fb 1\U00011de0 \U000323b0z",
]


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def test_edge_case_texts_match_tokenizers_library(tokenizer, library):
    ids = tokenizer.encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in EDGE_CASE_TEXTS
    ]
    assert tokenizer.decode(ids).to_pylist() == EDGE_CASE_TEXTS


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab e'\ns1"), min_size=1, max_size=8))
def test_arbitrary_texts_match_tokenizers_library(tokenizer, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_token_pair_is_compatible_iff_reencoding_preserves_it(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    candidate_ids = list(b"ab")
    while len(merges) < 25:
        left, right = rng.choices(candidate_ids, k=2)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) < 7
        ):
            merges.append((left, right, len(tokens)))
            candidate_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
    encoder = BytePairEncoder(tokens, merges)
    reachable = [
        token for token in candidate_ids if encoder.merge(tokens[token]) == [token]
    ]
    left, right = np.array([(a, b) for a in reachable for b in reachable]).T
    expected = [
        encoder.merge(tokens[a] + tokens[b]) == [a, b] for a, b in zip(left, right)
    ]
    assert (
        encoder.compatible(left, right, np.full(len(left), len(merges))).tolist()
        == expected
    )
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 14))) for _ in range(500)]
    assert encoder.encode(pa.array(words)).to_pylist() == [
        encoder.merge(word) for word in words
    ]


def test_only_mispredicted_words_fall_back_to_merging(tokenizer, monkeypatch):
    encoder, merged_words = tokenizer.byte_pairs, []
    words = sorted({b" " + word for word in prose(1, 300).encode().split()})
    proposed_ids, word_indices = encoder.propose(TextBatch.of(pa.array(words)))
    mispredicted = [
        word
        for i, word in enumerate(words)
        if proposed_ids[word_indices == i].tolist() != encoder.merge(word)
    ]
    merge_all = encoder.merge_all

    def spy_merge_all(_, batch: TextBatch) -> pa.ListArray:
        merged_words.extend(batch.to_arrow().to_pylist())
        return merge_all(batch)

    monkeypatch.setattr(BytePairEncoder, "merge_all", spy_merge_all)
    encoder.encode(pa.array(words))
    assert merged_words == mispredicted
    assert 0 < len(mispredicted) < len(words)


def test_special_tokens_can_be_encoded_as_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    assert (
        len(
            bpe.Tokenizer.from_file(path, match_special=False).encode(
                pa.array(["<|endoftext|>"])
            )[0]
        )
        > 1
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_decode_tolerates_null_and_invalid_ids(tokenizer, library):
    truncated_ids = library.encode("a語", add_special_tokens=False).ids[:-1]
    ids = pa.array(
        [None, [], [64, None, -5, 10**6, 65], truncated_ids], pa.list_(pa.int32())
    )
    assert tokenizer.decode(ids).to_pylist() == [
        "",
        "",
        "ab",
        library.decode(truncated_ids),
    ]


def test_edge_case_rows_round_trip(odd_table, odd_rows, tokenizer, library):
    result_df = bpe.decode(bpe.encode(odd_table, tokenizer), tokenizer)
    expected = Counter(
        (doc_id, tuple(library.encode(text or "").ids), text or "", "mine")
        for doc_id, text in odd_rows
    )
    assert (
        count_rows(result_df, "doc_id", "token_ids", "decoded", "_computed") == expected
    )


def test_empty_table(no_documents, tokenizer):
    assert bpe.decode(bpe.encode(no_documents, tokenizer), tokenizer).collect() == []


def test_query_on_sample_table(spark, sample_dir, library):
    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected[row["doc_id"], len(ids), *digests] += 1
    assert count_rows(queries.token_digests(spark, sample_dir), "*") == expected
