"""Tests for token IDs and cached token counts against the underlying tokenizer libraries."""

import subprocess
import sys
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import pairwise, product
from string import punctuation

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from counterweight.llm import tokenizer
from counterweight.llm.merges import SHORT_CHARACTERS, PlainWords
from counterweight.llm.token_cache import TokenCache
from counterweight.llm.tokenizer import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_edge_case_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


@cache
def library_encoder(name):
    content = Vocabulary.load(name).content
    if name == PIECES:
        return SentencePieceProcessor(model_proto=content).encode
    hf_tokenizer = Tokenizer.from_buffer(content)
    return lambda content: hf_tokenizer.encode(content, add_special_tokens=False).ids


@cache
def encoder(name):
    return Vocabulary.load(name).encoder()


def encode_to_id_lists(encode, texts):
    ids, offsets = encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_TEXTS[1:], *" \n\t.,;!'sé9Σ²́\u0085 　", "  ", "'ll"]
) | st.text(max_size=3)


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENTS, max_size=15).map("".join), min_size=1, max_size=4))
def test_token_ids_match_library(name, texts):
    assert encode_to_id_lists(encoder(name), texts) == list(
        map(library_encoder(name), texts)
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_plain_word_merges_match_library(name):
    hf_tokenizer = Tokenizer.from_buffer(Vocabulary.load(name).content)
    entries = [
        hf_tokenizer.decode([n]).strip().removesuffix("</w>")
        for n in range(0, hf_tokenizer.get_vocab_size(), 7)
    ]
    stems = [
        *entries,
        *map("".join, pairwise(entries)),
        *(c * n for c in SHORT_CHARACTERS for n in (1, 5)),
        "ΟΔΟΣ",
    ]
    plain_encoder = PlainWords.of(hf_tokenizer)
    words = pa.array([prefix + stem for prefix in ("", " ", "\n") for stem in stems])
    plain_words = words.filter(plain_encoder.among(words)).to_pylist()
    assert len(plain_words) > len(words) / 2
    assert encode_to_id_lists(plain_encoder.encode, plain_words) == list(
        map(library_encoder(name), plain_words)
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_token_ids_match_library_for_punctuation_and_long_words(name):
    texts = [
        *map(
            "".join,
            product(("a", "é", "7", " ", "'"), punctuation, ("s", "7", " ", "!")),
        ),
        "ab" * 5000,
    ]
    assert encode_to_id_lists(encoder(name), texts) == list(
        map(library_encoder(name), texts)
    )


def test_falls_back_to_library_when_ranks_cannot_represent_merges():
    # With these synthetic merges, "abc" is in the vocabulary but BPE never produces it from its characters.
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    hf_tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    hf_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert PlainWords.of(hf_tokenizer) is None
    encode = Vocabulary("tokenizers", hf_tokenizer.to_str().encode()).encoder()
    assert encode_to_id_lists(encode, ["abc ab"]) == [hf_tokenizer.encode("abc ab").ids]


def test_token_ids_are_unchanged_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_WORDS", 20)
    for seed in range(4):
        assert encode_to_id_lists(encoder(BYTES), [text(seed)]) == [
            library_encoder(BYTES)(text(seed))
        ]


def test_encodes_full_text_when_tokens_can_span_words():
    hf_tokenizer = Tokenizer.from_buffer(Vocabulary.load(BYTES).content)
    hf_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    encode = Vocabulary("tokenizers", hf_tokenizer.to_str().encode()).encoder()
    assert encode_to_id_lists(encode, ["one, two.\nthree"]) == [
        hf_tokenizer.encode("one, two.\nthree").ids
    ]


def test_worker_encodes_without_package_and_loads_tokenizer_once(tmp_path):
    vocabulary = Vocabulary.load(BYTES)
    load_cached = tokenizer._load_json_cached

    def run_task():
        return vocabulary.encoder()(pa.array(["one two"]))[0].tolist(), load_cached(
            vocabulary.content
        )

    worker_script = (
        "import pickle, sys; sys.modules['counterweight'] = None; task = sys.stdin.buffer.read();"
        "(ids, first), (_, second) = pickle.loads(task)(), pickle.loads(task)(); print(ids, first is second)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(run_task),
        cwd=tmp_path,
    )
    assert stdout.decode().strip() == f"{library_encoder(BYTES)('one two')} True"


def counts(token_cache, docs):
    return Counter(map(tuple, token_cache.count_tokens(docs).collect()))


def expected_token_counts(rows, name, cached_texts=()):
    texts = [(doc_id, content or "") for doc_id, content in rows]
    return Counter(
        (
            doc_id,
            len(content.encode()),
            len(library_encoder(name)(content)),
            content in cached_texts,
        )
        for doc_id, content in texts
    )


def test_encodes_and_stores_only_distinct_cache_misses(spark, tmp_path):
    rows = with_edge_case_rows([text(0), text(1), text(1), text(2, 40_000)])
    cached_texts = {content or "" for _, content in rows}
    token_cache = TokenCache(spark, str(tmp_path), Vocabulary.load(BYTES))
    assert counts(token_cache, documents(spark, [])) == {}
    assert counts(token_cache, documents(spark, rows)) == expected_token_counts(
        rows, BYTES
    )
    assert token_cache.entries().count() == len(cached_texts)
    extended_rows = [*rows, (100, text(3)), (101, text(3))]
    assert counts(
        token_cache, documents(spark, extended_rows)
    ) == expected_token_counts(extended_rows, BYTES, cached_texts)
    assert token_cache.entries().count() == len(cached_texts) + 1
    modified_vocabulary = replace(
        token_cache.vocabulary, content=token_cache.vocabulary.content + b"\n"
    )
    assert TokenCache(spark, str(tmp_path), modified_vocabulary).entries().count() == 0


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path):
    rows = [(1, "one two"), (2, "one \n\t two")]
    token_cache = TokenCache(spark, str(tmp_path), Vocabulary.load(WORDS))
    assert counts(token_cache, documents(spark, rows)) == expected_token_counts(
        rows, WORDS
    )
    assert token_cache.entries().count() == 1
