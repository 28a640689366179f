"""Test the token automaton against naive BPE, and the tokenizer against `tokenizers`."""

import os
import struct
from itertools import pairwise, product

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, prose, table, with_clashing_columns
from tillcast.errors import InvalidInputError, MissingInputError
from tillcast.llm.bpe import DEFAULT_TOKENIZER, Tokenizer
from tillcast.llm.token_automaton import TokenAutomaton

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@st.composite
def merge_lists(draw):
    tokens, merges = [b"a", b"b"], []
    for _ in range(draw(st.integers(0, 14))):
        left = draw(st.sampled_from(tokens))
        right = draw(st.sampled_from(tokens))
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


def apply_merges(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        while merge in (pairs := list(pairwise(tokens))):
            pos = pairs.index(merge)
            tokens[pos : pos + 2] = [b"".join(merge)]
    return tokens


@settings(deadline=None, max_examples=300)
@given(merge_lists(), st.text("ab", max_size=30))
def test_automaton_matches_naive_bpe(merges, word):
    vocab = BYTE_TOKENS + [left + right for left, right in merges]
    automaton = TokenAutomaton.compile(
        {token: n for n, token in enumerate(vocab)}, merges
    )
    assert [vocab[n] for n in automaton.encode(word.encode())] == apply_merges(
        word.encode(), merges
    )
    reachable = [
        n
        for n in (97, 98, *range(256, len(vocab)))
        if len(apply_merges(vocab[n], merges)) == 1
    ]
    for state, token_id in product(reachable, repeat=2):
        pair = [vocab[state], vocab[token_id]]
        assert automaton.has_arc(state, token_id) == (
            apply_merges(b"".join(pair), merges) == pair
        )


def test_compile_rejects_merge_of_undefined_tokens():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton.compile({}, [(b"ab", b"c")])


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(spark, folder):
    return Tokenizer.load(spark)


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, tokenizer, folder):
    texts = [
        None,
        "",
        "It's   we'LL  'tis\n\n  x \t y\x1c z\x85  w 　 ",
        " leading, trailing and 1234567 digits ",
        "a<|endoftext|> b <|endoftext|><|endoftext|><|endoftext",
        "日本語 🙂👩‍👩‍👧 é \x00� ࢏꟎ x²٣",
        "a" * 20_001 + " " * 999 + "=" * 5000,
        prose(1, 9000).replace(" ", ""),
        prose(2, 60_000, "north"),
        "".join(map(chr, range(1, 0x3000))),
        " ".join(f"a{c}a 1{c}1 !{c}! {c}{c}" for c in map(chr, range(0x180))),
    ]
    reference = tokenizers.Tokenizer.from_file(f"{folder}/{DEFAULT_TOKENIZER}")
    docs = with_clashing_columns(documents(spark, dict(enumerate(texts))))
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    round_trip = tokenizer.round_trip("text", packed=True)
    result_df = encoded.select(
        "ids", tokenizer.count("text"), tokenizer.decode("ids"), round_trip
    )
    for text, row in zip(texts, result_df.collect(), strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row[:3] == (ids, len(ids), text or "")
        assert tuple(row[3]) == (struct.pack(f"<{len(ids)}I", *ids), text or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer):
    ids_df = table(
        spark, "ids array<int>", [([64, None, -1, 99_999, 65],), ([127],), (None,)]
    )
    assert [text for (text,) in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "ab",
        "�",
        "",
    ]


def test_encode_handles_empty_input(spark, tokenizer):
    assert documents(spark, {}).select(tokenizer.encode("text")).collect() == []


def test_load_rejects_missing_or_unsupported_tokenizer(spark, folder):
    with pytest.raises(MissingInputError):
        Tokenizer.load(spark, f"{folder}/absent.json")
    with pytest.raises(InvalidInputError, match="byte-level"):
        Tokenizer.load(spark, f"{folder}/word_bpe_49k.json")
