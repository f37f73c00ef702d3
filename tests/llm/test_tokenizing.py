import json
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from galewatch.llm.bpe import decode, encode, encode_texts
from galewatch.llm.token_counts import count_tokens, count_symbols_after_merges
from galewatch.llm.vocabulary import Vocabulary
from galewatch.storage.workspace import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.making import make_corpus, make_edge_case_documents, generate_words

pytestmark = pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 　'sSdaΣİßé̸́<>1½²🙂漢",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def tokenizers(name):
    return Vocabulary.load(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


def assert_same_tokenization(name, texts):
    vocabulary, reference = tokenizers(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        encode_texts(pa.array(texts, pa.string()), vocabulary).to_arrow().to_pylist()
        == expected
    )
    pre_tokens, indices_by_text = vocabulary.pre_tokenize(pa.array(texts, pa.string()))
    counts = indices_by_text.sums(
        count_symbols_after_merges(pre_tokens, vocabulary)[indices_by_text.values]
    )
    assert counts.tolist() == list(map(len, expected))


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_same_tokenization(name, texts)


def test_matches_reference_on_edge_case_sequences_and_varied_word_lengths(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    for alphabet in ("a", "ab", "=-.", "etaoinshr"):
        texts += [
            "".join(rng.choices(alphabet, k=length))
            for length in [*range(1, 140), 3000]
        ]
    assert_same_tokenization(name, texts)


def test_matches_reference_on_first_two_unicode_planes(name):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = (
        " ".join(f"A{char}̣1{char}" for char in characters[n : n + 64])
        for n in range(0, 0x20000, 64)
    )
    assert_same_tokenization(name, list(texts))


def test_counts_encodes_and_decodes_edge_case_rows(spark, name):
    vocabulary, reference = tokenizers(name)
    rows = [
        (1, " ".join(generate_words(random.Random(0), 500)) + "<|endoftext|>"),
        *make_edge_case_documents(),
    ]
    docs = make_corpus(spark, rows)
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    counts = [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, ids)
    ]
    assert list(map(tuple, count_tokens(docs, vocabulary).collect())) == counts
    decoded = [
        (doc_id, tokens, reference.decode(tokens, skip_special_tokens=False))
        for (doc_id, _), tokens in zip(rows, ids)
    ]
    round_trip_df = encode(docs, vocabulary, with_decoded=True)
    assert list(map(tuple, round_trip_df.collect())) == decoded
    assert_same_rows(
        decode(encode(docs, vocabulary), vocabulary), round_trip_df.drop("ids")
    )


def test_decodes_malformed_sequences(spark, name):
    vocabulary, reference = tokenizers(name)
    partial_char_ids = reference.encode("漢").ids[:1]
    rows = [(0, None), (1, []), (2, [70, None, -1, 10**6, 71]), (3, partial_char_ids)]
    encoded_df = create_local_dataframe(spark, rows, "doc_id int, ids array<int>")
    texts = [row.decoded for row in decode(encoded_df, vocabulary).collect()]
    assert texts == [
        "",
        "",
        reference.decode([70, 71]),
        reference.decode(partial_char_ids),
    ]


def test_empty_tables(spark, name):
    vocabulary = tokenizers(name)[0]
    empty_df = make_corpus(spark, [])
    assert (
        count_tokens(empty_df, vocabulary).isEmpty()
        and decode(encode(empty_df, vocabulary), vocabulary).isEmpty()
    )


def test_rejects_unsupported_options(tmp_path, name):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / name).write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.load(name, str(tmp_path))
