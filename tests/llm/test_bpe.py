"""BPE encoding and decoding against the tokenizers library, and as Spark operators."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidysignal.llm import bpe

# Made-up fragments: contractions, white space of all kinds, special strings, characters of several bytes.
FRAGMENTS = ["the", "ing", " ", "  ", "\n", "\t", "a", "aaaa", "'s", "'ll", "12", "é", "ß", "漢字", "\xa0", "<|endoftext|>", "!",
             "***", "\x1c", "\x85", "՘", "x" * 50, "\r\n", "😀", "‍", "http://"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def own(vocabulary):
    return bpe.Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def ids(codec, text):
    return np.frombuffer(b"".join(codec.encode(text)), "<u4").tolist()


def made_up_texts():
    rng = random.Random(3)
    for _ in range(3000):
        yield "".join(rng.choice(FRAGMENTS) for _ in range(rng.randrange(14)))
    for letters in ["ab", "aehtinorsl", "a", "=-", "ThEsTaTiOn"]:
        for _ in range(20):
            yield "".join(rng.choice(letters) for _ in range(rng.randrange(200, 3000)))


def test_same_ids_and_text_as_the_library(own, library):
    for text in made_up_texts():
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(own, text) == expected, text
        assert "".join(own.decode([np.array(expected, "<u4").tobytes()])) == library.decode(expected, skip_special_tokens=False)


def test_decoding_broken_characters_as_the_library(own, library):
    rng = random.Random(4)
    for _ in range(2000):
        some = [rng.randrange(188, 256) if rng.random() < 0.7 else rng.randrange(50257) for _ in range(rng.randrange(8))]
        chunks = [np.array([i], "<u4").tobytes() for i in some]
        assert "".join(own.decode(chunks)) == library.decode(some, skip_special_tokens=False)


def test_lookahead_of_a_small_merge_list():
    # "ab" needs to see whether "c" follows b, and "bc" whether "d" follows c.
    assert bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3


def test_operators(spark, vocabulary):
    rows = [(1, None, "x"), (2, "", "y"), (2, "the end", None), (2, "the end", None), (None, "é" * 3000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoded = bpe.encode_texts(docs, vocabulary)
    assert encoded.columns == ["doc_id", "text", "tokens"]
    back = bpe.decode_tokens(encoded, vocabulary).collect()
    assert sorted((r.text or "", r.decoded) for r in back) == sorted((t or "", t or "") for _, t, _ in rows)
    assert bpe.encode_texts(docs.limit(0), vocabulary).count() == 0
