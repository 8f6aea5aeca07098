"""Token ids against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from billguard.llm import byte_pairs
from billguard.llm.byte_pairs import SPLIT_PATTERN, boundaries, decode, encode


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def whole(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    pieces = ["word", " ", "  ", "\n\n", "don't", "'re", "7", " 42", "...", "é", "中文", "　", "😀", "\x1c", "\x85", "<|endoftext|>", "aaaa"]
    mixed = ["".join(rng.choices(pieces, k=rng.randrange(1, 120))) for _ in range(300)]
    return [None, "", " ", "x" * 500, " " * 500, "a " * 300, "中" * 200 + " end", *mixed, mixed[0], mixed[0]]


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (40, 12), (64, 64)])
def test_chunks_give_the_ids_of_the_whole_text(spark, ranks, whole, chunk, overlap):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode(encode(docs, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == whole.encode_ordinary(text)
        assert r.n_tokens == len(r.ids) // 4 and bytes(r.decoded) == text.encode()


def test_long_white_space_is_encoded_apart(ranks, whole, monkeypatch):
    import regex

    monkeypatch.setattr(byte_pairs, "_LONG_SPACE", regex.compile(r"\s{20,}"))
    with open(ranks, "rb") as file:
        codec = byte_pairs.Codec(file.read(), SPLIT_PATTERN)
    for text in ("a" + " " * 50 + "b", " " * 50, "a" + "\n" * 50, "\n" * 30 + " x" + " " * 25 + "\ny", "\t" * 40 + "'s"):
        assert np.frombuffer(codec.encode(text), dtype="<u4").tolist() == whole.encode_ordinary(text)
    assert len(codec.encode(" " * 1_000_000 + "x")) > 0


def test_no_piece_ends_in_white_space():
    text = "one  two\n\nthree"
    assert [text[s:] for s in boundaries(text, SPLIT_PATTERN)] == ["  two\n\nthree", "\n\nthree"]


def test_odd_rows_and_empty_tables(odd_docs, no_docs, ranks):
    assert encode(odd_docs, ranks).count() == odd_docs.count()
    assert decode(encode(no_docs, ranks), ranks).count() == 0
