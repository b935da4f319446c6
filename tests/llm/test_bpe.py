"""BPE ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import codec, decode_ids, default_tokenizer, encode_texts, encoding_report


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(default_tokenizer())


def ids(text: str) -> list[int]:
    return np.frombuffer(codec(default_tokenizer()).encode(text), dtype="<u4").tolist()


def samples() -> list[str]:
    rng = random.Random(1)
    tokens = [t for t in codec(default_tokenizer()).token_bytes.values()]
    mixed = [b"".join(rng.choices(tokens, k=rng.randint(1, 8))).decode("utf-8", "ignore") for _ in range(3000)]
    odd = ["", " ", "  ", "a  b", "a \n b", "\x1c\x85 x", "he'll 'S don't", "a" * 3000, "ab " * 2000, "<|endoftext|>x<|endoftext|> y", "日本語 ​ 𝔘"]
    return odd + mixed


def test_ids_match_the_library(reference):
    for text in samples():
        assert ids(text) == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_encodes_to_itself():
    tool = codec(default_tokenizer())
    assert all(tool.encode_word(raw) == [i] for i, raw in tool.token_bytes.items() if i not in tool.special.values())


def test_report(make_docs, reference):
    rows = [*enumerate(samples()[:200]), (900, None)]
    for r in encoding_report(make_docs(rows), default_tokenizer()).collect():
        text = dict(rows)[r.doc_id] or ""
        want = np.array(reference.encode(text, add_special_tokens=False).ids, dtype="<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(want), hashlib.sha256(want.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(reference.decode(want.tolist(), skip_special_tokens=False).encode()).hexdigest()


def test_columns_and_empty_table(make_docs):
    docs = make_docs([(1, "some text", None, None, b"old")], ", token_ids binary")
    out = decode_ids(encode_texts(docs, default_tokenizer()), default_tokenizer())
    assert out.columns == [*docs.columns, "decoded"]
    assert out.first().decoded == "some text"
    assert encoding_report(make_docs([]), default_tokenizer()).count() == 0
