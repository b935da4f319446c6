"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A greedy BPE encoder merges pairs until none is left.  The same ids follow from
one pass over the bytes: every prefix of a word has exactly one valid encoding,
so it is enough to remember that encoding's last token.  An automaton lists the
vocabulary entries that end at a position; the right one is the entry that can
stand next to the last token of the prefix before it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tidemark.llm.corpus import read_corpus

# How byte-level BPE vocabularies of this family cut a text into words before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = 1 << 60
# Encoded words and tested token pairs kept per Python worker; a full store is emptied and refills.
WORDS_KEPT = 250_000
PAIRS_KEPT = 400_000
# Texts converted before their results go back to Spark.
ROWS_AT_ONCE = 256


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on.
    """
    symbols, spare = {}, 0x100
    for byte in range(256):
        if 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xAC or 0xAE <= byte <= 0xFF:
            symbols[chr(byte)] = byte
        else:
            symbols[chr(spare)] = byte
            spare += 1
    return symbols


class SpaceRun(Exception):
    """A space is followed by more white space, so the text cannot be cut there."""


def keep(store: dict, key: str, value: bytes) -> bytes:
    """Remember a short key's value; a full store is emptied first."""
    if len(key) <= 64:
        if len(store) >= WORDS_KEPT:
            store.clear()
        store[key] = value
    return value


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary and merge list of one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as handle:
            content = json.load(handle)
        symbols = byte_symbols()

        def raw(token: str) -> bytes:
            return bytes(symbols[c] for c in token)

        vocab = content["model"]["vocab"]
        self.token_bytes: dict[int, bytes] = {i: raw(t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.token_bytes.update({i: t.encode() for t, i in self.special.items()})
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (vocab[left], vocab[right])
            self.merge_rank[pair] = rank
            self.parts.setdefault(vocab[left + right], (*pair, rank))
        self.endings = ahocorasick.Automaton()
        for token in vocab.values():
            text = self.token_bytes[token].decode("latin-1")
            self.endings.add_word(text, (token, len(text)))
        self.endings.make_automaton()
        self.words = regex.compile(SPLIT_PATTERN)
        self.blank = regex.compile(r"\p{White_Space}")
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.neighbours: dict[int, bool] = {}
        self.packed_words: dict[str, bytes] = {}
        self.packed_runs: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that touch one edge while ``token`` is being merged, each with the merge that absorbs it."""
        edge, absorbed = [], NEVER
        while True:
            edge.append((token, absorbed))
            if token not in self.parts:
                return edge[::-1]
            absorbed = self.parts[token][2]
            token = self.parts[token][side]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together leaves exactly these two tokens.

        Merges happen in order of rank.  The boundary survives if no pair of
        pieces touching it merges before one of the two is absorbed by its own
        token; of equal ranks, the leftmost merge comes first.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        stable = True
        while True:
            (piece_a, end_a), (piece_b, end_b) = a[i], b[j]
            rank = self.merge_rank.get((piece_a, piece_b), NEVER)
            if rank < end_a and rank <= end_b and rank != NEVER:
                stable = False
                break
            if end_a == end_b == NEVER:
                break
            if end_a <= end_b:
                i += 1
            else:
                j += 1
        if len(self.neighbours) >= PAIRS_KEPT:
            self.neighbours.clear()
        self.neighbours[left << 32 | right] = stable
        return stable

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: the last token of every prefix, then the way back from the end."""
        last = [-1] * (len(word) + 1)
        start = [0] * (len(word) + 1)
        neighbours, can_follow = self.neighbours, self.can_follow
        for final, (token, length) in self.endings.iter(word.decode("latin-1")):
            end = final + 1
            if last[end] >= 0:
                continue
            before = end - length
            if before:
                left = last[before]
                if left < 0:
                    continue
                fits = neighbours.get(left << 32 | token)
                if not (can_follow(left, token) if fits is None else fits):
                    continue
            last[end], start[end] = token, before
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = start[at]
        ids.reverse()
        return ids

    def _word(self, word: str) -> bytes:
        packed = np.array(self.encode_word(word.encode()), dtype="<u4").tobytes()
        return keep(self.packed_words, word, packed)

    def _words(self, text: str) -> bytes:
        known = self.packed_words.get
        return b"".join([known(word) or self._word(word) for word in self.words.findall(text)])

    def _after_space(self, run: str) -> bytes:
        """Ids of a space and the ``run`` up to the next one; raises if the space belongs to longer white space."""
        if not run or self.blank.match(run):
            raise SpaceRun
        return keep(self.packed_runs, run, self._words(" " + run))

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A space before a visible character always opens a new word, so most
        texts can be cut at their spaces and looked up run by run.
        """
        first, *runs = text.split(" ")
        known = self.packed_runs.get
        try:
            return self._words(first) + b"".join([known(run) or self._after_space(run) for run in runs])
        except SpaceRun:
            return self._words(text)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None:
            return self._plain(text)
        return b"".join(
            self.special[piece].to_bytes(4, "little") if piece in self.special else self._plain(piece)
            for piece in self.special_pattern.split(text)
        )

    def decode(self, ids: bytes) -> str:
        table = self.token_bytes
        return b"".join([table[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> BytePairCodec:
    """One codec per file and Python worker."""
    return BytePairCodec(tokenizer_file)


def _map_column(df: DataFrame, source: str, target: str, kind, convert) -> DataFrame:
    """Append column ``target``, computed from ``source`` one Arrow batch at a time."""
    schema = StructType([f for f in df.schema.fields if f.name != target] + [StructField(target, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            values = pa.array(
                [convert(v.as_py()) for v in batch.column(source)],
                pa.large_binary() if kind == BinaryType() else pa.large_string(),
            )
            kept = [n for n in batch.schema.names if n != target]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], names=[*kept, target])

    return df.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append the BPE ids of ``text`` as little-endian unsigned 32-bit integers in one binary column.

    A null text counts as empty and gets no ids.  Text that spells a special
    token gets that token's id.  All other columns are kept; an existing column
    named ``ids`` is replaced.  ``tokenizer_file`` must be readable at the same
    path on every executor.
    """
    return _map_column(docs, text, ids, BinaryType(), lambda value: codec(tokenizer_file).encode(value or ""))


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Append the text that the ids in column ``ids`` stand for; null counts as no ids."""
    return _map_column(encoded, ids, text, StringType(), lambda value: codec(tokenizer_file).decode(value or b""))


def encoding_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_file).select("doc_id", "token_ids")
    return decode_ids(encoded, tokenizer_file).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; ``tokenizer_file`` defaults to the one in ``TOKENIZER_DIR``."""
    return encoding_report(read_corpus(spark, data_dir), tokenizer_file or default_tokenizer())
