"""Exact deduplication with radix tries that own their partition's texts.

Texts are dealt to partitions by byte length and content hash.  Each partition
inserts the full byte strings into a compressed radix (Patricia) trie whose end
nodes hold the document that stays and the number of copies.  The same trie
runs before the shuffle, so a text that makes up a third of all rows leaves
each task as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.session import stored

# Bytes of text one trie may hold before it hands its heaviest subtree on.
TRIE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


class Node:
    __slots__ = ("label", "children", "weight", "end")

    def __init__(self, label: bytes, weight: int):
        self.label = label
        self.children: dict[int, Node] = {}
        self.weight = weight
        self.end: list | None = None


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class CopyTrie:
    """Compressed radix trie from a text to ``[kept id, copies, digest]``."""

    def __init__(self, better):
        self.better = better
        self.root = Node(b"", 0)

    def insert(self, text: bytes, doc_id, copies: int, digest: str) -> None:
        node, at, path = self.root, 0, [self.root]
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = Node(text[at:], 0)
                node.children[text[at]] = child
            elif not text.startswith(child.label, at):
                child = self._split(node, child, shared_length(child.label, text[at : at + len(child.label)]))
            node, at = child, at + len(child.label)
            path.append(node)
        if node.end is None:
            node.end = [doc_id, copies, digest]
            for step in path:
                step.weight += len(text)
        else:
            node.end[0] = self.better(node.end[0], doc_id)
            node.end[1] += copies

    @staticmethod
    def _split(parent: Node, child: Node, length: int) -> Node:
        upper = Node(child.label[:length], child.weight)
        child.label = child.label[length:]
        upper.children[child.label[0]] = child
        parent.children[upper.label[0]] = upper
        return upper

    def entries(self, node: Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, list]]:
        """Every text below ``node`` with what its end node holds."""
        waiting = [(node or self.root, prefix)]
        while waiting:
            node, prefix = waiting.pop()
            text = prefix + node.label
            if node.end is not None:
                yield text, node.end
            waiting.extend((child, text) for child in node.children.values())

    def spill(self) -> Iterator[tuple[bytes, list]]:
        """Take out the heaviest subtree below the first fork and return its entries."""
        node, path = self.root, [self.root]
        while len(node.children) == 1 and node.end is None:
            node = next(iter(node.children.values()))
            path.append(node)
        if not node.children:
            self.root = Node(b"", 0)
            return self.entries(path[0])
        heaviest = max(node.children.values(), key=lambda child: child.weight)
        del node.children[heaviest.label[0]]
        for step in path:
            step.weight -= heaviest.weight
        return self.entries(heaviest, b"".join(step.label for step in path))


def _best(keep: str):
    choose = max if keep == "largest" else min

    def better(a, b):
        return b if a is None else a if b is None else choose(a, b)

    return better


def _through_tries(rows: DataFrame, keep: str) -> DataFrame:
    """One row per distinct text and task; a spilled subtree may give a text a second row."""
    schema = rows.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(entries) -> Iterator[pa.RecordBatch]:
            columns, size = ([], [], [], []), 0
            for text, (doc_id, copies, digest) in entries:
                for column, value in zip(columns, (doc_id, text, copies, digest), strict=True):
                    column.append(value)
                size += len(text) + 100
                if size > BATCH_BYTES:
                    yield as_batch(columns)
                    columns, size = ([], [], [], []), 0
            if columns[0]:
                yield as_batch(columns)

        def as_batch(columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
            )

        trie, names, types = CopyTrie(_best(keep)), schema.names, None
        for batch in batches:
            types = batch.schema.types
            for row in zip(*(batch.column(i) for i in range(4)), strict=True):
                doc_id, text, copies, digest = (v.as_py() for v in row)
                trie.insert(text, doc_id, copies, digest)
                while trie.root.weight > TRIE_BYTES:
                    yield from packed(trie.spill())
        if types:
            yield from packed(trie.entries())

    return rows.mapInArrow(run, schema)


def _digest(text: str):
    return F.sha2(F.coalesce(F.col(text).cast("binary"), F.lit(b"")), 256)


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``.

    A null text counts as empty.  ``keep`` says whether the largest or the
    smallest id stays; a null id stays only if the group has no other.  Rows
    repeated with the same id count as copies.
    """
    rows = docs.select(
        F.col(doc_id).alias("keep_id"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
        F.lit(1).cast("long").alias("copies"),
        _digest(text).alias("text_sha256"),
    )
    dealt = _through_tries(rows, keep).repartition(F.length("text"), F.col("text_sha256"))
    best = F.max if keep == "largest" else F.min
    groups = _through_tries(dealt, keep).groupBy("text_sha256").agg(best("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    # Stored apart, so that a join with the documents can split the rows of a large group.
    return stored(groups, "copies")


def copy_report(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays for its text, the number of copies and whether it stays itself."""
    return (
        docs.select("doc_id", _digest("text").alias("text_sha256"))
        .join(copy_groups(docs), "text_sha256", "left")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """The documents that stay, one row per distinct text, with all their columns.

    Rows repeated with the same id and text come out once.
    """
    keyed = docs.select(F.struct(F.col(doc_id)).alias("who"), _digest(text).alias("digest"), F.struct("*").alias("row"))
    groups = copy_groups(docs, doc_id, text, keep).select(F.struct(F.col("keep_id").alias(doc_id)).alias("who"), F.col("text_sha256").alias("digest"))
    return keyed.join(groups, ["who", "digest"], "left_semi").dropDuplicates(["who", "digest"]).select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the largest doc_id of each text stays."""
    return copy_report(read_corpus(spark, data_dir))
