"""Near duplicates by exact Jaccard similarity of word shingles, with a token-group matrix.

Two sets as similar as wanted share a number of their first shingles in any
fixed order, so only those are indexed; shingles that very many documents hold
come last in the order.  Every set follows the leader it shares most of them
with, which partitions similar documents into groups.

Inside a group, sets that its largest component does not hold yet are compared
with all members, block by block.  Between groups, a matrix holds for each
shingle the groups in which it occurs.  It bounds how much a document can share
with any member of another group, and only groups that may hold a similar
document are opened.  The result is every link's component, without listing the
pairs inside a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.corpus import ODD_A, mixed, read_corpus
from tidemark.session import release_shuffles, stored

SHINGLE_WORDS = 5
# Similarity as a ratio of whole numbers: 3/4.
SHARED, OF = 3, 4
# A shingle is common if this share of a task's documents holds it.  This only changes the order of shingles.
COMMON_SHARE = 1 / 500
MOST_COMMON = 1 << 20
SHINGLES_AT_ONCE = 1 << 19
# Sets compared with as many others in one step.
BLOCK = 400
# Counters of how many sets hold a shingle, shared by those with the same first bits, and the parts they travel in.
COUNTER_BITS = 22
COUNTER_PARTS = 64


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, both modulo 2^64."""
    base = int(ODD_A)
    factors = np.full((2, length), [[base], [pow(base, -1, 1 << 64)]], dtype=np.uint64)
    factors[:, 0] = 1
    up, down = np.multiply.accumulate(factors, axis=1)
    return up, down


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and where each starts among all of them in order."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[starts], starts


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, one without words none.

    A running polynomial sum over the bytes gives the hash of any stretch of
    them, so all shingles of a text are hashed at once.
    """
    words = b" ".join((text or "").encode().lower().split())
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.frombuffer(words, dtype=np.uint8)
    up, down = _powers(1 << max(16, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    gaps = np.flatnonzero(codes == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(codes))
    n = max(1, len(starts) - SHINGLE_WORDS + 1)
    starts, ends = starts[:n], ends[-n:]
    return distinct(mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))[0]


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, the same for texts with equal sets."""
    return int(np.frombuffer(xxhash.xxh3_64_digest(shingles.tobytes()), dtype=np.int64)[0])


def _batch(columns: dict[str, tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in columns.values()], names=list(columns))


def set_overview(docs: DataFrame) -> DataFrame:
    """One row per document with its set's name and size, and rows with the common shingles and counters of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, names, sizes, waiting = [], [], [], []
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)

        def packed() -> Iterator[pa.RecordBatch]:
            every = np.concatenate([*waiting, np.zeros(0, dtype=np.uint64)])
            shingles, starts = distinct(every)
            seen = np.diff(np.append(starts, len(every)))
            np.add.at(counters, _counter(shingles), seen.astype(np.uint32))
            common = seen >= max(4, COMMON_SHARE * len(ids))
            shingles, seen = shingles[common].view(np.int64), seen[common].astype(np.int64)
            none, no = [None] * len(ids), [None] * len(shingles)
            columns = {"doc_id": ids + no, "node": names + no, "size": sizes + no, "shingle": none + shingles.tolist(), "seen": none + seen.tolist()}
            rows = len(ids) + len(shingles)
            columns = {name: (values, pa.int64()) for name, values in columns.items()}
            yield _batch(columns | {"part": ([None] * rows, pa.int64()), "counters": ([None] * rows, pa.binary())})

        total = 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                shingles = shingle_set(text.as_py())
                ids.append(doc_id.as_py())
                names.append(set_key(shingles))
                sizes.append(len(shingles))
                waiting.append(shingles)
                total += len(shingles)
                if total > SHINGLES_AT_ONCE:
                    yield from packed()
                    ids, names, sizes, waiting, total = [], [], [], [], 0
        yield from packed()
        if counters.any():
            none = {name: ([None] * COUNTER_PARTS, pa.int64()) for name in ("doc_id", "node", "size", "shingle", "seen")}
            parts = [part.tobytes() for part in np.split(counters, COUNTER_PARTS)]
            yield _batch(none | {"part": (range(COUNTER_PARTS), pa.int64()), "counters": (parts, pa.binary())})

    return docs.mapInArrow(run, "doc_id long, node long, size long, shingle long, seen long, part long, counters binary")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def frequency_levels(overview: DataFrame) -> np.ndarray:
    """How frequent the shingles of each counter are over all tasks, on a logarithmic scale from 0 to 255."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counters in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counters.as_py(), dtype=np.uint32).astype(np.int64)
        levels = [np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8).tobytes() for total in sums.values()]
        yield _batch({"part": (list(sums), pa.int64()), "levels": (levels, pa.binary())})

    counted = overview.where("part is not null").select("part", "counters").repartition("part")
    parts = dict(counted.mapInArrow(add_up, "part long, levels binary").collect())
    return np.concatenate([np.frombuffer(parts[part], dtype=np.uint8) for part in sorted(parts)] or [np.zeros(1 << COUNTER_BITS, dtype=np.uint8)])


def leading_shingles(docs: DataFrame, common: np.ndarray, levels: np.ndarray) -> DataFrame:
    """The index: shingles among the first of at least two different sets, where those of a low level come first.

    Columns: ``shingle, node, doc_id, size``, whether it ``is_common`` and the
    number ``n_common`` of common ones among the set's first.  ``common`` lists
    common shingles from the rarest on.  A task gathers all holders of the
    shingles dealt to it; common ones need no such search and stay spread out.
    """
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order.astype(np.uint64), levels))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = [("shingle", "<u8"), ("node", "<i8"), ("doc_id", "<i8"), ("size", "<i4"), ("n_common", "<i4")]

    def first_of(doc_id: int, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, rank, level = shared.value
        is_common = np.zeros(len(shingles), dtype=bool)
        keys = (level[_counter(shingles)].astype(np.uint64) << np.uint64(55)) | (shingles >> np.uint64(9))
        if len(known):
            place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            is_common = known[place] == shingles
            keys = np.where(is_common, rank[place] | np.uint64(1 << 63), keys)
        n = len(shingles)
        first = np.argsort(keys)[: n - -(-n * SHARED // OF) + 1]
        rows = np.empty(len(first), dtype=fields)
        rows["shingle"], rows["node"], rows["doc_id"] = shingles[first], set_key(shingles), doc_id
        rows["size"], rows["n_common"] = n, is_common[first].sum()
        return rows, is_common[first]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total = [], 0

        def packed() -> pa.RecordBatch:
            rows = np.concatenate([r for r, _ in waiting]) if waiting else np.empty(0, dtype=fields)
            is_common = np.concatenate([c for _, c in waiting]) if waiting else np.zeros(0, dtype=bool)
            part = np.where(is_common, rows["node"].view(np.uint64), rows["shingle"]) % np.uint64(parts) * np.uint64(2) + is_common
            order = np.argsort(part, kind="stable")
            numbers, starts = np.unique(part[order], return_index=True)
            blocks = [b.tobytes() for b in np.split(rows[order], starts[1:])] if len(rows) else []
            return _batch(
                {"part": ((numbers // np.uint64(2)).astype(np.int64), pa.int64()), "is_common": (numbers % np.uint64(2) == 1, pa.bool_()), "block": (blocks, pa.binary())},
            )

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                shingles = shingle_set(text.as_py())
                if len(shingles):
                    waiting.append(first_of(doc_id.as_py(), shingles))
                    total += len(waiting[-1][0])
                if total > SHINGLES_AT_ONCE:
                    yield packed()
                    waiting, total = [], 0
        yield packed()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[np.ndarray] = []

        def packed(rows: np.ndarray, is_common: bool) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(rows), 100_000):
                part = rows[at : at + 100_000]
                columns = {name: (np.ascontiguousarray(part[name]).astype(np.int64), pa.int64()) for name, _ in fields}
                yield _batch(columns | {"is_common": (np.full(len(part), is_common), pa.bool_())})

        for batch in batches:
            for is_common, block in zip(batch.column("is_common"), batch.column("block"), strict=True):
                rows = np.frombuffer(block.as_py(), dtype=fields)
                if is_common.as_py():
                    yield from packed(rows, True)
                else:
                    blocks.append(rows)
        if blocks:
            rows = np.concatenate(blocks)
            blocks.clear()
            rows = rows[np.lexsort((rows["node"], rows["shingle"]))]
            same = rows["shingle"][1:] == rows["shingle"][:-1]
            differs = same & (rows["node"][1:] != rows["node"][:-1])
            starts = np.flatnonzero(np.append(True, ~same))
            several = np.add.reduceat(np.append(False, differs).astype(np.int64), starts) > 0
            yield from packed(rows[np.repeat(several, np.diff(np.append(starts, len(rows))))], False)

    schema = "shingle long, node long, doc_id long, size long, n_common long, is_common boolean"
    dealt = docs.mapInArrow(deal, "part long, is_common boolean, block binary").repartition("part")
    return (
        dealt.mapInArrow(meet, schema)
        .groupBy("shingle", "node")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", "n_common", "is_common")))
    )


def least_shared(n: Column, m: Column) -> Column:
    """How many of their first shingles two similar sets of ``n`` and ``m`` must share at least.

    Similar sets share ``SHARED * (n + m) / (SHARED + OF)``; of these, the set
    whose first shingles end earlier in the order can hold at most ``SHARED /
    OF`` of its size, less one, behind them.
    """
    shared = F.ceil((n + m) * SHARED / (SHARED + OF) - 1e-9)
    return F.greatest(shared - F.ceil(F.greatest(n, m) * SHARED / OF) + 1, F.lit(1))


def _similar_size(n: Column, m: Column) -> Column:
    return (n * OF >= m * SHARED) & (m * OF >= n * SHARED)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and sorted ``shingles`` of the wanted documents' texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = [shingle_set(t.as_py()) for t in batch.column(0).slice(at, 500)]
                yield _batch(
                    {"node": ([set_key(s) for s in sets], pa.int64()), "shingles": ([s.tobytes() for s in sets], pa.binary())},
                )

    return docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def sets_of(pairs: DataFrame, index: DataFrame, docs: DataFrame) -> DataFrame:
    """The stored shingle sets of all nodes in ``pairs``; only their texts are read again."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(
        index.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id"),
        "wanted",
    )
    return stored(shingle_sets(docs, wanted), "sets")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar, by full comparison."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def judge(a: bytes, b: bytes) -> bool:
            either = np.sort(np.concatenate([np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)]))
            both = int((either[1:] == either[:-1]).sum())
            return both * OF >= (len(either) - both) * SHARED

        return pd.Series([judge(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(first, "a").join(second, "b").where(similar("of_a", "of_b")).select("a", "b")


def links_to_members(outside: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links from ``outside`` sets to members of other components in the group they are to be compared with.

    Both have ``group, node, component``.  Each side of a group is cut into
    blocks of about ``BLOCK`` sets, and one task compares one block with
    another.  For each set, one link per component found is enough.
    """
    n_out = outside.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("out_blocks"))
    n_in = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    sizes = stored(n_out.join(n_in, "group"), "sizes")

    def packed(rows: DataFrame, blocks: str, number: str, content: str) -> DataFrame:
        dealt = rows.join(sizes, "group").withColumn(number, F.pmod(F.xxhash64("node"), F.col(blocks))).join(sets, "node")
        return dealt.groupBy("group", number).agg(F.collect_list(F.struct("node", "component", "shingles")).alias(content))

    def numbers(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    work = sizes.select("group", "blocks", numbers("out_blocks").alias("out_block"))
    work = work.select("group", "out_block", numbers("blocks").alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for outside, every in zip(*batch.columns, strict=True):
                every = every.as_py()
                sets = [np.frombuffer(m["shingles"], dtype=np.uint64) for m in every]
                sizes = np.array([len(s) for s in sets])
                shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(shingles, kind="stable")
                shingles, owners = shingles[order], owners[order]
                components = np.array([m["component"] for m in every], dtype=np.int64)
                nodes = np.array([m["node"] for m in every], dtype=np.int64)
                left, right = [], []
                for one in outside.as_py():
                    own = np.frombuffer(one["shingles"], dtype=np.uint64)
                    start, stop = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
                    held = np.repeat(start - np.append(0, np.cumsum(stop - start)[:-1]), stop - start) + np.arange((stop - start).sum())
                    both = np.bincount(owners[held], minlength=len(sets))
                    similar = (both * OF >= (sizes + len(own) - both) * SHARED) & (components != one["component"])
                    found = np.flatnonzero(similar)
                    found = found[np.unique(components[found], return_index=True)[1]]
                    left.extend([one["node"]] * len(found))
                    right.extend(nodes[found].tolist())
                yield _batch({"a": (left, pa.int64()), "b": (right, pa.int64())})

    left = packed(outside, "out_blocks", "out_block", "outside")
    right = packed(members, "blocks", "block", "every")
    blocks = work.join(left, ["group", "out_block"]).join(right, ["group", "block"])
    return blocks.select("outside", "every").mapInArrow(compare, "a long, b long")


def outside_largest(members: DataFrame) -> DataFrame:
    """The members of each group that its largest component does not hold."""
    sizes = members.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("n", "component")).alias("largest"))
    return members.join(largest, "group").where("component != largest.component").select("group", "node", "component")


def leader_pairs(index: DataFrame) -> DataFrame:
    """For each set the one it shares most shingles with, among each shingle's first holder.

    Pairs that share too few of their first shingles to be similar are left out.
    """
    leaders = stored(index.groupBy("shingle").agg(F.min(F.struct("doc_id", "node", "size")).alias("leader")), "leaders")
    met = index.join(leaders, "shingle").where((F.col("node") != F.col("leader.node")) & _similar_size(F.col("size"), F.col("leader.size")))
    counted = met.groupBy("node", "leader").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("node").agg(F.max(F.struct("n", F.col("leader.node").alias("leader"))).alias("best"))
    pairs = best.select("node", F.col("best.leader").alias("b"))
    led = index.join(pairs, "node").select("shingle", F.col("node").alias("a"), "b", F.col("size").alias("size_a"))
    of_leaders = index.select("shingle", F.col("node").alias("b"), F.col("size").alias("size_b"))
    shared = led.join(of_leaders, ["shingle", "b"]).groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("n"))
    return shared.where(F.col("n") >= least_shared(F.col("size_a"), F.col("size_b"))).select("a", "b")


def groups_to_open(index: DataFrame, groups: DataFrame, one_way: bool = False) -> DataFrame:
    """Each ``node`` with every ``other`` group that may hold a similar set, by the shingles they share.

    ``groups`` names the group of every set that has one; any other set is a
    group of its own.  With ``one_way``, only the sets of the smaller of two
    groups open the other, which is enough to find their links.  Common shingles
    are matched only for sets whose common shingles alone could reach the bound;
    for others they count as shared.
    """
    sized = groups.join(index.select("node", "size").distinct(), "node")
    ranges = sized.groupBy("group").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.count(F.lit(1)).alias("members"))
    rows = index.join(groups.join(ranges, "group"), "node", "left")
    rows = rows.select(
        "shingle",
        "node",
        "size",
        "n_common",
        "is_common",
        F.coalesce("group", "node").alias("group"),
        F.coalesce("low", "size").alias("low"),
        F.coalesce("high", "size").alias("high"),
        F.coalesce("members", F.lit(1)).alias("members"),
    )
    rows = stored(rows, "grouped")
    several = rows.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("shingle")
    rows = stored(rows.join(several, "shingle", "left_semi"), "several")

    # Groups meet groups first, so that a group with many members counts once for each shingle.
    matrix = rows.select("shingle", "group", "low", "high", "members", "is_common").distinct()
    most_common = rows.groupBy("group").agg(F.max("n_common").alias("most_common"))
    matrix = stored(matrix.join(most_common, "group"), "matrix")
    others = matrix.select(
        "shingle", F.col("group").alias("other"), F.col("low").alias("from"), F.col("high").alias("to"), F.col("members").alias("of_other")
    )
    smaller = F.greatest("from", F.ceil(F.col("high") * SHARED / OF - 1e-9)), F.greatest("low", F.ceil(F.col("to") * SHARED / OF - 1e-9))
    # The bound is least where sizes differ most; one less covers its rounding.
    bound = F.greatest(F.least(least_shared(F.col("high"), smaller[0]), least_shared(F.col("to"), smaller[1])) - 1, F.lit(1))
    near = (F.col("low") * SHARED <= F.col("to") * OF) & (F.col("from") * SHARED <= F.col("high") * OF)
    by_common = F.col("most_common") >= bound
    opens = F.struct("members", "group") < F.struct("of_other", "other") if one_way else F.col("group") != F.col("other")
    met = matrix.join(others, "shingle").where(opens & near & (~F.col("is_common") | by_common))
    met = stored(met, "groups-met")
    shared = met.groupBy("group", "other", "most_common", "low", "high", "from", "to").agg(F.count(F.lit(1)).alias("shared"))
    enough = F.col("shared") + F.when(by_common, 0).otherwise(F.col("most_common")) >= bound
    meeting = met.join(shared.where(enough), ["group", "other"], "left_semi").select("group", "other", "from", "to", "shingle")

    n = F.col("size")
    least, most = F.greatest(F.col("from"), F.ceil(n * SHARED / OF - 1e-9)), F.least(F.col("to"), F.floor(n * OF / SHARED + 1e-9))
    # From the set's own size on the bound falls, but by rounding it can be one less just before the largest size.
    bound = F.least(*(least_shared(n, m) for m in (least, F.greatest(least, most - 1), most)))
    by_common = F.col("n_common") >= bound
    met = rows.drop("low", "high", "members").join(meeting, ["group", "shingle"]).where((least <= most) & (~F.col("is_common") | by_common))
    return (
        met.groupBy("node", "other", "size", "n_common", "from", "to")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") + F.when(by_common, 0).otherwise(F.col("n_common")) >= bound)
        .select("node", "other")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Documents link if their sets of word shingles have a Jaccard similarity of
    at least 3/4; a component joins all that are linked directly or through
    others.  A text that is null or has no words links with nothing.  Rows
    repeated with one id are documents with the same id and link like any.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    overview = stored(set_overview(texts), "overview")
    common = overview.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "shingle").limit(MOST_COMMON)
    rarest_first = common.toPandas()["shingle"].to_numpy(dtype=np.int64)[::-1].view(np.uint64)
    index = stored(leading_shingles(texts, rarest_first, frequency_levels(overview)), "index")
    release_shuffles(spark)

    candidates = stored(leader_pairs(index), "pairs")
    release_shuffles(spark)
    sets = sets_of(candidates, index, texts)
    links = stored(confirmed(candidates, sets), "links")
    release_shuffles(spark)
    known = connected_components(links)
    groups = stored(connected_components(candidates).withColumnRenamed("component", "group"), "groups")
    grouped = groups.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped = stored(grouped.select("group", "node", "component"), "grouped")
    inside = stored(links_to_members(outside_largest(grouped), grouped, sets), "inside")
    release_shuffles(spark)

    # A set without a group is its own group, so that opening it gives a pair.
    opened = stored(groups_to_open(index, groups, one_way=True), "opened")
    release_shuffles(spark)
    names = groups.select(F.col("group").alias("other")).distinct()
    pairs = stored(opened.join(names, "other", "left_anti").select(F.col("node").alias("a"), F.col("other").alias("b")), "pairs")
    visits = opened.join(names, "other", "left_semi").join(grouped.select("node", "component"), "node", "left")
    visits = stored(visits.select(F.col("other").alias("group"), "node", F.coalesce("component", "node").alias("component")), "visits")
    read_now = pairs.unionByName(visits.select(F.col("node").alias("a"), F.col("node").alias("b")))
    every_set = sets.unionByName(sets_of(read_now, index.join(sets, "node", "left_anti"), texts))
    between = stored(confirmed(pairs, every_set), "between")
    release_shuffles(spark)
    visited = stored(links_to_members(visits, grouped, every_set), "visited")
    release_shuffles(spark)
    between = between.unionByName(visited)
    components = stored(connected_components(links.unionByName(inside).unionByName(between)), "components")

    members = overview.where("node is not null").select("doc_id", "node", F.col("size").alias("n_shingles"))
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    named = members.where("n_shingles > 0").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = stored(named.groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    return named.join(smallest, "component").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of each component, with all their columns; equal rows come out once."""
    kept = near_duplicates(docs, doc_id, text).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    keyed = docs.select(F.col(doc_id).cast("long").alias("kept_id"), F.struct("*").alias("row"))
    return keyed.join(kept, "kept_id", "left_semi").dropDuplicates(["kept_id"]).select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_corpus(spark, data_dir))
