"""Documents linked by the Jaccard similarity of their word shingles, found exactly.

Two sets can only reach the threshold if they share one of the first shingles
of each, in any order that holds for the whole corpus. The order is rarest
first, by counts of hashed shingles over all documents, so passages that many
documents repeat come last and bring hardly anyone together. Documents that
share such a shingle form a tile. Tiles are cut into cells of bounded size. In
a cell, sizes are compared first; then hashed bitmaps of the sets bound the
overlap from above. What is left is joined to clusters, in which sorted arrays
of all shingles are intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.graph import LINKS, connected_components, star_links
from playlens.llm.members import among, without
from playlens.llm.runs import handing_back, slices, whole_runs
from playlens.llm.shingles import shingle_set
from playlens.workspace import run_dir

#: Hashed counters for the order of shingles. Their number is fixed, so what the driver sends out doesn't grow.
COUNTERS_LOG2 = 18
#: A bitmap has a bit for each shingle or more, within these bounds. With fewer, unlike sets would look alike.
BITMAP_BITS = (1024, 32_768)
#: Documents on each side of a cell, and shingles on each side of a cell of exact comparisons.
CELL_DOCS = 1024
CELL_SHINGLES = 400_000


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def _bitmap(shingles: np.ndarray) -> bytes:
    least, most = BITMAP_BITS
    size = min(most, max(least, 1 << (len(shingles) - 1).bit_length())) if len(shingles) else least
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


class Bitmaps:
    """Bitmaps of different sizes. A larger one folds to a smaller size by joining its parts."""

    def __init__(self, bitmaps: list[bytes], folds: int):
        self.words = np.array([len(b) // 8 for b in bitmaps])
        self.of: dict[int, np.ndarray] = {}
        self.row: dict[int, np.ndarray] = {}
        for words in np.unique(self.words).tolist():
            row, parts, count = np.zeros(len(bitmaps), np.int64), [], 0
            for k in range(folds + 1):
                own = np.flatnonzero(self.words == words << k)
                whole = np.frombuffer(b"".join(bitmaps[i] for i in own), np.uint64).reshape(len(own), 1 << k, words)
                parts.append(np.bitwise_or.reduce(whole, axis=1))
                row[own] = count + np.arange(len(own))
                count += len(own)
            self.of[words], self.row[words] = np.concatenate(parts), row

    def only(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair, how many bits only a has and only b has. Sizes differ by ``folds`` doublings at most."""
        only_a, only_b = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        words = np.minimum(self.words[a], self.words[b])
        for size in np.unique(words).tolist():
            at = np.flatnonzero(words == size)
            x, y = (self.of[size][self.row[size][k[at]]] for k in (a, b))
            only_a[at] = np.bitwise_count(x & ~y).sum(1, dtype=np.int64)
            only_b[at] = np.bitwise_count(y & ~x).sum(1, dtype=np.int64)
        return only_a, only_b


def _profile(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTERS_LOG2, np.int64)
        for batch in slices(batches):
            sizes, digests, bitmaps = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), width)
                counts += np.bincount(_counter(found), minlength=len(counts)) if len(found) > 5000 else 0
                if len(found) <= 5000:
                    np.add.at(counts, _counter(found), 1)
                sizes.append(len(found))
                digests.append(_digest(found) if len(found) else None)
                bitmaps.append(_bitmap(found))
            yield _rows(batch.column(0), sizes, digests, bitmaps, None, None)
        at = np.flatnonzero(counts)
        none = [None] * len(at)
        yield _rows(pa.array(none, pa.int64()), none, none, none, at, counts[at])

    return run


def _digest(found: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(found.tobytes())


FIRST = "shingle bigint, doc_id bigint, n_shingles int"
PROFILE = "doc_id bigint, n_shingles bigint, digest binary, bitmap binary, counter int, seen bigint"


def _rows(ids, sizes, digests, bitmaps, counter, seen) -> pa.RecordBatch:
    n = len(ids)
    return pa.RecordBatch.from_arrays(
        [
            ids.cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bitmaps, pa.binary()),
            pa.array([None] * n if counter is None else counter, pa.int32()), pa.array([None] * n if seen is None else seen, pa.int64()),
        ],
        ["doc_id", "n_shingles", "digest", "bitmap", "counter", "seen"],
    )


def _first_shingles(width: int, percent: int, level):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, done = level.value, set()
        for batch in slices(batches):
            ids, sizes, first = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingle_set(text.as_py(), width)
                if not len(found) or (digest := _digest(found)) in done:
                    continue  # an equal set of this task stands for it
                done.add(digest)
                least = -(-percent * len(found) // 100)
                order = np.argsort(rank[_counter(found)], kind="stable")[: len(found) - least + 1]
                first.append(found[order].view(np.int64))
                ids.append(np.full(len(order), doc, np.int64))
                sizes.append(np.full(len(order), len(found), np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (first, ids, sizes)], ["shingle", "doc_id", "n_shingles"])

    return run


def _in_reach(smaller_of_both: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap of so much gives sets of sizes a and b the similarity."""
    return (100 + percent) * smaller_of_both >= percent * (a + b)


def _bounded_pairs(percent: int):
    """Pairs of a cell whose sizes and bitmaps allow the similarity, as stars."""
    folds = math.ceil(math.log2(100 / percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "cell"):
            cell, side, doc, size = (table.column(c).to_numpy() for c in ("cell", "side", "doc_id", "n_shingles"))
            size, bits = size.astype(np.int64), Bitmaps(table.column("bitmap").to_pylist(), folds)
            left, right = [], []
            at, step = np.arange(len(cell) - 1), 1
            while len(at):
                at = at[at + step < len(cell)]
                at = at[cell[at] == cell[at + step]]
                a, b = at, at + step
                # Sides differ, or the cell compares a block with itself (side 0).
                keep = (doc[a] != doc[b]) & ((side[a] != side[b]) | (side[a] == 0)) & _in_reach(np.minimum(size[a], size[b]), size[a], size[b], percent)
                a, b = a[keep], b[keep]
                only_a, only_b = bits.only(a, b)
                keep = _in_reach(np.minimum(size[a] - only_a, size[b] - only_b), size[a], size[b], percent)
                left.append(doc[a[keep]])
                right.append(doc[b[keep]])
                step += 1
            if sum(map(len, left)):
                a, b = star_links(np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(x.as_py(), width) for x in batch.column("text")]
            # Another text may have the same doc_id.
            own = pa.array([bool(len(s)) and _digest(s) == d.as_py() for s, d in zip(sets, batch.column("digest"), strict=True)], pa.bool_())
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array([s.tobytes() for s in sets], pa.large_binary())).filter(own)

    return run


#: Links of a cell that are held before they are reduced to those that join the same sets.
HELD_LINKS = 1 << 20


def linked(sets: list[np.ndarray], sides: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, others): links that join what the similarity joins, and how many copies of other sets each set links with.

    Sets of one side meet those of the other, or all meet each other (side 0).
    Both are in order of size, so those that a set can link with are neighbours.
    """
    size = np.array([len(s) for s in sets])
    left, right = (np.flatnonzero(x)[np.argsort(size[x], kind="stable")] for x in (sides <= 0, sides >= 0))
    others, a, b, held = np.zeros(len(sets), np.int64), [], [], 0
    if not len(left) or not len(right):
        return np.array([], np.int64), np.array([], np.int64), others
    values, at = np.unique(np.concatenate([sets[k] for k in right]), return_inverse=True)
    sizes = size[right]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    first = np.searchsorted(sizes, -(-percent * size[left] // 100), "left")
    last = np.searchsorted(sizes, 100 * size[left] // percent, "right")
    member = np.zeros(len(values) + 1, bool)
    for n, k in enumerate(left):
        start, end = max(first[n], n + 1) if sides[k] == 0 else first[n], last[n]
        if start >= end:
            continue
        own = np.searchsorted(values, sets[k])
        own = own[values[np.minimum(own, len(values) - 1)] == sets[k]]
        member[own] = True
        both = np.add.reduceat(member[at[ends[start] : ends[end]]], ends[start:end] - ends[start], dtype=np.int64)
        member[own] = False
        found = right[start:end][_in_reach(both, sizes[start:end], size[k], percent)]
        if len(found):
            others[k] += copies[found].sum()
            others[found] += copies[k]
            a.append(np.full(len(found), k))
            b.append(found)
            held += len(found)
        if held > HELD_LINKS:
            fewer = star_links(np.concatenate(a), np.concatenate(b))
            a, b, held = [fewer[0]], [fewer[1]], 0
    if not a:
        return np.array([], np.int64), np.array([], np.int64), others
    return *star_links(np.concatenate(a), np.concatenate(b)), others


def _exact_links(percent: int):
    """Links (a, b) between documents, and rows (digest, others) with the links of a set in a cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "cell", 200):
            cell, side, doc, copies = (table.column(c).to_numpy() for c in ("cell", "side", "doc_id", "copies"))
            digests = np.array(table.column("digest").to_pylist(), "S16")
            cuts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                own = start + np.unique(digests[start:end], return_index=True)[1]  # repeated rows count once here
                if len(own) < 2:
                    continue
                sets = [np.frombuffer(table.column("shingles")[k].as_py(), np.uint64) for k in own.tolist()]
                a, b, others = linked(sets, side[own], copies[own], percent)
                some = np.flatnonzero(others)
                no_set, no_link = pa.nulls(len(a), pa.binary()), pa.nulls(len(some), pa.int64())
                yield _found(pa.array(doc[own[a]]), pa.array(doc[own[b]]), no_set, pa.nulls(len(a), pa.int64()))
                yield _found(no_link, no_link, table.column("digest").take(pa.array(own[some])).combine_chunks().cast(pa.binary()), pa.array(others[some]))

    return run


EXACT = "a bigint, b bigint, digest binary, others bigint"


def _found(a: pa.Array, b: pa.Array, digest: pa.Array, others: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([a, b, digest, others], ["a", "b", "digest", "others"])


def _cells(rows: DataFrame, key: list[str], blocks: str) -> DataFrame:
    """Deals the rows of a key into cells, each of two of its blocks, sorted by cell.

    Every pair of the key's rows meets in one cell at least. side is 0 where a block meets itself.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
    return (
        rows.withColumn("own", own)
        .withColumn("other", other)
        .withColumn("cell", F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", F.signum(F.col("own") - F.col("other")).cast("int"))
        .drop("own", "other", blocks, *key)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def shingle_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, n_links) for each document.

    Documents link when 100 * |intersection| >= percent * |union| of their
    sets; component_id is the smallest doc_id that links reach, and n_links
    counts the other rows that link with this one. A text without
    words, or null, has an empty set and links with nothing. A null doc_id is
    kept and links with nothing; rows with the same doc_id count as one node.
    Other columns of docs are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = texts.where("doc_id is not null")

    written = run_dir(spark, "shingle-join")
    texts.mapInArrow(handing_back(_profile(width)), PROFILE).write.parquet(f"{written}/profile")
    profile = spark.read.schema(PROFILE).parquet(f"{written}/profile")
    counters = profile.where("counter is not null").groupBy("counter").agg(F.sum("seen").alias("seen")).toPandas()
    counts = np.zeros(1 << COUNTERS_LOG2, np.int64)
    counts[counters["counter"]] = counters["seen"]
    # 16-bit levels sort in linear time; the order among equal levels is that of the hashes.
    level = np.minimum(counts * 1000 // max(1, int(counts.mean())), 65_535).astype(np.uint16)
    profile = profile.where("counter is null").drop("counter", "seen")

    first = f"{written}/first"
    ranks = spark.sparkContext.broadcast(level)
    known.mapInArrow(handing_back(_first_shingles(width, percent, ranks)), FIRST).write.parquet(first)
    first = spark.read.schema(FIRST).parquet(first)
    tiles = first.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    # Most chance meetings are of two documents, and most of those differ in size.
    tiles = tiles.where((F.col("docs") > 2) | (F.col("docs") == 2) & (100 * F.col("least") >= percent * F.col("most")))
    # Copies share many shingles; tiles with the same documents are compared once.
    tiles = tiles.groupBy("docs", "members", "least", "most").agg(F.min("shingle").alias("shingle"))
    tiles = first.join(tiles.select("shingle", F.ceil(F.col("docs") / CELL_DOCS).alias("blocks")), "shingle")
    sized = tiles.join(profile.select("doc_id", "bitmap"), "doc_id")
    near = connected_components(_cells(sized, ["shingle"], "blocks").mapInArrow(handing_back(_bounded_pairs(percent)), LINKS))

    # Equal sets are compared once, and count as often as they occur.
    known_sets = profile.where("digest is not null and doc_id is not null")
    known_sets = known_sets.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies")).checkpoint()
    sized = near.join(profile.select(F.col("doc_id").alias("node"), "digest"), "node").groupBy("digest").agg(F.min("component").alias("component")).join(known_sets, "digest")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).alias("blocks"))
    clusters = sized.join(blocks, "component").select("doc_id", "digest", "copies", "component", "blocks").checkpoint()
    sets = among(known, clusters).mapInArrow(handing_back(_sets(width)), "doc_id bigint, digest binary, copies bigint, component bigint, blocks bigint, shingles binary")
    links = _cells(sets, ["component"], "blocks").mapInArrow(handing_back(_exact_links(percent)), EXACT).checkpoint()

    several = known_sets.where("copies > 1")
    copies = profile.where("doc_id is not null").select("doc_id", "digest").join(several.select("digest", F.col("doc_id").alias("least")), "digest")
    found = connected_components(links.select("a", "b").union(copies.select("doc_id", "least")))
    others = links.where("digest is not null").select("digest", "others").union(several.select("digest", F.col("copies") - 1))
    others = others.groupBy("digest").agg(F.sum("others").alias("others"))
    return profile.join(others, "digest", "left").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("others", F.lit(0))).cast("bigint").alias("n_links"),
    )


def one_of_each(docs: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of docs without those that a document with a smaller doc_id stands for.

    components is what shingle_components() finds for docs. Of rows with the
    same doc_id one stays; rows without doc_id stay.
    """
    known = components.where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n")).checkpoint()
    left = without(docs, known.where("component_id <> doc_id").select("doc_id"))
    repeated = known.where("n > 1").select("doc_id")
    if not repeated.isEmpty():
        left = without(left, repeated).union(among(left, repeated).dropDuplicates(["doc_id"]).select(docs.columns))
    return left.select(docs.columns)
