"""Document fingerprints from the words that follow common words.

Prose is full of short common words; menus, boilerplate and junk are not. Each
common word with the next content words is a signature. A text's fingerprint is
the set of its signatures, and two texts are as alike as their sets' Jaccard
similarity.
"""

from __future__ import annotations

import base64
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.runs import whole_runs
from playlens.llm.shingle_join import _cells
from playlens.llm.shingles import word_hashes
from playlens.operators.ordered import quantile_buckets

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au de des du en est et la le les que un une "
    "das dem den der die ein ist mit und von zu "
    "con del el las los por se una y"
)
#: Fingerprints of one block: a signature that more of them share is dealt into several cells.
CELL_SETS = 256
_PUNCTUATION = string.punctuation.encode()
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class SpotSignatures:
    """Makes fingerprints with chains of ``chain`` content words after each anchor."""

    def __init__(self, anchors: str = ANCHORS, chain: int = 2):
        self.anchors = np.unique(word_hashes(anchors.encode()))
        self.chain = chain

    def of(self, text: str) -> np.ndarray:
        """The sorted 32-bit signatures of a text.

        Letters' case (A-Z) and ASCII punctuation don't count. In a text without anchors every
        word is one, so only a text without words has no signature.
        """
        words = word_hashes(text.encode().translate(None, _PUNCTUATION))
        if not len(words):
            return np.array([], "<u4")
        anchor = np.isin(words, self.anchors)
        content = np.concatenate((words[~anchor], np.zeros(self.chain, np.uint64)))
        spots, follows = words[anchor], np.cumsum(~anchor)[anchor]
        if not len(spots):
            spots, follows = words, np.arange(1, len(words) + 1)
        found = spots * _MIX[0]
        for k in range(self.chain):
            found = (found ^ (found >> np.uint64(31))) * _MIX[1] + content[follows + k] * _MIX[2]
        return np.unique((found >> np.uint64(32)).astype("<u4"))


def fingerprint_text(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.tobytes()).decode()


def fingerprint_signatures(text: str) -> np.ndarray:
    """What fingerprint_text() was given."""
    return np.frombuffer(base64.b64decode(text), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """The Jaccard similarity of two fingerprints, or 0 where it is below ``least``.

    Sets whose sizes rule out ``least`` are not compared. Two empty ones are alike.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    found = both / (small + large - both)
    return found if found >= least else 0.0


def spliced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(anchors: str, chain: int):
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spots = SpotSignatures(anchors, chain)
        before = None
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")}
            for bucket, doc, text, extra in zip(*(batch.column(c) for c in ("_b", "doc_id", "text", "extra")), strict=True):
                text = text.as_py() or ""
                now = bucket.as_py(), doc.as_py(), text, spots.of(text)
                if before and before[0] == now[0]:
                    edited = spliced(before[2], text)
                    marks = spots.of(edited)
                    row = before[1], len(before[2]), sha256(edited.encode()).hexdigest(), fingerprint_text(before[3]), fingerprint_text(marks), likeness(before[3], marks), likeness(before[3], now[3])
                    for values, value in zip(out.values(), row, strict=True):
                        values.append(value)
                before = None if extra.as_py() else now
            yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(out.values(), (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2), strict=True)], list(out))

    return run


def spot_fingerprints(docs: DataFrame, anchors: str = ANCHORS, chain: int = 2) -> DataFrame:
    """Each document's fingerprint beside that of a half-replaced text and of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Documents follow each other by descending
    doc_id, and the first follows the last. In the edited text, the last half
    is replaced by the beginning of the next document. A null text counts as
    empty; null doc_ids come first. Rows with the same doc_id are ordered by text.

    Documents are dealt into ranges of doc_id. Each range also gets the first
    document after it, so only that one is sent twice.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = quantile_buckets(rows, "doc_id").withColumn("_b", F.coalesce("_b", F.lit(2**31 - 1)))
    heads = {r["_b"]: r["first"] for r in rows.groupBy("_b").agg(F.max("doc_id").alias("first")).collect()}
    if not heads:
        return rows.mapInArrow(_compare(anchors, chain), COMPARED)
    order = sorted(heads, reverse=True)
    # The range before each head: the next higher one, and for the highest the lowest.
    before = {b: order[k - 1] for k, b in enumerate(order)}
    first = rows.where(F.col("doc_id").isin([x for x in heads.values() if x is not None]) | (F.col("doc_id").isNull()))
    first = first.groupBy("_b", "doc_id").agg(F.min("text").alias("text"))
    moved = F.element_at(F.create_map(*(F.lit(int(x)) for pair in before.items() for x in pair)), F.col("_b"))
    first = first.withColumn("_b", moved).select("doc_id", "text", "_b", F.lit(True).alias("extra"))
    dealt = rows.select("doc_id", "text", "_b", F.lit(False).alias("extra")).union(first).repartition("_b")
    ordered = dealt.sortWithinPartitions("_b", "extra", F.desc_nulls_first("doc_id"), "text")
    return ordered.mapInArrow(_compare(anchors, chain), COMPARED)


COMPARED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [fingerprint_signatures(x) for x in batch.column("fingerprint").to_pylist()]
        sizes = np.array([len(x) for x in sets], np.int64)
        rows = np.repeat(batch.column("set").to_numpy(), sizes), np.repeat(sizes, sizes), np.concatenate([np.array([], "<u4"), *sets]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["set", "size", "signature"])


def _alike(least: float):
    """The pairs of each cell that are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "cell", 2 * CELL_SETS):
            cell, side, home, doc = (table.column(c).to_numpy() for c in ("cell", "side", "home", "doc_id"))
            sets = [fingerprint_signatures(x) for x in table.column("fingerprint").to_pylist()]
            cuts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            left, right, found = [], [], []
            for k, end in zip(np.arange(len(cell)), np.repeat(cuts[1:], np.diff(cuts)), strict=True):
                rest = slice(k + 1, end)
                # Sides differ, or a block meets itself (side 0); two guests of a band meet in their own.
                meets = ((side[rest] != side[k]) | (side[rest] == 0)) & ((home[rest] | home[k]) == 1) & (doc[rest] != doc[k])
                for other in np.flatnonzero(meets) + k + 1:
                    if like := likeness(sets[k], sets[other], least):
                        left.append(min(doc[k], doc[other]))
                        right.append(max(doc[k], doc[other]))
                        found.append(like)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64()), pa.array(found, pa.float64())], ["a", "b", "likeness"])

    return run


def near_fingerprints(fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs (a, b, likeness) of documents whose fingerprints are alike by ``least`` or more; a < b.

    fingerprints has doc_id and fingerprint, as spot_fingerprints() returns
    them. Of documents with equal fingerprints, the one with the smallest doc_id
    stands for them in other pairs, and each of the others is paired with it.
    Rows with the same doc_id count as one document; nulls are ignored.

    Fingerprints meet where they share one of their rarest signatures, and only
    within bands of size: a band's own sets meet each other and those of the band below.
    """
    if not 0 < least <= 1:
        raise ValueError(f"least must be above 0 and at most 1, not {least}")
    rows = fingerprints.where("doc_id is not null and fingerprint is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "fingerprint")
    sets = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).withColumn("set", F.monotonically_increasing_id()).checkpoint()

    every = sets.select("set", "fingerprint").mapInArrow(_signatures, "set bigint, size bigint, signature bigint")
    seen = every.groupBy("signature").agg(F.count("*").alias("seen"))
    ranked = every.join(seen, "signature").groupBy("set", "size").agg(F.sort_array(F.collect_list(F.struct("seen", "signature"))).alias("ranked"))
    # Alike sets share this part of their size at least, so they share one of the signatures before it.
    shared = F.ceil(F.col("size") * least - 1e-9)
    rarest = F.slice("ranked", F.lit(1), (F.col("size") - shared + 1).cast("int"))
    # A little wider than the ratio of alike sets' sizes, so that rounding can't put two bands between them.
    band = F.floor(F.log("size") / (1e-9 - math.log(least)))
    first = ranked.select("set", band.alias("band"), F.explode(rarest).alias("x")).where("x.seen > 1")
    dealt = first.select("set", F.col("x.signature").alias("signature"), F.explode(F.array(F.struct("band", F.lit(1).alias("home")), F.struct((F.col("band") + 1).alias("band"), F.lit(0).alias("home")))).alias("x"))
    dealt = dealt.select("set", "signature", "x.band", "x.home")
    groups = dealt.groupBy("signature", "band").agg(F.count("*").alias("n"), F.sum("home").alias("homes")).where("n > 1 and homes > 0")
    met = dealt.join(groups.select("signature", "band", F.ceil(F.col("n") / CELL_SETS).alias("blocks")), ["signature", "band"]).join(sets, "set")
    pairs = _cells(met, ["signature", "band"], "blocks").mapInArrow(_alike(least), "a bigint, b bigint, likeness double")

    equal = rows.join(sets.select("fingerprint", F.col("doc_id").alias("a")), "fingerprint").where("doc_id <> a")
    pairs = pairs.union(equal.select("a", F.col("doc_id").alias("b"), F.lit(1.0).alias("likeness")))
    return pairs.groupBy("a", "b").agg(F.max("likeness").alias("likeness"))
