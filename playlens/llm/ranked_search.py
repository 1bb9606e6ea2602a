"""The highest-scoring documents of many search texts.

Documents are indexed once, in blocks: a block lists, for each wanted term, the
documents that hold it. A document's score is the sum of its terms' impacts, so
the largest impacts of terms tell which documents cannot reach the best ones
(MaxScore). Two terms seldom have their largest impacts in the same document.
So the terms of a search text are paired, and the documents with both are
listed beforehand by their joint impact. The first of such a list bounds both
terms together, more tightly than the sum of their own bounds, and the lists of
all pairs show how high the best documents score at least.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.runs import slices
from playlens.workspace import run_dir

#: A-Z become a-z, and every byte that belongs to no term a space.
FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

#: Bytes of text in a block of documents, and of search texts that are handled at a time.
BLOCK_BYTES, QUERY_BYTES = 1 << 24, 1 << 20

#: Documents listed for each pair of terms.
LISTED = 16

#: One row for each block: its documents, and the documents (by place in the block) of each term with the term's occurrences.
INDEX = "first bigint, doc_id array<bigint>, length array<int>, with_terms bigint, words bigint, term array<int>, df array<int>, doc array<int>, count array<int>"


def terms(text: bytes, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The text's terms in turn, some at a time so that a very long text needs little memory."""
    text, start = text.translate(FOLD), 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class _Block:
    """Collects documents and their wanted terms, which are numbered from 1."""

    def __init__(self, numbers: dict[bytes, int], first: int):
        self.numbers, self.first = numbers, first
        self.ids, self.lengths, self.ends, self.hits, self.bytes = [], [], [], array("i"), 0

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        length = 0
        for words in terms(text or b""):
            length += len(words)
            self.hits.extend(filter(None, map(self.numbers.get, words)))
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.ends.append(len(self.hits))
        self.bytes += len(text or b"")

    def row(self) -> pa.RecordBatch:
        size = len(self.ids)
        doc = np.repeat(np.arange(size), np.diff(self.ends, prepend=0))
        pairs, count = np.unique(np.array(self.hits, np.int64) * size + doc, return_counts=True)
        term, df = np.unique(pairs // size, return_counts=True)
        columns = [
            [self.first], [self.ids], [self.lengths], [int(np.count_nonzero(self.lengths))], [sum(self.lengths)],
            [term.astype(np.int32)], [df.astype(np.int32)], [(pairs % size).astype(np.int32)], [count.astype(np.int32)],
        ]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 4]
        names = [c.split()[0] for c in INDEX.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents with the numbered terms that they hold (see INDEX); the lengths count all terms."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(numbers, TaskContext.get().partitionId() << 40)
        for batch in slices(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block.add(doc_id, text)
                if block.bytes >= BLOCK_BYTES or len(block.ids) >= 1 << 16:
                    yield block.row()
                    block = _Block(numbers, block.first + len(block.ids))
        if block.ids:
            yield block.row()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(blocks, INDEX)


@dataclass
class Weights:
    """What the scores need to know of the whole corpus."""

    documents: int  # with a term at least
    words: int
    term: np.ndarray  # the weight of each numbered term

    @staticmethod
    def of(index: DataFrame, n_terms: int) -> Weights:
        documents, words = index.agg(F.sum("with_terms"), F.sum("words")).first()
        held = index.select(F.explode(F.arrays_zip("term", "df")).alias("t")).groupBy("t.term").agg(F.sum("t.df").alias("df"))
        weight = np.zeros(n_terms + 1, np.int64)
        for term, df in held.collect():  # a row for each term of the search texts at most
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        return Weights(documents or 0, words or 0, weight)


class _Postings:
    """A block's documents and impacts for each term."""

    def __init__(self, row: dict, weights: Weights):
        length, df, self.doc, count = (row[c].values.to_numpy() for c in ("length", "df", "doc", "count"))
        ends = np.cumsum(df)
        self.size, self.at = len(length), {int(t): slice(e - n, e) for t, e, n in zip(row["term"].values.to_numpy(), ends, df, strict=True)}
        m = 50 + 50 * length.astype(np.int64) * weights.documents // max(1, weights.words)
        count = count.astype(np.int64)
        self.impact = np.repeat(weights.term[row["term"].values.to_numpy()], df) * (1_000_000_000 * count // (1000 * count + 20 * m[self.doc]))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = self.at.get(term, slice(0, 0))
        return self.doc[part], self.impact[part]

    def looked_up(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The term's impact in each of docs, 0 where it is missing."""
        held, impact = self.of(term)
        if not len(held):
            return np.zeros(len(docs), np.int64)
        place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[place] == docs, impact[place], 0)

    def joint(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold both terms, and the sums of both impacts."""
        docs, i, j = np.intersect1d(self.of(a)[0], self.of(b)[0], assume_unique=True, return_indices=True)
        return docs, self.of(a)[1][i] + self.of(b)[1][j]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _highest(rows: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest values with their rows, equal ones by ascending row."""
    if len(values) > k:
        enough = values >= np.partition(values, len(values) - k)[len(values) - k]
        rows, values = rows[enough], values[enough]
    order = np.lexsort((rows, -values))[:k]
    return rows[order], values[order]


def pair_lists(index: DataFrame, pairs: list[tuple[int, int]], weights: Weights) -> DataFrame:
    """(a, b, row, impact): the documents with the highest joint impacts of each pair of terms, LISTED of them.

    A row with a = b holds the largest impact of one term.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(weights.term), np.int64)
        best = {}
        for row in _rows(batches):
            postings = _Postings(row, weights)
            for term in postings.at:
                most[term] = max(most[term], postings.of(term)[1].max())
            for pair in pairs:
                docs, impact = postings.joint(*pair)
                if len(docs):
                    known = best.get(pair, (docs[:0], impact[:0]))
                    found = _highest(row["first"].as_py() + docs.astype(np.int64), impact, LISTED)
                    best[pair] = _highest(*(np.concatenate(x) for x in zip(known, found, strict=True)), LISTED)
        held = np.flatnonzero(most)
        sizes = [len(docs) for docs, _ in best.values()]
        ends = np.array([*best], np.int64).reshape(-1, 2).repeat(sizes, axis=0)
        columns = [[held, ends[:, 0]], [held, ends[:, 1]], [0 * held, *(x[0] for x in best.values())], [most[held], *(x[1] for x in best.values())]]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], ["a", "b", "row", "impact"])

    found = index.mapInArrow(lists, "a bigint, b bigint, row bigint, impact bigint")
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("impact"), "row"))
    return found.withColumn("place", place).where((F.col("place") <= LISTED) & ((F.col("a") != F.col("b")) | (F.col("place") == 1))).drop("place")


@dataclass
class Search:
    """One search text: its pairs of terms (0: no second term), the most that each adds to a score, and a score that the k best reach."""

    item_id: int | None
    pairs: np.ndarray
    bounds: np.ndarray
    least: int

    def scores(self, postings: _Postings, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's documents that score ``least`` or more, and their scores."""
        rest = np.concatenate([[0], np.cumsum(self.bounds)])  # what the first pairs add together at most
        optional = int(np.searchsorted(rest, least)) - 1  # pairs that alone can't reach the least score
        total = np.zeros(postings.size, np.int64)
        for term in self.pairs[optional:].ravel():
            docs, impact = postings.of(int(term))
            total[docs] += impact
        docs = np.flatnonzero(total)
        found = total[docs]
        for k in range(optional, 0, -1):
            may = found + rest[k] >= least
            docs, found = docs[may], found[may]
            for term in self.pairs[k - 1]:
                found += postings.looked_up(int(term), docs)
        enough = found >= least
        return docs[enough], found[enough]


def _best_of_each_task(index: DataFrame, searches: list[Search], weights: Weights, k: int) -> DataFrame:
    absent = np.iinfo(np.int64).min  # stands for a null doc_id

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searches)
        for row in _rows(batches):
            postings, ids = _Postings(row, weights), row["doc_id"].values.fill_null(absent).to_numpy()
            for n, wanted in enumerate(searches):
                least = max(1, wanted.least, best[n][1][-1] if len(best[n][1]) == k else 0)
                docs, scores = wanted.scores(postings, least)
                if len(docs):
                    best[n] = _highest(np.concatenate([best[n][0], ids[docs]]), np.concatenate([best[n][1], scores]), k)
        for wanted, (ids, scores) in zip(searches, best, strict=True):
            item = pa.array([wanted.item_id] * len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([item, pa.array(ids, mask=ids == absent), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _paired(numbers: set[int], weights: Weights) -> list[tuple[int, int]]:
    """Terms of similar weight in pairs, the most frequent first; a last one may stay alone."""
    order = sorted(numbers, key=lambda t: (weights.term[t], t))
    return list(zip(order[::2], [*order[1::2], 0], strict=False))


def _ranked(docs: DataFrame, items: list[tuple[int | None, bytes]], k: int, folder: str) -> DataFrame:
    spark, wanted = docs.sparkSession, {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(word for words in terms(text) for word in words)
    numbers = {term: n for n, term in enumerate(sorted(set().union(*wanted.values())), 1)}
    index_documents(docs, numbers).write.parquet(folder)
    index = spark.read.parquet(folder)
    weights = Weights.of(index, len(numbers))
    paired = {item: _paired({numbers[t] for t in found}, weights) for item, found in wanted.items() if found}

    lists = pair_lists(index, sorted({p for pairs in paired.values() for p in pairs if p[1]}), weights).checkpoint()
    bound = {(a, b): most for a, b, most in lists.groupBy("a", "b").agg(F.max("impact")).collect()}
    alone = lambda term: bound.get((term, term), 0)
    # A document's pairs add up to no more than its score, so the k-th highest of these sums is a score that k documents reach.
    asked = spark.createDataFrame([(n, *p) for n, pairs in enumerate(paired.values()) for p in pairs], "item int, a bigint, b bigint")
    sums = lists.where("a <> b").join(asked, ["a", "b"]).groupBy("item", "row").agg(F.sum("impact").alias("impact"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("impact")))
    reached = dict(sums.select("item", "impact", place.alias("place")).where(F.col("place") == k).select("item", "impact").collect())

    searches = []
    for n, (item_id, pairs) in enumerate(paired.items()):
        bounds = np.array([max(bound.get(p, 0), alone(p[0]), alone(p[1])) for p in pairs])
        order = np.argsort(bounds, kind="stable")
        searches.append(Search(item_id, np.array(pairs)[order], bounds[order], reached.get(n, 0)))
    return _best_of_each_task(index, searches, weights, k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of docs that score highest for each text of items.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. A term adds more the fewer documents hold it, the more often it occurs in
    this one, and the shorter this one is. Documents without a term of the item
    aren't listed, so an item may have fewer than k rows, or none if its text is
    null or has no terms. Equal scores are ranked by
    doc_id, nulls first. Repeated rows of docs are ranked each; the rows of items
    with the same item_id are one item. Other columns are ignored.

    Calling this runs jobs, and writes the index under the checkpoint folder. The
    items are handled in parts of about QUERY_BYTES, each against all documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text")).where("text is not null")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        if rows:
            found = found.union(_ranked(docs, [(r.item_id, bytes(r.text)) for r in rows], k, run_dir(spark, "search")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
