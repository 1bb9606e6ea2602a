"""Near-duplicate vectors, found by searching flat graphs of their neighbours.

Vectors belong to the clusters of their nearest centres, so clusters overlap.
In each one, every vector gets edges to near and to distant vectors, pruned so
that none leads where another edge already leads. A vector's edges from all its
clusters are united. To find what is close to a vector, a search walks from the
medoid of a cluster towards it and then spreads out over all that is in range.
Counting against all vectors for a sample audits how many of each one's links
were found; if too few, vectors search more clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.graph import connected_components, star_links

#: Vectors of one graph, and of the sample that the centres are fitted to.
GRAPH_SIZE = 4096
SAMPLE = 20_000
NEAR, FAR, EDGES = 24, 24, 24
BEAM, STEPS = 32, 4
SLACK = 0.05
#: Vectors of a length that need more than one cluster.
ONE_GRAPH = 1000
#: Vectors that search one graph in one task; edges and pairs that a step of a search handles at once.
ASKING = 16_384
STEP_EDGES, STEP_PAIRS = 1 << 20, 1 << 15
#: Vectors with links that an audit needs; vectors of its first and of its largest blocks.
LINKED = 200
FIRST_BLOCK, LARGEST_BLOCK = 500, 8192


def unit_vectors(column) -> np.ndarray:
    """A row of length 1 for each vector of a column."""
    found = np.stack([np.asarray(x, np.float64) for x in column])
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``count`` clusters by spherical k-means."""
    centres = vectors[np.random.default_rng(1).permutation(len(vectors))[:count]]
    for _ in range(rounds):
        near = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def pruned_edges(vectors: np.ndarray, spread: float = 1.2, seed: int = 5) -> list[np.ndarray]:
    """For each vector the others that it has edges to.

    Its nearest ones and some chosen at random are taken by distance; each
    taken one rules out those that it is closer to, by ``spread``, than the vector itself.
    """
    count, random = len(vectors), np.random.default_rng(seed)
    left, right = [], []
    for start in range(0, count, 512):
        own = np.arange(start, min(start + 512, count))
        like = vectors[own] @ vectors.T
        like[np.arange(len(own)), own] = -2
        near = np.argpartition(-like, min(NEAR, count - 1) - 1, axis=1)[:, :NEAR] if count > 1 else np.zeros((len(own), 0), int)
        some = np.hstack([near, random.integers(0, count, (len(own), FAR))])
        far = 2 - 2 * np.take_along_axis(like, some, 1)  # squared distances; a vector itself is farthest
        order = np.argsort(far, axis=1)
        some, far = np.take_along_axis(some, order, 1), np.take_along_axis(far, order, 1)
        between = 2 - 2 * np.einsum("nik,njk->nij", vectors[some], vectors[some], optimize=True)
        open_, taken = some != own[:, None], np.zeros(some.shape, bool)
        for k in range(some.shape[1]):
            now = open_[:, k] & (taken.sum(1) < EDGES)
            taken[:, k] = now
            open_ &= ~(now[:, None] & (spread**2 * between[:, k] <= far))
        rows, columns = np.nonzero(taken)
        left.append(own[rows])
        right.append(some[rows, columns])
    a, b = np.concatenate(left), np.concatenate(right)
    edges = np.unique(np.concatenate([a * count + b, b * count + a]))  # both ways
    return np.split(edges % count, np.searchsorted(edges // count, np.arange(1, count)))


@dataclass
class Edges:
    """The places that each place leads to: those of place k are ``to[starts[k] : starts[k + 1]]``."""

    starts: np.ndarray
    to: np.ndarray

    @classmethod
    def of_lists(cls, lists: list[np.ndarray]) -> Edges:
        return cls(np.concatenate(([0], np.cumsum([len(e) for e in lists], dtype=int))), np.concatenate([*lists, np.array([], int)]))


def _new_pairs(query: np.ndarray, node: np.ndarray, edges: Edges, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of each (query, node) that the query hasn't seen; marks them as seen."""
    degree = edges.starts[node + 1] - edges.starts[node]
    found = [np.array([], int)]
    # In parts, as many near copies lead to each other over and over.
    for part in np.split(np.arange(len(query)), np.flatnonzero(np.diff(np.cumsum(degree) // STEP_EDGES)) + 1):
        each = degree[part]
        along = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        others = edges.to[np.repeat(edges.starts[node[part]], each) + along]
        asking = np.repeat(query[part], each)
        fresh = ~seen[asking, others]
        code = np.unique(asking[fresh] * seen.shape[1] + others[fresh])
        seen.ravel()[code] = True
        found.append(code)
    code = np.concatenate(found)
    return code // seen.shape[1], code % seen.shape[1]


def _cosines(queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The cosine of each (query, node), without a copy of all their vectors at once."""
    out = np.empty(len(query))
    for k in range(0, len(query), STEP_PAIRS):
        part = slice(k, k + STEP_PAIRS)
        out[part] = np.einsum("ij,ij->i", queries[query[part]], vectors[node[part]])
    return out


def range_search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, edges: Edges, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``least`` or more.

    own is each query's place among the vectors, or -1: the search for a query
    that is in the graph also spreads from there.
    """
    count = len(queries)
    seen = np.zeros((count, len(vectors)), bool)
    middle = int((vectors @ vectors.mean(0)).argmax())
    every = np.arange(count)
    query, node = np.concatenate([every, every[own >= 0]]), np.concatenate([np.full(count, middle), own[own >= 0]])
    code = np.unique(query * len(vectors) + node)
    query, node = code // len(vectors), code % len(vectors)
    seen[query, node] = True
    all_found = [np.zeros((2, 0), int)]
    beam, score = np.full((count, BEAM), -1), np.full((count, BEAM), -2.0)
    done = np.ones((count, BEAM), bool)
    while len(query):
        like = _cosines(queries, query, vectors, node)
        close = like >= least - SLACK
        all_found.append(np.stack([query[close], node[close]]))
        # The best of what the beam had and what is new, for each query.
        rows = np.concatenate([np.repeat(every, BEAM), query])
        nodes, likes = np.concatenate([beam.ravel(), node]), np.concatenate([score.ravel(), like])
        finished = np.concatenate([done.ravel(), np.zeros(len(query), bool)])
        order = np.lexsort((-likes, rows))
        place = np.arange(len(rows)) - np.repeat(np.concatenate(([0], np.cumsum(np.bincount(rows))[:-1])), np.bincount(rows))
        order = order[place < BEAM]
        beam, score, done = (x[order].reshape(count, BEAM) for x in (nodes, likes, finished))
        ahead = ~done & (np.cumsum(~done, axis=1) <= STEPS)
        query, column = np.nonzero(ahead)
        node = beam[query, column]
        done |= ahead
        query, node = _new_pairs(query, node, edges, seen)
    # From everything close, on to all that is in range.
    query, node = found = np.concatenate(all_found, axis=1)
    while len(query):
        query, node = _new_pairs(query, node, edges, seen)
        like = _cosines(queries, query, vectors, node)
        query, node = query[like >= least - SLACK], node[like >= least - SLACK]
        found = np.concatenate([found, np.stack([query, node])], axis=1)
    like = _cosines(queries, found[0], vectors, found[1])
    return found[0][like >= least], found[1][like >= least]


def _assign(centres: np.ndarray, most: int):
    """Each vector's nearest clusters, by rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                like = unit_vectors(batch.column("embedding").to_pylist()) @ centres.T
                near = np.argsort(-like, axis=1, kind="stable")[:, :most]
                row = np.repeat(np.arange(batch.num_rows), near.shape[1])
                rank = np.tile(np.arange(near.shape[1]), batch.num_rows)
                yield batch.take(pa.array(row)).append_column("cluster", pa.array(near.ravel(), pa.int32())).append_column("rank", pa.array(rank, pa.int32()))

    return run


def _edge_lists(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": ids, "edges": [ids[e] for e in pruned_edges(unit_vectors(rows["embedding"]))]})


def _search(least: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        members = rows[rows["member"]].reset_index(drop=True)
        if members.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []})
        at = pd.Series(members.index, members["vec_id"])
        vectors = unit_vectors(members["embedding"])
        edges = Edges.of_lists([at.reindex(e).dropna().to_numpy(int) for e in members["edges"]])
        asked = rows[rows["asks"]]
        queries, ids = unit_vectors(asked["embedding"]), asked["vec_id"].to_numpy()
        own = at.reindex(ids).fillna(-1).to_numpy(int)
        # A vector counts only in its first cluster, so that each link counts once.
        copies = np.where(members["rank"] == 0, members["copies"], 0)
        left, right, links = [], [], np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), 256):
            part = slice(start, start + 256)
            query, node = range_search(queries[part], own[part], vectors, edges, least)
            other = own[part][query] != node
            query, node = query[other] + start, node[other]
            np.add.at(links, query, copies[node])
            if len(query):
                a, b = star_links(ids[query], members["vec_id"].to_numpy()[node])
                left.append(a)
                right.append(b)
        a, b = (star_links(np.concatenate(left), np.concatenate(right)) if left else (np.array([], int),) * 2)
        some = links > 0
        return pd.DataFrame({"a": np.concatenate([ids[some], a]), "b": np.concatenate([ids[some], b]), "links": np.concatenate([links[some], np.zeros(len(a), int)])})

    return run


def _count_close(queries: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, copies = unit_vectors(batch.column("embedding").to_pylist()), batch.column("copies").to_numpy()
                for k in range(0, len(queries), 512):
                    total[k : k + 512] += copies @ (vectors @ queries[k : k + 512].T >= least)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(total)], ["query", "links"])

    return run


def audited_links(distinct: DataFrame, count: int, least: float) -> pd.Series:
    """How many vectors link with each vector of a random sample, by vec_id, where any do.

    Each block of the sample is compared with all vectors. Blocks are added until
    ``LINKED`` vectors with links are known or no vector is left, so that rare links are measured too.
    """
    place = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(count))
    known, start, size = [pd.Series(dtype="int64")], 0, FIRST_BLOCK
    while start < count and sum(map(len, known)) < LINKED:
        block = distinct.where((place >= start) & (place < start + size)).select("vec_id", "embedding", "copies").toPandas()
        if len(block):
            close = distinct.mapInArrow(_count_close(unit_vectors(block["embedding"]), least), "query bigint, links bigint")
            close = close.groupBy("query").agg(F.sum("links").alias("links")).toPandas().set_index("query")["links"]
            others = pd.Series(close.sort_index().to_numpy() - block["copies"].to_numpy(), block["vec_id"])
            known.append(others[others > 0])
        start, size = start + size, min(2 * size, LARGEST_BLOCK)
    return pd.concat(known[1:] or known)


def mean_recall(expected: pd.Series, found: pd.Series) -> float:
    """The mean share of its links that was found for a vector; each vector counts the same."""
    return float((found.reindex(expected.index).fillna(0) / expected).clip(upper=1).mean()) if len(expected) else 1.0


def _links(distinct: DataFrame, centres: np.ndarray, least: float, clusters: int) -> DataFrame:
    """(a, b, links): how many vectors each one links with, and links that join them all."""
    return _searched(distinct.mapInArrow(_assign(centres, clusters), "embedding array<double>, vec_id bigint, copies bigint, cluster int, rank int"), least)


def _searched(dealt: DataFrame, least: float) -> DataFrame:
    """The links that searches of the clusters find; rank is 0 or 1 in those whose graphs a vector belongs to."""
    dealt = dealt.checkpoint()
    # A cluster too large for one graph has several, and its vectors search each in several groups.
    # Each vector is in one graph, which all groups get, and searches all graphs with its group.
    sizes = dealt.groupBy("cluster").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("rank") < 2) / GRAPH_SIZE)).alias("graphs"), F.ceil(F.count("*") / ASKING).alias("groups")
    )
    dealt = dealt.join(F.broadcast(sizes), "cluster")
    dealt = dealt.withColumns({"own": F.pmod(F.xxhash64("vec_id"), "graphs"), "group": F.pmod(F.xxhash64("vec_id", F.lit(1)), "groups")})
    edges = dealt.where("rank < 2").select("cluster", "own", "vec_id", "embedding").groupBy("cluster", "own").applyInPandas(_edge_lists, "vec_id bigint, edges array<bigint>")
    edges = edges.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    zero = F.lit(0).cast("bigint")
    searched = F.transform(F.sequence(zero, F.col("graphs") - 1), lambda g: F.struct(g.alias("graph"), F.col("group").alias("part")))
    given = F.transform(F.sequence(zero, F.col("groups") - 1), lambda p: F.struct(F.col("own").alias("graph"), p.alias("part")))
    places = F.when(F.col("rank") < 2, F.array_union(searched, given)).otherwise(searched)
    asks = dealt.select("*", F.inline(places))
    asks = asks.withColumns({"member": (F.col("rank") < 2) & (F.col("graph") == F.col("own")), "asks": F.col("part") == F.col("group")})
    return asks.join(edges, "vec_id").groupBy("cluster", "graph", "part").applyInPandas(_search(least), "a bigint, b bigint, links bigint").checkpoint()


def _audited(distinct: DataFrame, least: float, recall: float) -> DataFrame:
    """The links of vectors of one length; ever more clusters are searched until the audit finds enough of them."""
    count = distinct.count()
    sample = unit_vectors(distinct.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"])
    centres = fit_centres(sample, max(1, min(count // 500, len(sample) // 8)))
    expected = audited_links(distinct, count, least)
    clusters = min(3, len(centres))
    while True:
        links = _links(distinct, centres, least, clusters)
        found = links.where(F.col("a").isin(expected.index.tolist())).groupBy("a").agg(F.sum("links").alias("links")).toPandas().set_index("a")["links"]
        if clusters == len(centres) or mean_recall(expected, found) >= recall:
            return links
        clusters = min(2 * clusters, len(centres))


def near_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.97) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) for each row (vec_id, embedding).

    Vectors of the same length link when their cosine is ``least`` or more. Of a vector's links, a share
    of ``recall`` is found on average, or all clusters were searched. n_links counts other
    vectors, copies included; component_id is the smallest vec_id that links
    reach, and kept marks it. Vectors that are null, zero, or hold a null or
    non-finite component link with nothing; nor do rows without vec_id. Other
    columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    length = F.size("embedding")
    common = [r.length for r in distinct.groupBy(length.alias("length")).count().where(F.col("count") >= ONE_GRAPH).collect()]
    # Vectors of a rarer length are one cluster; a search of its graph is a search of all of them.
    rare = distinct.where(~length.isin(common)).withColumns({"cluster": length, "rank": F.lit(0)})
    links = _searched(rare, least)
    for size in common:
        links = links.union(_audited(distinct.where(length == size), least, recall))

    counts = links.groupBy("a").agg(F.sum("links").alias("others"))
    components = connected_components(links.select("a", "b"))
    known = distinct.join(counts, distinct.vec_id == counts.a, "left").join(components, distinct.vec_id == components.node, "left")
    known = known.select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("least"))
    found = rows.join(known, "embedding", "left")
    # A row without vec_id shares its vector with others, but isn't one of them.
    is_row = F.col("vec_id").isNotNull()
    component = F.when(is_row, F.coalesce("least", "vec_id"))
    return found.select(
        "vec_id", F.when(is_row, F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
