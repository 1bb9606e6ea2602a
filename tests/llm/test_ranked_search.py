"""Ranked search against a score computed for every document."""

import math
import random
import re

import numpy as np
import pytest

from playlens.llm import ranked_search
from playlens.llm.ranked_search import ranked_documents, terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def folded(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [folded(t) for _, t in docs]
    documents, words = sum(map(bool, held)), sum(map(len, held))
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(folded(text))
    out = []
    for item, found in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in set(h) for h in held) + 1))) for t in found}
        scores = []
        for (doc_id, _), h in zip(docs, held):
            m = 50 + 50 * len(h) * documents // words
            score = sum(weight[t] * (10**9 * h.count(t) // (1000 * h.count(t) + 20 * m)) for t in found)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        out += [(item, n, d if known else None, -s) for n, (s, known, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes,query_bytes", [(1 << 24, 1 << 20), (300, 200)])
def test_the_best_documents_are_those_of_all_scores(spark, monkeypatch, block_bytes, query_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "LISTED", 3)
    pick = random.Random(6)
    # Words made up for this test; a few are in most texts.
    words = [f"w{k}" for k in range(60)] + ["The", "the", "É", "日本"]
    often = [1 / (1 + k % 30) for k in range(len(words))]
    docs = [(k, pick.choice(" -_\n").join(pick.choices(words, often, k=pick.randint(1, 40)))) for k in range(300)]
    docs += [docs[3], docs[3], (900, docs[3][1]), (901, None), (902, ""), (903, "?! "), (None, docs[5][1]), (904, "w1 " * 5000)]
    items = [(k, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for k in range(12)]
    items += [(50, None), (51, ""), (52, "nowhere"), (0, "w7 w8"), (None, "w9 the"), items[4], (53, docs[3][1])]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, doc_id string")
    got = ranked_documents(rows, wanted, 7)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == every_score(docs, items, 7)
    assert ranked_documents(rows.limit(0), wanted).collect() == [] == ranked_documents(rows, wanted.limit(0)).collect()


def test_terms_are_the_same_in_pieces():
    text = "Ab-c é_9\x00日本 " * 50 + "x" * 100
    assert [w.decode() for part in terms(text.encode(), 7) for w in part] == folded(text)


def test_pairs_bound_scores_more_tightly_than_single_terms():
    weights = ranked_search.Weights(4, 40, np.array([0, 1000, 1000]))
    block = ranked_search._Block({b"a": 1, b"b": 2}, 0)
    for k, text in enumerate([b"a a a a b", b"b b b b a", b"a a a", b"x"]):
        block.add(k, text)
    postings = ranked_search._Postings(next(ranked_search._rows([block.row()])), weights)
    docs, joint = postings.joint(1, 2)
    assert docs.tolist() == [0, 1] and joint.max() < postings.of(1)[1].max() + postings.of(2)[1].max()
