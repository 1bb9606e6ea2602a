"""Spelling groups against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from playlens.llm.spelling import minimal_acceptor, near_words, one_edit_apart, spelling_groups


def edits(word: str, letters: str) -> set[str]:
    """Every text one edit away from word."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[skip:] for a, b in cuts for c in letters for skip in (0, 1) if skip <= len(b)} - {word}


def test_pairs_are_those_of_all_edits():
    pick = random.Random(2)
    for letters, most in (("ab", 6), ("abcé", 4), ("a", 9)):
        words = list({"".join(pick.choices(letters, k=pick.randint(0, most))) for _ in range(80)})
        found = [tuple(sorted((words[i], words[j]))) for i, j in one_edit_apart(words)]
        assert sorted(found) == sorted({(a, b) for a in words for b in edits(a, letters) & set(words) if a < b})
    assert list(one_edit_apart([])) == list(one_edit_apart(["one"])) == []
    long = "a" * 30_000
    assert len(list(one_edit_apart([long, long + "b", "b" + long, long[:-1] + "c"]))) == 3


def test_equal_endings_share_their_states():
    assert len(minimal_acceptor(sorted(["walked", "walking", "talked", "talking"]))) == 9
    assert minimal_acceptor([]) == [(False, ())]


@pytest.mark.parametrize("shortest", [2, 6])
def test_groups_are_those_of_all_words(spark, shortest):
    pick = random.Random(9)
    base = ["".join(pick.choices("abé", k=pick.randint(2, 9))) for _ in range(60)]
    # Misspelt words, made up for this test.
    texts = []
    for k in range(3000):
        word = pick.choice(base[: 1 + k % 60])
        at = pick.randrange(len(word))
        texts.append((word[:at] + word[at + 1 :] if k % 9 == 0 else word.upper() if k % 7 == 0 else word) + pick.choice([" ", "1", "_", "日", "'"]))
    rows = [(k, "".join(texts[k * 30 : k * 30 + 30]), "x") for k in range(100)]
    rows += [rows[0], (200, None, None), (201, "", None), (None, rows[1][1], None), *[(300 + k, "a" * 5000 + "b" * (k % 2), None) for k in range(20)]]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= 5}
    near = {w: (edits(w, "abéÉ") if len(w) < 100 else {w + "b", w[:-1]}) & set(words) - {w} for w in words}
    form = {w: f for w in words if near[w] and words[f := min(near[w], key=lambda v: (-words[v], v))] >= 5 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    docs = spark.createDataFrame(rows, "doc_id bigint, text string, word string").repartition(3)
    got = spelling_groups(docs, min_length=shortest)
    assert {tuple(r) for r in got.collect()} == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert form and got.count() == len(words)
    assert spelling_groups(docs.limit(0)).collect() == []


def test_each_pair_comes_once_in_each_direction(spark):
    words = spark.createDataFrame([("aaaaaa", 9), ("aaaaaaa", 8), ("aaaaaab", 7), ("baaaaaa", 6)], "word string, n bigint")
    found = sorted(tuple(r) for r in near_words(words).collect())
    assert len(found) == len(set(found)) == 10 and ("aaaaaa", "baaaaaa", 6) in found
