"""Grouping the words of a corpus with their misspellings and other variants.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words share their first half or their last half. Each half is
one start: the words that go on from it form a minimal acceptor, and this is
composed with an edit of one letter and with itself. What the composition
accepts are the near words, so no two words are compared as such.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of Latin letters, those with marks of Western languages included.
LETTERS = "[A-Za-zÀ-ÿ]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def small_letters(word: Column) -> Column:
    """The word with A-Z in lower case, and other letters as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` letters occurs in all texts, if ``min_count`` times or more."""
    # A shorter run doesn't match at all, and a longer one matches as a whole.
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS[:-1]}{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(small_letters(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def minimal_acceptor(words: Sequence[str]) -> list[tuple[bool, tuple[tuple[str, int], ...]]]:
    """The states of the smallest acceptor of sorted words, each after those it leads to; the last is the first to read.

    A state tells whether a word may end there, and where each letter leads.
    """
    states: dict = {}
    path: list[tuple[str, bool, list]] = [("", False, [])]  # letter that led here, whether a word ends, edges

    def close(depth: int) -> None:
        while len(path) > depth:
            letter, ends, edges = path.pop()
            path[-1][2].append((letter, states.setdefault((ends, tuple(edges)), len(states))))

    last = ""
    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared + 1)
        path.extend((letter, False, []) for letter in word[shared:])
        path[-1] = (path[-1][0], True, path[-1][2])
        last = word
    close(1)
    return [*states, (path[0][1], tuple(path[0][2]))]


def one_edit_apart(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Each pair (i, j) of distinct words that differ by one inserted, deleted or replaced letter, once.

    Until the edit both words read the same letters, so both are in one state of
    the acceptor. After it they are in two states, and every ending that both
    accept completes a pair. Endings are numbered: (letter, rest) stands for each.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    endings: dict[tuple[str, int], int] = {}
    first = [""]  # the first letter of each ending; number 0 is the empty one

    def ending(letter: str, rest: int) -> int:
        found = endings.setdefault((letter, rest), len(first))
        if found == len(first):
            first.append(letter)
        return found

    accepted: list[set[int]] = []  # the endings from each state
    pairs: list[list[tuple[int, int]]] = []  # those of near words that part in the state or after it
    for ends, edges in minimal_acceptor([words[k] for k in order]):
        own = {ending(letter, rest) for letter, to in edges for rest in accepted[to]} | ({0} if ends else set())
        near = [(ending(letter, a), ending(letter, b)) for letter, to in edges for a, b in pairs[to]]
        for (x, to_x), (y, to_y) in combinations(edges, 2):
            near += [(ending(x, rest), ending(y, rest)) for rest in accepted[to_x] & accepted[to_y]]
        for letter, to in edges:  # where the rest starts with the same letter, the words part later
            near += [(ending(letter, rest), rest) for rest in accepted[to] & own if first[rest] != letter]
        accepted.append(own)
        pairs.append(near)

    number = {}
    for k in order:
        rest = 0
        for letter in reversed(words[k]):
            rest = endings[letter, rest]
        number[rest] = k
    return ((number[a], number[b]) for a, b in pairs[-1])


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for group in batch.to_pylist():
            words, counts, size = [w["word"] for w in group["words"]], [w["n"] for w in group["words"]], group["size"]
            half = size // 2
            rests = [w[half:] for w in words] if group["start"] else [w[:-half][::-1] for w in words]
            for i, j in one_edit_apart(rests):
                # Longer words meet in their own group, and those that share both halves at their start.
                if min(len(words[i]), len(words[j])) == size and (group["start"] or words[i][:half] != words[j][:half]):
                    found += [(words[i], words[j], counts[j]), (words[j], words[i], counts[i])]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], ["word", "near", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n): every two near words, in both directions, with the count n of the second.

    words has distinct words of two letters or more, and their counts ``n``. A
    task takes the words that share a half; there are few of these, as a half is
    as long as the words allow.
    """
    length = F.char_length("word")
    sizes = F.explode(F.array(length, length - 1)).alias("size")  # of the shorter word of a pair
    starts = words.select("word", "n", sizes).where("size > 1").select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("start"))
    half = F.when(F.col("start"), F.expr("left(word, size div 2)")).otherwise(F.expr("right(word, size div 2)"))
    groups = starts.groupBy("start", "size", half.alias("half")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    found = groups.where(F.size("words") > 1).select("start", "size", "words")
    return found.mapInArrow(_near_in_groups, "word string, near string, n bigint")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end. Each round doubles the steps taken."""
    ways = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def spelling_groups(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each frequent word of docs.

    A word's form is its most frequent near word (of equally frequent ones the
    first by code points), if that is at least ``times`` as frequent; else form
    and form_n are null. root follows the forms to the last one, and is the word
    itself where it has none. n_near counts the near words.

    Words are runs of Latin letters, with A-Z as a-z. Null and empty texts have
    none; repeated rows count each time; other columns are ignored. Calling this
    runs jobs: the words and forms are checkpointed.
    """
    words = word_counts(docs, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("form_n"), "best.form")
    enough = F.col("form_n") >= times * F.col("n")
    known = known.withColumns({c: F.when(enough, F.col(c)) for c in ("form", "form_n")}).checkpoint()
    roots = _last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
