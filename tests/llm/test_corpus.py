"""The corpus operators against brute force, the tokenizer libraries and exact round trips."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playlens.llm import shingle_join, spots, vector_graph
from playlens.llm.byte_pairs import BytePairs, TextEncoder, _digests, decode_ids, encode_texts, round_trip
from playlens.llm.graph import connected_components
from playlens.llm.line_quality import fit_line_model
from playlens.llm.mixing import MOST_TIMES, mixed_documents, mixing_rates
from playlens.llm.sharding import shard_documents
from playlens.llm.shingle_join import one_of_each, shingle_components
from playlens.llm.spots import SpotSignatures, fingerprint_text, likeness, near_fingerprints, spot_fingerprints, spliced
from playlens.llm.token_counts import token_counts
from playlens.llm.token_files import _write_part, token_index, write_tokens
from playlens.llm.vector_graph import near_vectors
from playlens.llm.warc import archive_index, chunked, read_archives, reassemble, unchunked, write_archives
from playlens.llm.words import WordEncoder, word_encoder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shingle string"
WORDS = [a + b for a in "stone river cloud amber field".split() for b in "ing er ly ous ment ward".split()] + "the of and".split()
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")


def texts() -> list[tuple]:
    """Random texts, made up for these tests: copies, near copies, nulls, empty and short texts, repeated rows."""
    pick = random.Random(7)
    out = []
    for k in range(30):
        words = pick.choices(WORDS, k=pick.randint(5, 120))
        out.append((len(out), " ".join(words)))
        for _ in range(k % 4):
            edited = list(words)
            for _ in range(len(words) // 40):
                edited[pick.randrange(len(words))] = "changed"
            out.append((len(out), " ".join(edited)))
    odd = [None, "", "  \n ", "Two words", "two WORDS", "a  b\t\tc <|endoftext|> d", "é ñ 日本 😀 don't"]
    out += [(len(out) + k, t) for k, t in enumerate(odd)]
    return [*out, out[0], out[-1], (None, "no id at all"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if k % 3 else "de", None, None, "clash") for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize(("percent", "cell_shingles"), [(80, 400_000), (80, 500), (25, 400_000)])
def test_shingle_components_are_those_of_all_pairs(spark, docs, none, monkeypatch, percent, cell_shingles):
    monkeypatch.setattr(shingle_join, "CELL_SHINGLES", cell_shingles)
    # Nested texts made up for this test: their sets differ in size by up to a factor of four.
    long = [f"w{k}" for k in range(6000)]
    given = [*texts(), *[(500 + k, " ".join(long[:n])) for k, n in enumerate((1490, 1520, 3010, 5990, 6000))]]
    rows = [(i, shingles(t)) for i, t in given]
    sets = {i: s for i, s in rows if i is not None}
    near = {a: [b for b in sets if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    least = {i: i for i in sets}
    for _ in sets:
        least = {a: min([least[a], *(least[b] for b in near[a])]) for a in sets}
    # Some doc_ids are in several rows, and each of them counts.
    times = Counter(i for i, _ in rows)
    many = docs.select("doc_id", "text").union(spark.createDataFrame(given[len(texts()) :], "doc_id bigint, text string"))
    found = shingle_components(many, percent)
    got = found.collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == least
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    assert {r.doc_id: r.n_links for r in got if r.doc_id is not None} == {a: max(0, sum(times[b] for b in near[a]) - 1) for a in sets}
    assert all(r.n_links == 0 for r in got if r.doc_id is None)
    kept = one_of_each(many, found).where("doc_id is not null").collect()
    assert sorted(r.doc_id for r in kept) == sorted({i for i in least if least[i] == i})
    assert shingle_components(none).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(90, 91), (91, 90), (7, 7)], "a bigint, b bigint")
    assert dict(connected_components(links).collect()) == {k: 0 for k in range(51)} | {90: 90, 91: 90}


def test_lines_tell_good_text_from_bad():
    pick = random.Random(3)
    good = [("\n".join(" ".join(pick.choices(WORDS, k=12)) + "." for _ in range(4))).encode() for _ in range(60)]
    bad = [("\n".join("BUY!! " * 12 for _ in range(4))).encode() for _ in range(60)]
    model = fit_line_model(good[:40] + bad[:40], np.arange(80) < 40)
    scores = model.scores([*good[40:], *bad[40:], b"", None])
    assert scores[:20].min() > 0.7 and scores[20:40].max() < 0.3 and 0 <= scores[40] == scores[41] <= 1


def test_near_vectors_are_those_of_all_pairs(spark):
    random_ = np.random.default_rng(5)
    base = random_.normal(size=(40, 16))
    found = np.concatenate([base, base[:15] + 0.02 * random_.normal(size=(15, 16)), base[:3]])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [1.0, 2.0]), (None, [1.0] * 16), (905, [3.0, 1.0]), (906, [3.0, 1.1]), (907, [2.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(found)] + odd
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert [got[k].n_links for k in range(len(found))] == links.tolist()
    assert got[40].component_id == 0 and not got[40].kept and got[0].kept
    assert all(got[k].n_links == 0 and got[k].component_id == k for k in (900, 901, 902, 903, 904, 907))
    assert [(got[k].n_links, got[k].component_id) for k in (905, 906)] == [(1, 905)] * 2


def test_a_large_group_does_not_hide_lost_pairs(spark, monkeypatch):
    random_ = np.random.default_rng(5)
    group = random_.normal(size=32) + 0.01 * random_.normal(size=(400, 32))
    base = random_.normal(size=(2000, 32))
    found = np.concatenate([group, base, base[:100] + 0.01 * random_.normal(size=(100, 32))])
    whole = vector_graph._links

    def losing_pairs(distinct, centres, least, clusters):
        links = whole(distinct, centres, least, clusters)
        return links if clusters == len(centres) else links.where("a < 400")

    monkeypatch.setattr(vector_graph, "_links", losing_pairs)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(found)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors(rows).collect()}
    assert all(got[k] == 1 for k in (*range(400, 500), *range(2400, 2500))) and got[0] == 399


def test_the_audit_goes_on_until_it_has_vectors_with_links(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 32))
    vectors[-4:] = vectors[:4] * 1.001
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, copies bigint")
    found = vector_graph.audited_links(rows, 3000, 0.95)
    assert found.to_dict() == {k: 1 for k in (0, 1, 2, 3, 2996, 2997, 2998, 2999)}


def test_rates_bring_domains_nearer_without_dropping_any(spark, docs, none):
    german = [(k, "der hund und die katze " * 5, "de") for k in range(20)]
    english = [(20 + k, "the dog and the cat " * 5, "en") for k in range(80)]
    rows = spark.createDataFrame(german + english, "doc_id bigint, text string, domain string")
    rated = mixing_rates(rows, rows.select("doc_id", "domain"), evenness=0.5)
    rate = {r.doc_id: r.rate for r in rated.collect()}
    assert rate[50] == pytest.approx(1, abs=0.01) and rate[3] == pytest.approx(2, abs=0.1)
    assert mixed_documents(rows, rated).where("doc_id < 20").count() >= 35
    weighted = mixing_rates(rows, rows.select("doc_id", "domain"), weights={"de": 3, "en": 1}).collect()
    tokens = {d: sum(r.tokens * r.rate * r.posteriors[d] for r in weighted) for d in ("de", "en")}
    assert tokens["de"] / tokens["en"] == pytest.approx(3, rel=0.02) and min(r.rate for r in weighted) == pytest.approx(1)
    with pytest.raises(ValueError):
        mixing_rates(rows, rows.select("doc_id", "domain"), weights={"de": 1})
    labelled = docs.selectExpr("doc_id", "lang as domain")
    assert mixing_rates(docs, labelled).count() == docs.count()
    assert mixing_rates(none, labelled).collect() == [] and mixing_rates(docs, none.selectExpr("doc_id", "lang as domain")).where("rate = 1").count() == docs.count()


def test_targets_out_of_reach_drop_no_document(spark):
    both = [(k, "der hund und the dog and die katze " * 3, "de" if k % 2 else "en") for k in range(40)]
    rows = spark.createDataFrame(both + [(50, "der hund und die katze", "de"), (51, "the dog and the cat", "en")], "doc_id bigint, text string, domain string")
    rates = [r.rate for r in mixing_rates(rows, rows.select("doc_id", "domain"), weights={"de": 1, "en": 50}).collect()]
    assert len(rates) == 42 and min(rates) >= 1 and max(rates) <= MOST_TIMES


def test_archives_give_back_every_page(spark, scratch):
    pages = [(1, "http://a/é b", "x" * 90_000), (2, None, "x" * 90_000), (3, "u\nv", None), (4, "u", ""), (5, "u", "é" * 20_000), (None, "u", "x" * 90_000)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/a", segment_bytes=10_000)
    got = {r.page_id: r for r in archive_index(spark, f"{scratch}/a").collect()}
    assert {k: r.payload_bytes for k, r in got.items()} == {p: len((h or "").encode()) for p, _, h in pages}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {2: 1, 4: 3}
    assert {bytes(r.payload).decode() for r in read_archives(spark, f"{scratch}/a").where("page_id = 5").collect()} == {"é" * 20_000}


def test_broken_segments_and_chunks_are_refused():
    assert unchunked(chunked(b"abc" * 9000)) == b"abc" * 9000
    with pytest.raises(ValueError):
        unchunked(b"3\r\nabcd\r\n0\r\n\r\n")
    part = {"origin": "r", "segment": 1, "total": None, "block": b"HTTP/1.1 200 OK\r\n\r\nab"}
    with pytest.raises(ValueError):
        reassemble([part, {"origin": "r", "segment": 3, "total": 30, "block": b"cd"}])


def test_fingerprints_compare_with_the_next_document(docs, none):
    spots = SpotSignatures()
    assert likeness(spots.of("The river, and the field"), spots.of("the river and the field!")) == 1.0
    assert likeness(spots.of(""), spots.of("")) == 1.0 and likeness(spots.of("the sea"), spots.of("")) == 0.0
    assert spliced("abcde", "xyz") == "abcxy" and spliced("abcd", "x") == "abx"
    rows = spot_fingerprints(docs).collect()
    assert len(rows) == docs.count() and spot_fingerprints(none).collect() == []
    assert {r.doc_id: r.n_chars for r in rows if r.doc_id is not None} == {i: len(t or "") for i, t in texts() if i is not None}


@pytest.mark.parametrize("cell_sets", [3, 256])
def test_near_fingerprints_are_those_of_all_pairs(spark, monkeypatch, cell_sets):
    monkeypatch.setattr(spots, "CELL_SETS", cell_sets)
    marks = {i: SpotSignatures().of(t or "") for i, t in texts() if i is not None}
    # Sets made up for this test: nested ones of many sizes, of which the smallest are in many others.
    marks |= {1000 + k: np.arange(1, 5 + k, dtype="<u4") for k in range(40)}
    first: dict[str, int] = {}
    want = {}
    for i in sorted(marks):
        stands = first.setdefault(fingerprint_text(marks[i]), i)
        if stands != i:
            want[stands, i] = 1.0
    for a in first.values():
        want |= {(a, b): like for b in first.values() if a < b and (like := likeness(marks[a], marks[b], 0.6))}
    rows = [(i, fingerprint_text(m)) for i, m in marks.items()] + [(None, "AAAA"), (5000, None)]
    found = near_fingerprints(spark.createDataFrame(rows, "doc_id bigint, fingerprint string"), 0.6).collect()
    assert {(r.a, r.b): r.likeness for r in found} == want and len(found) == len(want)
    assert any(b - a > 1 for a, b in want if b < 1000)


def test_one_more_shard_takes_rows_only_into_itself(docs, none):
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == docs.count() and shard_documents(none).collect() == []
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} <= {4}
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == zlib.crc32((t or "").encode()) for r in rows for i, t in texts() if i == r.doc_id is not None)


def test_shards_get_equal_shares_of_the_keys(spark):
    rows = shard_documents(spark.range(8000).selectExpr("id as doc_id", "'x' as text"), 8).collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(8)) and all(850 < n < 1150 for n in sizes.values())
    assert 700 < sum(r.grown_shard == 8 for r in rows) < 1080


@needs_tokenizers
def test_tokens_are_the_librarys(spark, docs, none, scratch):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts() if i is not None}
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, file).collect() if r.doc_id is not None} == {i: len(w) for i, w in want.items()}
    write_tokens(docs, f"{scratch}/t", file, end_id=2)
    rows = token_index(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    assert {r.doc_id: r.ids_crc32 for r in rows if r.doc_id is not None} == {i: zlib.crc32(np.array([*w, 2], "<u4").tobytes()) for i, w in want.items()}
    write_tokens(none, f"{scratch}/none", file)
    assert token_index(spark, f"{scratch}/none").collect() == [] and token_counts(none, file).collect() == []


@needs_tokenizers
def test_texts_of_a_batch_learn_their_new_words_together(scratch, monkeypatch):
    file, calls, plain = os.path.join(TOKENIZERS, "word_bpe_49k.json"), [], WordEncoder._encoded
    monkeypatch.setattr(WordEncoder, "_encoded", lambda self, words: calls.append(len(words)) or plain(self, words))
    texts = [None, "", " \t\n", "it's\x0bO'Clock  ", "a\x1cb\x85c\xa0d", "\u0301e \u00c9", *(f"made up {'x' * k}" for k in range(1, 300))]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string()), "part": pa.array([0] * len(texts), pa.int32())})
    word_encoder.cache_clear()
    (part,) = _write_part(str(scratch), file, 2)(iter([batch]))
    assert len(calls) == 1
    library = Tokenizer.from_file(file)
    want = [i for t in texts for i in [*library.encode(t or "", add_special_tokens=False).ids, 2]]
    assert np.fromfile(f"{scratch}/{part['name'][0]}.tokens", "<u2").tolist() == want


@needs_tokenizers
def test_later_tasks_know_the_words_of_earlier_ones(monkeypatch):
    file, learned, plain = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), [], BytePairs.encode_all
    monkeypatch.setattr(BytePairs, "encode_all", lambda self, words: learned.extend(words) or plain(self, words))
    texts = [None, "", " \t\n", "made up, made-up ", "a\x1cb\x85c\xa0 d", "it's<|endoftext|> it's", "e\u0301 \u00c9\r\n 12"]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    (first,) = _digests(file)(iter([batch]))
    known = len(learned)
    (second,) = _digests(file)(iter([batch]))
    assert known and len(learned) == known and first == second
    library = Tokenizer.from_file(file)
    want = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert first["ids_sha256"].to_pylist() == [hashlib.sha256(ids).hexdigest() for ids in want]


@needs_tokenizers
def test_words_in_use_are_not_forgotten(monkeypatch):
    file, learned, plain = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), [], BytePairs.encode_all
    monkeypatch.setattr(BytePairs, "encode_all", lambda self, words: learned.extend(words) or plain(self, words))
    encoder, library = TextEncoder(file, 1000), Tokenizer.from_file(file)
    texts = [f"it is often made up: {'made up ' * 10} {k}" for k in range(1000, 1400)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert Counter(learned)["\u0120often"] == 1 and len(encoder.known) + len(encoder.earlier) < 200


@needs_tokenizers
def test_stored_ids_give_back_their_texts(docs):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    found = decode_ids(encode_texts(docs, file), file).collect()
    assert sorted((r.doc_id or -1, r.text) for r in found) == sorted((i or -1, t or "") for i, t in texts())


@needs_tokenizers
def test_byte_pairs_are_the_librarys(docs, none):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts() if i is not None}
    assert {r.doc_id: list(r.ids) for r in encode_texts(docs, file).collect() if r.doc_id is not None} == want
    rows = round_trip(docs, file).where("doc_id is not null").collect()
    hashes = {i: (hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()) for i, ids in want.items()}
    assert {r.doc_id: (r.ids_sha256, r.decoded_sha256) for r in rows} == hashes
    assert round_trip(docs, file).count() == docs.count() and round_trip(none, file).collect() == []
