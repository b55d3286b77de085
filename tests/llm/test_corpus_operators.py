"""The corpus operators against plain versions on small made-up rows, odd ones included."""

import base64
import hashlib
import math
import os
import random
import time
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockscore.llm import (bit_sliced, bpe, kd_shards, language, near_duplicates, packing,
                            quality_rules, recount, site_quality, tokens, trees, warc)
from blockscore.session import scratch_path

DOCS = "doc_id bigint, text string, source string, lang string"
VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: irregular white space, split characters, long runs, special tokens.
ODD = ["", " ", "a", "  a  b ", "don't 's", "<|endoftext|> x<|endoftext|>", "a\tb c\u0085d",
       "日本語 é 1²Ⅷ", "🙂👨‍👩‍👧", "a" * 9000, " " * 9000 + "x", "-=" * 5000, "x\n\n\n y", "\r\n \r\n"]


@pytest.fixture(scope="module")
def vocabulary():
    return VOCABULARY.read_text("utf-8")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(VOCABULARY))


def texts(count, seed=0):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 6))) for _ in range(400)]
    return [" ".join(pick.choices(words, k=pick.randint(60, 120))) for _ in range(count)]


def edited(text, changes, seed):
    pick, words = random.Random(seed), text.split()
    for k in pick.sample(range(len(words)), changes):
        words[k] = f"new{pick.randint(0, 30)}"
    return " ".join(words)


def test_encoding_and_decoding_equal_the_library(vocabulary, library):
    own = bpe.loaded(vocabulary)
    pick = random.Random(1)
    for text in [*ODD, *texts(20), "".join(pick.choices("etainhr", k=20000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert "".join(own.decode(ids)) == library.decode(ids, skip_special_tokens=False)
    loose = [pick.randrange(50257) for _ in range(500)]
    assert "".join(own.decode(loose)) == library.decode(loose, skip_special_tokens=False)


def test_ids_are_given_out_in_stretches_of_bounded_length(vocabulary, library, monkeypatch):
    own, pick = bpe.loaded(vocabulary), random.Random(6)
    word = "".join(pick.choices("etainhrs", k=40_000))
    for size in (bpe.STRETCH, 50):
        monkeypatch.setattr(bpe, "STRETCH", size)
        for text in (" ".join(texts(400)), word, *ODD):
            parts = [*own.emit(text)]
            assert np.frombuffer(b"".join(parts), "<u4").tolist() == library.encode(
                text, add_special_tokens=False).ids
            assert max(map(len, parts), default=0) <= 4 * (bpe.STRETCH + 2 * bpe.BLOCK)


def test_lookahead_makes_emitted_tokens_final():
    merges = [(b"b", b"c"), (b"a", b"b"), (b"c", b"d"), (b"a", b"bc"), (b"d", b"a")]
    assert bpe.sufficient_lookahead(merges) >= 2
    assert bpe.sufficient_lookahead([]) == 1


def test_token_digests_cover_null_and_repeated_rows(spark, vocabulary, library):
    rows = spark.createDataFrame([(1, None, "s", "en"), (2, "a b", "s", "en"), (2, "a b", "s", "en")],
                                 DOCS)
    got = sorted(map(tuple, tokens.token_digests(rows, vocabulary).collect()))
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    ids = ",".join(map(str, library.encode("a b").ids))
    assert got == [(1, 0, digest(""), digest("")), *[(2, 2, digest(ids), digest("a b"))] * 2]
    assert tokens.token_digests(rows.limit(0), vocabulary).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = texts(12)
    rows = [*base, *(edited(base[k % 3], k % 7, k) for k in range(60)), base[0], base[0].upper(),
            "", None, " \n", "two words", "two  words"]
    table = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(rows)], DOCS)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, root = [*map(shingles, rows)], [*range(len(rows))]
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicates(table, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (k, len(s), root[k], root[k] == k) for k, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(table.limit(0), 85).count() == 0


def test_common_and_rare_texts_keep_every_copy(spark):
    common, rare = (" ".join(f"{w}{k}" for k in range(30)) for w in ("north", "south"))
    text = F.when(F.col("id") < 1500, common).when(F.col("id") < 1502, rare) \
        .when(F.col("id") < 1600, "").otherwise(F.concat(F.lit("one of its own "), F.col("id")))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {k: 0 if k < 1500 else 1500 if k < 1502 else k for k in range(3000)}


def test_dropping_near_duplicates_keeps_columns_and_one_of_repeated_rows(spark):
    a, b = texts(2, 5)
    rows = spark.createDataFrame([(3, a, "x"), (1, a, "y"), (1, a, "y"), (2, b, "z"), (None, b, "n"),
                                  (None, "alone here", "m")],
                                 "doc_id bigint, text string, text_hash string")
    got = near_duplicates.drop_near_duplicates(rows)
    assert got.columns == rows.columns
    assert {tuple(r) for r in got.collect()} == {(1, a, "y"), (2, b, "z"), (None, "alone here", "m")}


def test_plan_uses_up_the_histogram():
    pick = np.random.default_rng(0)
    lengths, counts = np.unique(pick.integers(1, 1025, 20_000), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    windows, used = packing.plan(histogram, 1024), {}
    for repeats, held in windows:
        assert sum(held) <= 1024
        for x in held:
            used[x] = used.get(x, 0) + repeats
    assert used == histogram
    assert sum(n for n, _ in windows) * 1024 < 1.01 * (lengths * counts).sum()
    assert packing.plan({}, 1024) == []


def test_packing_places_every_id_once(spark, vocabulary, library):
    rows = [*texts(40), None, "", "a b " * 3000, *ODD]
    table = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(rows)], DOCS)
    ids = {k: [*library.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(rows)}
    got = packing.pack(table, vocabulary).collect()
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    for r in got:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert (len(piece) // 4, zlib.crc32(piece), len(ids[r.doc_id])) == (
            r.length, r.ids_crc32, r.doc_tokens)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and sorted(ends) == [*range(len(ends))]
    assert packing.pack(table.limit(0), vocabulary).count() == 0


def test_statistics_count_whole_texts():
    text = "a b c x\na b c #$\n\n a b c x\na b c x é"
    assert quality_rules.statistics(text)[:5] == [17, 18, 2, 0, 15]
    assert quality_rules.statistics("x y\nx y\n \n")[3] == 1
    assert quality_rules.statistics(None) == quality_rules.statistics(" \n") == [0] * 9


def test_trees_learn_and_stay_monotonic():
    pick = np.random.default_rng(0)
    x = pick.normal(size=(4000, 3))
    y = ((x[:, 0] - x[:, 1] + 0.3 * pick.normal(size=4000)) > 0).astype(float)
    fitted = trees.fit_trees(x[:3000], y[:3000], [1, -1, 0])
    assert ((fitted.margin(x[3000:]) > 0) == y[3000:]).mean() > 0.9
    for feature, sign in ((0, 1), (1, -1)):
        line = np.repeat(x[:50], 40, axis=0)
        line[:, feature] = np.tile(np.linspace(-3, 3, 40), 50)
        assert (sign * np.diff(fitted.margin(line).reshape(50, 40), axis=1) >= -1e-9).all()
    assert len(trees.fit_trees(x[:0], y[:0], [0, 0, 0]).margin(x)) == 4000


def test_quality_jobs_keep_clean_documents(spark):
    clean, junk = texts(150), [" ".join(w.upper() + "!!" for w in t.split()) for t in texts(50, 2)]
    insulted = [t + " blockhead" for t in texts(50, 3)]  # invented insult
    rows = [(k, t, f"s{k % 3}", None) for k, t in enumerate([*clean, *junk, *insulted])]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, clean[0], "new", "en")], DOCS)
    labels = spark.createDataFrame([(k, int(not 150 <= k < 200), int(k >= 200)) for k, *_ in rows],
                                   "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality_rules.judge(docs, quality_rules.fit_rules(docs, labels))
            .where("rules.kept").collect()}
    assert kept == {*range(150), *range(200, 250), 901}
    evidence = site_quality.fit_evidence(docs, labels)
    judged = site_quality.judge_by_site(docs, evidence, F.col("source"), F.col("lang"))
    assert judged.count() == docs.count()
    kept = {r.doc_id for r in judged.where("verdict.kept").collect()}
    assert kept - {900} == {*range(150), 901}


def _plain_verdicts(rows):
    """Log odds of each row (host, path, evidence) with dictionaries in place of grouped sums."""
    chance = [1 / (1 + math.exp(-e)) for *_, e in rows]
    rate = (sum(chance) + 1) / (len(rows) + 2)

    def groups(key):
        out = {}
        for row, p in zip(rows, chance):
            out.setdefault(key(row), []).append(p)
        sizes = np.array([len(g) for g in out.values()])
        means = np.array([np.mean(g) for g in out.values()])
        free = sizes.sum() - (sizes ** 2).sum() / sizes.sum()
        between = (sizes * (means - rate) ** 2).sum() - (len(sizes) - 1) * rate * (1 - rate)
        strength = np.clip(rate * (1 - rate) / (between / free) - 1, 1, 1e6) if between > 0 else 1e6
        return out, strength

    hosts, by_host = groups(lambda r: r[0])
    paths, by_path = groups(lambda r: r[:2])
    odds = lambda p: math.log(p / (1 - p))
    for (host, path, e), p in zip(rows, chance):
        above = (sum(hosts[host]) - p + by_host * rate) / (len(hosts[host]) - 1 + by_host)
        own = paths[host, path]
        here = (sum(own) - p + by_path * above) / (len(own) - 1 + by_path)
        yield e + odds(here) - odds(rate)


def test_site_posteriors_equal_a_plain_version(spark):
    pick = random.Random(8)
    lean = {("a.example", "news"): 6, ("a.example", "shop"): -5, ("b.example", ""): -6, (None, None): 0}
    rows = [(k, *(site := pick.choice([*lean])), lean[site] + pick.randint(-2, 2)) for k in range(60)]
    rows.append((60, "rare.example", "x", 1))
    pages = spark.createDataFrame([(k, h, p, str(e)) for k, h, p, e in rows],
                                  "page_id int, host string, path string, text string")
    # The evidence is written in the text, to leave the classifier out.
    evidence = SimpleNamespace(margin=lambda texts: [float(t) for t in texts])
    judged = site_quality.judge_by_site(pages, evidence, F.col("host"), F.col("path")).collect()
    want = [*_plain_verdicts([r[1:] for r in rows])]
    assert len(judged) == len(rows)
    for r in judged:
        assert r.verdict.posterior == pytest.approx(want[r.page_id])
    assert site_quality.judge_by_site(pages.limit(0), evidence, F.col("host"), F.col("path")).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rows = [(k, "x" * (k % 90), "hot" if k % 3 else f"s{k % 7}", None) for k in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (5, "x", "hot", None)], DOCS)
    got = kd_shards.kd_shards(docs, [kd_shards.spread("source")], shards=7).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == 3002 and len(size) == 7 and size.max() - size.min() < 200
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == [*range(len(slots))]
    assert kd_shards.kd_shards(docs.limit(0), [kd_shards.spread("source")], 7).count() == 0


def test_copies_from_several_sources_share_a_shard(spark):
    rows = [(k, f"text {k // 4} " * 20, f"s{k % 4}", None) for k in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    got = kd_shards.kd_shards(docs, [kd_shards.spread("source")], shards=8).toPandas()
    torn = got.groupby(got["doc_id"] // 4)["shard"].nunique() > 1
    assert torn.sum() <= 7  # one for each cut between shards


def test_archives_round_trip_with_segments_and_revisits(spark):
    big = "é\r\n\r\nWARC/1.1\r\n" * 20_000
    html = ["<p>a", big, None, "<p>a", big, "", "<p>b"]
    pages = spark.createDataFrame([(k, "http://a b/\n", t) for k, t in enumerate(html)],
                                  "record_id bigint, uri string, payload string")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages.withColumn("payload", F.col("payload").cast("binary")), path)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
    assert sorted(got) == [*range(7)] and all(r.complete for r in got.values())
    for k, text in enumerate(html):
        raw, first = (text or "").encode(), [t or "" for t in html].index(text or "")
        assert got[k].payload_bytes == len(raw)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        if first == k:
            assert (got[k].record_type, bytes(got[k].payload)) == ("response", raw)
        else:
            assert (got[k].record_type, got[k].refers_to) == ("revisit", f"urn:page:{first}")
    assert warc.unframe(b"5\r\nab") is None


def test_archives_keep_every_row_of_a_repeated_id(spark):
    html = [(1, "x" * 90_000), (1, "x" * 90_000), (1, "y" * 80_000), (2, "a"), (2, "a"), (2, "b")]
    pages = spark.createDataFrame([(k, None, t) for k, t in html],
                                  "record_id bigint, uri string, payload string")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages.withColumn("payload", F.col("payload").cast("binary")), path)
    got = warc.read_archives(spark, path).collect()
    assert all(r.complete for r in got) and len({r.record_id for r in got}) == len(html)
    assert sorted((int(r.record_id.split(":")[-1]), r.payload_bytes) for r in got) == sorted(
        (k, len(t)) for k, t in html)
    held = {r.record_id for r in got if r.record_type == "response"}
    assert len(held) == 4 and {r.refers_to for r in got} - {None} <= held


def test_bit_sliced_search_equals_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = pick.integers(-3, 4, (500, 6)).tolist()
    rows = spark.createDataFrame([*enumerate(vectors), (900, None), (901, [None, 1])],
                                 "id bigint, values array<bigint>")
    got = bit_sliced.top_k(rows, rows.where("id % 50 = 0"), 10).collect()
    v, want = np.array(vectors), set()
    for q in range(0, 500, 50):
        score = v @ v[q]
        best = [k for k in np.lexsort((np.arange(500), -score)) if k != q][:10]
        want |= {(q, rank, int(k), int(score[k])) for rank, k in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    assert bit_sliced.top_k(rows.limit(0), rows, 10).count() == 0


def test_bit_sliced_search_takes_empty_vectors_and_repeated_queries(spark):
    schema = "id bigint, values array<bigint>"
    empty = spark.createDataFrame([(k, []) for k in range(5)], schema)
    got = bit_sliced.top_k(empty, empty.where("id = 2"), 3).collect()
    assert {tuple(r) for r in got} == {(2, 1, 0, 0), (2, 2, 1, 0), (2, 3, 3, 0)}
    rows = spark.createDataFrame([(k, [k]) for k in range(9)], schema)
    asked = spark.createDataFrame([(1, [1]), (1, [1]), (1, [7])], schema)
    got = bit_sliced.top_k(rows, asked, 4).collect()
    assert sorted(tuple(r) for r in got) == [(1, k, 9 - k, 9 - k) for k in range(1, 5)]
    wide = np.array([[1 << 40]])
    with pytest.raises(OverflowError):
        [*bit_sliced.search_block(wide, np.array([1]), np.array([2]), wide, *bit_sliced.slice_block(wide)[1:], 1)]


def test_recounting_equals_encoding_the_edited_text(vocabulary):
    own, pick = bpe.loaded(vocabulary), random.Random(4)
    letters = "abc the  \n\n.,'sé"
    for case in range(300):
        tree = recount.CountTree(own, "".join(pick.choices(letters, k=pick.choice([0, 3, 2000]))))
        for _ in range(4):
            start, length = pick.randrange(len(tree.text) + 3), pick.choice([0, 1, 5, 400])
            new = "".join(pick.choices(letters, k=pick.choice([0, 1, 300])))
            want = tree.text[:start] + new + tree.text[start:][length:]
            tree.replace(start, length, new)
            assert (tree.text, tree.tokens[1]) == (want, len(own.encode(want)) // 4)


def test_an_edit_encodes_only_what_it_touches(vocabulary):
    own = bpe.loaded(vocabulary)
    tree = recount.CountTree(own, "one two, three. " * 5000)
    tree.encoded = 0
    tree.replace(40_000, 3, "more words here " * 500)
    assert tree.encoded < 500 * 16 + 3 * recount.LEAF
    assert tree.tokens[1] == len(own.encode(tree.text)) // 4
    tree.encoded = 0
    tree.replace(41_000, 1, "x")
    assert tree.encoded < 3 * recount.LEAF


def test_edits_reach_repeated_ids_beside_columns_of_the_same_name(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "c d", "y")], "doc_id bigint, text string, edits string")
    edits = spark.createDataFrame([(1, 1, 0, 1, "new"), (1, 1, 0, 0, "<")],
                                  "doc_id bigint, step int, start int, length int, replacement string")
    got = recount.recount(recount.with_trees(docs, vocabulary), edits, vocabulary).collect()
    # The shorter edit comes first and is then overwritten.
    assert {r.text for r in got} == {"newa b", "newc d"}


def test_edits_follow_their_steps(spark, vocabulary):
    docs = spark.createDataFrame([(1, "one two three", None, None), (2, None, None, None),
                                  (None, "unnamed", None, None)], DOCS)
    edits = spark.createDataFrame([(1, 2, 0, 3, "six"), (1, 1, 4, 3, "x\ny"), (2, 1, 9, 9, "new"),
                                   (7, 1, 0, 0, "lost"), (None, 1, 0, 0, "lost")],
                                  "doc_id bigint, step int, start int, length int, replacement string")
    got = recount.recount(recount.with_trees(docs, vocabulary), edits, vocabulary).collect()
    assert {(r.doc_id, r.text) for r in got} == {(1, "six x\ny three"), (2, "new"),
                                                 (None, "unnamed")}


def test_languages_fuse_text_markup_and_host(spark):
    say = {"en": "the house of the man with that", "de": "das haus und der mann nicht ohne"}
    docs = spark.createDataFrame([(k, t * 5, None, lang) for k, (lang, t) in
                                  enumerate([*say.items()] * 5)], DOCS)
    page = lambda lang, text: f'<html lang="{lang}"><p>{text}</p>'
    rows = [(k, f"http://{lang}.example/", page(lang, say[lang] * 9))
            for k, lang in enumerate(["en", "de"] * 30)]
    pages = spark.createDataFrame([*rows, (90, "http://de.example/x", None), (91, None, None),
                                   (92, None, page("de", ""))],
                                  "page_id bigint, url string, html string")
    got = {r.page_id: r.lang for r in
           language.identify(pages, language.fit_text_model(docs)).collect()}
    assert all(got[k] == ("en", "de")[k % 2] for k in range(60))
    assert got[90] == got[92] == "de" and got[91] in say


def test_broken_markup_is_read_in_one_pass(spark):
    start = time.monotonic()
    for piece in ("<script>", "<!--", "<", "</nav ", "<nav "):
        language._HIDDEN.sub(" ", piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 10
    docs = spark.createDataFrame([(1, "the house", None, "en"), (2, "the man", None, "en"),
                                  (3, "junk", None, "x1")], DOCS)
    model = language.fit_text_model(docs, languages=1)
    assert model.languages == ["en"]
    page = (1, None, "<html " * 150_000)
    pages = spark.createDataFrame([page, page, (2, None, '<HTML class=a\nlang="De-at">')],
                                  "page_id bigint, url string, html string")
    got = language.identify(pages, model).collect()
    assert sorted((r.page_id, r.declared, r.lang) for r in got if r.declared) == [(2, "de", "en")]
    assert len(got) == 3 and time.monotonic() - start < 60
    unknown = language.identify(pages, language.fit_text_model(docs.limit(0))).collect()
    assert {r.lang for r in unknown} == {None}


def test_a_language_with_one_document_in_thousands_is_found(spark):
    say = {"en": "the house of the man with that", "de": "das haus und der mann nicht ohne"}
    lang = F.when(F.col("id") == 7, "de").otherwise("en")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), lang.alias("lang"), F.when(
        lang == "de", say["de"] * 5).otherwise(say["en"]).alias("text"))
    pages = spark.createDataFrame([(k, f"http://{of}.example/", f'<html lang="{of}"><p>{say[of] * 9}')
                                   for k, of in enumerate(["en", "de"] * 10)],
                                  "page_id bigint, url string, html string")
    found = language.identify(pages, language.fit_text_model(docs)).collect()
    assert {r.page_id: r.lang for r in found} == {k: ("en", "de")[k % 2] for k in range(20)}
