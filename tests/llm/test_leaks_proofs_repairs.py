"""Benchmark passages, manifest proofs and conversation repair on small made-up rows."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from blockscore.llm import benchmark_leaks as leaks
from blockscore.llm import conversations, merkle

# Made up for the test: the passage is hidden by case, punctuation and white space.
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
HIDDEN = "ONE, two -- three\tfour (five) six_seven eight; nine... ten"
ITEMS = [(1, PASSAGE), (1, PASSAGE), (2, "É short"), (3, None), (4, " ?!"), (None, "left alone now")]


def test_passages_are_found_word_for_word_and_cut_out(spark):
    texts = {1: f"Before. {HIDDEN}! After", 2: "one two three four five six seven eight nine",
             3: "an É, short one", 4: None, 5: "", 6: "é short", 7: "they left alone, now",
             8: f"{PASSAGE} x {PASSAGE}"}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id int, text string") \
        .withColumn("hits", F.lit("a column of the same name"))
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = leaks.with_hits(docs, items).withColumn("n", leaks.words_hit())
    got = {r.doc_id: (r.hits.n_words, r.n, r.hits["items"]) for r in found.collect()}
    assert got == {1: (12, 10, ["1"]), 2: (9, 0, []), 3: (4, 2, ["2"]), 4: (0, 0, []), 5: (0, 0, []),
                   6: (2, 0, []), 7: (4, 3, []), 8: (25, 24, ["1"])}
    clean = leaks.remove_passages(docs, items)
    assert clean.columns == docs.columns
    left = {r.doc_id: r.text for r in clean.collect()}
    assert left == texts | {1: "Before. ! After", 3: "an  one", 7: "they ", 8: " x "}
    whole = leaks.remove_passages(docs, items, whole_documents=True)
    assert {r.doc_id for r in whole.collect()} == {2, 4, 5, 6}


def test_a_large_benchmark_is_worked_off_in_parts(spark):
    pick = random.Random(3)
    words = [f"w{k}" for k in range(30)]
    items = spark.createDataFrame([(k, " ".join(pick.choices(words, k=pick.randint(1, 5))))
                                   for k in range(40)], "item_id int, text string")
    docs = spark.createDataFrame([(k, " ".join(pick.choices(words, k=60))) for k in range(50)],
                                 "doc_id int, text string")
    once, parts = (sorted((r.doc_id, r.hits) for r in leaks.with_hits(docs, items, 4, size).collect())
                   for size in (10 ** 9, 150))
    assert once == parts and any(h.spans for _, h in once)
    assert leaks.with_hits(docs, items.limit(0)).where("size(hits.spans) > 0").count() == 0
    assert leaks.with_hits(docs.limit(0), items).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(level):
    """The root of one tree and each leaf's siblings, level by level."""
    paths, places = [[] for _ in level], [*range(len(level))]
    while len(level) > 1:
        for k, at in enumerate(places):
            run = at - at % 3
            paths[k].append(("".join(level[run:at]), "".join(level[at + 1:run + 3])))
        places = [at // 3 for at in places]
        level = [_hash(*level[k:k + 3]) for k in range(0, len(level), 3)]
    return level[0], paths


def test_proofs_equal_plain_trees(spark):
    sizes = {None: 4, "a": 1, "b": 3, "é": 800, **{f"p{k}": 2 for k in range(6)}}
    rows = [(k if k % 50 else None, part, _hash(part or "-", str(k)), k % 7 == 0)
            for part, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame([(r, p, leaf, _hash("x") if bad else leaf) for r, p, leaf, bad in rows],
                                  "row int, part string, leaf string, claim string")
    parts = {}
    for r, part, leaf, bad in rows:
        parts.setdefault(part, []).append((-1 if r is None else r, leaf, bad))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    built = [_climb([leaf for _, leaf, _ in sorted(parts[p])]) for p in names]
    root, tops = _climb([b[0] for b in built])
    want = set()
    for part, (subroot, paths), top in zip(names, built, tops):
        for (_, leaf, bad), path in zip(sorted(parts[part]), paths):
            folded = _hash("x") if bad else leaf
            for before, after in path + top:
                folded = _hash(before, folded, after)
            want.add((leaf, subroot, root, _hash(*(b + a for b, a in path + top)), folded, not bad))
    got = merkle.proofs(table)
    assert {tuple(r)[1:] for r in got.collect()} == want and got.count() == len(rows)
    none = merkle.proofs(table.limit(0))
    assert none.columns == got.columns and none.count() == 0
    alone = merkle.proofs(table.limit(1)).first()
    assert alone.root == alone.leaf == alone.subroot and alone.proof == _hash("")


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "-", "")],
                                 "a int, b string, c string")
    assert [r[0] for r in rows.select(merkle.row_digest("a", "b", "c")).collect()] == [
        _hash("1:1", "2:é", "-"), _hash("1:1", "-", "2:é"), _hash("-", "1:-", "0:")]


def _cheapest(rows):
    """All edits of a few rows, tried one by one: cost, audit and repaired turns."""
    best = None
    for choice in itertools.product("DKua", repeat=len(rows)):
        for gaps in itertools.product(("", "u", "a", "ua", "au"), repeat=len(rows) + 1):
            cost, audit, turns = 0, "", []
            for edit, (role, text, fault), gap in zip([*choice, ""], [*rows, ("", "", "")], gaps):
                turns += [({"u": "user", "a": "assistant"}[g], "") for g in gap]
                cost, audit = cost + 3 * len(gap), audit + "I" * len(gap)
                if edit == "D":
                    cost, audit = cost + 4, audit + "D"
                elif edit:
                    if fault in ("blank", "duplicate"):
                        break
                    new = {"u": "user", "a": "assistant", "K": role}[edit]
                    cost += 3 * (edit != "K") + 3 * (fault == "truncated")
                    audit += "K" if edit == "K" else "R"
                    turns.append((new, text))
            else:
                initials = "".join(r[0] for r, _ in turns)
                rest = initials.removeprefix("s")
                sound = not initials or rest and rest == "ua" * (len(rest) // 2)
                if sound and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, turns
    return best


def test_repair_is_the_cheapest_and_first_of_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 2)
    pick, rows, want = random.Random(5), [], {}
    for conv in range(50):
        made, seen = [], set()
        for turn in range(pick.randint(1, 3)):
            role = pick.choice(["system", "user", "user", "assistant", "tool"])
            text = pick.choice(["Fine.", "Good?", "cut", " ", f"Made up {turn}. ", "no end\n"])
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "truncated" if text.strip()[-1] not in ".?" else None)
            seen.add((role, text))
            made.append((role, text, fault))
            rows.append((conv, 2 * turn, role, text))
        cost, audit, turns = _cheapest(made)
        lines = "\n".join(f"{r}:{t}" for r, t in turns)
        want[conv] = (2 * len(made) - 1 - len(made), cost, audit, _hash(lines))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    done = conversations.repair(table)
    got = done.reports.join(conversations.audits(done.blocks), "conv_id").collect()
    assert {r.conv_id: (r.gaps, r.cost, r.audit, r.sha256) for r in got} == want


def test_repair_takes_nulls_and_copies_in_order(spark):
    rows = [(1, None, None, None), (1, 4, "user", "Hi."), *[(1, 4, "user", "Hi.")] * 3,
            (1, 6, "assistant", "Yes."), (2, None, "user", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = conversations.repair(table)
    reports = {r.conv_id: tuple(r)[1:] for r in done.reports.collect()}
    assert reports == {1: (1, 1, 3, 0, 4, 16), 2: (0, 1, 0, 0, 0, 4)}
    assert {r.conv_id: r.audit for r in conversations.audits(done.blocks).collect()} == {
        1: "DKDDDK", 2: "D"}
    none = conversations.repair(table.limit(0))
    assert none.reports.count() == conversations.audits(none.blocks).count() == 0
