"""Filter audit, conversation trie and sharding against plain versions, on small rows made up for the tests."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import pytest

from flowlens.llm import conversation_trie, filter_audit, sharding

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def audited(spark):
    rng = random.Random(3)
    made = []
    for i in range(120):
        words = [rng.choice(["a", "b$", "Cd", "EFG", *map(str, range(150))]) for _ in range(rng.choice([0, 5, 99, 100, 160]))]
        made.append((i, rng.choice(["en", "de", None, ""]), rng.choice([" ", "\t\n", "\x0b "]).join(words)))
    made += [(200 + i, "fr", made[i % 7][2]) for i in range(30)] + [(300, "en", None), (301, None, "É" * 9 + "A")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 230, 2)]
    rng.shuffle(made)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in made], "doc_id long, lang string, text string, part string, rows int")
    return made, labels, docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_audit_equals_filters_applied_in_turn(audited):
    made, labels, docs, marks = audited
    quality, toxic = {i: q for i, q, _ in labels}, {i: t for i, _, t in labels}
    first = {}
    for i, _, text in sorted(made):
        first.setdefault(text or "", i)
    fails = {}
    for i, _, text in made:
        text = text or ""
        words = re.findall(WORD, text)
        capitals = len(re.findall("[A-Z]", text))
        rules = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), re.search("[#$%&*|]", text), first[text] < i]
        fails[i] = {f for f, failed in zip("ABCDE", rules) if failed}
    expected, removals = {}, collections.Counter()
    for part in {lang or "" for _, lang, _ in made}:
        for order in itertools.permutations("ABCDE"):
            left, gone = {i for i, lang, _ in made if (lang or "") == part}, set()
            for step, f in enumerate(order, 1):
                out = {i for i in left if f in fails[i]}
                redundant = sum(f in fails[i] for i in gone)
                left, gone = left - out, gone | out
                removals[part, f] += len(out)
                alone = sum(fails[i] == {f} for i in left | gone)
                lost = sum(quality.get(i) == 1 for i in out), sum(toxic.get(i) == 1 for i in out)
                expected[part, "".join(order), step] = (len(left), len(out), redundant, alone, *lost)
    rows = filter_audit.audit_orders(filter_audit.failure_cells(docs, marks)).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in rows}
    assert len(rows) == len(expected) and found == expected
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_audit_of_no_documents_is_empty(audited):
    _, _, docs, marks = audited
    assert filter_audit.audit_orders(filter_audit.failure_cells(docs.limit(0), marks)).count() == 0


@pytest.mark.parametrize("block", [1, 2, 4])
def test_trie_equals_plain_prefixes(spark, block):
    rng = random.Random(block)
    talks = {}
    for i in range(80):
        begin = talks[rng.randrange(i)] if i and rng.random() < 0.7 else []
        talks[i] = begin[: rng.randint(0, 12)] + [(rng.choice("ua"), rng.choice(["yes", "", "née"])) for _ in range(rng.randint(0, 3))]
    # Chat turns made up for the test; a null role or text is empty, and a null turn comes first.
    rows = [(c, t if t else None, role, text or None, "clash") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "x", "")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    members = collections.defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    expected = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        expected.append((min(own), len(node), parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    found = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids, block).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_trie_of_no_conversations_is_empty(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(turns).count() == 0


def test_shards_are_even_ordered_and_gapless(spark):
    rng = random.Random(1)
    rows = [(i - 500, "é" * int(rng.paretovariate(1.2) * 20)) for i in range(3000)]
    rows += [(7, f"{i}") for i in range(1500)] + [(8, "same")] * 20 + [(None, None), (None, "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    found = sharding.shard_documents(docs, 6).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.document.text or "") for r in found) == sorted((i is not None, i or 0, t or "") for i, t in rows)
    total, slots, size = 0, collections.defaultdict(list), collections.Counter()
    for r in found:
        text = (r.document.text or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        slots[r.shard].append((r.slot, r.doc_id))
        size[r.shard] += r.size
        total += r.size
    largest = max(r.size for r in found)
    assert all(abs(size[s] - total / 6) <= total / 6 / sharding.RANGES * 2 + 2 * largest for s in range(6))
    upto = float("-inf")
    for s in range(6):
        own = sorted(slots[s])
        assert [slot for slot, _ in own] == list(range(len(own)))
        ids = [i for _, i in own if i is not None]
        assert ids == sorted(ids) and ids[0] >= upto
        upto = ids[-1]


def test_shards_of_no_documents_and_of_text_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(none, 3).count() == 0
    docs = spark.createDataFrame([(f"d{i}", "text") for i in range(90)], "doc_id string, text string")
    assert {r["count"] for r in sharding.shard_documents(docs, 3).groupBy("shard").count().collect()} <= {29, 30, 31}
