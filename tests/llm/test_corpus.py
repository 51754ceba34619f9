"""Corpus operators against plain versions, on small rows made up for the tests."""

import base64
import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import decontamination, likelihood, mixing, near_duplicates, surrogates, token_rollup, toxicity, url_rules, vectors, warc
from flowlens.llm.words import NOT_SPACE, cut
from flowlens.session import run_dir

SPACE = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with near copies, repeats, blanks and nulls."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "the", "The"]
    made = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            made.append(rng.choice([" ", "\n", "  "]).join(copy))
    return [*enumerate([*made, None, "", " \t", made[0], made[0]]), (3, made[3]), (4, made[9])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x" if i % 3 else None, "kept", "clash") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, document string")


def test_words_are_cut_as_by_a_pattern(texts):
    column = pa.array([t for _, t in texts], pa.string())
    words = cut(column, NOT_SPACE)
    own = [[words.word(i).decode() for i in range(a, b)] for a, b in zip(words.first, words.first[1:])]
    assert own == [re.findall(SPACE, lower(t)) for _, t in texts]


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for _, text in texts:
        w = re.findall(SPACE, lower(text))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g) for g in group}
    want = sorted((texts[i][0], len(sets[i]), first[group[i]]) for i in range(len(texts)))
    got = near_duplicates.near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect())) == want
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_contamination_equals_plain_search(spark, docs, texts):
    items = [(1, texts[0][1]), (2, "the"), (3, None), (4, ""), (2, "É w1"), (5, " ".join(texts[8][1].split()[2:30]))]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = pattern.findall(lower(text))
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    want = []
    for doc, text in texts:
        w, hit, found = pattern.findall(lower(text)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    found |= windows[tuple(w[i : i + n])]
                    hit |= set(range(i, i + n))
        want.append((doc, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.find_contamination(docs, benchmark).select("document.doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_mix_keeps_to_targets_and_limits(spark, docs):
    rows = [(i, "w " * (i % 50 + 1), f"s{i % 4}") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_source = mixed.groupBy("source_size", "target").agg({"size": "sum", "copies": "max"}).collect()
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r.source_size for r in by_source))
    taken = {r[0]: r[1] for r in mixed.selectExpr("target", "size * copies as taken").groupBy("target").sum("taken").collect()}
    assert all(abs(taken[r.target] - r.target) <= 0.02 * r.target and r["max(copies)"] <= 2 for r in by_source)
    odd = mixing.mix_sources(docs)
    assert odd.count() == docs.count()
    assert mixing.emit_copies(odd).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_archives_return_what_was_written(spark):
    payloads = [b"x" * 1000, b"x" * 1000, None, b"", bytes(range(256)) * 9]
    records = spark.createDataFrame([(i, "http://a/ b", p) for i, p in enumerate(payloads)], "record_id long, url string, payload binary")
    out = run_dir(spark, "archive-test")
    manifest = warc.write_archives(warc.chunk_records(records, chunk=300), out, archive_bytes=1)
    rows = warc.read_archives(manifest, out, chunk=128).orderBy("record_id", "chunk_no").collect()
    read = collections.defaultdict(bytes)
    for r in rows:
        read[int(r.refers_to or r.record_id)] += r.data
    assert [read[int(r.refers_to or r.record_id)] for r in rows if r.last] == [p or b"" for p in payloads]
    digests = [r.payload_digest for r in rows if r.last]
    assert digests == [base64.b32encode(hashlib.sha1(p or b"").digest()).decode() for p in payloads]
    assert [r.refers_to for r in rows if r.last] == [None, "0", None, "2", None]


def test_url_rules(spark):
    urls = [None, "none", "HTTP://B.Example.ORG/es/x?u", "x://a?b://c.org/", "http://org", "http://x.com/de/1", "http://forg/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_rules.judge_urls(pages).orderBy("page.page_id").collect()
    assert [r.host for r in judged] == ["", "", "b.example.org", "a", "org", "x.com", "forg"]
    assert [r.rule for r in judged] == [None, None, "example.org/es/", None, None, "com/de/", None]
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
    spam = [(i, f"http://{'spam' if i % 2 else 'good'}.a.{'net' if i > 90 else 'com'}/x") for i in range(100)]
    rules = (url_rules.HostRule("block", "spam.a.com", "/"), url_rules.HostRule("allow", "good.a.com", "/"))
    mined = url_rules.judge_urls(spark.createDataFrame(spam, "page_id long, url string"), rules)
    assert all(r.verdict == ("block" if "spam" in r.host else "allow") for r in mined.collect())


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 64))
    near = np.concatenate([base, base[:30] + 0.2 * rng.normal(size=(30, 64)), base[:5]])
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(near)]
    rows += [(200, None, 0), (201, [0.0] * 64, 0), (202, [math.nan] * 64, 0), (203, near[0].tolist(), None)]
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(95) % 60 % 2 == (np.arange(95) % 60 % 2)[:, None])
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    links = {r.vec_id: r.n_links for r in got}
    assert sum(links[i] for i in range(95)) >= 0.9 * (linked.sum() - 95)
    assert all(links[i] <= linked[i].sum() - 1 for i in range(95))
    assert [links[i] for i in range(200, 204)] == [0] * 4


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(4)
    rows = []
    for length, many in ((8, 2), (32, 600), (64, 600)):
        base = rng.normal(size=(many // 2, length))
        rows += [(len(rows) + i, v.tolist(), 0) for i, v in enumerate(np.concatenate([base, base + 0.01 * rng.normal(size=base.shape)]))]
    longer = [(5000, [1.0] * 99, None), (5001, [None] * 100, 0), (5002, [1.0] * 70, 0)]
    got = vectors.link_vectors(spark.createDataFrame(rows + longer, "vec_id long, embedding array<double>, label int")).collect()
    links = {r.vec_id: r.n_links for r in got}
    assert len(got) == len(rows) + 3 and all(links[i] >= 1 for i, _, _ in rows)
    assert [links[i] for i, _, _ in longer] == [0] * 3


def test_word_probability_sums_all_segmentations():
    lattice = likelihood.Lattice.ranked([b" a", b"ab", b"b", b" ab", b"abc"])
    chance = dict(zip(lattice.pieces, np.exp(lattice.log_p)))

    def total(rest):
        return 1.0 if not rest else sum(chance[rest[:n]] * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in chance)

    words = cut(pa.array(["abc", "b", "ababab"]), NOT_SPACE)
    assert lattice.words(words) == pytest.approx([math.log(total(b" " + w)) for w in (b"abc", b"b", b"ababab")])


def test_likelihood_counts(spark, docs, texts):
    scored = likelihood.score_texts(docs, likelihood.is_held_out(docs.doc_id), [b" w", b" the", b"w1"], common_words=50).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in scored) == sorted((i, len(re.findall(SPACE, t or "")) + 1) for i, t in texts)
    assert all(math.isfinite(r.score) and r.score < 0 for r in scored)


@pytest.mark.parametrize("common_words", [0, 50, 10_000])
def test_base_score_equals_plain_word_frequencies(spark, docs, texts, common_words):
    """Also with tables that hold blank texts alone."""
    held_out = {i for i, _ in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = {(i, t): [*re.findall(SPACE, lower(t)), ""] for i, t in texts}
    counts = collections.Counter(w for (i, t) in texts if i not in held_out for w in tokens[i, t])
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((i, sum(counts[w] > 0 for w in tokens[i, t]), sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i, t])) for i, t in texts)
    parts = docs.repartition(3).union(docs.limit(0))
    scored = likelihood.score_texts(parts, likelihood.is_held_out(docs.doc_id), [b" w", b" the", b"w1"], common_words).collect()
    found = sorted((r.doc_id, r.n_known, r.base_score) for r in scored)
    assert {r.train_tokens for r in scored} == {total}
    assert [r[:2] for r in found] == [r[:2] for r in expected] and [r[2] for r in found] == pytest.approx([r[2] for r in expected])
    blank = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", " \t"] * 5)], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known) for r in likelihood.score_texts(blank, likelihood.is_held_out(blank.doc_id), [b" w"], common_words).collect()} == {(1, 1)}


def test_disguised_words_are_restored(spark):
    """The insults and their spellings are made up for the test."""
    rows = [(i, f"plain words number{i} " + ("you idiot" if i % 3 == 0 else "you friend"), int(i % 3 == 0)) for i in range(300)]
    markers = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = spark.createDataFrame([(1, "an 1d10t"), (2, "i d i o t"), (3, "idiooot"), (4, "a friend"), (5, None), (6, "")], "doc_id long, text string")
    scored = toxicity.score_toxicity(new, markers).orderBy("document.doc_id").collect()
    assert [r.predicted for r in scored] == [1, 1, 1, 0, 0, 0]


def test_every_kind_of_disguise_is_restored(spark):
    """The insults and their spellings are made up for the test."""
    insults = ["shit", "ass", "idiot", "идиот", "βλάκας"]
    rows = [(i, f"plain words number {i} " + (f"you {insults[i % 5]}" if i % 2 else "you friend, as it is"), i % 2) for i in range(600)]
    markers = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    disguised = ["s h 1 t", "1 d 1 o t", "s h ! t", "i_d_i_o_t", "и д и о т", "ИДИооОТ", "β λ ά κ α ς", "βλάααακας", "shi7", "a55", "a$$", "A$$!", "ass!"]
    clean = ["as!", "1 2 3 4", "friend1", "it is 5!", "a friend!!!"]
    new = spark.createDataFrame(list(enumerate(f"see {t}, friend" for t in disguised + clean)), "doc_id long, text string")
    scored = toxicity.score_toxicity(new, markers).filter("predicted = 1").collect()
    assert sorted(r.document.doc_id for r in scored) == list(range(len(disguised)))


def test_character_model_covers_unlabelled_documents(spark):
    docs = spark.createDataFrame([(i, f"plain words {'with żółć' if i > 50 else ''}") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int")
    trigrams = toxicity.learn_from_labels(docs, labels).trigrams
    assert "żół" in trigrams and trigrams["pla"] == pytest.approx(math.log(60 / 61))


def test_surrogates_are_distinct_and_consistent(spark):
    """The personal data is made up for the test."""
    rows = [(1, "Mr. John Smith met Mrs Smith at a.b@mail.example.com, 4041 8949 7460 8795", "s"), (2, "A.B@MAIL.EXAMPLE.COM 4041894974608795 10.0.0.1", None)]
    rows += [(3, None, None), (4, "", "x"), (5, "nothing in version 3.0", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, surface string")
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    assert [new[i] for i in (3, 4, 5)] == [None, "", "nothing in version 3.0"]
    first = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+) at (\S+@\S+\.com), ([\d ]{19})", new[1])
    assert first and first[2] == first[3] != "Smith"
    mail, card, _ = new[2].split(" ")
    assert (mail.lower(), card) == (first[4], first[5].replace(" ", ""))


def test_people_of_one_family_stay_apart(spark):
    """The names are made up for the test."""
    given = ["John", "Peter", *(f"Jo{a}{b}" for a in "abcdefg" for b in "klmno")]
    people = [f"{title} {name} Smith" for title in ("Mr", "Mrs") for name in given] + ["Господин Юрий Smith", "Mr Smith"]
    docs = spark.createDataFrame([(i, f"{p}; {p}") for i, p in enumerate(people)], "doc_id long, text string")
    new = [r.text.split("; ") for r in surrogates.replace_entities(docs, "key").collect()]
    assert all(a == b and re.fullmatch(r"\w+( \w+)? \w+", a) for a, b in new)
    assert len({a for a, _ in new}) == len(people) and len({a.split()[-1] for a, _ in new}) == 1
    assert not {w for a, _ in new for w in a.split()[1:]} & {"Smith", "Юрий", *given}


def test_names_and_phone_numbers_of_many_forms_are_replaced(spark):
    """The personal data is made up for the test."""
    names = ["Mr John Fitzgerald Kennedy", "Mr J. Kennedy", "Mr J.R. Kennedy", "Mr J.Kennedy", "Dr John Kennedy", "Herr Prof. Dr. Émile Kennedy", "Mrs J Kennedy"]
    names += ["Frau Anna von der Kennedy", "M. Émile Kennedy", "Госпожа А. Б. Иванова"]
    phones = ["+49 30 12345678", "+33 6 12 34 56 78", "+34 612 345 678", "(555)123-4567", "+49 (0)30 123456", "+441632960961", "555-123-4567"]
    docs = spark.createDataFrame([(i, f"so {x}, 12 or more") for i, x in enumerate(names + phones)], "doc_id long, text string")
    new = {r.doc_id: re.fullmatch("so (.*), 12 or more", r.text)[1] for r in surrogates.replace_entities(docs, "key").collect()}
    for i, old in enumerate(names):
        kept = set(re.findall(r"\w+", old)) & set(re.findall(r"\w+", new[i]))
        assert kept <= {"Mr", "Dr", "Herr", "Prof", "Mrs", "Frau", "von", "der", "M", "Госпожа"}, new[i]
        assert len(new[i].split()) == len(old.split())
    assert new[0].split()[1] == new[4].split()[1]
    assert new[5].startswith("Herr Prof. Dr. ") and len({new[i].split()[-1] for i in (0, 1, 2, 4, 5, 6, 7, 8)}) == 1
    for i, old in enumerate(phones, len(names)):
        assert new[i] != old and re.sub(r"\d", "0", new[i]) == re.sub(r"\d", "0", old)


def test_names_are_replaced_again_without_a_title(spark):
    """The names are made up for the test."""
    texts = ["John Smith? Mr John Smith called. John Smith was late, Smith's car broke; Smithson and the smith saw John.", "Smith and John are free here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    given, family = re.search(r"Mr (\w+) (\w+) called", new[0]).groups()
    assert {given, family}.isdisjoint({"John", "Smith"}) and new[1] == texts[1]
    assert new[0] == re.sub(r"\bJohn\b", given, re.sub(r"\bSmith\b", family, texts[0]))


def test_rollup_counts_each_batch_once(spark):
    counts = spark.createDataFrame([(1, "a", None, "v1", 5), (2, "a", None, "v1", 7)], "doc_id long, source string, lang string, tokenizer string, tokens long")
    rollup = token_rollup.TokenRollup(spark, run_dir(spark, "rollup-test"))
    assert rollup.commit("load", token_rollup.inserts(counts)) and not rollup.commit("load", token_rollup.inserts(counts))
    old, new = counts.filter("doc_id = 1"), counts.filter("doc_id = 1").selectExpr("doc_id", "source", "lang", "tokenizer", "9L as tokens")
    assert rollup.commit("revised", token_rollup.revisions(old, new))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", None, "v1", 2, 16)]
    assert rollup.commit("gone", token_rollup.deletes(new.union(counts.filter("doc_id = 2"))))
    assert rollup.totals().count() == 0


def test_token_totals_cover_all_documents(spark, tmp_path, monkeypatch):
    ranks = [base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)] + [base64.b64encode(b"ab") + b" 256"]
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"\n".join(ranks))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = [(1, "abab", "s", "en"), (2, "abc", "s", "en"), (3, None, "s", None)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    totals = {tuple(r) for r in token_rollup.token_totals(spark, str(tmp_path)).collect()}
    assert totals == {("s", "en", "byte_bpe_50k.tiktoken", 2, 4), ("s", None, "byte_bpe_50k.tiktoken", 1, 0)}
