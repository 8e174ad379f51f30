"""Text operators against brute force, round trips and held-out rows; all texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import featurelab
from corpus_pipeline import keep_known_languages
from featurelab.llm import lm_scores
from featurelab.llm.decontamination import find_contamination
from featurelab.llm.fingerprints import signatures
from featurelab.llm.language_id import identify_language, learn_profiles
from featurelab.llm.line_dedup import dedup_lines
from featurelab.llm.lm_scores import HALF, START, end_logs, first_parameters, follow_logs, forward, gradient, id_logs, ID_BITS, make_classes, make_counts, Model, run_keys, score_texts, SPELLED, sum_by_class, unpack
from featurelab.llm.ngram_join import near_duplicates
from featurelab.llm.packing import WordTokens, pack, token_pieces
from featurelab.llm.quality import score_quality, train_quality
from featurelab.llm.queries import tokenizer_definition
from featurelab.llm.url_filters import Rule, build_trie, filter_urls, longest_match
from featurelab.llm.warc import read_records, write_archives

# Python workers import the library from the folder that this process found it in.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(featurelab.__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

DOCS = "doc_id long, text string"
ODD = [None, "", " \n\t", "one", "é", "x" * 70_000, "a b c d e " * 3_000]


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("ba do ki lu me no pa ri su te".split()) + rng.choice("bn dr kl mt".split()) for _ in range(n)]


def test_line_dedup_keeps_the_first_of_each_passage(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "r\nr\nr\nr\nr"), (4, "a\nb"), (5, None), (6, ""), (7, "\n\n\n\n"), (8, "\n\n\n\n"), (9, " a \nb\nc\nd")]
    got = {r.doc_id: (r.text, r.n_lines, r.removed_lines) for r in dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {
        1: ("a\nb\nc\nd", 4, 0), 2: ("x\ny", 5, 3), 3: ("r\nr\nr", 5, 2), 4: ("a\nb", 2, 0), 5: (None, 0, 0),
        6: ("", 1, 0), 7: ("\n\n\n\n", 5, 0), 8: ("\n\n\n\n", 5, 0), 9: ("", 4, 4),
    }
    assert dedup_lines(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    rng, texts = random.Random(width), list(ODD)
    for family in range(6):
        base = words(family, rng.choice([4, 12, 60, 200]))
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = f"w{rng.random()}"
            texts.append(" ".join(own[rng.randrange(2) :]))
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, DOCS), width=width, percent=percent).collect()}
    sets = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(own[k : k + width]) for k in range(max(1, len(own) - width + 1))} if own else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_archives_give_back_every_page(spark):
    long = "é" * 600
    rows = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    back = {r.page_id: r for r in read_records(spark, write_archives(pages, bundle_bytes=300)).collect()}
    assert sorted(back) == [1, 2, 3, 4, 5, 6]
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = back[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id < 3 else ("response", None))
        assert row.payload is None if page_id < 3 else bytes(row.payload) == payload


def test_packing_places_every_id_once(spark):
    definition = tokenizer_definition("word_bpe_49k.json")
    texts = [*ODD, *(" ".join(words(k, 5 * k)) for k in range(40))]
    rows = pack(token_pieces(spark.createDataFrame(list(enumerate(texts)), DOCS), definition, 2, capacity=256), ["doc_id", "start"], capacity=256).collect()
    tokenizer = WordTokens(definition).tokenizer
    for doc_id, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert sorted(filled) == list(range(len(filled)))


def test_fingerprints_follow_generalised_jaccard():
    a, b = "a b b c d e " * 3 + "z", "a b b c d q " * 3 + "y y"
    one, two, empty = signatures(pa.array([a, b, None]), 4096)
    x, y = Counter(a.split()), Counter(b.split())
    assert abs((one == two).mean() - sum((x & y).values()) / sum((x | y).values())) < 0.04
    assert not empty.any()


def test_trie_agrees_with_trying_every_rule(spark):
    rng = random.Random(1)
    hosts, paths = ["com", "a.com", "b.a.com", "net"], ["", "/", "/x", "/x/", "/x/y", "/xy/"]
    rules = [Rule(h, p, rng.choice(["allow", "block"])) for h in hosts for p in rng.sample(paths, 3)]
    trie = build_trie(rules)
    for host in ["com", "a.com", "c.b.a.com", "xcom", "net", "", "org"]:
        for path in ["", "/", "/x", "/x/", "/x/y/z", "/xyz", "//x"]:
            fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
            assert longest_match(trie, host, path) == max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    rows = spark.createDataFrame([(1, "HTTP://A.Com?/x"), (2, None), (3, "a.com/x"), (4, "s://b.net/x#y")], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.verdict) for r in filter_urls(rows, [Rule("net", "/x", "block")]).collect()}
    assert got == {1: ("a.com", "", "allow"), 2: ("", "", "allow"), 3: ("", "", "allow"), 4: ("b.net", "/x", "block")}


def test_language_profiles_tell_held_out_texts_apart(spark):
    make = lambda lang, k: " ".join(f"{w}ung" if lang == "xx" else f"é{w}" for w in words(k, 40))
    rows = [(2 * k + (lang == "yy"), make(lang, k), lang) for k in range(20) for lang in ("xx", "yy")]
    docs = spark.createDataFrame([*rows, (90, None, "xx"), (91, "12 %", None)], DOCS + ", lang string")
    profiles = learn_profiles(docs.where("doc_id < 20"))
    got = {r.doc_id: (r.lang, r.lang_pred, r.score) for r in identify_language(docs, profiles).collect()}
    assert all(lang == pred and 0 <= score <= 1 for i, (lang, pred, score) in got.items() if i < 90)
    assert got[90][1] == got[91][1] == "und"
    assert identify_language(docs, {}).where("lang_pred != 'und'").count() == 0


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 %", None), (3, None, None), (4, "é", None)], DOCS + ", lang string")
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_documents_in_no_learned_language_are_dropped(spark):
    docs = spark.createDataFrame([(1, "some more text", "en"), (2, "met some", None), (3, "жук и чай", None), (4, "12 %", None)], DOCS + ", lang string")
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_benchmark_items_are_found_in_long_documents_only_where_they_stand(spark):
    item = " ".join(words(5, 30))
    rows = [(1, " ".join(words(6, 3000)) + " " + item.upper() + ". " + " ".join(words(7, 3000))), (2, " ".join(words(8, 500))), (3, "Yes!"), (4, "well yes"), (5, None), (6, ""), (7, " ".join(item.split()[:15]))]
    benchmark = spark.createDataFrame([(1, item), (2, "yes"), (3, None), (4, "...")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_contamination(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert got == {(1, 1), (3, 2)}


def test_quality_is_learned_from_positives_and_unlabelled_texts(spark):
    rows = [(k, " ".join(w + ("!!" if k % 4 == 0 else "") for w in words(k, 50))) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(0, 400, 3)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs.where("doc_id % 5 != 1"), labels)).collect()}
    held = [k for k in range(400) if k % 5 == 1]
    assert min(scores[k] for k in held if k % 4) > max(scores[k] for k in held if k % 4 == 0)
    assert 0 <= scores[900] <= 1
    assert train_quality(docs, labels.where("quality = 0")) is None


def test_language_model_gradient_and_base_scores(spark):
    rng = np.random.default_rng(0)
    classes, flat = make_classes(rng.integers(0, 50, 3000)), rng.normal(0, 0.1, first_parameters().size)
    follow, windows = follow_logs(classes, np.arange(9), np.arange(9), np.arange(9)), rng.integers(0, START, (2, 2 * HALF + 1))
    windows[0, :9], windows[1, -9:] = START, START
    real = windows[:, HALF + 1 :] != START
    loss = lambda p: -forward(unpack(p), follow, windows[:, :-1])[0][real, windows[:, HALF + 1 :][real]].mean()
    grad = gradient(flat, follow, windows)
    for i in (np.abs(grad).argmax(), flat.size // 3, flat.size - 5):
        step = np.zeros_like(flat)
        step[i] = 1e-4
        assert grad[i] == pytest.approx((loss(flat + step) - loss(flat - step)) / 2e-4, abs=1e-6)
    rows = [*enumerate(ODD), *((k + 10, " # ".join([" ".join(words(k, 90)), "#", "c#"])) for k in range(30))]
    scored = score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 5 != 1, tokenizer_definition("word_bpe_49k.json")).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t or ""), None] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    n = sum(counts.values())
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
        assert r.score < 0 and math.isfinite(r.score)


def test_language_model_adds_rows_up_by_class_and_keeps_chances_finite():
    rng = np.random.default_rng(2)
    classes, rows = rng.integers(0, 9, 50), rng.normal(size=(50, 3))
    total = np.ones((9, 3))
    sum_by_class(classes, rows, total)
    assert total == pytest.approx(1 + np.array([rows[classes == c].sum(axis=0) for c in range(9)]))
    p = unpack(first_parameters())
    p["mix"][:], p["out"][:, ::2], p["out"][:, 1::2] = 9, 9, -9
    log_p, chances, sums, *_ = forward(p, np.zeros((START + 1, START), np.float32), rng.integers(0, START, (2, 2 * HALF)))
    assert np.isfinite(chances).all() and np.exp(log_p) == pytest.approx(chances / sums[:, :, None], rel=1e-3)


def test_language_model_learns_what_follows_what(spark):
    def text(k):
        # Made-up phrases whose words always come in the same order.
        phrases = [words(j, 6) for j in range(40)]
        return " ".join(w for _, j in zip(range(20), random.Random(k).choices(range(40), k=20)) for w in phrases[j])

    docs = spark.createDataFrame([(k, text(k)) for k in range(60)], DOCS)
    held = score_texts(docs, F.col("doc_id") % 5 != 1, tokenizer_definition("word_bpe_49k.json")).where("doc_id % 5 = 1")
    assert held.where("score > 0.8 * base_score").count() == held.count() == 12


def test_language_model_learns_from_texts_of_one_window(spark, monkeypatch):
    train, learned = lm_scores._train, []
    monkeypatch.setattr(lm_scores, "_train", lambda *given: learned.append(train(*given)) or learned[0])
    score_texts(spark.createDataFrame([(1, "one short text")], DOCS), F.lit(True), tokenizer_definition("word_bpe_49k.json"))
    assert np.abs(learned[0] - first_parameters()).max() > 0


def test_language_model_weighs_in_every_known_word(spark):
    # Made-up words, each once in the training texts and once, among others, in a held-out one.
    rare = [f"{a}{b}" for a, b in zip(words(1, 200), words(2, 200)) if a != b]
    rare = [f"{w}{k}" for k, w in enumerate(rare)]
    rows = [(k, " ".join(rare[k::10])) for k in range(10)] + [(k + 10, " ".join(rare[k * 10 : k * 10 + 10])) for k in range(10)]
    for r in score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") < 10, tokenizer_definition("word_bpe_49k.json")).where("doc_id >= 10").collect():
        assert r.n_known == r.n_tokens == 11
        assert r.score >= 11 * math.log10((1 - SPELLED) / r.train_tokens)


def test_language_model_uses_every_counted_run(spark, monkeypatch):
    docs = spark.createDataFrame([(k, " ".join(words(k % 7, 60))) for k in range(21)], DOCS)
    score = lambda: {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 14, tokenizer_definition("word_bpe_49k.json")).collect()}
    whole = score()
    # Neither the size of the parts nor a limit on what is held in memory may change a score.
    for name in ("PART_BYTES", "HELD_RUNS"):
        monkeypatch.setattr(lm_scores, name, 10, raising=False)
    assert score() == pytest.approx(whole, abs=1e-3)


def test_language_model_shares_sum_to_one():
    rng = np.random.default_rng(1)
    ids, end = np.concatenate([[2], rng.integers(3, 12, 400), [2]]), 2
    keys, n = np.unique(np.concatenate(run_keys(ids, end)), return_counts=True)
    keys, n = keys[keys != 0], n[keys != 0]
    counts = make_counts(keys, n, np.array([(keys >> ID_BITS == k).sum() for k in keys]))
    classes = make_classes(np.bincount(ids[1:], minlength=12))
    model = Model(classes, follow_logs(classes, classes.of[ids[:-1]], classes.of[ids[1:]], 1), first_parameters(), np.zeros((2, 12)))
    total = sum(np.exp(id_logs(model, counts, np.array([end, *ids[1:80], z, end]), np.array([0, 81]), end)[79]) for z in range(12) if z != end)
    last = np.exp(id_logs(model, counts, np.array([end, *ids[1:80], end]), np.array([0, 80]), end)[79])
    assert total + last == pytest.approx(1, abs=0.02)


def test_language_model_gives_the_end_of_a_word_a_chance(spark):
    ended, counts = np.array([0, 5, 9]), np.array([0, 9, 9])
    assert np.exp(end_logs(ended, counts, np.array([True, True, False]))).sum(axis=0) == pytest.approx(1)
    # The same ids, with and without a space between them; the training texts never have one.
    docs = spark.createDataFrame([(k, ", ".join(words(k, 40))) for k in range(20)] + [(50, "bakl, dodr"), (51, "bakl , dodr")], DOCS)
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 50, tokenizer_definition("word_bpe_49k.json")).where("doc_id >= 50").collect()}
    assert scores[50] > scores[51] + 1
