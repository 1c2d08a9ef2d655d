"""Corpus operators against plain versions on small rows; all texts, labels and keys here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumbung.llm import language_model
from lumbung.llm.components import connected_components
from lumbung.llm.decontamination import benchmark_leaks, drop_leaks
from lumbung.llm.language_model import own_words, score_texts, train_model
from lumbung.llm.mixing import mix_sources, repeat_documents
from lumbung.llm.neighbours import nearest
from lumbung.llm.ngram_join import keep_one_of_each, similar_components
from lumbung.llm.repeats import common_prefix_intervals, maximal_repeats, strip_repeats
from lumbung.llm.secrets import find_secrets, novelty, scan_secrets
from lumbung.llm.sharding import shuffle_into_shards, write_shards
from lumbung.llm.toxicity import drop_toxic, grade_toxicity
from lumbung.llm.url_rules import judge_urls
from lumbung.session import ship_package

DOCS = "doc_id long, text string, source string, size int, shard string, severity string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Random texts with exact and near copies, shared passages, and null, empty, blank and one-word texts."""
    rng = random.Random(5)
    texts: list = [" ".join(words(rng, rng.randint(1, 150))) for _ in range(60)]
    passage = " ".join(words(rng, 40))
    for k in range(0, 20, 2):
        near = texts[k].split()
        near[len(near) // 2] = "changed"
        texts += [texts[k], " ".join(near), texts[k + 1] + " " + passage + f" {k}"]
    texts += [None, "", " \t\n", "one", "one", "Ünï cödé " * 40, "aaaa" * 90, " ".join(words(rng, 9000))]
    rows = [(k, text, None if k % 7 == 0 else f"s{k % 3}", k, "own", "x") for k, text in enumerate(texts)]
    return [*rows, rows[3], rows[64], (None, texts[0], "s1", 0, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], DOCS)


def tokens(text) -> list[bytes]:
    return (text or "").encode().lower().split()


def find(parent: dict, a):
    while parent[a] != a:
        a = parent[a]
    return a


def union(parent: dict, a, b) -> None:
    a, b = find(parent, a), find(parent, b)
    parent[max(a, b)] = min(a, b)


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    parent = {k: k for edge in edges for k in edge}
    for a, b in edges:
        union(parent, a, b)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(k, find(parent, k)) for k in parent}


@pytest.mark.parametrize(("width", "num"), [(3, 90), (5, 80)])
def test_similar_texts_match_all_pairs(docs, nothing, width, num):
    sets = {}
    for doc, text, *_ in corpus():
        w = tokens(text)
        if doc is not None:
            sets[doc] = {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    parent = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                union(parent, a, b)
    got = similar_components(docs, width, num, 100).collect()
    assert len(got) == len(corpus())
    for r in got:
        assert r.doc_id is None and r.component_id is None or (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), find(parent, r.doc_id))
    kept = keep_one_of_each(docs, width, num, 100)
    assert kept.columns == docs.columns
    assert collections.Counter(r.doc_id for r in kept.collect()) == {**{k: 1 for k in parent if find(parent, k) == k}, None: 1}
    assert similar_components(nothing).count() == 0


def stripped(rows: list[tuple]) -> dict[int, tuple]:
    """n_bytes, n_removed, n_spans, digest and bytes kept of each document, byte by byte."""
    seen, expected = set(), {}
    for doc, text, *_ in sorted({r[:2] for r in rows if r[0] is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = bytes([1]) * 100
            seen.add(data[i : i + 100])
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        expected[doc] = (len(data), sum(gone), len(re.findall(rb"\x01+", gone)), hashlib.sha256(kept).hexdigest(), kept)
    return expected


@pytest.mark.parametrize("widest", [2000, 1, 3])
def test_repeats_are_removed_byte_for_byte(docs, nothing, widest):
    expected = stripped(corpus())
    got = strip_repeats(docs, widest).collect()
    assert len(got) == len(corpus())
    assert all(tuple(r[1:5]) + (bytes(r.kept),) == expected[r.doc_id] for r in got if r.doc_id is not None)
    assert [r.n_removed for r in got if r.doc_id is None] == [0]
    assert strip_repeats(nothing).count() == 0


@pytest.mark.parametrize("widest", [2000, 5])
def test_a_passage_that_most_documents_hold(spark, widest):
    """Its edges stand next to other words in every document, so their anchors have hundreds of stretches."""
    rng = random.Random(21)
    passage, twin = " ".join(words(rng, 60)), " ".join(words(rng, 30))
    rows = []
    for k in range(400):
        around = ["".join(rng.choices("ab ", k=rng.choice([1, 3, 9, 40, 150]))) for _ in range(3)]
        rows.append((k * 7 % 400, around[0] + passage[k % 3 :] + around[1] + (twin if k % 2 else "") + around[2]))
    got = strip_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), widest).collect()
    assert {r.doc_id: (*r[1:5], bytes(r.kept)) for r in got} == stripped(rows)


def test_maximal_repeats_have_all_occurrences():
    shared = bytes(range(100, 180))
    found = {(n, frozenset(places)) for n, places in maximal_repeats([b"q" * 10 + shared, shared + b"w", b"q" * 10 + shared[:50]], least=40)}
    assert found == {(80, frozenset({(0, 10), (1, 0)})), (60, frozenset({(0, 0), (2, 0)})), (50, frozenset({(0, 10), (1, 0), (2, 10)}))}
    assert list(common_prefix_intervals([3, 3], [1, 1, 1], 2)) == []
    assert list(common_prefix_intervals([3, 2], [1, 1, 2], 2)) == [(2, 0, 2)]


def test_language_model_counts_and_beats_word_frequencies(spark, nothing):
    rng = random.Random(1)
    pairs = {w: words(rng, 2) for w in words(rng, 20)}
    texts = [(k, " ".join(x for w in rng.choices(list(pairs), k=30) for x in (w, rng.choice(pairs[w])))) for k in range(300)]
    texts += [(300, None), (301, " "), (None, "never learned"), texts[0]]
    learned = collections.Counter(t for d, x in texts if d is not None and zlib.crc32(str(d).encode()) % 10 for t in [*tokens(x), 0])
    total = sum(learned.values())
    got = score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    by_id = dict(texts)
    for r in got:
        own = [*tokens(by_id[r.doc_id]), 0]
        base = sum(math.log10((learned[t] + 0.1) / (total + 0.1 * (len(learned) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in learned for t in own), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in got if r.held_out and r.doc_id is not None]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert score_texts(nothing).count() == 0


def test_language_model_grows_and_its_chances_add_up_to_one(spark, docs):
    rng = np.random.default_rng(4)
    texts = [(k, " ".join(f"w{x}" for x in rng.zipf(1.2, 4000) % 6000)) for k in range(120)]
    model = train_model(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    units = np.arange(len(model.norms))
    assert 1000 < model.known.own == own_words(model.known.total) < own_words(4 * model.known.total)
    for before in (0, 999, 1000, model.known.own - 1, model.known.own + 5):
        assert (10.0 ** model.chance(np.full(len(units), before), units)).sum() == pytest.approx(1, abs=1e-3)


def test_rare_words_are_dealt_over_more_tasks_in_a_larger_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 20)
    texts = [(k, f"word{k} after word{k + 1}") for k in range(100)]
    scored = score_texts(spark.createDataFrame(texts, "doc_id long, text string"))
    tasks = -(-scored.first().train_tokens // 20)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = re.findall(r"RepartitionByExpression \[bucket#\d+\], (\d+)", scored._jdf.queryExecution().analyzed().toString())
    assert dealt == [str(tasks)] * 2


def test_leaks_are_found_and_clean_texts_left(spark, docs, nothing):
    rng = random.Random(9)
    items = [" ".join(words(rng, 30)) for _ in range(5)]
    own = corpus()[:20]
    rows = [(1000 + k, f"{own[k][1]} {item.upper()}! {own[k + 5][1]}", None, None, None, None) for k, item in enumerate(items)]
    changed = items[0].split()
    changed[29] = "other"
    rows += [(2000, " ".join(changed), None, None, None, None), (2001, " ".join(items[1].split()[:15]), None, None, None, None)]
    both = docs.unionByName(spark.createDataFrame(rows, DOCS))
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short"), (None, items[0])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(both, benchmark).collect()} == {*((1000 + k, k) for k in range(5)), (2000, 0)}
    assert drop_leaks(both, benchmark).count() == len(corpus()) + 1
    assert benchmark_leaks(nothing, benchmark).count() == 0
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(corpus())


def test_items_with_changed_ends_are_found_at_the_least_similarity(spark):
    rng = random.Random(12)
    items = [words(rng, 40) for _ in range(400)]
    texts = [(k, " ".join([*item[:36], "w", "x", "y", "z"])) for k, item in enumerate(items)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(k, k, 0.8) for k in range(400)}


def plain_similarity(a: list, b: list) -> float:
    a, b = collections.Counter(a), collections.Counter(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_windows_of_short_and_long_documents_match_all_windows(spark):
    rng = random.Random(14)
    items = [words(rng, n) for n in (12, 40, 40, 90) for _ in range(5)]
    texts = []
    for item in items:
        for share in (0.7, 0.8, 0.84, 0.9, 1):
            cut = item[: round(share * len(item))]
            texts += [cut, [*words(rng, 30), *cut], [*item[len(item) - len(cut) :], *words(rng, 9)], [*item[:5], "x", *item[5:]]]

    def shingles(w):
        return [tuple(w[i : i + 5]) for i in range(len(w) - 4)]

    expected = {}
    for k, text in enumerate(texts):
        for i, item in enumerate(map(shingles, items)):
            own = shingles(text)
            best = max(plain_similarity(own[s : s + len(item)], item) for s in range(max(1, len(own))))
            if best >= 0.8:
                expected[k, i] = best
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in benchmark_leaks(docs, benchmark).collect()} == expected


def test_host_rules_then_mined_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    rows = [(k, f"http://a{k % 3}.bad.net/ads/{k}") for k in range(20)] + [(100 + k, f"https://b.example.net/en/{k}") for k in range(20)]
    rows += [(200, "http://other.org/ads/7"), (201, "HTTP://X.Example.NET/en/?q#f"), (202, None), (203, "no scheme"), (204, "http://org"), (201, "http://x.net")]
    got = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert {(200, "other.org", "/ads/7", None, "block"), (201, "x.example.net", "/en/", "example.net/en/", "allow")} <= got
    assert {(202, "", "", None), (203, "", "", None), (204, "org", "", None), (201, "x.net", "", None)} <= {r[:4] for r in got}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


@pytest.mark.parametrize("url", ["http://shop.{0}/a/b/c/{1}/{2}", "http://shop.{0}/a?id={2}&{1}=1", "http://{1}.x.y.z.{0}/a/{2}"])
def test_any_part_of_a_url_can_decide(spark, url):
    rules = {"bad.net/": "block", "good.net/": "allow"}
    rows = [(k, url.format(*(("bad.net", "spam") if k % 2 else ("good.net", "news")), k)) for k in range(200)]
    rows += [(1000, url.format("other.org", "spam", 7)), (1001, url.format("other.org", "news", 7))]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (got[1000], got[1001]) == ("block", "allow")


def test_many_parts_that_occur_together_are_one(spark):
    names = "&".join(f"q{chr(97 + k)}=1" for k in range(26))
    rows = [(k, f"http://{'bad' if k % 2 else 'good'}.net/x?{names if k % 2 else ''}") for k in range(50)] + [(99, f"http://other.org/x?{names}")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"bad.net/": "block", "good.net/": "allow"})
    assert got.where("page_id = 99").first().verdict == "block"


def test_secret_forms_and_novel_strings(docs, nothing):
    text = 'é Password: "abc" api_key=abcdef12 AKIA' + "Z9" * 10 + " " + "0123456789ab" * 2 + " secret=token:abcdef"
    kinds = [(k, text[s:e]) for s, e, k in find_secrets(text) if k != "novel"]
    assert kinds == [("assign", "api_key=abcdef12"), ("access", "AKIA" + "Z9" * 10), ("hex", "0123456789ab" * 2)]
    made_up = "q7RzK2mXv9LpT4wYbN8s"
    assert ("novel", made_up) in [(k, f"auth {made_up} end"[s:e]) for s, e, k in find_secrets(f"auth {made_up} end")]
    assert novelty("description-document1", "") < 0.85 <= novelty(made_up, "")
    assert novelty(made_up, f"seen before: {made_up}") < 0.5
    assert scan_secrets(docs).columns == [*docs.columns, "secrets"] and scan_secrets(nothing).count() == 0


def novel(text: str) -> list[str]:
    return [text[s:e] for s, e, kind in find_secrets(text) if kind == "novel"]


def random_key(seed: int, n: int, alphabet: str = string.ascii_letters + string.digits + "+/") -> str:
    """A key made up for the tests."""
    return "".join(random.Random(seed).choices(alphabet, k=n))


def test_names_and_first_lines_are_the_context_of_keys():
    key = random_key(1, 40)
    assert novel(f"AWS_SECRET_ACCESS_KEY={key}") == novel(f"PRIVATE_KEY={key} end") == [key]
    assert novel(f"colour={key}") == [] and novel("PRIVATE_KEY_FILE=document1") == []
    lines = [*(random_key(k, 64) for k in range(12)), "k3Zq9w=="]
    for end in ("\n", "\r\n", "\\n"):
        assert novel(end.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", "thanks"])) == lines


def test_long_keys_of_few_symbols_are_novel():
    base64, upper_hex, base32 = random_key(1, 800), random_key(2, 64, "0123456789ABCDEF"), random_key(3, 128, string.ascii_uppercase + "234567")
    for key in (base64, upper_hex, base32):
        assert novel(f"the key is {key} here") == [key]
    path = "/usr/share/applications/" + "-".join(f"{w}{k}" for k, w in enumerate(["settings", "window", "printer", "keyboard", "language"] * 3))
    assert novel(f"the key is in {path} here") == []


def test_every_copy_of_a_repeated_key_is_novel():
    key = random_key(4, 32)
    assert novel(f"the token {key} and again the token {key} end") == [key] * 2
    assert novel(f"token {key}{' word' * 197} token {key}") == [key] * 2


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    rng = random.Random(2)
    plain, bad = words(rng, 200), ["vile1", "vile2", "vile3"]
    rows = []
    for k in range(600):
        own = rng.choices(plain, k=40)
        rows.append((k, " ".join(own + (rng.sample(bad, 2) if k % 5 == 0 else [])), k % 5 == 0))
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(t)) for k, _, t in rows[:400]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in grade_toxicity(texts, labels).collect()}
    assert all(got[k].toxic == toxic and 0 <= got[k].severity <= 2 for k, _, toxic in rows)
    assert drop_toxic(texts, labels).columns == texts.columns
    assert drop_toxic(docs, labels.limit(0)).count() == len(corpus()) and grade_toxicity(nothing, labels).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    mixed = mix_sources(docs, [5, 2, 1])
    rows, got_columns = mixed.collect(), mixed.columns
    assert len(rows) == len(corpus())
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    largest = {s: max(r["size"] for r in rows if r.source == s) for s in sizes}
    assert got_columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert all(target[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    assert {(r.doc_id, r["size"], r.taken) for r in rows} == {(r.doc_id, r["size"], r.taken) for r in mix_sources(docs.repartition(2), [5, 2, 1]).collect()}
    repeated = repeat_documents(docs, [5, 2, 1])
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)
    assert mix_sources(nothing, [5, 2, 1]).count() == 0 and repeat_documents(nothing, [5, 2, 1]).count() == 0


def test_short_documents_make_up_for_a_long_one(spark):
    rows = [(k, "w " * (1 + k * k % 97), f"s{k % 3}") for k in range(600)] + [(1000 + k, "w " * 9000, f"s{k}") for k in range(3)]
    taken, target = collections.Counter(), {}
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1]).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 0.002 * target[s] for s in target)


def test_nearest_vectors_match_all_products(spark):
    rng = random.Random(4)
    rows = [(k, [rng.gauss(0, 1) for _ in range(8)]) for k in range(300)]
    rows += [(300, rows[10][1]), (301, rows[10][1]), (302, None), (303, [0.0] * 8), (304, [float("nan")] * 8), (305, [None, 1.0]), (320, [1.0, 2.0]), (20, rows[20][1])]
    got = collections.defaultdict(list)
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    use = dict(rows[:302])
    expected = {q: sorted((k for k in use if k != q), key=lambda k: (-math.fsum(a * b for a, b in zip(use[q], use[k], strict=True)), k))[:5] for q in use if q % 20 == 0}
    assert got == expected


def test_shards_are_gapless_repeatable_and_written(spark, docs, nothing, tmp_path):
    rows = shuffle_into_shards(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(corpus())
    again = {(r.shard, r.slot, r.doc_id) for r in shuffle_into_shards(docs.repartition(3), 4).collect()}
    assert again == {(r.shard, r.slot, r.doc_id) for r in rows}
    grown = {r.doc_id: r.shard for r in shuffle_into_shards(docs, 5).collect()}
    assert all(grown[r.doc_id] in (r.shard, 4) for r in rows)
    write_shards(docs, str(tmp_path / "shards"), 4)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(corpus())
    for part in (tmp_path / "shards").glob("*/*.parquet"):
        slots = [r.slot for r in spark.read.parquet(str(part)).collect()]
        assert slots == sorted(slots)
    assert shuffle_into_shards(nothing, 4).count() == 0


def test_sharding_keeps_columns_of_any_name(spark):
    rows = [(k, f"text {k}", k, k, {"a": k}, -1) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, `before.hash` int, bucket map<string,int>, slot int")
    placed = shuffle_into_shards(docs, 3)
    assert placed.columns == ["doc_id", "text", "row", "before.hash", "bucket", "shard", "slot"]
    assert sorted(tuple(r)[:5] for r in placed.collect()) == [r[:5] for r in rows]
