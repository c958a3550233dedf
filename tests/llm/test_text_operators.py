"""Text operators against brute force on small invented rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wakeline.functions.components import connected_components
from wakeline.llm import decontamination, language_id, license_scan, mixing, repeats, sharding, simhash, topk_search, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, score double, shard string, size string"


def frame(spark, texts, **more):
    """Documents with clashing extra columns; ``more`` maps a column to a list of values."""
    rows = [
        (i, t, more.get("lang", ["en"] * len(texts))[i], more.get("source", [f"s{i % 3}"] * len(texts))[i], 0.5, "x", "y")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def invented_texts(n=160, seed=5):
    """Invented words; with exact copies, near copies, blank, NULL and very long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    for i in range(0, n - 1, 9):
        texts[i + 1] = texts[i]
    texts[5] = texts[3] + " end"
    return texts + [None, "", " \t\n", "a", "A  b", " ".join(rng.choices(words, k=30_000)), "x" * 700, "x" * 650]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_brute_force(spark):
    texts = invented_texts()
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    codes = [brute_fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == codes
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (codes[i] ^ codes[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i]["component_id"] for i in range(len(texts))] == group


def test_every_pair_within_the_radius_is_linked(spark):
    rng = random.Random(2)
    codes = [rng.getrandbits(64) for _ in range(200)]
    codes += [c ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for c in codes[:100]]
    codes = list({c - (c >> 63 << 64) for c in codes})
    table = spark.createDataFrame([(c,) for c in codes], "fp long")
    near = {(a, b) for a in codes for b in codes if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert near
    for tile_rows in (65_536, 3):
        links = {tuple(sorted(r)) for r in simhash.near_links(table, 2, tile_rows=tile_rows).collect()}
        assert links <= near
        named = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(list(links), "a long, b long")).collect()}
        assert all(named[a] == named[b] for a, b in near)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_equal_brute_force(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(1)
    base = "".join(rng.choices("abcdef gé", k=900))
    texts = [base[:400] + "tail", "head" + base[150:], base[:150], "x" * 700, "x" * 230, None, "", "é" * 150, base[300:520] + "".join(rng.choices("xyz", k=300))]
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    got = {r["doc_id"]: r for r in repeats.strip_repeats(frame(spark, texts)).collect()}
    for i, d in enumerate(data):
        gone = [any(times[d[j : j + 200]] > 1 for j in range(max(0, b - 199), min(b, len(d) - 200) + 1)) for b in range(len(d))]
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(d), sum(gone), spans)
        assert hashlib.sha256(got[i]["kept"]).digest() == hashlib.sha256(kept).digest()


@pytest.mark.parametrize("shard_bytes", [1 << 19, 2_000])
def test_merged_transforms_find_repeated_windows(shard_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    base = bytes(rng.choices(b"abcd", k=2_000))
    pieces = [base[(a := rng.randrange(1_700)) : a + rng.randint(1, 420)] + bytes(rng.choices(b"xy", k=rng.randint(0, 90))) for _ in range(120)]
    pieces = list(dict.fromkeys([*pieces, b"", b"a" * 300]))
    copies = [rng.choice([1, 1, 2]) for _ in pieces]
    times = Counter()
    for p, n in zip(pieces, copies):
        for i in range(len(p) - 199):
            times[p[i : i + 200]] += n
    for p, flags in zip(pieces, repeats.repeated_windows(pieces, copies)):
        assert flags.tolist() == [times[p[i : i + 200]] > 1 for i in range(len(p) - 199)]


def test_merged_transforms_rest_on_the_order_within_shards(monkeypatch):
    rng = random.Random(4)
    base = bytes(rng.choices(b"abcd", k=3_000))
    pieces = [base[a : a + 700] for a in range(0, 2_300, 130)]
    right = np.concatenate(repeats.repeated_windows(pieces, [1] * len(pieces)))
    monkeypatch.setattr(repeats, "_suffix_order", lambda symbols, follow: np.random.default_rng(1).permutation(len(symbols)))
    assert (np.concatenate(repeats.repeated_windows(pieces, [1] * len(pieces))) != right).any()


def test_surroundings_of_a_common_notice_are_divided():
    rng = random.Random(9)
    notice = bytes(rng.choices(b"abcdef", k=120))
    codes, groups = Counter(), defaultdict(Counter)
    for _ in range(300):
        page = bytes(rng.choices(b"uvwxyz", k=300)) + notice + bytes(rng.choices(b"uvwxyz", k=300))
        for code, start, n, _again in zip(*repeats.window_runs(page)):
            piece = page[start : start + n + 199]
            codes[code] += 1
            parts = repeats.divided(piece, code)
            assert [piece[s : s + len(p)] for _, s, p in parts] == [p for *_, p in parts]
            assert sum(len(p) - 199 for *_, p in parts) == n
            for finer, _, _ in parts:
                groups[code][finer] += 1
    common = codes.most_common(1)[0]
    assert common[1] > 150 and max(groups[common[0]].values()) < 5


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = rng.integers(-9, 10, (240, 12))
    rows[50:90] = rows[50]  # many ties
    rows[7] = 0
    cells = [r[: 5 if i == 3 else 12].tolist() for i, r in enumerate(rows)]
    rows[3, 5:] = 0
    table = spark.createDataFrame(list(enumerate(cells)), "vec_id long, cells array<long>")
    got = defaultdict(list)
    for r in topk_search.top_inner_products(table, table.where("vec_id % 10 = 0"), k=15, shard_rows=60, query_rows=10).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 240, 10))
    for q, found in got.items():
        best = sorted((-int(rows[q] @ rows[v]), v) for v in range(240) if v != q)[:15]
        assert sorted(found) == [(i + 1, v, -s) for i, (s, v) in enumerate(best)]


def test_top_inner_products_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [-3, 0])], "vec_id long, cells array<long>")
    assert [tuple(r) for r in topk_search.top_inner_products(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, -3)]
    assert topk_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_postings_that_cannot_matter_are_not_read():
    rng = np.random.default_rng(7)
    rows = rng.integers(-9, 10, (500, 8))
    rows[:, 5:] = rng.integers(-1, 2, (500, 3))  # light terms
    shard, query = topk_search.Shard(np.arange(500), rows), np.array([9.0] * 5 + [1.0] * 3)

    class Watched(np.ndarray):
        whole: set = set()

        def __getitem__(self, key):
            if isinstance(key, (int, np.integer)):
                self.whole.add(int(key))
            return np.asarray(super().__getitem__(key))

    shard.postings = shard.postings.view(Watched)
    floor = shard.first_floors(query[None], 3, np.array([4]))[0]
    Watched.whole.clear()
    ids, scores = shard.search(query, 3, 4, floor)
    best = sorted((-int(query @ rows[v]), v) for v in range(500) if v != 4)[:3]
    assert list(zip(-scores, ids)) == best and Watched.whole and not Watched.whole & {5, 6, 7}
    assert len(shard.search(query, 3, 4, 10_000)[0]) == 0


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "https://News.Example.net/en/1?x": ("news.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.net": ("notexample.net", "", None, "review"),
        "ftp://x.org#a": ("x.org", "", None, "review"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "review"),
        "no scheme": ("", "", None, "review"),
        "a://net/://b": ("net", "/://b", "net/", "block"),
        "": ("", "", None, "review"),
        f"http://{'a.' * 5_000}example.net/en/": ("a." * 5_000 + "example.net", "/en/", "example.net/en/", "allow"),
        "http://.net": (".net", "", None, "review"),
        "http://.net/": (".net", "/", "net/", "block"),
    }
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")]
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string").withColumn("host", F.lit(1))
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, default="review").collect()}
    assert got == dict(enumerate(urls.values())) | {99: ("", "", None, "review")}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda s: len(s))
    (tmp_path / "index").write_bytes(url_filter.build_index([("ab/", "block"), ("cd/", "allow"), ("long/", "block")]))
    assert url_filter.DigestIndex(str(tmp_path / "index")).find(["cd/", "ab/", "ef/", "long/"]) == ["allow", "block", None, "block"]


def test_shards_are_even_whole_and_gapless(spark):
    texts = invented_texts(700)[:-3] + ["copy of one text"] * 300
    docs = frame(spark, texts, lang=[[None, "en", "de"][i % 3] if t != "copy of one text" else "en" for i, t in enumerate(texts)])
    rows = sharding.shard_documents(docs, 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 for r in rows)
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.1 * min(size.values())


def test_sharding_of_few_or_no_documents(spark):
    assert sharding.shard_documents(frame(spark, [None, "a"]), 8).count() == 2
    assert sharding.shard_documents(frame(spark, ["a"]).limit(0), 8).count() == 0
    assert sharding.shards_for(frame(spark, ["a" * 99] * 10), 250) == 4


def test_mix_meets_its_targets(spark):
    texts = invented_texts(900)[:-3] + [" ".join("w" * 7)] * 200
    docs = frame(spark, texts, source=[[None, "b", "a", "ä"][i % 4 if i % 5 else 1] for i in range(len(texts))])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert {tuple(r) for r in mixing.mix_sources(docs).collect()} == {tuple(r) for r in rows}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) and 0 <= r["copies"] <= 2
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        target[source[r["doc_id"]]] = r["target"]
    weight = dict(zip(["a", "b", "ä", None], (3, 1, 2, 3)))
    wanted, left, free = {}, 1.5 * sum(sizes.values()), set(weight)
    while full := [s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * sizes[s]]:
        wanted |= {s: 2.0 * sizes[s] for s in full}
        left, free = left - sum(wanted[s] for s in full), free - set(full)
    wanted |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    assert target == pytest.approx(wanted)
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)


def test_budget_fit_is_exact_where_sums_allow():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 3_000, 4_000), return_counts=True)
    for budget in (0, 1, 17, 50_000, 1_234_567, int(lengths @ counts)):
        took = mixing.fit_budget(lengths, counts, budget)
        assert (took >= 0).all() and (took <= counts).all() and abs(int(lengths @ took) - budget) <= (budget < lengths[0]) * budget
    assert mixing.fit_budget(np.array([10]), np.array([5]), 37).tolist() == [3]


def test_budget_plan_does_not_depend_on_the_order_of_rows(spark):
    docs = frame(spark, [" ".join("w" * (1 + i * 7 % 90)) for i in range(600)], source=["a", "b", "c"] * 200)
    plans = [{tuple(r) for r in mixing.mix_sources(docs.orderBy(order)).collect()} for order in (F.asc("doc_id"), F.desc("doc_id"), F.crc32("text"))]
    assert plans[0] == plans[1] == plans[2]


def test_language_scores_do_not_depend_on_neighbours():
    rng = np.random.default_rng(3)
    model = language_id.LanguageModel(("aa", "bb"), np.log(rng.random((1 << 10, 2))).astype(np.float32))
    texts = ["the old mill", "a", None, "über den Fluss", "b c", ""]
    alone = [language_id.score_texts([t], model) for t in texts]
    for order in (range(6), [5, 3, 4, 1, 0, 2]):
        best, sure = language_id.score_texts([texts[i] for i in order], model)
        assert [alone[i][0][0] for i in order] == best and sure == pytest.approx([alone[i][1][0] for i in order])


def test_mixing_without_words_or_rows(spark):
    assert {r["copies"] for r in mixing.mix_sources(frame(spark, [None, ""])).collect()} == {1}
    assert mixing.mix_sources(frame(spark, ["a"]).limit(0)).count() == 0


# Invented word problems that play the part of a benchmark.
ITEMS = [
    (1, "On Monday the baker Anna sells 12 loaves of bread and Anna keeps 3 loaves for her brother Paul at home"),
    (2, "a train leaves the old station and travels 80 km before it stops at the small harbour near the sea"),
    (3, None),
    (4, "too short"),
]


@pytest.mark.parametrize(
    "text, found",
    [
        ("Intro words. " + ITEMS[0][1] + ". More words follow here.", {(1, True)}),
        ("So on Monday the baker Maria sells 7 loaves of bread and Maria keeps 5 loaves for her brother Juan at home", {(1, False)}),
        ("So on Monday the baker Maria sells 7 loaves of bread and Petra keeps 5 loaves for her brother Juan at home", set()),
        ("a train leaves the old station and travels 95 km before it stops at the small harbour near the sea", {(2, False)}),
        ("a train leaves the old station and then the story goes on in a very different way", set()),
        (None, set()),
        ("", set()),
    ],
)
def test_benchmark_items_are_found_with_other_values(spark, text, found):
    items = spark.createDataFrame(ITEMS, "item_id long, text string").withColumn("window", F.lit(1))
    got = decontamination.contaminated(frame(spark, [text, "nothing of the kind stands in here at all"]), items).collect()
    assert {(r["item_id"], r["exact"]) for r in got} == found and {r["doc_id"] for r in got} <= {0}


def leaks(spark, item, *texts):
    """For each text the share of the item found in it and whether its values are the item's own."""
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r["doc_id"]: (r["similarity"], r["exact"]) for r in decontamination.contaminated(frame(spark, list(texts)), items).collect()}
    return [got.get(i) for i in range(len(texts))]


def test_one_other_value_costs_only_its_windows(spark):
    # Invented word problems.
    long = "we know that the farmer has 12 sheep and 3 goats on the hill behind the old mill while the miller at the river down in the green valley has 12 ducks"
    merged = "this morning the baker sold 12 loaves of bread and then the baker sold 3 loaves more to the school"
    found = leaks(spark, long, long, long.replace("12 ducks", "15 ducks"))
    assert found[0] == (1.0, True) and 0.8 <= found[1][0] < 1 and not found[1][1]
    assert leaks(spark, merged, merged.replace("12", "5").replace("3", "5")) == [(1.0, False)]


def test_items_are_found_in_any_letter_case(spark):
    # An invented passage with many commas.
    item = "The baker, the miller, the farmer, and old Anna, all of them, went down to the sea, and stayed there, for days"
    assert leaks(spark, item, item.upper(), item.lower(), item.title()) == [(1.0, True)] * 3


def test_names_that_open_a_sentence_may_change(spark):
    # Invented word problems.
    item = "Maria has 12 apples. Maria gives 4 apples to her brother Tom and eats 2 of them. How many apples are left?"
    other = item.replace("Maria", "Lena").replace("Tom", "Ben").replace("12", "15").replace("4", "6").replace("2 of", "3 of")
    assert leaks(spark, item, other, "He asks:\n\"" + other.replace(". ", ".\n(") + "\"") == [(1.0, False)] * 2
    title = "Where is the Old Town Hall of Paris"
    assert leaks(spark, title, "This Was My New Home Town of Rome", title) == [None, (1.0, True)]


def test_short_items_are_found(spark):
    # Invented questions.
    assert leaks(spark, "Who painted the blue horse?", "So who painted the blue horse? Nobody knows.", "Who painted it?") == [(1.0, True), None]
    assert leaks(spark, "What is 12 + 7?", "WHAT IS 12 + 7? It is 19.", "What is 12 + 8?", None) == [(1.0, True), None, None]


def test_decontamination_without_rows(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.contaminated(frame(spark, ["a"]).limit(0), items).count() == 0
    assert decontamination.contaminated(frame(spark, [ITEMS[0][1]]), items.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["ung", "ß", "sch", "ie"], "cc": ["ñ", "ción", "do", "la"]}
    texts, langs = zip(*[(make(parts[lang]), lang) for _ in range(60) for lang in parts])
    docs = frame(spark, [*texts, None, "", "12 -- 3", "x" * 3_000_000], lang=[*langs, "aa", "bb", None, None])
    got = {r["doc_id"]: r for r in language_id.identify(docs, language_id.train(docs.where("doc_id % 4 <> 2"))).collect()}
    held = [i for i in range(len(texts)) if i % 4 == 2]
    assert sum(got[i]["lang_pred"] == langs[i] for i in held) >= 0.95 * len(held)
    assert [got[len(texts) + i]["lang_pred"] for i in range(3)] == ["und"] * 3 and got[len(texts) + 3]["lang_pred"] in parts
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language_id.identify(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_toxic_texts_are_caught_and_others_left_alone(spark):
    # Invented insults among invented words.
    rng = random.Random(8)
    words = ["".join(rng.choices(["ber", "lo", "ting", "ra", "mi", "sen"], k=rng.randint(1, 4))) for _ in range(2_000)]
    insults = ["grobnak", "Zufflewit", "quarzkopp"]
    texts = [rng.choices(words, k=60) + (rng.choices(insults, k=2) if i % 4 == 0 else []) for i in range(900)]
    texts = [" ".join(rng.sample(t, len(t))) for t in texts]
    docs = frame(spark, [*texts, None, "", "grobnak " + "lo " * 200_000])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id % 3 <> 1"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    held = [i for i in range(900) if i % 3 == 1]
    assert sum((got[i] >= 0.7) == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert got[900] < 0.7 and got[901] < 0.7 and got[902] >= 0.7
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0))).count() == 903


def test_license_phrases_and_signatures(spark):
    texts = [
        "Under the GNU Lesser General Public License, version 2.1. All rights reserved.",
        "cc-by, CC BY cc by 4.0",
        "call rights reserved; generalpublic license",
        None,
        "",
        "é general\npublic LICENSE é",
    ]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        at = [j for p in license_scan.PHRASES for j in range(len(words)) if words[j : j + len(p.split())] == p.split()]
        assert (got[i]["n_words"], got[i]["n_base"]) == (len(words), len(at))
        assert (got[i]["first_word"], got[i]["last_word"]) == (min(at, default=None), max(at, default=None))
    assert got[0]["labels"] == "gpl,lgpl-2.1,reserved" and got[0]["base_labels"] == "gpl,reserved"
    assert got[1]["labels"] == "cc-by,cc-by-4.0" and got[3]["labels"] == ""


@pytest.mark.parametrize(
    "text, labels",
    [
        ("released under the GPL", "gpl"),
        ("dual MPL / LGPL", "lgpl,mpl"),
        ("photo: CC BY-NC-SA", "cc-by,cc-by-nc-sa"),
        ("GPLv3 or later", "gpl-3"),
        ("see LGPLv2.1", "lgpl-2.1"),
        ("SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: ISC", "isc"),
        ("the Apache web server", ""),
    ],
)
def test_short_license_notices(text, labels):
    assert license_scan.scan_text(text)["labels"] == labels


def test_contained_findings_are_dropped_like_by_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        hits = [(0, 0, a := rng.randrange(30), a + rng.randint(1, 12), i) for i in range(rng.randint(0, 40))]
        kept = []
        for hit in hits:
            if not any(k[2] <= hit[2] and hit[3] <= k[3] for k in kept):
                kept.append(hit)
        assert license_scan._uncontained(hits) == kept
