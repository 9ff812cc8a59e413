"""Personal data, quality rules, decontamination, URL filter, mixing and
language model. Identifiers and texts here are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetstream.llm import decontaminate, kneser_ney, mixing, pii, quality, url_filter
from fleetstream.llm.sorted_arrays import SortedArrays, packed, unpacked, write_part


def test_plain_identifiers_match_their_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "x-", ".", "_", "1", "256", "1.2.3.4", "+", " ", "(", "4111111111111111", "com"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 15)))
        found = pii.find(text)
        assert found["email"] == [m.span() for m in email.finditer(text)]
        assert found["ip"] == [m.span() for m in address.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("to jane.doe [at] example (dot) com now", "email", "jane.doe [at] example (dot) com"),
        ("jane at mail dot example dot org.", "email", "jane at mail dot example dot org"),
        ("jаne@exаmple.com", "email", "jаne@exаmple.com"),
        ("at 192[.]168[.]0[.]1 x", "ip", "192[.]168[.]0[.]1"),
        ("call plus one two zero two five five five zero one nine nine ok", "phone", "plus one two zero two five five five zero one nine nine"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, span):
    plain, more = pii.all_spans(text)
    assert not any(plain.values()) and [text[a:b] for a, b in more[kind]] == [span]


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("plus 49 30 12345678", "phone"),
        ("+49 30 123 four 56", "phone"),
        ("+49 (zero) 30 123456", "phone"),
        ("one.two.three.four", "ip"),
        ("10.0.0.seven", "ip"),
        ("4111 1111 1111 111 one", "card"),
        ("jane[at]example.com", "email"),
        ("jane@example(dot)com", "email"),
        ("jane@example dot com", "email"),
        ("jane at example dot com", "email"),
        ("jane@exam\u200bple.com", "email"),
        ("10.0.0\uff0e7", "ip"),
    ],
)
def test_each_disguise_is_found_alone(text, kind):
    plain, more = pii.all_spans(f"see {text}, ok")
    assert not any(plain.values()) and [(a - 4, b - 4) for a, b in more[kind]] == [(0, len(text))]


def test_clean_text_has_no_personal_data(odd_docs):
    for text in ("look at example.com dot the i", "one two three", "version 1.2.3", "4111 1111 1111 1112"):
        assert not any(map(any, (x.values() for x in pii.all_spans(text))))
    assert pii.personal_data(odd_docs).where("size(plain) + size(disguised) > 0").count() == 0


def test_long_runs_of_spaces_are_read_once():
    # Quadratic time would take hours here.
    text = "one two" + " " * 2_000_000 + "jane [at] example" + "\t" * 1_000_000 + "(dot) com"
    _, more = pii.all_spans(text)
    assert [text[a : a + 9] for a, _ in more["email"]] == ["jane [at]"] and more["email"][0][1] == len(text)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_brute_force(spark, odd_docs):
    phrase = "a b c d e f g h i j "
    more = [phrase * 2, phrase + "x " + phrase, "same\nsame\n \n\nsame", "#* |x|\t\v\f"]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in more], "text string"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality.measured(docs).collect():
        assert tuple(row[n] for n in names) == plain_measures(row.text), row.text and row.text[:80]


def test_votes_find_bad_texts_without_labels(spark):
    rng = random.Random(6)
    rows = [(bad := rng.random() < 0.2, [(-1 if rng.random() < (0.6 if bad else 0.03) else rng.choice([0, 1, 1, 1])) for _ in range(7)]) for _ in range(3000)]
    voted = spark.createDataFrame(rows, "bad boolean, votes array<int>")
    trust = quality.estimate(voted)
    assert abs(trust.good - 0.8) < 0.05
    right = voted.where((quality.posterior(trust) < 0.5) == F.col("bad")).count()
    assert right > 0.97 * len(rows)


def test_quality_filter_keeps_columns(odd_docs, no_docs):
    kept = quality.drop_low_quality(odd_docs)
    assert kept.columns == odd_docs.columns and 0 < kept.count() < odd_docs.count()
    assert quality.drop_low_quality(no_docs).count() == 0


def test_benchmark_copies_are_found(spark, odd_docs, no_docs, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("stuvwxyz", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 60))) + ". " + " ".join(word() for _ in range(6)) + ".") for i in range(40)]
    filler = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, f"{filler(rng.randint(0, 300))} {t.upper()} {filler(rng.randint(0, 300))}") for i, t in items]
    docs += [(100 + i, filler(400)) for i in range(20)]
    docs += [(200 + i, t[: len(t) // 2] + " " + filler(200)) for i, t in items]  # half an item is no copy
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(path)
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (None, "word")], "item_id long, text string")
    corpus = spark.read.parquet(path)
    for at_once in (1024, 15):
        found = decontaminate.matches(corpus, benchmark, items_at_once=at_once).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    clean = decontaminate.drop_contaminated(corpus, benchmark)
    spark.conf.unset("spark.sql.files.minPartitionNum")  # the last scan gets more tasks
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, _ in docs if i >= 100)
    assert decontaminate.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.drop_contaminated(no_docs, benchmark).count() == 0
    assert decontaminate.matches(corpus, benchmark.where("item_id = 91")).count() == 0


def test_short_items_match_whole_words_only(spark):
    docs = spark.createDataFrame([(1, "a concatenated list"), (2, "The CAT sat"), (3, "cat")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "cat")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.matches(docs, items).collect()} == {2, 3}


def test_an_item_much_longer_than_the_others(spark):
    words = [f"w{i}" for i in range(30000)]
    items = [(0, " ".join(words)), *((i, " ".join(f"v{i}x{j}" for j in range(20))) for i in range(1, 50))]
    text = " ".join(t for _, t in items)
    docs = spark.createDataFrame([(1, text), (2, " ".join(words[:20000]))], "doc_id long, text string")
    found = decontaminate.matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, i) for i in range(50)]


def test_blocks_reach_aliases_and_allow_wins(spark):
    rules = [url_filter.UrlRule("block", "bad.test"), url_filter.UrlRule("allow", "good.test", "/ok/"), url_filter.UrlRule("block", "test", "/x")]
    page = '<link href="{0}" rel="canonical">'
    html = '<html><LINK rel=canonical href="http://bad.test/1"></html>'
    refresh = '<meta http-equiv="refresh" content="0; url=/b">'
    pages = [
        (1, "http://bad.test/1", None), (2, "http://alias.example/a", html), (3, "http://third.example/", "<link rel='canonical' href='http://alias.example/a#top'>"),
        (4, "http://free.example/b", None), (5, "http://free.example/c", refresh), (6, "http://BAD.test/2", None), (7, None, None), (8, "no host", html),
        (9, "http://good.test/ok/1", page.format("http://bad.test/9")), (10, "http://mixed.example/", page.format("http://good.test/ok/1")),
        (11, "http://sub.good.test/xy", None), (12, "http://notbad.test/", None), (13, "http://bad.test", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judged_urls(table, rules, url_filter.page_links(table), keep=["page_id"]).collect()}
    blocked = {k for k, r in found.items() if r.verdict == "block"}
    assert blocked == {1, 2, 3, 6, 8, 11} and len(found) == len(pages)
    assert (found[6].host, found[6].path, found[6].rule) == ("bad.test", "/2", "bad.test/")
    assert (found[7].host, found[7].path, found[7].rule) == ("", "", None) and found[9].rule == "good.test/ok/"


def test_budgets_fill_siblings_before_ancestors(spark):
    supply = [("a", "en", "s1", 10.0), ("a", "en", "s2", 1000.0), ("a", "fr", "s1", 1000.0), ("b", "en", "s1", 20.0), ("b", None, "s1", 1.0)]
    table = spark.createDataFrame(supply, "domain string, lang string, source string, tokens double")
    got = {tuple(r)[:3]: r.budget for r in mixing.leaf_budgets(table, {}, tokens=400.0, epochs=1).collect()}
    # b can give 21 of its 200; a gives the rest, half of it in each language.
    assert got[("b", "en", "s1")] == 20 and got[("b", None, "s1")] == 1
    assert got[("a", "fr", "s1")] == pytest.approx(189.5) and got[("a", "en", "s1")] == 10 and got[("a", "en", "s2")] == pytest.approx(179.5)


def test_mixture_reaches_its_weights(spark, odd_docs, no_docs, tmp_path):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 9), "en", "big" if i % 5 else "small") for i in range(5000)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(path)
    docs = spark.read.parquet(path)
    chosen = mixing.mixture(docs, F.lit("all"), {"source": {"big": 1, "small": 1}})
    tokens = {r.source: r.n for r in chosen.groupBy("source").agg(F.sum(mixing.word_tokens()).alias("n")).collect()}
    total = sum(len(t.split()) for _, t, _, _ in rows)
    assert all(abs(n - total / 2) <= 10 for n in tokens.values())
    copies = Counter(r.doc_id for r in chosen.where("source = 'small'").collect())
    assert set(copies.values()) <= {2, 3} and len(copies) == 1000
    again = mixing.mixture(docs, F.lit("all"), {"source": {"big": 1, "small": 1}})
    assert again.exceptAll(chosen).count() == 0
    mixed = mixing.mixture(odd_docs, F.col("source"), {})
    assert mixed.columns == [*odd_docs.columns, "_epoch"] and mixed.count() > 0
    assert mixing.mixture(no_docs, F.col("source"), {}).count() == 0


def test_counts_over_32_bits_are_stored_whole(tmp_path):
    keys, counts = np.array([-5, 3, 8]), np.array([[1], [2**32 + 7], [2**40]])
    parts = []
    for a, b in ((0, 1), (1, 3)):
        name, value_bytes = write_part(str(tmp_path), keys[a:b], counts[a:b])
        parts.append((int(keys[a]), name, b - a, value_bytes))
    place, found = SortedArrays(str(tmp_path), parts, 1).find(keys)
    assert place.tolist() == [0, 1, 2] and (found == counts).all() and [p[3] for p in parts] == [1, 8]


def test_packed_keys_and_counts_come_back():
    keys, counts = np.array([-(2**63), -7, 0, 2**63 - 1]), np.array([1, 300, 2**32, 5])
    for some in (counts, np.minimum(counts, 9)):
        table = pa.Table.from_batches([packed(keys, some, np.zeros(4, np.int64))] * 2)
        found = unpacked(table)
        assert (found[0] == keys).all() and (found[1] == 2 * some).all()


def test_model_is_a_distribution_and_beats_single_tokens(spark, odd_docs, no_docs):
    rng = random.Random(10)
    after = defaultdict(list)
    words = [f"w{i}" for i in range(40)]
    for w in words:
        after[w] = rng.sample(words, 4)

    def text(n):
        out = [rng.choice(words)]
        while len(out) < n:
            out.append(rng.choice(after[out[-1]]))
        return " ".join(out)

    model = kneser_ney.train(spark.createDataFrame([(text(30),) for _ in range(300)], "text string"))
    assert (model.tokens, model.types) == (300 * 31, 41)

    def score(texts):
        return kneser_ney.log_scores(pa.array([t.encode() for t in texts], pa.binary()), model)

    # After any token, at the start and after an unknown one, the chances of
    # all tokens and of an unknown one add up to 1.
    tokens = np.arange(-1, model.types)
    for before in (0, 7, model.types, -1):
        assert kneser_ney.chances(np.full(len(tokens), before), tokens, model).sum() == pytest.approx(1)
    held_out = [text(30) for _ in range(50)]
    sizes, known, single, pairs = score(held_out)
    assert (sizes == 31).all() and (known == 31).all() and pairs.sum() > 0.6 * single.sum()
    rows = kneser_ney.score(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    empty = kneser_ney.train(no_docs)  # knows one token only, the unknown one
    assert kneser_ney.score(odd_docs, empty).where("score = 0").count() == len(rows)
    assert kneser_ney.score(no_docs, model).count() == 0 and np.isfinite(pairs).all()


def plain_score(texts, order, text):
    """The log10 probability of a text by the model's definition, from whole n-grams."""
    padded = lambda t: ["<s>"] * (order - 1) + t.split() + ["</s>"]
    grams = lambda t: [tuple(t[i : i + order]) for i in range(len(t) - order + 1)]
    levels = [Counter(g for t in texts for g in grams(padded(t)))]
    while len(levels) < order:
        levels.append(Counter(g[1:] for g in levels[-1]))
    result = 0.0
    for gram in grams(padded(text)):
        chance = 1 / (len(levels[-1]) + 1)
        for n, counts in enumerate(reversed(levels), 1):
            cut = [0, *kneser_ney.discounts([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])]
            followers = [c for g, c in counts.items() if g[:-1] == gram[-n:-1]]
            if followers:
                count = counts[gram[-n:]]
                chance = (count - cut[min(count, 3)] + sum(cut[min(c, 3)] for c in followers) * chance) / sum(followers)
        result += math.log10(chance)
    return result


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_use_the_whole_context(spark, order):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 9))) for _ in range(60)]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=order)
    new = [" ".join(rng.choices("abcdef", k=rng.randint(0, 9))) for _ in range(20)]
    found = kneser_ney.log_scores(pa.array([t.encode() for t in new], pa.binary()), model)[3]
    assert found.tolist() == pytest.approx([plain_score(texts, order, t) for t in new])
