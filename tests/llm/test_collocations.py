"""Phrase counts and collocations against plain versions."""

import random
import re
from collections import Counter

from fleetstream.llm import collocations
from fleetstream.llm.phrase_trie import PhraseTrie


def test_trie_counts_and_spills_in_order():
    rng = random.Random(3)
    trie, want, got = PhraseTrie(4, burst=3, most=150), Counter(), Counter()
    for _ in range(4000):
        phrase = b"".join(rng.choice([1, 1, 1, 2, 3, 300]).to_bytes(4, "big") for _ in range(4))
        want[phrase] += 2
        trie.add(phrase, 2)
        if trie.full:
            run = trie.spill()
            assert run == sorted(run) and trie.entries <= 75
            got.update(dict(run))
    run = trie.spill(everything=True)
    got.update(dict(run))
    assert run == sorted(run) and trie.entries == 0 and got == want


def plain(docs, top, longest, least):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = set()
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in kept.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        found = []
        for p, a in kept.items():
            if (p, a) not in inside:
                cuts = [(1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


def made_docs():
    """Texts with set phrases, made up for the test."""
    rng = random.Random(8)
    phrases = ["new york city", "as well as", "a a a a", "in spite of the", "Once Upon a time there", "é ü ß", "x\x00y z", "of the"]
    words = ["the", "of", "a", "in", "time", "city", "new", "ÉTÉ", "\x1c", "ß"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!? "]
    docs = []
    for i in range(150):
        parts = [rng.choice(phrases if rng.random() < 0.5 else words) + rng.choice(marks) for _ in range(rng.randint(0, 60))]
        docs.append(("".join(parts), ["en", "de", None, "und", ""][i % 5]))
    return docs + [(None, "en"), ("", None), ("a " * 5000, "en"), docs[0], docs[0]]


def test_collocations_equal_the_plain_version(spark):
    docs = made_docs()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, a int, phrase string").repartition(4)
    for top, longest, least in ((30, 5, 8), (2000, 3, 2)):
        found = collocations.collocations(table, top, longest, least)
        assert {tuple(r) for r in found.collect()} == plain(docs, top, longest, least)


def test_scores_are_exact_for_large_counts(spark):
    from pyspark.sql import functions as F

    a, l, r, n = 3 * 10**12 + 1, 5 * 10**13 + 7, 10**13 + 9, 10**16 + 61
    row = spark.createDataFrame([(a, l, r, n)], "a long, l long, r long, n long")
    assert row.select(collocations.phrase_score(*map(F.col, "alrn"))).first()[0] == 1000 * a * n // (l * r)


def test_documents_without_phrases(spark, no_docs, odd_docs):
    assert collocations.collocations(no_docs).count() == 0
    assert collocations.collocations(odd_docs, least=10**6).count() == 0
    assert collocations.collocations(odd_docs, least=20).where("phrase = 'x x'").count() > 0
