"""SimHash groups and connected components against brute force."""

import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from fleetstream.llm import simhash
from fleetstream.llm.components import connected_components


def components(nodes, edges):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 150)]
    edges += [(3000 + i, 3000 + (i + 1) % 9) for i in range(9)] + [(rng.randint(5000, 5300), rng.randint(5000, 5300)) for _ in range(150)]
    rows = [*edges, edges[0], (None, 4), (7, None)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    want = components({x for e in edges for x in e}, edges)
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert set(got) == linked
    assert len({(got[n], want[n]) for n in linked}) == len(set(got.values())) == len({want[n] for n in linked})


def test_fingerprints_and_groups_match_brute_force(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    edges = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 3]
    group = components(set(prints), edges)
    smallest = {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            smallest[group[p]] = min(smallest.get(group[p], r.doc_id), r.doc_id)
    want = Counter((r.doc_id, p, smallest.get(group[p])) for r, p in zip(rows, prints))
    got = simhash.near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(300)}
    dense = rng.getrandbits(64)  # one crowded place, split into several tiles
    prints |= {dense ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6))) for _ in range(300)}
    for p in list(prints)[:100]:
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    found = simhash.links(spark.createDataFrame(signed, "fp long"), 3, tile=40).collect()
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3])
    assert components(prints, [(r.a % 2**64, r.b % 2**64) for r in found]) == want


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    groups = simhash.near_duplicates(odd_docs).select("group_print").distinct().count()
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == groups
    assert kept.where(F.col("text") == odd_docs.where("doc_id = 3").first()["text"]).count() == 1
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_kept_documents_do_not_depend_on_how_files_are_divided(spark, odd_docs):
    want = simhash.near_duplicates(odd_docs).groupBy("group_print").agg(F.min("doc_id").alias("doc_id")).collect()
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    kept = simhash.drop_near_duplicates(odd_docs)
    spark.conf.unset("spark.sql.files.minPartitionNum")  # the last scan gets more tasks
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in want)
