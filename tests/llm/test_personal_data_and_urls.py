"""Personal data and URL verdicts as the corpus jobs return them, against plain
versions.  All identifiers here are made up for the tests."""

import hashlib
import random
import re

import pytest

from fleetstream.llm import pii, queries

PIECES = ["+49 30 12345", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "999.1.1.1", "1.2.3.4.5.6.7.8", "jane@mail.example",
          "a.b@c", "@", "+", " ", "  ", "\n", "-", ".", "one", "ſix", "fıve", "SİX", "seven", " dot ", " at ", "[at]", "(dot)", "com", "plus ",
          "​", "é", "０", "а", "7", "12", "(", ")", "text", "0"]


def plain_spans(text):
    """Every pattern as it is stated, tried from left to right."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0

    digits = lambda x: re.sub("[^0-9]", "", x)
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, good) in tests.items() for m in re.finditer(pattern, text) if good(m[0])]


@pytest.mark.parametrize("text, kind", [
    ("call +49 30 12345 six seven eight now", "phone"), ("john@mail.example dot com", "email"),
])
def test_disguised_endings_extend_plain_spans(text, kind):
    base, more = pii.all_spans(text)
    (a, b), (c, d) = base[kind][0], more[kind][0]
    assert a == c and b < d and text[c:d] in ("+49 30 12345 six seven eight", text)


def test_rows_equal_the_plain_version(spark, tmp_path):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(3000)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want, row = plain_spans(text or ""), found[i]
        listed = ["%s:%d:%d" % s for s in want]
        assert [row["n_" + k] for k in pii.KINDS] == [sum(s[0] == k for s in want) for k in pii.KINDS], ascii(text)
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(",")) | {""}
        spans = [(pii.KINDS.index(k), int(a), int(b)) for k, a, b in (s.split(":") for s in row["spans"].split(",") if s)]
        assert spans == sorted(spans) and len(set(spans)) == len(spans) == len(want) + row["n_disguised"]


def plain_verdict(host, path):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_verdicts_equal_a_search_over_the_links(spark, tmp_path):
    rng = random.Random(6)
    hosts = ["a.net", "example.net", "www.EXAMPLE.com", "s.example", "b.org", "t.example"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['/en/', '/de/', '/fr/', '/'])}p?id={i}" for i in range(120)]
    urls += ["http://s.example/p?id=1", "http://s.example/p?id=2"]
    links = {i: rng.choice(urls[:120]) for i in range(len(urls) - 2) if rng.random() < 0.4}
    links[len(urls) - 2] = "http://blocked.net/"  # its neighbour with another query stays allowed
    rows = [(i, u, f'<link rel="canonical" href="{links[i]}">' if i in links else None) for i, u in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))

    def parts(url):
        host, path = re.match(r"http://([^/]*)([^?]*)", url).groups()
        return host.lower(), path

    same = lambda url: url.replace("EXAMPLE", "example")
    near = {}
    for i, target in links.items():
        near.setdefault(same(urls[i]), set()).add(same(target))
        near.setdefault(same(target), set()).add(same(urls[i]))
    found = {r["page_id"]: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    for i, url in enumerate(urls):
        rule, verdict = plain_verdict(*parts(url))
        if verdict is None:
            seen, todo = {same(url)}, [same(url)]
            while todo:
                more = near.get(todo.pop(), set()) - seen
                seen |= more
                todo += more
            others = {plain_verdict(*parts(u))[1] for u in seen}
            verdict = "block" if "block" in others and "allow" not in others else "allow"
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (*parts(url), rule, verdict), url
    assert found[len(urls) - 2]["verdict"] == "block" and found[len(urls) - 1]["verdict"] == "allow"
