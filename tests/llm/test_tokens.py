"""Token counts and token files against the tokenizers library."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetstream.llm import token_count, token_files
from fleetstream.llm.elias_fano import EliasFano, encode


@pytest.fixture(scope="module")
def bpe_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(bpe_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe_file)
    return lambda texts: [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def odd_strings(n=2000):
    rng = random.Random(3)
    parts = ["a", "aaa", " ", "  ", "\n", " \n ", "\t", "é", "　", "\x1c", "\x85", "\xa0", "<|endoftext|>", "'s", "12", "٣", "!!", ".", ",", "日本", "😀", "\x00", "the "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(n)]


def test_counts_equal_the_library(bpe_file, library):
    with open(bpe_file, encoding="utf-8") as file:
        counter = token_count.TokenCounter(file.read(), memo=500)
    texts = odd_strings()
    got = [n for i in range(0, len(texts), 100) for n in counter.count(texts[i : i + 100])]
    assert got == [len(x) for x in library(texts)]


def test_encoder_equals_the_library(bpe_file, library):
    with open(bpe_file, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read(), memo=500)
    texts = odd_strings()
    got = [x for i in range(0, len(texts), 100) for x in encoder.encode(texts[i : i + 100])]
    assert got == [np.array(x, "<u2").tobytes() for x in library(texts)]


def test_count_of_every_row(odd_docs, no_docs, bpe_file, library):
    rows = odd_docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(i), len(i) > 1024) for r, i in zip(rows, library([r.text for r in rows])))
    assert Counter(map(tuple, token_count.token_counts(odd_docs, bpe_file).collect())) == want
    assert token_count.token_counts(no_docs, bpe_file).count() == 0


def test_files_hold_every_document_in_order(odd_docs, no_docs, bpe_file, library, tmp_path):
    index = token_files.write_token_files(odd_docs, str(tmp_path), bpe_file, 2)
    rows = sorted(token_files.read_token_files(index, str(tmp_path), with_ids=True).collect(), key=lambda r: r.start)
    keys = [-1 if r.key is None else r.key for r in rows]
    assert keys == sorted(keys)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    source = odd_docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, (*ids, 2)) for r, ids in zip(source, library([r.text for r in source])))
    assert Counter((r.key, tuple(r.ids)) for r in rows) == want
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, str(tmp_path), bpe_file, 2), str(tmp_path)).count() == 0


def test_elias_fano_select():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 3000):
        values = np.cumsum(rng.integers(0, rng.choice([1, 3, 10**6]), n))
        coded = EliasFano(encode(values))
        for _ in range(40):
            a, b = sorted(rng.integers(0, n + 1, 2).tolist())
            assert (coded.select(a, b) == values[a:b]).all()
    assert len(encode(np.cumsum(rng.integers(0, 1000, 10000)))) < 10000 * 12 / 8 + 64 * 8
