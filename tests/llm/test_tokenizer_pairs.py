"""Byte-pair encoding by SQL and the alignment of two tokenizers, against the
libraries and plain versions."""

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetstream.llm import queries, recursive_bpe, token_alignment
from fleetstream.llm.token_count import SPLIT

tiktoken = pytest.importorskip("tiktoken")
FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
PIECES = ["a", "b", "the", "The", " ", "  ", "\n", "\t", "\r\n", ".", ",", "!?", "é", "é", "ß", "²", "▁", "<s>",
          "<|endoftext|>", "\x00", "\x1c", "　", "中文", "😀", "'s", "12", "​", "\xa0", "\x85", "×."]


def odd_strings(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranked():
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")) as file:
        ranks = file.read()
    found = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=found, special_tokens={})
    return recursive_bpe.RankedBpe(ranks), library


def test_encoding_equals_the_library(ranked):
    bpe, library = ranked
    texts = odd_strings(3000, 1)
    for text, found in zip(texts, bpe.encode(texts)):
        assert [int.from_bytes(found[i : i + 4], "little") for i in range(0, len(found), 4)] == library.encode_ordinary(text), ascii(text)


@pytest.mark.parametrize("word", ["a" * 30001, "ab" * 9000, "abcabcabd" * 900, "=" * 20000, "é" * 5000])
def test_long_words_of_repeated_pairs(ranked, word):
    bpe, library = ranked
    found = bpe.contract([word.encode()])[0]
    assert len(found) // 4 == len(library.encode_ordinary(word))


def _folder_of(spark, rows, schema, tmp_path):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def _odd_table(spark, tmp_path, n=300):
    texts = [*odd_strings(n, 2), "x " * 4000, "", None, "the same", "the same"]
    return texts, _folder_of(spark, [(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, ids string", tmp_path)


def test_round_trips_of_a_table(spark, ranked, tmp_path):
    texts, folder = _odd_table(spark, tmp_path)
    found = {r["doc_id"]: r for r in queries.round_trips(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = ranked[1].encode_ordinary(text or "")
        row = found[i]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_decoding_refuses_unknown_ids(spark):
    rows = spark.createDataFrame([(1, [5, 999_999])], "doc_id long, ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        recursive_bpe.decoded(rows, os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")).collect()


def test_groups_and_links_with_empty_tokens():
    # Two tokens end at byte 2 in the first list: the second of them is empty.
    a, b = [2, 2, 5], [1, 2, 5]
    cut = token_alignment.groups(a, b)
    assert cut == [(0, 2, 0, 2), (2, 3, 2, 3)]
    assert [token_alignment.links(g, a, b) for g in cut] == [[(0, 1), (1, 1)], [(2, 2)]]


def plain_alignment(texts):
    """Whole texts, all pairs of tokens compared."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")) as file:
        spelled = {int(b): base64.b64decode(a) for a, b in map(str.split, file)}
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        named = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, named)]
        a_bytes = [spelled[i] for i in a]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends = [sum(map(len, a_bytes[: i + 1])) for i in range(len(a))]
        b_ends = [sum(map(len, b_bytes[: i + 1])) for i in range(len(b))]
        linked = [(x, y) for x, p in zip(a, a_ends) for y, q in zip(b, b_ends) if p == q]
        counts.update(linked)
        shared = sorted({*a_ends} & {*b_ends})
        groups = []
        for start, end in zip([0, *shared], shared):
            sides = [[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
        rows.append((len(a), len(b), linked, ";".join(groups)))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (n_a, n_b, len(groups.split(";")) if groups else 0, len(linked), sum(counts[p] == best[p[1]] for p in linked),
         sum(counts[p] for p in linked), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for n_a, n_b, linked, groups in rows
    ]


def test_alignment_equals_the_plain_version(spark, tmp_path):
    texts, folder = _odd_table(spark, tmp_path, 250)
    texts[250] = "x " * 300
    folder = _folder_of(spark, [(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, n_a string", tmp_path / "short")
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.tokenizer_alignment(spark, folder).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts)


def test_tables_without_rows(spark, no_docs):
    ranks = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    assert recursive_bpe.decoded(recursive_bpe.encoded(no_docs, ranks), ranks).count() == 0
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.alignments(no_docs, *files).count() == 0


def test_odd_documents(spark, odd_docs):
    ranks = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    back = recursive_bpe.decoded(recursive_bpe.encoded(odd_docs, ranks, key="text"), ranks)
    assert back.where(F.coalesce("text", F.lit("")).cast("binary") != F.col("decoded")).count() == 0
    assert back.count() == odd_docs.count()
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.alignments(odd_docs, *files).count() == odd_docs.count()
