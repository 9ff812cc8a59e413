"""Named corpus jobs over a folder of tables: ``documents``, ``pages`` and
``benchmark``, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm import (
    collocations,
    decontaminate,
    kneser_ney,
    mixing,
    pii,
    quality,
    recursive_bpe,
    simhash,
    token_alignment,
    token_count,
    token_files,
    url_filter,
    warc,
)
from fleetstream.session import new_work_dir

END_ID = 2
URL_RULES = (
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)
MIXTURE = {"domain": {"crawl": 3, "reference": 4, "forum": 3}, "lang": {"en": 5, "fr": 2, "de": 2, "es": 2}}


def source_domain() -> Column:
    """The largest source is a crawl; the next nine are reference works, the others forums."""
    source = F.col("source")
    return F.when(source == "src0", "crawl").when(source.rlike(r"\Asrc[1-9]\z"), "reference").otherwise("forum")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in ``folder``, by default the byte-level BPE in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the records read back from them."""
    folder = new_work_dir(spark, "archives")
    index = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(index, folder, payloads=False)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mixture, once for each epoch they are in."""
    docs = _table(spark, tables_dir, "documents")
    chosen = mixing.mixture(docs, source_domain(), MIXTURE, keep=["doc_id", "lang", "source"])
    return chosen.select("doc_id", source_domain().alias("domain"), "lang", "source", "epoch")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data: counts and digest of the plain matches,
    and all spans, disguised ones included."""
    found = pii.personal_data(_table(spark, tables_dir, "documents"))
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    kinds = ", ".join(f"'{k}'" for k in pii.KINDS)
    # All spans in the same order: by kind as listed, then by start.
    every = (
        f"flatten(transform(array({kinds}), k -> array_sort(filter(concat(plain, disguised), s -> s.kind = k), "
        "(a, b) -> if(a.start = b.start, a.end - b.end, a.start - b.start))))"
    )
    return found.select(
        F.col("key").alias("doc_id"),
        *(F.expr(f"size(filter(plain, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in pii.KINDS),
        F.sha2(F.expr(listed.format("plain")), 256).alias("base_sha256"),
        F.expr(listed.format(every)).alias("spans"),
        F.size("disguised").cast("long").alias("n_disguised"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or through its aliases."""
    pages = _table(spark, tables_dir, "pages")
    return url_filter.judged_urls(pages, URL_RULES, url_filter.page_links(pages), keep=["page_id"])


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe each from the files."""
    return tokenized(spark, _table(spark, tables_dir, "documents"))


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    folder = new_work_dir(spark, "tokens")
    index = token_files.write_token_files(docs, folder, tokenizer_file(), END_ID)
    return token_files.read_token_files(index, folder).withColumnRenamed("key", "doc_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether it is good enough to keep."""
    found = quality.judged(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *measures, "base_failed", "kept", "quality")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their overlaps."""
    return decontaminate.matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens."""
    return token_count.token_counts(_table(spark, tables_dir, "documents"), tokenizer_file(), limit=1024)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a trigram model of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    model = kneser_ney.train(docs.where(~held_out), order=3)
    found = kneser_ney.score(docs, model, keep={"held_out": held_out})
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a multilingual vocabulary, decode them again and
    give digests of both."""
    ranks = tokenizer_file(name="byte_bpe_multi_50k.tiktoken")
    found = recursive_bpe.decoded(recursive_bpe.encoded(_table(spark, tables_dir, "documents"), ranks), ranks)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie to each other in each document."""
    found = token_alignment.alignments(
        _table(spark, tables_dir, "documents"), tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to five words in each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), top=2000, longest=5, least=100)
