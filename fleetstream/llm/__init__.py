"""Operators for preparing text corpora: filtering, deduplication, mixing,
archives, tokenized output and language-model scoring, each a Spark job."""
