"""Text quality by weak supervision: rules vote or abstain, expectation
maximisation estimates how far each can be trusted, and documents are kept by
their posterior probability of being good.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import SPACE_CLASS, free_name, stage

_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """Votes "good" where ``good`` holds, else "bad" where ``bad`` holds, else
    abstains.  Both are SQL conditions over the measures of ``measured``."""

    name: str
    good: str
    bad: str


# Thresholds follow published heuristics for web text: plausible length, word
# length, symbols, repeated lines and phrases, plain words, sentences.
RULES = (
    Rule("length", "n_words between 50 and 100000", "n_words < 20"),
    Rule("word_length", "word_chars between 3 * n_words and 8 * n_words", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    Rule("symbols", "n_symbols * 100 <= n_words", "n_symbols * 10 > n_words"),
    Rule("lines", "n_dup_lines * 20 <= n_lines", "n_dup_lines * 10 > 3 * n_lines"),
    Rule("phrases", "n_repeat_words * 50 <= n_words", "n_repeat_words * 5 > n_words"),
    Rule("marks", "n_marks * 50 <= n_words", "n_marks * 5 > n_words"),
    Rule("sentences", "n_stops * 60 >= n_words", "n_stops * 200 < n_words"),
)

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_marks", "n_stops",
)


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and the ``MEASURES`` of each text.

    ``n_repeat_words`` counts words in eight-word windows that occur twice or
    more in the text, ``n_dup_lines`` lines with a word that equal an earlier
    one.  ``n_marks`` counts characters that are neither letters nor white space
    where two or more stand together or one stands alone, ``n_stops`` words that end a sentence.  A null text has no words.
    """
    keep = docs.columns if keep is None else keep
    t, words, lines, windows = (free_name(keep, x) for x in ("t", "words", "lines", "windows"))
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(*keep, body.alias(t))
    trimmed = f"btrim({t}, ' \\t\\n\\u000B\\u000C\\r')"
    df = df.select(
        *keep,
        t,
        F.expr(f"if({trimmed} = '', cast(array() as array<string>), split({trimmed}, '[{SPACE_CLASS}]+'))".replace("\\x", "\\\\x")).alias(words),
        F.expr(f"filter(split({t}, '\\n'), x -> x rlike '[^{SPACE_CLASS}]')".replace("\\x", "\\\\x")).alias(lines),
    )
    # Two equal windows need at least nine words.  Naming the eight words is
    # much cheaper than slicing the array for each window.
    window = ", ".join(f"get({words}, i + {k})" for k in range(_WINDOW))
    df = df.select(
        "*",
        F.expr(
            f"if(size({words}) > {_WINDOW}, transform(sequence(0, size({words}) - {_WINDOW}), "
            f"i -> xxhash64({window})), cast(array() as array<bigint>))"
        ).alias(windows),
    )
    mark = rf"[^{SPACE_CLASS}\p{{L}}]"
    return df.select(
        *keep,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.expr(_repeat_words(windows)).alias("n_repeat_words"),
        F.regexp_count(t, F.lit(rf"{mark}{{2,}}|(?<![^{SPACE_CLASS}]){mark}(?![^{SPACE_CLASS}])")).cast("long").alias("n_marks"),
        F.regexp_count(t, F.lit(rf"[.!?](?![^{SPACE_CLASS}])")).cast("long").alias("n_stops"),
    )


def _repeat_words(windows: str) -> str:
    """Words covered by repeated windows, from the hashes of all windows.

    Only texts whose distinct hashes are fewer go on: hashes are sorted with
    their places, places of equal neighbours are put in order, and each such
    window covers eight words less its overlap with the next.
    """
    ordered = f"array_sort(transform({windows}, (h, i) -> struct(h, i)))"
    places = (
        "array_sort(filter(transform(s, (x, i) -> if(get(s, i - 1).h <=> x.h or get(s, i + 1).h <=> x.h, x.i, null)), "
        "x -> x is not null))"
    )
    covered = f"aggregate(transform(p, (x, i) -> least({_WINDOW}, coalesce(get(p, i + 1) - x, {_WINDOW}))), 0L, (a, x) -> a + x)"
    # transform over a one-element array names an intermediate result.
    nested = f"transform(transform(array({ordered}), s -> {places}), p -> {covered})[0]"
    return f"if(size(array_distinct({windows})) < size({windows}), {nested}, 0L)"


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """An array with each rule's vote: 1 good, -1 bad, 0 abstains."""
    return F.array(*(F.expr(f"case when {r.good} then 1 when {r.bad} then -1 else 0 end") for r in rules))


@dataclass(frozen=True)
class Trust:
    """What expectation maximisation found: the share of good documents and,
    for each rule, how often it is right about good and about bad ones."""

    good: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]


def estimate(voted: DataFrame, column: str = "votes", rules: int = len(RULES), rounds: int = 50) -> Trust:
    """Fit the rules' accuracies to all votes, without labels.

    Documents are first counted by their pattern of votes, at most 3**rules
    rows whatever the corpus; the rounds then run over those counts in one SQL
    aggregate.  Votes are taken as independent given the document's quality.

    The start says what such rules are like: a good text fails one in fifty
    times, a bad text fails three in ten rules, nine texts in ten are good.
    Each accuracy is also held by a hundred imagined votes of that kind, so
    that small corpora give sensible answers.
    """
    counts = voted.groupBy(F.col(column).alias("v")).agg(F.count("*").cast("double").alias("n"))
    table = counts.agg(F.collect_list(F.struct("v", "n")).alias("patterns"))
    odds = (
        "aggregate(sequence(0, size(p.v) - 1), ln(m.good / (1 - m.good)), (x, j) -> x + case p.v[j] "
        "when 1 then ln(m.on_good[j] / (1 - m.on_bad[j])) when -1 then ln((1 - m.on_good[j]) / m.on_bad[j]) else 0D end)"
    )
    expected = f"transform(patterns, p -> struct(p.v as v, p.n as n, 1 / (1 + exp(-{odds})) as q))"

    def accuracy(weight: str, vote: int, start: float) -> str:
        right = f"aggregate(e, {100 * start}D, (x, p) -> x + if(p.v[j] = {vote}, p.n * {weight}, 0D))"
        voting = f"aggregate(e, 100D, (x, p) -> x + abs(p.v[j]) * p.n * {weight})"
        return f"transform(sequence(0, {rules - 1}), j -> {right} / {voting})"

    share = "aggregate(e, 9D, (x, p) -> x + p.n * p.q) / aggregate(e, 10D, (x, p) -> x + p.n)"
    update = (
        f"transform(array({expected}), e -> named_struct('good', {share}, "
        f"'on_good', {accuracy('p.q', 1, 0.98)}, 'on_bad', {accuracy('(1 - p.q)', -1, 0.3)}))[0]"
    )
    same = "transform(sequence(0, {0}), j -> {1}D)"
    start = f"named_struct('good', 0.9D, 'on_good', {same.format(rules - 1, 0.98)}, 'on_bad', {same.format(rules - 1, 0.3)})"
    found = table.select(F.expr(f"aggregate(sequence(1, {rounds}), {start}, (m, i) -> {update})").alias("m")).first()["m"]
    return Trust(found["good"], tuple(found["on_good"]), tuple(found["on_bad"]))


def posterior(trust: Trust, column: str = "votes") -> Column:
    """The probability that a document with these votes is good."""
    odds = F.lit(log(trust.good / (1 - trust.good)))
    for j, (g, b) in enumerate(zip(trust.on_good, trust.on_bad)):
        vote = F.col(column)[j]
        odds = odds + F.when(vote == 1, log(g / (1 - b))).when(vote == -1, log((1 - g) / b)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


# Fails whatever the votes: hardly any words, or mostly repeated phrases.
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def judged(docs: DataFrame, text: str = "text", keep: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """The columns ``keep`` with the ``MEASURES``, ``votes``, ``quality`` (the
    posterior), ``base_failed`` and ``kept``: not failed, and quality at least
    ``least``.  Clashing input columns must be left out of ``keep``.

    The measures are written once; counting the votes and judging read them.
    """
    rows = stage(measured(docs, text, keep).withColumn("votes", votes()), "quality-measures")
    trust = estimate(rows)
    failed = F.expr(BASE_FAILED)
    scored = rows.withColumn("quality", posterior(trust)).withColumn("base_failed", failed)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def drop_low_quality(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The input rows whose texts are kept, all columns unchanged."""
    whole = free_name([*docs.columns, text], "row")
    packed = docs.select(F.struct(*docs.columns).alias(whole), F.col(text).alias("body_to_judge"))
    return judged(packed, "body_to_judge", [whole], least).where("kept").select(f"{whole}.*")
