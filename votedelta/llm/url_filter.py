"""URL filtering by rules and, where none fits, by the words in the URL.

Concatenated host names are split into words by the most probable segmentation
under a unigram word model.  A multinomial naive Bayes model then scores the
words of host and path.  It learns from URLs on which a rule has decided.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.sql import literal
from votedelta.session import ship_package

TOKEN_BUCKETS = 1 << 16
LONGEST_WORD = 24
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST = f"coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), '{_UPPER}', '{_LOWER}'), '')"
PATH = "coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '')"


class Rule(NamedTuple):
    """``place`` is a host, a slash and the rest of a path prefix."""

    place: str
    verdict: str


class Model(NamedTuple):
    """Log probability of words, of an unknown word per letter, and the log
    odds of blocking by token bucket and for a URL without tokens."""

    word: dict[str, float]
    unknown: float
    odds: np.ndarray
    prior: float


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a URL
    that is null or has no ``://``."""
    return pages.withColumns({"host": F.expr(HOST), "path": F.expr(PATH)})


def with_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, or nulls.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r.place), r.place)):
        host, _, path = rule.place.partition("/")
        fits = f"(host = {literal(host)} or endswith(host, {literal('.' + host)})) and startswith(path, {literal('/' + path)})"
        tests.append(f"when {fits} then named_struct('place', {literal(rule.place)}, 'verdict', {literal(rule.verdict)})")
    found = F.expr(f"case {' '.join(tests)} end") if tests else F.expr("cast(null as struct<place: string, verdict: string>)")
    return urls.withColumn("_rule", found).withColumns({"rule": F.col("_rule.place"), "rule_verdict": F.col("_rule.verdict")}).drop("_rule")


def word_model(texts: DataFrame, column: str, words: int = 50_000) -> tuple[dict[str, float], float]:
    """Unigram log probabilities of the ``words`` most frequent words of a-z in
    a text column, counted over all rows, and the penalty per unknown letter.
    Markup between angle brackets is skipped."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(re.findall(r"[a-z]+", re.sub(r"<[^<>]*>", " ", text or "").lower()))
                if len(total) > 500_000:
                    yield _counts(total)
                    total.clear()
        yield _counts(total)

    summed = texts.select(column).mapInArrow(count, "word string, n long").where(f"length(word) <= {LONGEST_WORD}").groupBy("word").agg(F.sum("n").alias("n"))
    top = summed.orderBy(F.desc("n"), "word").limit(words).collect()
    total = sum(r.n for r in top) or 1
    return {r.word: float(np.log(r.n / total)) for r in top}, -float(np.log(total)) - 3.0


def _counts(total: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])


def segment(name: str, word: dict[str, float], unknown: float) -> list[str]:
    """Most probable split of a name into words (Viterbi over positions)."""
    best, begin = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[i] + word.get(name[i:end], unknown * (end - i)), i) for i in range(max(0, end - LONGEST_WORD), end)]
        score, start = max(options)
        best.append(score)
        begin.append(start)
    out, end = [], len(name)
    while end:
        out.append(name[begin[end]:end])
        end = begin[end]
    return out[::-1]


def tokens(host: str, path: str, split: callable) -> list[str]:
    """Words of the host's names and of the path, marked by where they stand;
    digits count by their number only."""
    names = [w for name in re.split(r"[^a-z0-9]+", host) if name for w in split(re.sub(r"[0-9]+", "", name))]
    parts = [re.sub(r"[0-9]", "0", p.lower()) for p in re.split(r"[\W_]+", path) if p]
    return [f"h:{w}" for w in names] + [f"p:{p}" for p in parts]


def _bucket(token: str) -> int:
    h = 2166136261
    for b in token.encode():
        h = (h ^ b) * 16777619 & 0xFFFFFFFF
    return (h ^ h >> 16) % TOKEN_BUCKETS


def _reader(word: dict[str, float], unknown: float) -> callable:
    split = lru_cache(maxsize=100_000)(lambda name: tuple(segment(name, word, unknown)))
    bucket = lru_cache(maxsize=200_000)(_bucket)
    return lambda host, path: [bucket(t) for t in tokens(host, path, split)]


def train(decided: DataFrame, word: dict[str, float], unknown: float) -> Model:
    """Naive Bayes over tokens of all URLs in ``decided`` (host, path,
    rule_verdict), with one added to every count."""
    spark = decided.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast((word, unknown))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, total = _reader(*held.value), np.zeros((2, TOKEN_BUCKETS + 1), np.int64)
        for batch in batches:
            for host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                side = int(verdict == "block")
                total[side, TOKEN_BUCKETS] += 1
                for t in read(host, path):
                    total[side, t] += 1
        some = np.flatnonzero(total.sum(0))
        yield pa.RecordBatch.from_pydict({"bucket": some, "allow": total[0][some], "block": total[1][some]})

    sums = (decided.select("host", "path", "rule_verdict").mapInArrow(count, "bucket long, allow long, block long")
            .groupBy("bucket").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).toPandas())
    total = np.zeros((2, TOKEN_BUCKETS + 1))
    total[0, sums["bucket"]], total[1, sums["bucket"]] = sums["allow"], sums["block"]
    urls, counts = total[:, -1], total[:, :-1] + 1
    share = np.log(counts / counts.sum(1, keepdims=True))
    return Model(word, unknown, share[1] - share[0], float(np.log((urls[1] + 1) / (urls[0] + 1))))


def judge(pages: DataFrame, rules: list[Rule], text_col: str = "html") -> DataFrame:
    """Verdict on every row's ``url``: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict`` (``allow`` or ``block``) and ``score``, the
    log odds of blocking, which decide where no rule fits.

    A null URL or one without ``://`` has no words, so the prior decides.
    Repeated rows are judged each; an empty table gives an empty one.  If the
    rules decide on no URL, the score is 0 and the verdict ``allow``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    word, unknown = word_model(pages, text_col)
    urls = with_rules(split_url(pages.select("page_id", "url")), rules).drop("url")
    held = spark.sparkContext.broadcast(train(urls.where("rule is not null"), word, unknown))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        read = _reader(model.word, model.unknown)
        for batch in batches:
            score = [model.prior + sum(model.odds[t] for t in read(h, p))
                     for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], names=[*batch.schema.names, "score"])

    scored = urls.mapInArrow(run, urls.withColumn("score", F.lit(0.0)).schema)
    return scored.select("page_id", "host", "path", "rule",
                         F.expr("coalesce(rule_verdict, if(score > 0, 'block', 'allow'))").alias("verdict"), "score")
