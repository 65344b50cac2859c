"""Filter URLs: by rules on hosts and paths, and by their words where no rule applies.

Host names run words together. They are split by a Viterbi search for the likeliest series of words,
with word frequencies from the text of all pages. A multinomial naive Bayes model then weighs the
words of host and path. It learns from the URLs that the rules decide, and judges the others.

Neither word table is broadcast, as both grow with the pages. Name parts, of which there are far fewer
than pages, ask the frequencies for their substrings by a join. The few tokens that many URLs share
(each over a thousandth of all, so at most a thousand) are joined apart from the rest.

Null and malformed URLs have an empty host and path. Without URLs of both kinds to learn from, what no
rule blocks is allowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prosopo.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
LONGEST_WORD = 20
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARE_OF_COMMON = 1000  # a token is common if more than one in so many is of its kind


class Rule(NamedTuple):
    """What to do with URLs of a host and its subdomains whose path begins like the rule's."""

    verdict: str
    host: str
    path: str


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host, in small letters, and the path of a URL; both empty without a ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    parts = [F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    return F.translate(parts[0], _CAPITALS, _SMALL), parts[1]


def matching_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null if none does.

    ``rules`` is a short list written by hand: it becomes part of the query."""
    text = verdict = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = text.when(fits, rule.host + rule.path), verdict.when(fits, rule.verdict)
    return text, verdict


def word_counts(html: DataFrame, column: str = "html") -> DataFrame:
    """``(word, n)``: how often each word stands in the text of all pages, in small letters."""
    code = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    words = F.regexp_extract_all(F.lower(F.regexp_replace(column, code, " ")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return (html.select(F.explode(words).alias("word")).filter(F.length("word") <= LONGEST_WORD)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``. A stretch that isn't a word can be taken too, at a
    probability that falls tenfold with every letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            price = math.log(n / total) if n else -math.log(10) * (end - start) - math.log(total)
            ways.append((best[start][0] + price, start))
        best.append(max(ways))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        words = [split_name(name, {w["word"]: w["n"] for w in known or ()}, total)
                 for name, known, total in zip(rows["name"], rows["known"], rows["total"], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(name, words)`` of the distinct ``name`` values, by the frequencies ``(word, n)``."""
    names = names.select("name").filter("name <> ''").distinct()
    total = counts.agg(F.greatest(F.sum("n"), F.lit(2)).alias("total"))
    starts = names.select("name", F.explode(F.expr("sequence(1, length(name))")).alias("start"))
    pieces = starts.select("name", F.explode(F.expr(
        f"transform(sequence(1, least({LONGEST_WORD}, length(name) - start + 1)), n -> substring(name, start, n))")).alias("word")).distinct()
    known = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    return (names.join(known, "name", "left").crossJoin(F.broadcast(total))  # one row
            .select("name", "known", "total").mapInArrow(_split, "name string, words array<string>"))


def _join_spread(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with what ``table`` (one row per key) has for them. Keys of over a thousandth of the rows,
    at most a thousand, are broadcast with their entries; only the others are dealt out by key."""
    least = rows.count() / SHARE_OF_COMMON
    common = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > least).select(key), "common")
    return (rows.join(F.broadcast(common.join(table, key, "left")), key)
            .unionByName(rows.join(F.broadcast(common), key, "left_anti").join(table, key, "left")))


def _path_tokens(path: str) -> Column:
    """The words of a path, marked as such; numbers tell nothing about the next page."""
    words = F.regexp_extract_all(F.lower(path), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(F.filter(words, lambda w: ~w.rlike(r"^\p{N}+$")), lambda w: F.concat(F.lit("/"), w))


def _train(urls: DataFrame, hosts: DataFrame) -> tuple[DataFrame, float, float] | None:
    """``(token, weight)``, the weight of unknown tokens and the prior: logarithms of how much likelier
    each is among blocked URLs. ``urls`` has ``host, path, verdict``, ``hosts`` the tokens of every host."""
    size = dict(urls.groupBy("verdict").count().collect())  # one row per verdict
    if len(size) < 2:
        return None
    of_hosts = urls.groupBy("host", "verdict").agg(F.count(F.lit(1)).alias("n")).join(hosts, "host").select(
        "verdict", "n", F.explode("tokens").alias("token"))
    of_paths = urls.select("verdict", F.lit(1).alias("n"), F.explode(_path_tokens("path")).alias("token"))
    counts = stored(of_hosts.unionByName(of_paths).groupBy("token").agg(*[
        F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in (ALLOW, BLOCK)]), "token_counts")
    allowed, blocked, distinct = counts.agg(F.coalesce(F.sum(ALLOW), F.lit(0)), F.coalesce(F.sum(BLOCK), F.lit(0)), F.count(F.lit(1))).first()
    rest = math.log((allowed + distinct + 1) / (blocked + distinct + 1))
    return counts.select("token", (F.log((F.col(BLOCK) + 1) / (F.col(ALLOW) + 1)) + rest).alias("weight")), rest, math.log(size[BLOCK] / size[ALLOW])


def _score(bags: DataFrame, key: str, model: DataFrame, unknown: float) -> DataFrame:
    """``(key, <key>_score)``: the summed weights of each bag's ``tokens``."""
    tokens = _join_spread(stored(bags.select(key, F.explode("tokens").alias("token")), "tokens"), model, "token")
    return tokens.groupBy(key).agg(F.sum(F.coalesce("weight", F.lit(unknown))).alias(f"{key}_score"))


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` of every page.

    ``score`` is above 0 where the model finds a URL likelier to be blocked; it is null where a rule decides."""
    host, path = host_and_path(url)
    urls = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    urls = stored(urls.withColumns({"rule": rule, "verdict": verdict}), "urls")

    # The last part of a host name is a registry's, and says nothing about the site.
    parts = stored(urls.select("host").distinct().select("host", F.explode(F.expr("slice(split(host, '[.]'), 1, greatest(size(split(host, '[.]')) - 1, 1))")).alias("name")), "names")
    words = segment_names(parts, stored(word_counts(pages.select(html), html), "words"))
    hosts = stored(_join_spread(parts, stored(words, "segments"), "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("tokens")), "hosts")

    ruled, others = urls.filter("rule is not null").withColumn("score", F.lit(None).cast("double")), urls.filter("rule is null")
    trained = _train(ruled, hosts)
    if trained is None:
        return urls.withColumns({"verdict": F.coalesce("verdict", F.lit(ALLOW)), "score": F.lit(None).cast("double")})
    model, unknown, prior = trained
    paths = others.select("path").distinct().withColumn("tokens", _path_tokens("path"))
    scored = _join_spread(_join_spread(others, stored(_score(hosts, "host", model, unknown), "scores"), "host"),
                          stored(_score(paths, "path", model, unknown), "scores"), "path")
    # Sums of the same numbers may differ in their last digits from run to run.
    score = F.round(F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0)) + prior, 9)
    scored = scored.withColumn("score", score).withColumn("verdict", F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW))
    return ruled.unionByName(scored.select(*ruled.columns))


RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
         Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/")]


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all fetched pages to keep, by their URLs."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES).drop("score")
