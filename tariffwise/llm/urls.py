"""URL filter: listed rules first, and a learned judgement for all other URLs.

Rules allow or block a host with its subdomains and a path prefix; the longest that fits decides.
URLs without a rule are judged by logistic regression on hashed character n-grams of host and
path, trained from a small labelled table of URLs.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.storage import hashed_sample

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
STEPS = 200
LABELLED_ROWS = 10_000


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as struct(rule, verdict), null where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def ngram_buckets(host: str, path: str) -> np.ndarray:
    """Distinct hashed n-grams; host and path are marked, so equal letters in either stay apart."""
    grams = {
        part[i : i + size]
        for part in (f"<{host}>".encode(), f"[{path}]".encode())
        for size in SIZES
        for i in range(len(part) - size + 1)
    }
    return np.unique(np.fromiter((zlib.crc32(g) % BUCKETS for g in grams), dtype=np.int64, count=len(grams)))


def _flat(urls: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all URLs in one array, and the URL each belongs to."""
    each = [ngram_buckets(host, path) for host, path in urls]
    sizes = [len(x) for x in each]
    return np.concatenate([np.zeros(0, dtype=np.int64), *each]), np.repeat(np.arange(len(each)), sizes)


def fit_url_weights(urls: list[tuple[str, str]], blocked: np.ndarray) -> np.ndarray:
    """Weights of the n-gram buckets, the last being the constant; positive speaks for blocking."""
    weights = np.zeros(BUCKETS + 1)
    if not len(urls) or blocked.all() or not blocked.any():
        weights[-1] = 1.0 if len(urls) and blocked.all() else -1.0
        return weights
    buckets, owner = _flat(urls)
    share = 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(urls))))
    for _ in range(STEPS):
        linear = np.bincount(owner, weights[buckets], len(urls)) * share + weights[-1]
        error = blocked - 1 / (1 + np.exp(-np.clip(linear, -30, 30)))
        weights[:-1] += 10 * np.bincount(buckets, (error * share)[owner], BUCKETS) / len(urls) - 1e-4 * weights[:-1]
        weights[-1] += error.mean()
    return weights


def blocked_probability(host: Column, path: Column, weights: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def of(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        buckets, owner = _flat(zip(hosts, paths))
        share = 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(hosts))))
        linear = np.bincount(owner, weights[buckets], len(hosts)) * share + weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(linear, -30, 30))))

    return of(host, path)


def judged_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
    labelled: DataFrame | None = None,
    max_labelled: int = LABELLED_ROWS,
) -> DataFrame:
    """One row per page: (id, host, path, rule, verdict, blocked_score).

    labelled has the columns url and blocked (boolean); without it, the pages that a rule judges
    serve as labels. About max_labelled of them at most are used, chosen by a hash of the URL. A null URL
    or one without ``://`` has an empty host and path and is judged like any other. With labels of
    one kind only, that kind is the verdict; without labels, allow. An empty table gives an empty
    result; other columns are ignored.
    """
    urls = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    ruled = urls.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = ruled.filter("found IS NOT NULL").select("host", "path", (F.col("found.verdict") == "block").alias("blocked"))
    else:
        known = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked").filter("blocked IS NOT NULL")
    sample = hashed_sample(known.distinct(), ["host", "path"], max_labelled).toPandas().sort_values(["host", "path", "blocked"])
    weights = fit_url_weights(list(zip(sample["host"], sample["path"])), sample["blocked"].to_numpy(dtype=bool))
    scored = ruled.withColumn("blocked_score", blocked_probability(F.col("host"), F.col("path"), weights))
    learned = F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"),
        "blocked_score",
    )
