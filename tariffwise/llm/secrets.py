"""Secrets in texts, found through a trigram index.

For each rule's regular expression a Boolean query over trigrams is derived: every match must
contain them. Documents are indexed block by block, a block being the batch of documents that a
task holds; a rule's postings are intersected and only the documents left are searched with its
expression. A rule without mandatory trigrams, such as a run of hexadecimal digits, searches
every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every alternative is a set of trigrams that occur together; one alternative must hold.
Clause = frozenset[frozenset[bytes]]

MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """kind names the rule in spans; a match counts if its group has at least min_length characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
VENDOR_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    SecretRule("chat_bot", r"xox[abeoprs]-[A-Za-z0-9-]+", min_length=16),
    SecretRule("cloud_api", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("payment", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40),
)


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses over lower-case trigrams that every text with a match fulfils; none if nothing is mandatory."""
    clauses: list[Clause] = []
    strings = _walk(regex_parser.parse(pattern), {""}, clauses)
    _close(strings, clauses)
    return clauses


def _close(strings: set[str], clauses: list[Clause]) -> None:
    """A run of literals has ended: one of the strings it can be must occur."""
    options = frozenset(frozenset(b[i : i + 3] for i in range(len(b) - 2)) for b in (s.lower().encode() for s in strings))
    if frozenset() not in options:
        clauses.append(options)


def _walk(items, strings: set[str], clauses: list[Clause]) -> set[str]:
    """Extend the possible strings of the current run of literals by the items, closing runs on the way."""
    for kind, value in items:
        more = None
        if kind is op.LITERAL:
            more = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            strings = _walk(value[-1], strings, clauses)
            continue
        elif kind is op.BRANCH:
            inner: list[Clause] = []
            more = set().union(*(_walk(branch, {""}, inner) for branch in value[1]))
            if inner:  # a branch isn't plain text, so nothing is known of it
                more = None
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, repeated = value
            inner = []
            once = _walk(repeated, {""}, inner)
            if (least, most) == (0, 1) and not inner and once != {""}:
                more = once | {""}
        if more is not None and len(more) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
        else:
            _close(strings, clauses)
            strings = more if more is not None and len(more) <= MOST_STRINGS else {""}
    return strings


class BlockIndex:
    """Postings of the wanted trigrams over one block of documents."""

    def __init__(self, texts: Sequence[str], wanted: Sequence[bytes]) -> None:
        codes = np.array([int.from_bytes(t, "big") for t in wanted], dtype=np.int64)
        slot = np.zeros(1 << 24, dtype=np.uint16)
        slot[codes] = np.arange(1, len(codes) + 1)
        self.size = len(texts)
        self.postings: dict[bytes, set[int]] = {t: set() for t in wanted}
        for i, text in enumerate(texts):
            b = np.frombuffer(text.encode().lower(), dtype=np.uint8)
            if len(b) > 2:
                hits = slot[(b[:-2].astype(np.int32) << 16) | (b[1:-1].astype(np.int32) << 8) | b[2:]]
                for k in np.unique(hits[hits > 0]):
                    self.postings[wanted[k - 1]].add(i)

    def candidates(self, query: list[Clause]) -> Sequence[int]:
        """Documents that fulfil every clause; all of them for an empty query."""
        if not query:
            return range(self.size)
        found = [set().union(*(set.intersection(*(self.postings[t] for t in option)) for option in clause)) for clause in query]
        return sorted(set.intersection(*found))


def find_secrets(rules: Sequence[SecretRule]) -> Callable[[Sequence[str]], list[list[tuple[int, int, int]]]]:
    """A function from a block of texts to each text's spans (start, rule number, end), sorted."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted({t for query in queries for clause in query for option in clause for t in option})
    # ASCII rules: letters outside A-Z never count as their other case.
    compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find(texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        index, spans = BlockIndex(texts, wanted), [[] for _ in texts]
        for number, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
            for i in index.candidates(query):
                for match in expression.finditer(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                        spans[i].append((match.start(), number, match.end()))
        return [sorted(s) for s in spans]

    return find


def secret_spans(text: Column, rules: Sequence[SecretRule] = BASE_RULES + VENDOR_RULES) -> Column:
    """array<struct<kind, start, end>> of each text's secrets, by start and then in the rules' order.

    Positions count code points, the end excluded. Matches of one rule don't overlap; those of
    different rules may. A null or empty text has none.
    """
    kinds = [rule.kind for rule in rules]

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = find_secrets(rules)
        for texts in batches:
            found = find([t or "" for t in texts])
            yield pd.Series([[{"kind": kinds[k], "start": a, "end": b} for a, k, b in spans] for spans in found], dtype=object)

    return of(text)
