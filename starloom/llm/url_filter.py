"""Allow or block URLs by host and path rules, with lookup time independent of the rule count.

The rules form a trie keyed by host labels from right to left, followed by path segments. The trie
is broadcast and traversed once per URL, which avoids shuffling the pages.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import prepare_workers, sanitize_text, unpack_struct

ALLOW, BLOCK = "allow", "block"

# Limit the trie size because it is broadcast. Each node takes about 200 bytes.
MAX_NODES = 5_000_000

HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
HOST_STRIP_PATTERN = re.compile(r"^.*@|\.?(:\d*)?\Z")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

RESULT_COLUMNS = ("host", "path", "rule", "verdict")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host and path prefix of the rule, such as ``example.com/news/``."""
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers longer rules, then longer hosts, then block rules."""
        return len(self.name), len(self.host), self.verdict == BLOCK


class UrlTrie:
    """A trie of rules by host and path, with integer node ids and all edges in one dictionary.

    An edge is a host label, or a path segment with its trailing slash. A rule is stored at the node
    of its last complete segment, keyed by the remaining path suffix.
    """

    def __init__(self, rules: Iterable[UrlRule], max_nodes: int = MAX_NODES) -> None:
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], UrlRule] = {}
        self._rest_lengths: set[int] = set()
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host or "/" in rule.host:
                raise ValueError(f"{rule} must allow or block, and name a host.")
            self._add(rule._replace(host=rule.host.translate(ASCII_LOWER)))
            if len(self._children) + len(self._rules) > max_nodes:
                raise ValueError(f"The rules need more than {max_nodes} nodes.")

    def match(self, host: str, path: str) -> UrlRule | None:
        """Return the matching rule with the highest precedence, or None if there is no match."""
        segments = path.split("/")
        matches = (
            rule for node in self._sites(host) for rule in self._along(node, segments)
        )
        return max(matches, key=UrlRule.precedence, default=None)

    def _add(self, rule: UrlRule) -> None:
        *segments, suffix = rule.path.split("/")
        node = 0
        for edge in [
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = self._children.setdefault((node, edge), len(self._children) + 1)
        existing_rule = self._rules.get((node, suffix), rule)
        self._rules[node, suffix] = max(rule, existing_rule, key=UrlRule.precedence)
        self._rest_lengths.add(len(suffix))

    def _sites(self, host: str) -> Iterator[int]:
        node = 0
        for label in reversed(host.split(".")):
            if (node := self._children.get((node, label))) is None:
                return
            yield node

    def _along(self, node: int, segments: list[str]) -> Iterator[UrlRule]:
        for segment in segments:
            for length in self._rest_lengths:
                if rule := self._rules.get((node, segment[:length])):
                    yield rule
            if (node := self._children.get((node, f"{segment}/"))) is None:
                return


def evaluate_urls(
    pages: DataFrame, trie: UrlTrie, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add or replace the ``host``, ``path``, matching ``rule`` and ``verdict`` columns.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or
    fragment. Both are empty for a null URL or one without ``://``. If no rule matches them as is,
    ``rule`` is null and the URL is normalised and matched again, so that a user name, port,
    trailing dot or missing slash can't bypass a rule. If there is still no match, the default
    verdict applies. All rows are preserved, including duplicates.
    """
    prepare_workers(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf(", ".join(f"{name} string" for name in RESULT_COLUMNS))
    def evaluate_batch(urls: pa.Array) -> pa.Array:
        results = [
            _evaluate_url(url, broadcast_trie.value, default)
            for url in urls.to_pylist()
        ]
        return pa.array(results, pa.struct(dict.fromkeys(RESULT_COLUMNS, pa.string())))

    return unpack_struct(pages, evaluate_batch(sanitize_text(url_col)), RESULT_COLUMNS)


def _evaluate_url(
    url: str, trie: UrlTrie, default: str
) -> tuple[str, str, str | None, str]:
    parts = HOST_AND_PATH.search(url)
    host, path = (parts[1].translate(ASCII_LOWER), parts[2]) if parts else ("", "")
    if rule := trie.match(host, path):
        return host, path, rule.name, rule.verdict
    normalised = HOST_STRIP_PATTERN.sub("", host), path or "/"
    rule = trie.match(*normalised) if normalised != (host, path) else None
    return host, path, None, rule.verdict if rule else default
