"""Allow and block rules for page addresses, looked up in a sorted digest array.

Rules are ``host/path`` texts.  One fits its host and all subdomains, if the
address's path starts with the rule's path; of several, the longest counts.
The rules' 64-bit digests are sorted in one file, which every executor gets
once and maps into memory, so all its tasks share the pages and a list of
many million rules needs no memory of its own.  A batch of addresses is
probed with one vectorised binary search, and a digest found is confirmed by
comparing the full rule, which the file holds too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import table
from carepulse.workspace import ship_package, write_shared

ALLOW, BLOCK = "allow", "block"

#: Verdicts of the page query.
PAGE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rule_file(rules: dict[str, str]) -> bytes:
    """Header, sorted digests, text offsets, verdicts and texts of the rules.

    The header has the number of rules and the lengths that their paths have.
    """
    for rule, verdict in rules.items():
        if "/" not in rule or verdict not in (ALLOW, BLOCK):
            raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
    found = sorted((xxhash.xxh64_intdigest(r), r.encode(), v) for r, v in rules.items())
    lengths = sorted({len(r) - r.index("/") for r in rules})
    ends = np.cumsum([0, *(len(text) for _, text, _ in found)])
    return b"".join([
        np.array([len(found), len(lengths), *lengths], np.uint64).tobytes(),
        np.array([digest for digest, _, _ in found], np.uint64).tobytes(),
        ends.astype(np.uint64).tobytes(),
        bytes(verdict == BLOCK for _, _, verdict in found),
        *(text for _, text, _ in found),
    ])


class RuleIndex:
    """The rules of a file made by ``rule_file``, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, n_lengths = (int(x) for x in data[:16].view(np.uint64))
        ends = np.cumsum([16, 8 * n_lengths, 8 * n, 8 * (n + 1), n])
        parts = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        self.path_lengths = [int(x) for x in parts[0].view(np.uint64)]
        self._digests, self._offsets = parts[1].view(np.uint64), parts[2].view(np.uint64)
        self._blocks, self._texts = parts[3], data[ends[-1] :]

    def _candidates(self, host: str, path: str) -> Iterator[str]:
        """Every rule text that would fit the address."""
        labels = host.split(".") if host else []
        for i in range(len(labels)):
            suffix = ".".join(labels[i:])
            for length in self.path_lengths:
                if length <= len(path):
                    yield suffix + path[:length]

    def verdicts(
        self, hosts: Iterable[str], paths: Iterable[str]
    ) -> tuple[list[str | None], list[str | None]]:
        """The longest fitting rule and its verdict for each address, or two Nones."""
        rows, texts = [], []
        n = 0
        for n, (host, path) in enumerate(zip(hosts, paths, strict=True), 1):
            for text in self._candidates(host, path):
                rows.append(n - 1)
                texts.append(text)
        rules: list[str | None] = [None] * n
        found: list[str | None] = [None] * n
        if texts and len(self._digests):
            digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
            first = np.searchsorted(self._digests, digests)
            inside = first < len(self._digests)
            inside[inside] = self._digests[first[inside]] == digests[inside]
            for i in np.flatnonzero(inside):
                at, text, row = int(first[i]), texts[i], rows[i]
                # Rules with equal digests are neighbours.
                while at < len(self._digests) and self._digests[at] == digests[i]:
                    start, end = int(self._offsets[at]), int(self._offsets[at + 1])
                    if self._texts[start:end].tobytes() == text.encode("utf-8", "surrogatepass"):
                        if rules[row] is None or len(text) > len(rules[row]):
                            rules[row], found[row] = text, BLOCK if self._blocks[at] else ALLOW
                        break
                    at += 1
        return rules, found


def with_url_verdicts(
    pages: DataFrame, rules: dict[str, str], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    The host stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, A-Z lower-cased; the path follows it up to ``?`` or ``#``.  A null
    address or one without ``://`` has both empty.  An address that no rule
    fits gets ``default``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    name = f"url-rules-{uuid.uuid4().hex}"
    spark.sparkContext.addFile(write_shared(spark, "url-rules", name, rule_file(rules)))

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(SparkFiles.get(name))
        for hosts, paths in batches:
            found, verdicts = index.verdicts(hosts, paths)
            yield pd.DataFrame({"rule": found, "verdict": verdicts}, dtype=object)

    at = F.locate("://", F.col(f"`{url}`"))
    rest = F.when(at > 0, F.substr(F.col(f"`{url}`"), at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, _CAPITALS, _CAPITALS.lower())
    found = pages.withColumns({"host": lowered, "path": path}).withColumn(
        "rule", judged("host", "path")
    )
    return found.withColumns({
        "verdict": F.coalesce("rule.verdict", F.lit(default)),
        "rule": F.col("rule.rule"),
    })


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return with_url_verdicts(pages, PAGE_RULES).drop("url")
