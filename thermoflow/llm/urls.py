"""URL filters by a sorted sweep over reversed hosts.

Written from the top-level domain down, a host is a prefix of all its
subdomains, so a rule covers one interval of sorted hosts and intervals are
nested or apart.  Sweeping URLs and rules in the same order, a stack holds the
rules that are in force.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import runs_in_tasks, widened, without

RULES_AT_ONCE = 200_000
LOWER = {c: c + 32 for c in range(65, 91)}


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path without query and fragment; both empty if there is no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def host_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def sweep(urls: list[tuple[str, str]], rules: list[tuple[str, Rule]]) -> list[Rule | None]:
    """The longest rule in force for each (host, path); ``rules`` with their host keys, sorted."""
    verdicts: list[Rule | None] = [None] * len(urls)
    stack: list[tuple[str, Rule]] = []
    ahead = 0
    for key, row in sorted((host_key(host), row) for row, (host, _) in enumerate(urls)):
        while ahead < len(rules) and rules[ahead][0] <= key:
            while stack and not rules[ahead][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(rules[ahead])
            ahead += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        path = urls[row][1]
        verdicts[row] = max((r for _, r in stack if path.startswith(r.path)), key=precedence, default=None)
    return verdicts


def precedence(rule: Rule) -> tuple:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (like ``example.net/en/``) and ``verdict``.

    The longest fitting rule decides; of equally long ones that with the longer
    host, then ``block``.  URLs that no rule fits, null ones among them, are
    judged ``otherwise``.  Columns of these names are replaced.  Pages stay
    where they are: each task sorts its own and sweeps them past the sorted
    rules, which it takes in blocks of bounded size.
    """
    keyed = sorted((host_key(r.host.translate(LOWER)), r) for r in set(rules))
    context = pages.sparkSession.sparkContext
    blocks = [context.broadcast(keyed[i:i + RULES_AT_ONCE]) for i in range(0, len(keyed), RULES_AT_ONCE)]
    kept = without(pages, {"host", "path", "rule", "verdict"}).withColumn("__url", F.col(url_col))

    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [split_url(u) for u in batch.column("__url").to_pylist()]
            best: list[Rule | None] = [None] * len(urls)
            for block in blocks:
                best = [max((r for r in pair if r), key=precedence, default=None)
                        for pair in zip(best, sweep(urls, block.value))]
            columns = ([h for h, _ in urls], [p for _, p in urls], [r and r.host + r.path for r in best],
                       [r.verdict if r else otherwise for r in best])
            own = [n for n in batch.schema.names if n != "__url"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in own), *(pa.array(c, pa.string()) for c in columns)],
                [*own, "host", "path", "rule", "verdict"])

    return kept.mapInArrow(work, widened(kept.drop("__url"), host="string", path="string", rule="string",
                                         verdict="string"))
