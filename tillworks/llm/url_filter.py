"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie.

The trie is keyed by host labels from right to left, then by path segments under each host. Lookup cost
is therefore linear in URL length, regardless of the number of rules, and no shuffle is needed.
Rule sets too large for one trie are split into several, which are applied sequentially.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import chunked_arrow_udf
from tillworks.llm.columns import ascii_lower, sanitize_text
from tillworks.session import materialize

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Limits the size of a broadcast trie, which has about one node per host label and path segment in its rules.
TRIE_CHARACTERS = 4 * 2**20
# Host labels never contain a slash, so this edge can only lead from a host to its paths.
PATH_ROOT_LABEL = "/"
# Matches are compared field by field, and the greatest takes precedence.
MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)

Match = tuple[int, int, str, str]
# Two maps: (node, label) -> child, and node -> segment length -> last segment -> match for rules ending there.
Trie = tuple[dict[tuple[int, str], int], dict[int, dict[int, dict[str, Match]]]]


class Rule(NamedTuple):
    """Matches a host and its subdomains for paths with the prefix ``path``, which may end mid-segment."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = "allow",
    canonical: bool = True,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    The longest rule (host plus path) takes precedence, then the one with the longer host. A rule listed with
    both verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``. Hosts are ASCII
    lowercased. With ``canonical``, the user info, port and trailing dot are also stripped, and a missing path
    becomes a slash. A null URL, or one without ``://``, has an empty host and path and matches no rule. All
    rows are preserved, including duplicates, but the new columns overwrite any with the same names.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    host, path = (
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if canonical:
        host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
        path = F.when((host != "") & (path == ""), "/").otherwise(path)
    result = pages.withColumns(
        {"host": ascii_lower(host), "path": path, "rule": F.lit(None)}
    )
    for index, trie in enumerate(build_tries(rules)):
        match_udf = chunked_arrow_udf(
            partial(
                _find_best_matches, trie=pages.sparkSession.sparkContext.broadcast(trie)
            ),
            MATCH_SCHEMA,
        )
        # Materialize between tries so that a task holds only one trie at a time.
        result = materialize(result) if index else result
        result = result.withColumn(
            "rule", F.greatest("rule", match_udf("host", "path"))
        )
    best_match = F.col("rule")
    return result.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
    )


def build_tries(rules: Iterable[Rule]) -> Iterator[Trie]:
    """Yield one trie per ``TRIE_CHARACTERS`` of rule text, and at least one. Raise ValueError for a malformed rule."""
    children, terminals, num_chars = {}, {}, 0
    for verdict, host, path in rules:
        if (
            verdict not in VERDICTS
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"Malformed rule: {verdict} {host}{path}")
        if num_chars >= TRIE_CHARACTERS:
            yield children, terminals
            children, terminals, num_chars = {}, {}, 0
        host, (*segments, last_segment), node = (
            host.encode().lower().decode(),
            path.split("/"),
            0,
        )
        for label in (*reversed(host.split(".")), PATH_ROOT_LABEL, *segments):
            node = children.setdefault((node, label), len(children) + 1)
        matches = terminals.setdefault(node, {}).setdefault(len(last_segment), {})
        matches[last_segment] = max(
            (len(host + path), len(host), verdict, host + path),
            matches.get(last_segment, ()),
        )
        num_chars += len(host + path)
    yield children, terminals


def _find_best_matches(hosts: pa.Array, paths: pa.Array, trie: Broadcast) -> pa.Array:
    urls = zip(hosts.to_pylist(), paths.to_pylist())
    return pa.array(
        [
            max(_iter_matches(trie.value, host, path), default=None)
            for host, path in urls
        ],
        MATCH_TYPE,
    )


def _iter_matches(trie: Trie, host: str, path: str) -> Iterator[Match]:
    (children, terminals), host_node = trie, 0
    for label in reversed(host.split(".")):
        if (host_node := children.get((host_node, label))) is None:
            return
        node = children.get((host_node, PATH_ROOT_LABEL))
        for segment in path.split("/") if node else ():
            for length, matches in terminals.get(node, {}).items():
                if match := matches.get(segment[:length]):
                    yield match
            if (node := children.get((node, segment))) is None:
                break
