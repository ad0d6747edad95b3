"""What each filter of a chain costs, for every order that the filters could run in.

Every document fails some set of the filters. Per part of the corpus, these sets are
counted and become a decision diagram: one level for each filter, a branch for passing
and one for failing, and at each node the number of documents beneath. Along the
branches that pass, the diagram tells what each filter removes if the filters run in
the order of its levels. Swapping neighbouring levels, again and again, takes the
diagram through all orders without counting anything anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.tasks import share_package
from restock.plans.workspace import kept

COPY = "E"  # the filter that rejects copies of other documents
COUNTS = ("docs", "good", "toxic")
STEPS = "part string, filter_order string, step int, " + ", ".join(
    f"{c} bigint" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
)


def conditions() -> dict[str, Column]:
    """When a document fails a filter, by its text and words."""
    distinct = F.size(F.array_distinct("words"))
    return {
        "A": F.size("words") < 200,
        "B": 100 * distinct < 50 * F.size("words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None) -> DataFrame:
    """Documents of each part by the set of filters they fail: part, failed, docs, good, toxic.

    Bit k of failed stands for the k-th filter in alphabetical order; COPY joins the
    given ones. It fails a document whose text is identical to that of a smaller doc_id
    in any part. Null ids come after all others; of rows that share the smallest id and
    the text one passes. Null text counts as empty, null source as ''. Of several labels
    for one id the largest counts.

    A text's first row is found in one grouping, and copies are the rest of the total,
    so no document is joined with its copies, however many there are.
    """
    filters = filters or conditions()
    names = sorted([*filters, COPY])
    bit = {name: 1 << k for k, name in enumerate(names)}
    text = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", r"[ \t\n\x0B\f\r]+"), ""))
    failed = sum((F.when(c, bit[name]).otherwise(0) for name, c in filters.items()), F.lit(0))
    marked = words.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n) for n, c in (("good", "quality"), ("toxic", "toxic"))))
    zero = [F.coalesce(n, F.lit(0)).alias(n) for n in COUNTS[1:]]
    marked = kept(marked.join(known, "doc_id", "left").select("doc_id", "part", "failed", "digest", *zero), "failures")

    row = ["part", "failed", *COUNTS[1:]]
    all_rows = marked.groupBy(*row).agg(F.count("*").alias("docs")).withColumn("failed", F.col("failed") + bit[COPY])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *row)).alias("first")
    firsts = marked.groupBy("digest").agg(first).groupBy(*(F.col(f"first.{c}").alias(c) for c in row)).agg(F.count("*").alias("docs"))
    moved = firsts.withColumn("failed", F.col("failed") + bit[COPY]).withColumn("docs", -F.col("docs"))
    rows = all_rows.unionByName(firsts).unionByName(moved)
    sums = [F.sum(F.col("docs") * (F.col(c) if c != "docs" else 1)).alias(c) for c in COUNTS]
    return rows.groupBy("part", "failed").agg(*sums).where("docs > 0")


class Node:
    """Documents that took the same branches so far, and those of them that pass and fail the next filter."""

    __slots__ = ("counts", "failing", "passing")

    def __init__(self, counts: tuple, passing: Node | None = None, failing: Node | None = None):
        self.counts, self.passing, self.failing = counts, passing, failing


class Diagram:
    """Failure sets of one part; order lists the filters from the top level down. No node stands for no documents."""

    def __init__(self, filters: str, failed: dict[int, tuple]):
        self.order = list(filters)
        leaves = {counts: Node(counts) for counts in failed.values()}
        nodes = [leaves.get(failed.get(mask)) for mask in range(1 << len(filters))]
        self.levels: list[dict] = [{} for _ in filters]
        for level in reversed(self.levels):  # the highest bit is the lowest level
            half = len(nodes) // 2
            nodes = [self._node(level, nodes[k], nodes[k + half]) for k in range(half)]
        self.root = nodes[0]

    @staticmethod
    def _node(level: dict, passing: Node | None, failing: Node | None) -> Node | None:
        """The one node of a level with these branches."""
        if passing is None or failing is None:
            counts = (passing or failing).counts if passing or failing else None
        else:
            counts = tuple(map(sum, zip(passing.counts, failing.counts, strict=True)))
        return counts and level.setdefault((passing, failing), Node(counts, passing, failing))

    def swap(self, k: int) -> None:
        """Exchange level k with the one below. Nodes of level k stay in place, so those above don't notice."""
        upper, lower = {}, {}
        for node in self.levels[k].values():
            (pp, pf), (fp, ff) = ((n.passing, n.failing) if n else (None, None) for n in (node.passing, node.failing))
            node.passing, node.failing = self._node(lower, pp, fp), self._node(lower, pf, ff)
            upper[node.passing, node.failing] = node
        self.levels[k : k + 2] = upper, lower
        self.order[k : k + 2] = self.order[k + 1], self.order[k]

    def steps(self) -> Iterator[tuple[str, tuple, tuple]]:
        """Filter, counts kept and counts removed at each level of the path that passes all filters."""
        none, node = (0,) * len(COUNTS), self.root
        for name in self.order:
            passing, failing = (node.passing, node.failing) if node else (None, None)
            yield name, passing.counts if passing else none, failing.counts if failing else none
            node = passing


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places k whose exchange with k + 1, one after the other, takes n things through all their orders."""
    if n > 1:
        left = True
        for inner in (*neighbour_swaps(n - 1), None):  # the last thing crosses all others between two of their swaps
            yield from range(n - 2, -1, -1) if left else range(n - 1)
            if inner is not None:
                yield inner + left
            left = not left


def part_steps(part: str, filters: str, failed: dict[int, tuple]) -> list[tuple]:
    """Rows of STEPS for one part."""
    diagram = Diagram(filters, failed)
    paths = ["".join(diagram.order), *diagram.steps()],
    for k in neighbour_swaps(len(filters)):
        diagram.swap(k)
        paths += ["".join(diagram.order), *diagram.steps()],
    failing = {path[1][0]: path[1][2][0] for path in paths}  # removed by a filter that runs first
    only = {path[-1][0]: path[-1][2][0] for path in paths}  # left to a filter that runs last
    total = dict.fromkeys(filters, 0)
    for _, *steps in paths:
        for name, _, removed in steps:
            total[name] += removed[0]
    return [
        (part, order, step, kept_[0], removed[0], failing[name] - removed[0], only[name], removed[1], removed[2], total[name])
        for order, *steps in paths
        for step, (name, kept_, removed) in enumerate(steps, 1)
    ]


def audit(failed: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every part, order of the filters and step, with what the step keeps and removes (see STEPS).

    failed is as failures() gives it: at most one row for each part and set of filters.
    redundant counts documents that fail the step's filter but were removed before,
    unique_fails those that fail no other filter, shapley what the filter removes,
    summed over all orders. No documents give no rows.
    """
    names = [n.split()[0] for n in STEPS.split(", ")]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = {int(m): tuple(map(int, c)) for m, *c in group[["failed", *COUNTS]].itertuples(index=False)}
        return pd.DataFrame(part_steps(group["part"].iloc[0], filters, sets), columns=names)

    share_package(failed.sparkSession)
    return failed.groupBy("part").applyInPandas(run, STEPS)
