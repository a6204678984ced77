"""Groups documents whose sets of word shingles are nearly equal.

Two sets with a Jaccard similarity of 0.8 share at least one of the rarest fifth of
either one's shingles. So each document only has to meet those that share such a
shingle. Unique text drops out there, as its rarest shingles occur nowhere else.
Documents that meet, directly or through others, are compared in one task: each is
a point whose coordinates count its shingles by hash group, and an R-tree over the
points skips all boxes whose greatest counts leave too little room for an overlap.
What is left is compared shingle by shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import lookup, words
from cardpulse.llm.components import connected_components, stored

_GROUPS, _LEAF = 64, 16
#: Documents in a tile. A larger meeting is cut into tiles, and each pair of tiles is compared in a task of its own.
TILE_DOCS = 2000


class CountTree:
    """An R-tree over count vectors: leaves of near points, and boxes around them, known by their greatest counts."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        order = np.lexsort((*counts[:, :3].T, sizes))
        self.counts, self.sizes, self.order = counts[order], sizes[order], order
        self.levels = []
        most, least = self.counts, self.sizes
        while len(most) > 1 or not self.levels:
            cuts = np.arange(0, len(most), _LEAF)
            most, least = np.maximum.reduceat(most, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((most, least))

    def near(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points that may overlap enough with one of ``size`` items, most promising first.

        The overlap of two sets is at most the sum of the smaller counts of each group.
        """
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -2, -1):
            most, least = self.levels[level] if level >= 0 else (self.counts, self.sizes)
            bound = np.minimum(most[at], counts).sum(axis=1)
            fits = (100 + percent) * bound >= percent * (size + np.maximum(least[at], 1))
            at, bound = at[fits], bound[fits]
            if level >= 0:
                below = len(self.levels[level - 1][0]) if level else len(self.counts)
                at = (at[:, None] * _LEAF + np.arange(_LEAF)).ravel()
                at = at[at < below]
        return self.order[at[np.argsort(-bound, kind="stable")]]


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which are similar, directly or through others; pairs already joined are skipped."""
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([np.bincount((s >> np.uint64(40)).astype(np.int64) % _GROUPS, minlength=_GROUPS) for s in sets])
    tree, parent, links = CountTree(counts, sizes), list(range(len(sets))), []
    for i, own in enumerate(sets):
        for j in tree.near(counts[i], len(own), percent).tolist():
            if j >= i or _root(parent, i) == _root(parent, j):
                continue
            shared = len(np.intersect1d(own, sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                parent[_root(parent, i)] = _root(parent, j)
                links.append((i, j))
    return links


def _shingle_sets(table: pa.Table, length: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The block's documents, and their distinct shingles: document number and hash, by document and hash."""
    table, _ = lookup.in_order(table)
    data, offsets = words.flat(table["text"])
    starts, ends, firsts = words.spans(data, offsets)
    hashed, doc = words.hashes(data, starts, ends, lower=True), words.of_text(firsts)
    found = words.runs(hashed, length)
    at = np.flatnonzero(doc[: len(found)] == doc[length - 1 :]) if len(found) else np.zeros(0, np.int64)
    few = np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < length))
    whole = [words.runs(hashed[firsts[d] : firsts[d + 1]], firsts[d + 1] - firsts[d])[0] ^ np.uint64(firsts[d + 1] - firsts[d]) for d in few.tolist()]
    doc, found = np.concatenate([doc[at], few]), np.concatenate([found[at], np.array(whole, np.uint64)])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return table, doc[new], found[new]


def group_near_duplicates(docs: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """Put documents into groups linked by a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct runs of ``length`` words, A-Z in lower case;
    with fewer words, all of them as one run. Texts without words are linked with
    nothing. Groups are exact: no link is missed, however common a passage is.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach.
    NULL texts count as empty. Rows with equal ids count as one document for links;
    a row without an id gets no component. An empty table gives an empty result.
    """
    blocks, parts = lookup.text_blocks(docs)

    def ask_frequency(block: int, table: pa.Table, _: None) -> pa.Table:
        keys, count = np.unique(_shingle_sets(table, length)[2], return_counts=True)
        return lookup.question(block, parts, keys, count.astype(np.uint32), 6)

    def profile(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        """For each document its set's size, two sums that tell sets apart, and the rare shingles that others have too."""
        table, doc, shingles = _shingle_sets(table, length)
        seen = lookup.answer(answers, np.int64)[1]
        n = np.bincount(doc, minlength=len(table))
        seen = seen[np.unique(shingles, return_inverse=True)[1]] if len(doc) else np.zeros(0, np.int64)
        order = np.lexsort((shingles, seen, doc))
        first = np.concatenate([[0], np.cumsum(n)])
        place = np.arange(len(doc)) - first[doc]
        needed = n - (percent * n + 99) // 100 + 1
        keep = (place < needed[doc]) & (seen[order] > 1)
        shared = np.split(shingles[order][keep].view(np.int64), np.cumsum(np.bincount(doc[keep], minlength=len(table)))[:-1])
        sums = [np.zeros(len(table), np.uint64) for _ in range(2)]
        for total, hashed in zip(sums, (shingles, words.mix(shingles))):
            np.add.at(total, doc, hashed)
        return pa.table({"doc_id": table["doc_id"], "n": n, "s1": sums[0].view(np.int64), "s2": sums[1].view(np.int64), "rare": pa.array([s.tolist() for s in shared], pa.list_(pa.int64()))})

    frequency = lookup.settle(lookup.ask(blocks, ask_frequency), lambda keys, count, _: lookup.total(keys, count), np.uint32, 6)
    profiles = stored(lookup.ask(blocks, profile, frequency, "doc_id long, n long, s1 long, s2 long, rare array<long>"), "profiles")

    # equal sets are one; the first document stands for all
    same = profiles.where("n > 0 and doc_id is not null").groupBy("n", "s1", "s2").agg(F.min(F.struct("doc_id", "rare")).alias("first"))
    rare = same.select("first.doc_id", F.explode("first.rare").alias("shingle"))
    leaders = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    meetings = connected_components(rare.join(leaders, "shingle").select(F.col("doc_id").alias("a"), "b"))

    tiles = meetings.groupBy("component").agg(F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node", F.lit(1)), F.col("tiles")).cast("int")
    seats = meetings.join(tiles, "component").withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    block = F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("block")
    seats = seats.select(block, F.col("node").alias("doc_id"), "component", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"))

    def fetch_sets(block: int, table: pa.Table, seats: pa.Table) -> pa.Table:
        wanted = seats.select(["doc_id", "component", "x", "y"])
        own = np.unique(wanted["doc_id"].to_numpy())
        table = table.filter(pa.array(np.isin(table["doc_id"].fill_null(-1).to_numpy(), own)))
        table, doc, shingles = _shingle_sets(table, length)
        cuts = np.searchsorted(doc, np.arange(len(table) + 1))
        sets = {d: shingles[a:b].tobytes() for d, a, b in zip(table["doc_id"].to_pylist(), cuts[:-1], cuts[1:])}
        return wanted.append_column("shingles", pa.array([sets.get(d, b"") for d in wanted["doc_id"].to_pylist()], pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        links = link_sets([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    sets = lookup.ask(blocks, fetch_sets, seats, "doc_id long, component long, x int, y int, shingles binary")
    links = sets.groupBy("component", "x", "y").applyInArrow(compare, "a long, b long")
    groups = connected_components(links)

    first = same.select("n", "s1", "s2", F.col("first.doc_id").alias("first"))
    named = first.join(groups, F.col("first") == F.col("node"), "left").select("n", "s1", "s2", F.coalesce("component", "first").alias("component"))
    return profiles.select("doc_id", "n", "s1", "s2").join(named, ["n", "s1", "s2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
