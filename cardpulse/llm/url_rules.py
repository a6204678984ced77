"""Judges URLs by a list of hosts and paths, with a Bloom filter ahead of the exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of the largest filter, which every task gets. A longer list makes more false hits, which the join removes.
MAX_BLOCKS = 1 << 20
_RULES_PER_BLOCK, _BITS = 4, 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty if it is NULL or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks)).cast("int")


def _mask(host: Column, path: Column) -> Column:
    """The bits that a listed URL sets in its block."""
    seed = F.xxhash64(path, host)
    mask = F.lit(0).cast("long")
    for k in range(_BITS):
        bit = F.shiftrightunsigned(seed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """The filter's used blocks: (block, word), a row for each."""
    host, path = F.col("host"), F.col("path")
    return rules.groupBy(_block(host, path, blocks).alias("block")).agg(F.bit_or(_mask(host, path)).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Give each page the verdict of the longest rule that fits its URL, or else ``otherwise``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains if the URL's path starts with the rule's. Of equal
    rules with both verdicts, block wins; a rule with a NULL is ignored.

    Every URL has few canonical forms that a rule could name: each parent domain
    with each path beginning as long as some rule's. Those that pass the Bloom
    filter go to an exact join with the rules; all others never leave their task.

    Takes ``page_id`` and ``url`` of ``pages``; other columns are ignored. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``,
    one row for each input row, repeated ones too. Either table may be empty.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna()
    blocks = min(MAX_BLOCKS, max(1, rules.count() // _RULES_PER_BLOCK))
    lengths = F.array(*(F.lit(r[0]) for r in rules.select(F.length("path")).distinct().collect())).cast("array<int>")

    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    forms = F.flatten(
        F.transform(parents, lambda h: F.transform(fitting, lambda n: F.struct(h.alias("host"), F.substring(F.col("path"), F.lit(1), n).alias("path"))))
    )

    forms = pages.select("host", "path").distinct().select("host", "path", F.explode(forms).alias("form"))
    form = F.col("form.host"), F.col("form.path")
    forms = forms.withColumns({"block": _block(*form, blocks), "mask": _mask(*form)})
    listed = F.broadcast(bloom_filter(rules, blocks))  # MAX_BLOCKS rows at most
    hits = forms.join(listed, "block").where(F.col("word").bitwiseAND(F.col("mask")) == F.col("mask"))
    rule = F.concat("r.host", "r.path")
    best = F.max(F.struct(F.length(rule), F.col("r.verdict") == "block", rule.alias("rule"), F.col("r.verdict").alias("verdict")))
    fits = (F.col("h.form.host") == F.col("r.host")) & (F.col("h.form.path") == F.col("r.path"))
    judged = hits.alias("h").join(rules.alias("r"), fits).groupBy("h.host", "h.path").agg(best.alias("best"))
    return pages.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
