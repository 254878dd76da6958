"""Judges web pages by lists of hosts and paths."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_RULE = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's host, with A-Z in lower case, and its path; both empty without a ``://``."""
    begin = F.instr(url, "://")
    after = F.coalesce(F.when(begin > 0, F.substring(url, begin + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_pages(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages(url, ...)``.

    ``rules(host, path, verdict)`` lists canonical urls. A rule fits its host and
    all subdomains if the page's path begins with the rule's. The longest one
    wins; of equal ones, the last verdict in alphabetical order. ``rule`` is the
    rule's host and path in one, or null; a page without a rule gets the verdict
    ``otherwise``. Rules with a null are left out. Columns of ``pages`` with these
    names are replaced.

    Each distinct host and path is tried under every form that a rule could have.
    A Bloom filter of the rules, cut into blocks of 64 bits, lets few other forms
    pass; a hash join with the rules removes those. Neither table is assumed to
    be small: Spark sends a table to all tasks only if its size allows it.
    """
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .groupBy(F.concat("host", "path").alias("rule")).agg(F.max("verdict").alias("verdict"), F.first("host").alias("host"), F.first("path").alias("path")))
    facts = listed.agg(F.count("*").alias("n"), F.max(F.size(F.split("host", r"\."))).alias("labels"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    if not facts.n:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})

    blocks = max(1, facts.n * BITS_PER_RULE // 64)
    block = F.pmod(F.xxhash64("rule"), F.lit(blocks)).alias("block")
    spread = F.xxhash64("rule", F.lit(1)).alias("spread")
    mask = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(spread, {s}) & 63 as int))" for s in (0, 6, 12, 18)))
    bloom = listed.select(block, spread).groupBy("block").agg(F.bit_or(mask).alias("bits"))

    labels = F.split("host", r"\.")
    ends = F.array_distinct(F.array(*[F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(k)), k), ".") for k in range(1, facts.labels + 1)]))
    begins = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in sorted(facts.lengths)]))
    forms = (judged.select("host", "path").distinct()
             .select("host", "path", F.explode(ends).alias("end"), begins.alias("begins"))
             .select("host", "path", "end", F.explode("begins").alias("begin"))
             .select("host", "path", F.concat("end", "begin").alias("rule"))
             .select("host", "path", "rule", block, spread))
    possible = forms.join(bloom, "block").where(F.col("bits").bitwiseAND(mask) == mask).select("host", "path", "rule")
    best = (possible.join(listed.select("rule", "verdict"), "rule").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    return (judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))}).drop("best"))
