"""Removal of boilerplate lines by how much of a site carries them.

For every site, the share of its pages that contain a line tells boilerplate
from content. Pages with the same text count once, so a page delivered many
times does not turn its own content into boilerplate. Near copies share most of
their text, too: lines that only part of a site carries stay on a page that
consists mostly of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.functions.joins import MAX_BROADCAST_ROWS, broadcast_bounded
from betaframe.llm.tables import read_table
from betaframe.plans.session import checkpoint_root


@dataclass(frozen=True)
class LineRules:
    """A line is boilerplate on more than ``max_share`` of a site's pages and at least ``min_pages`` pages.

    Up to a share of ``site_wide`` it may also be content of near copies. Such lines stay on pages where they are more
    than half of the characters that no site-wide line has.
    """

    max_share: float = 0.05
    min_pages: int = 5
    site_wide: float = 0.5


def _line_key(line: Column) -> Column:
    """128 bits that stand for a line without the white space around it."""
    line = F.trim(F.regexp_replace(line, r"[\t\r]+", " "))
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """(site, everywhere, partly): the keys of each site's boilerplate lines, site-wide ones and others.

    A site's list is bounded by its lines per page over ``max_share``, however
    many pages it has. Counts are summed in the map tasks before the shuffle,
    so a very large site is no burden to one task.
    """
    pages = docs.select(F.col("source").alias("site"), F.xxhash64("text").alias("page"), "text")
    worded = F.filter(_lines(F.col("text")), lambda line: F.trim(line) != "")
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(worded, _line_key))).alias("line"))
    carried = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("carriers"))
    totals = pages.groupBy("site", "page").agg(F.lit(1).alias("one")).groupBy("site").agg(F.count("*").alias("pages"))
    totals = totals.toDF("of", "pages").checkpoint()
    totals = broadcast_bounded(totals, totals.count())
    often = carried.where(F.col("carriers") >= rules.min_pages)
    found = often.join(totals, F.col("site").eqNullSafe(F.col("of")))
    found = found.where(F.col("carriers") > rules.max_share * F.col("pages"))
    everywhere = F.col("carriers") > rules.site_wide * F.col("pages")
    lists = [F.collect_list(F.when(own, F.col("line"))) for own in (everywhere, ~everywhere)]
    return found.groupBy("site").agg(lists[0].alias("everywhere"), lists[1].alias("partly"))


def drop_site_lines(docs: DataFrame, rules: LineRules | None = None) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, ``n_chars`` set anew and ``n_dropped`` added.

    ``source`` names the site; rows without one form a site of their own. Blank
    lines are always kept, and a null text stays null. Every row stays, also
    one left without text. Other columns pass through; one named ``n_dropped`` is
    replaced.
    """
    rules = rules or LineRules()
    checkpoint_root(docs.sparkSession)
    sites = boilerplate_lines(docs, rules).toDF("__site", "__everywhere", "__partly").checkpoint()
    size = sites.agg(F.sum(F.size("__everywhere") + F.size("__partly"))).first()[0] or 0
    sites = broadcast_bounded(sites, size, MAX_BROADCAST_ROWS)
    joined = docs.join(sites, F.col("source").eqNullSafe(F.col("__site")), "left")

    lines = _lines(F.col("text"))

    def without(lines: Column, dropped: str) -> Column:
        return F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(dropped, _line_key(line)))

    def characters(lines: str) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(F.trim(line)))

    joined = joined.withColumn("__own", without(lines, "__everywhere")).withColumn("__rest", without(F.col("__own"), "__partly"))
    stays = F.when(2 * characters("__rest") < characters("__own"), F.col("__own")).otherwise(F.col("__rest"))
    stays = F.when(F.col("__site").isNull() & F.col("__everywhere").isNull(), lines).otherwise(stays)
    n_dropped = F.when(F.col("text").isNotNull(), F.size(lines) - F.size("__stays")).otherwise(0)
    changed = joined.withColumn("__stays", stays).withColumn("__n_dropped", n_dropped)
    text = F.array_join("__stays", "\n")
    new = {"text": text, "n_chars": F.length(text).cast("long"), "n_dropped": F.col("__n_dropped")}
    names = docs.columns + [name for name in new if name not in {own.lower() for own in docs.columns}]
    by_name = {name: new[name.lower()].alias(name) for name in names if name.lower() in new}
    return changed.select(*[by_name.get(name, F.col(f"`{name}`")) for name in names])


def document_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that much of its source repeats."""
    return drop_site_lines(read_table(spark, tables_dir, "documents"))
