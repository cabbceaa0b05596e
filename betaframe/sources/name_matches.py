"""Companies meant by capital-structure lines that name no member of their study.

A similarity join on edit distance that misses no pair and compares few: if two
names differ by at most k edits, then of any k + 1 segments of the one at least
one occurs unchanged in the other, near its own place. So names meet only in an
equi-join on such segments, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaframe.functions.text import WHITE_SPACE, strip_ws


def comparable_name(name: Column) -> Column:
    """Lower case, trimmed, with each run of white space as one blank."""
    return F.lower(F.trim(F.regexp_replace(name, f"[{WHITE_SPACE}]+", " ")))


def similar_names(left: DataFrame, right: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """All pairs of names with ``1 - distance / length of the longer >= min_similarity``.

    ``left`` and ``right`` have a column ``name``; the distance counts inserted,
    deleted and replaced characters.

    Returns ``name, match, similarity``, each distinct pair once.
    """
    loose = 1.0 - min_similarity
    left = left.select("name").distinct().filter("name <> ''").withColumn("size", F.length("name"))
    right = right.select(F.col("name").alias("match")).distinct().filter("match <> ''").withColumn("length", F.length("match"))

    # A partner of a name of n characters differs from it in at most n * (1 - s) / s edits.
    edits = F.floor(F.col("length") * (loose / min_similarity) + 1e-9).cast("int")
    # Segment i of a name of n characters starts at floor(i * n / segments).
    def start(i: Column) -> Column:
        return F.floor(i * F.col("length") / (F.col("edits") + 1)).cast("int")

    at = F.col("part")
    right = right.withColumn("edits", edits).withColumn("part", F.explode(F.expr("sequence(0, edits)")))
    segments = right.select("match", "length", "part", F.substring("match", start(at) + 1, start(at + 1) - start(at)).alias("segment"))

    shortest, longest = F.ceil(F.col("size") * min_similarity - 1e-9), F.floor(F.col("size") / min_similarity + 1e-9)
    probes = left.withColumn("length", F.explode(F.sequence(shortest.cast("int"), longest.cast("int")))).join(segments.select("length").distinct(), "length", "left_semi")
    probes = probes.withColumn("edits", edits).withColumn("part", F.explode(F.expr("sequence(0, edits)")))
    # With i segments before it and the rest after, an unchanged segment can only have moved by
    # the edits that those leave, counted from the left end and from the right.
    shift, left_over = F.col("size") - F.col("length"), F.col("edits") - at
    first = F.greatest(F.lit(0), start(at) - at, start(at) + shift - left_over)
    last = F.least(start(at) + at, start(at) + shift + left_over, F.col("size") - (start(at + 1) - start(at)))
    places = F.when(first <= last, F.sequence(first, last))
    probes = probes.withColumn("place", F.explode(places)).select(
        "name", "length", "part", F.substring("name", F.col("place") + 1, start(at + 1) - start(at)).alias("segment")
    )
    pairs = probes.join(segments, ["length", "part", "segment"]).select("name", "match").distinct()
    longer = F.greatest(F.length("name"), F.length("match"))
    similarity = F.lit(1.0) - F.levenshtein("name", "match") / longer
    return pairs.withColumn("similarity", similarity).filter(F.col("similarity") >= min_similarity)


def capital_name_matches(capital_rows: DataFrame, members: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Companies that lines naming no member of their study may mean.

    Names are compared in lower case and with single blanks; companies of all
    studies are offered, and ``in_study`` marks those of the line's own.
    Repeated names are compared once.

    Returns ``row_id, study_id, company, similarity, in_study``.
    """
    own = members.select("study_id", "company").distinct()
    lines = capital_rows.select("row_id", "study_id", strip_ws(F.col("company_text")).alias("company")).filter("company <> ''")
    lines = lines.join(own, ["study_id", "company"], "left_anti").withColumn("name", comparable_name(F.col("company"))).drop("company")
    companies = members.select("company").distinct().withColumn("match", comparable_name(F.col("company")))
    found = similar_names(lines, companies.select(F.col("match").alias("name")), min_similarity)
    return (
        lines.join(found, "name")
        .join(companies, "match")
        .join(own.withColumn("own", F.lit(True)), ["study_id", "company"], "left")
        .select("row_id", "study_id", "company", "similarity", F.coalesce("own", F.lit(False)).alias("in_study"))
    )
