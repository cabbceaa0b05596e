"""Which pages to crawl or keep, judged by their urls alone.

Listed rules come first. All other urls are scored by a naive Bayes classifier
on the words of host and path. Host names run words together, so they are split
first: of all ways to cut a name the most probable one counts, with word
probabilities taken from the texts of the pages (a unigram Viterbi search).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.llm.tables import read_table
from betaframe.plans.session import checkpoint_root

# Names of sites to block and to allow, written as words; they teach the classifier.
BLOCKED_NAMES = """
adult videos; adult movies; adult dating; adult chat; x rated; free porn; porn tube; xxx videos; sex chat; hot sex;
live sex cams; escort girls; nude girls; online casino; casino bonus; poker casino; free slots; slot bonus; sports betting; betting odds; lucky jackpot;
cheap pills; diet pills; buy pills online; cheap viagra; buy viagra; online pharmacy; cheap pharmacy; cheap meds;
cheap replica watches; replica bags; payday loans; fast cash loans; easy cash; get rich quick; free money; spam links;
spam bot; link farm; content farm; click farm; spam mail; buy followers; buy backlinks; cracked software; warez download;
keygen crack; free torrent download; miracle weight loss; win prizes; free prizes; crypto giveaway
"""
ALLOWED_NAMES = """
daily news; city news; world news today; local weather; city library; public library; state university; science journal;
research institute; history museum; art museum; primary school; high school; music school; garden blog; travel blog;
food blog; family recipes; kitchen recipes; book reviews; film reviews; sports club; football club; chess club;
city council; health service; children hospital; medical journal; software docs; developer forum; open source project;
data science blog; math lessons; language lessons; country life; farm shop; organic farm; bird watching; photo archive;
community radio; national park; train times; city maps; small business; law review; economics paper; adult education;
free software; online encyclopedia; family history; home repair; dog training
"""


@dataclass(frozen=True)
class UrlRules:
    """A rule is ``(verdict, host and path)``, such as ``("block", "example.com/en/")``.

    ``blocked_share`` is how common unwanted sites are thought to be. Word
    spans of up to ``longest_word`` letters are looked up; longer ones are unknown words.
    """

    rules: tuple[tuple[str, str], ...] = ()
    blocked_names: str = BLOCKED_NAMES
    allowed_names: str = ALLOWED_NAMES
    blocked_share: float = 0.2
    longest_word: int = 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does.

    A rule fits its host and all subdomains, where the path starts with its own.
    """
    if not rules:
        return F.lit(None).cast("struct<verdict: string, rule: string>")
    listed = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, start = rule.partition("/")
        parts = {"verdict": verdict, "rule": rule, "site": site, "start": slash + start}
        listed.append(F.struct(*[F.lit(value).alias(name) for name, value in parts.items()]))
    fits = F.filter(
        F.array(*listed), lambda r: ((host == r.site) | host.endswith(F.concat(F.lit("."), r.site))) & path.startswith(r.start)
    )
    first = F.try_element_at(fits, F.lit(1))
    return F.when(first.isNotNull(), F.struct(first.verdict.alias("verdict"), first.rule.alias("rule")))


def letter_runs(text: Column) -> Column:
    """Lower-case runs of letters, in order."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != "")


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``html``, mark-up left out."""
    words = texts.select(F.explode(letter_runs(F.regexp_replace("html", "<[^>]*>", " "))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, known: dict[str, float], unknown: float) -> list[str]:
    """The most probable cut of ``name`` into words.

    ``known`` holds log-probabilities; an unknown stretch costs ``unknown``
    for each letter. Of equally probable cuts the one with the longest last word counts.
    """
    longest = max(map(len, known), default=1)
    best, word_start = [0.0], [0]
    for end in range(1, len(name) + 1):
        # One more letter of an unknown stretch, or a known word that ends here.
        best.append(best[end - 1] + unknown)
        word_start.append(end - 1)
        for start in range(max(0, end - longest), end):
            chance = known.get(name[start:end])
            if chance is not None and best[start] + chance > best[end]:
                best[end], word_start[end] = best[start] + chance, start
    cuts, end = [], len(name)
    while end:
        cuts.append((word_start[end], end))
        end = word_start[end]
    words: list[str] = []
    loose = False
    for start, end in reversed(cuts):
        is_known = name[start:end] in known
        if words and loose and not is_known:
            words[-1] += name[start:end]
        else:
            words.append(name[start:end])
        loose = not is_known
    return words


def word_evidence(rules: UrlRules) -> dict[str, float]:
    """Log-odds of each word of the example names for a blocked site, with one added to every count."""
    blocked, allowed = (Counter(re.findall(r"\w+", names)) for names in (rules.blocked_names, rules.allowed_names))
    words = blocked.keys() | allowed.keys()
    sizes = blocked.total() + len(words), allowed.total() + len(words)
    return {word: math.log((blocked[word] + 1) / sizes[0]) - math.log((allowed[word] + 1) / sizes[1]) for word in words}


def score_names(names: DataFrame, words: DataFrame, rules: UrlRules) -> DataFrame:
    """(name, words, evidence) of each distinct ``name``, cut with the word counts ``words`` (word, n).

    The spans of the names meet the counts in a join, so a vocabulary of any
    size serves; each name then needs only the few words found in it. Words of
    the example names count as seen at least once.
    """
    evidence = word_evidence(rules)
    spark = names.sparkSession
    taught = spark.createDataFrame([(word, 1) for word in sorted(evidence)], "word string, n long")
    checkpoint_root(spark)
    counts = words.unionByName(taught).groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 1
    starts = names.select("name", F.explode(F.expr("sequence(1, length(name))")).alias("start"))
    lengths = F.explode(F.sequence(F.lit(2), F.least(F.lit(rules.longest_word), F.length("name") - F.col("start") + 1)))
    spans = starts.where(F.col("start") < F.length("name")).select("name", "start", lengths.alias("size"))
    spans = spans.select("name", F.expr("substring(name, start, size)").alias("word")).distinct()
    found = spans.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("found"))
    # Less probable than any word seen once, and more so with each letter.
    unknown = -math.log(total) - 2.0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, scores = [], []
            for name, seen in zip(batch.column("name").to_pylist(), batch.column("found").to_pylist()):
                known = {item["word"]: math.log(item["n"] / total) for item in seen or ()}
                parts.append(split_name(name, known, unknown))
                scores.append(sum(evidence.get(word, 0.0) for word in parts[-1]))
            columns = [batch.column("name"), pa.array(parts, pa.list_(pa.string())), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["name", "words", "evidence"])

    return names.join(found, "name", "left").mapInArrow(cut, "name string, words array<string>, evidence double")


def judge_urls(pages: DataFrame, rules: UrlRules, words: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row of ``pages`` (page_id, url).

    ``words`` (word, n) are the counts that cut names; see ``count_words``.
    ``score`` is the probability of a blocked site, and null where a rule
    decides. Words the example names do not hold say nothing. A null url, or
    one without ``://``, has an empty host and path and is allowed unless a
    rule says otherwise. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules.rules))
    ruled = urls.where("match is not null").select("page_id", "host", "path", "match.rule", "match.verdict")

    # Most urls share their sites' names, so each set of names is scored once.
    rest = urls.where("match is null").withColumn("names", letter_runs(F.concat("host", F.lit("/"), "path")))
    sets = rest.select("names").distinct()
    names = sets.select(F.explode("names").alias("name")).distinct()
    telling = score_names(names, words, rules).where("evidence <> 0")
    scored = sets.select("names", F.explode("names").alias("name")).join(telling, "name")
    scored = scored.groupBy("names").agg(F.sum("evidence").alias("evidence"))

    prior = math.log(rules.blocked_share / (1 - rules.blocked_share))
    score = 1 / (1 + F.exp(-(F.coalesce("evidence", F.lit(0.0)) + prior)))
    judged = rest.join(scored, "names", "left").select(
        "page_id",
        "host",
        "path",
        F.lit(None).cast("string").alias("rule"),
        F.when(score > 0.5, "block").otherwise("allow").alias("verdict"),
        score.alias("score"),
    )
    return judged.unionByName(ruled.withColumn("score", F.lit(None).cast("double")))


# The policy for the pages table: English pages of example.com and French and Spanish ones under .net are not wanted.
PAGE_RULES = UrlRules(
    rules=(
        ("allow", "com/"),
        ("block", "example.com/en/"),
        ("allow", "www.example.com/en/"),
        ("block", "net/es/"),
        ("block", "net/fr/"),
    )
)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by the page rules, and by its words where none fits."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, PAGE_RULES, count_words(pages))
