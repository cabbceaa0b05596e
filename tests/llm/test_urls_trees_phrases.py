"""Url verdicts, the conversation tree and phrase mining against plain versions, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from betaframe.llm.collocations import CollocationRules, collocations
from betaframe.llm.conversation_tree import conversation_tree, ordered_turns, with_shared_openings
from betaframe.llm.url_filter import PAGE_RULES, UrlRules, judge_urls, score_names, split_name


def test_phrases_equal_a_count_of_everything(spark):
    rng = random.Random(3)
    words = ["New", "york", "City", "the", "of", "é", "日本", "a-b", "x" * 300] + [f"w{n}" for n in range(12)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    texts = [re.sub("w3", "new york city hall,", re.sub("w5 ", "w5\t \t", re.sub("w7", "of the.\n", t))) for t in texts]
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", None), (None, ""), ("fr", " .,! "), ("en", texts[0])]
    rows += [("en", "same line again and again, " * 200)] * 3
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, words string").repartition(3)

    count, total = defaultdict(Counter), Counter()
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(str.maketrans(upper, upper.lower()))):
            own = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for size in range(1, 5):
                count[lang or "und"].update(tuple(own[at : at + size]) for at in range(len(own) - size + 1))
    expected = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 5}
        covered = {
            p[at : at + size] for p, a in found.items() for size in range(2, len(p)) for at in range(len(p) - size + 1)
            if 100 * a >= 80 * f[p[at : at + size]]
        }
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:40], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    assert len(expected) > 80
    # Groups of 50 positions split nearly every word's subtree by the words after it.
    for size in (300_000, 50):
        got = collocations(docs, CollocationRules(min_count=5, top=40, group_positions=size)).collect()
        assert sorted(tuple(r) for r in got) == sorted(expected)
    assert collocations(docs.limit(0)).count() == 0


def plain_tree(sequences):
    members, children = defaultdict(list), Counter()
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children.update(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * (len(node[-1][1]) if node else 0)
            leaves[node[:depth]] += not children[node]
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(sequences[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), above, len(own), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


def test_tree_equals_all_prefixes(spark):
    rng = random.Random(5)
    sequences = {}
    for conv_id in range(-20, 900):
        length = rng.choice([0, 1, 2, 3, 3, 8])
        sequences[conv_id] = tuple((rng.choice(["user", ""]), rng.choice(["hi", "", "é" * 9, "hi there"])) for _ in range(length))
    for conv_id in range(2000, 3500):  # one conversation in very many copies, over several tasks and pieces
        sequences[conv_id] = (("user", "copy"), ("bot", "me"))
    sequences[4000] = tuple(("user", str(n)) for n in range(120))
    rows = [(c, n, role or None, text or None, "x") for c, turns in sequences.items() for n, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c, turns in sequences.items() if not turns]
    # A conversation needs a row to exist, so the empty ones have one turn without role and text.
    sequences = {c: turns or (("", ""),) for c, turns in sequences.items()}
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(7)
    got = sorted((tuple(r) for r in conversation_tree(ordered_turns(table), len(rows), task_turns=500).collect()), key=repr)
    assert got == plain_tree(sequences)
    assert conversation_tree(ordered_turns(table.limit(0)), 0).count() == 0


def test_openings_come_from_the_base_conversation(spark):
    rows = [(c, n, "user", f"{c}-{n}") for c, length in ((0, 3), (1, 4), (2, 1), (7, 2)) for n in range(length)]
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    base = F.when(F.col("conv_id") == 7, -1).otherwise(0)
    found = with_shared_openings(turns, base, F.lit(2), longest=2).withColumn("n", F.size("turns"))
    digests = {r.conv_id: [t.digest for t in r.turns] for r in turns.collect()}
    expected = {0: digests[0], 1: digests[0][:2] + digests[1][2:], 2: digests[0][:2], 7: []}
    assert {r.conv_id: [t.digest for t in r.turns] for r in found.collect()} == expected


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = {
        "http://a.example.com/en/1": "example.com/en/", "https://WWW.Example.COM/en/x?y": "www.example.com/en/",
        "http://x.www.example.com/en/": "www.example.com/en/", "http://badexample.com/en/1": "com/", "http://example.com/EN/": "com/",
        "http://example.com": None, "http://b.net/es/1#top": "net/es/", "http://b.net/es": None, "ftp://net/fr/?q=://x": "net/fr/",
        "no scheme.com/": None, "": None, None: None, "://com/": "com/",
    }
    pages = spark.createDataFrame([(n, u, "x", 1) for n, u in enumerate([*urls, *urls])], "page_id long, url string, host string, n int")
    words = spark.createDataFrame([], "word string, n long")
    found = judge_urls(pages, PAGE_RULES, words).collect()
    assert len(found) == 2 * len(urls)
    assert {r.page_id: r.rule for r in found if r.page_id < len(urls)} == dict(enumerate(urls.values()))
    verdicts = dict((rule, verdict) for verdict, rule in PAGE_RULES.rules)
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in found)
    assert [(r.host, r.path) for r in found if r.page_id == 1] == [("www.example.com", "/en/x")]
    assert judge_urls(pages.limit(0), PAGE_RULES, words).count() == 0


def test_names_are_cut_into_their_most_probable_words(spark):
    known = {"the": -1.0, "rapist": -9.0, "therapist": -6.0, "pen": -3.0, "is": -2.0, "island": -4.0, "land": -4.5}
    cuts = {"therapist": ["therapist"], "penisland": ["pen", "island"], "zzthe": ["zz", "the"], "zzz": ["zzz"], "": []}
    assert {name: split_name(name, known, -12.0) for name in cuts} == cuts
    counts = spark.createDataFrame([("green", 50), ("house", 80), ("greenhouse", 1)], "word string, n long")
    names = spark.createDataFrame([("greenhouse",), ("q",), ("cheappills",), ("z" * 5000,)], "name string")
    found = {r.name: r for r in score_names(names, counts, UrlRules()).collect()}
    assert found["cheappills"].words == ["cheap", "pills"] and found["cheappills"].evidence > 0
    assert found["q"].words == ["q"] and found["z" * 5000].evidence == 0


# Site names invented for the test: none is among those that teach the classifier.
HELD_OUT = {
    "block": "onlinepoker bestcasinoslots cheapviagrapills freexxxporn adultsexchat livecasinobetting buycheapmeds sexcams spamfarm pornvideos",
    "allow": "cityjournal schoolnews gardenrecipes sciencelibrary historyblog mathclub musicmuseum parkweather localsports bookarchive",
}


@pytest.mark.parametrize("verdict", HELD_OUT)
def test_names_never_seen_are_judged_by_their_words(spark, verdict):
    urls = [(n, f"https://www.{name}.example.org/page/{n}.html") for n, name in enumerate(HELD_OUT[verdict].split())]
    words = spark.createDataFrame([("www", 5), ("page", 5)], "word string, n long")
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), UrlRules(), words).collect()
    assert sum(r.verdict == verdict for r in found) >= 9
