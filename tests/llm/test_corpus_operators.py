"""Each operator against a plain version of its definition, on small rows made up for the tests."""

import hashlib
import struct
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from betaframe.llm.byte_pairs import encode_and_decode
from betaframe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from betaframe.llm.neighbours import NeighbourRules, nearest_neighbours
from betaframe.llm.packing import pack_documents
from betaframe.llm.page_text import extract_pages, main_text
from betaframe.llm.repeated_text import RepeatRules, remove_repeats
from betaframe.llm.repetition import repetition_quality
from betaframe.llm.site_lines import drop_site_lines
from betaframe.llm.small_worlds import GraphRules
from betaframe.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from betaframe.llm.tokens import tokenizer_path
from betaframe.llm.toxicity import drop_toxic, score_toxicity

STORY = "the quick brown fox jumps over the lazy dog and runs away from all of it, then comes back once more to see. "
TEXTS = [
    (1, "a" * 350),
    (2, "x" + "a" * 150 + "y"),
    (3, STORY * 2),
    (4, "zz" + STORY[:105] + "qq  \n\n  \t end of　text <|endoftext|> don't 123 ?!"),
    (5, None),
    (6, ""),
    (7, "é" * 80 + STORY),
    (8, "ab" * 200),
    (8, "ab" * 200),
    (None, "no id, 日本語 \U0001f600 text"),
    (9, " ".join(f"word{n}" for n in range(5000))),
]
# Extra columns whose names the operators use for their own.
SCHEMA = "doc_id long, text string, score double, n_removed string, component_id int, start long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 0.5, "other", 1, 2) for row in TEXTS], SCHEMA)


def rows(df, *names):
    return sorted((tuple(r[name] for name in names) for r in df.collect()), key=repr)


def without_seen_windows(table):
    """(doc_id, bytes, removed bytes, checksum of the rest) of each distinct row, by a set of all windows."""
    seen, expected = set(), {}
    for doc_id, text in sorted(set(table), key=lambda row: row[0] or -1):
        body = (text or "").encode()
        cover = np.zeros(len(body), bool)
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                cover[at : at + 100] = True
            seen.add(body[at : at + 100])
        kept = np.frombuffer(body, np.uint8)[~cover].tobytes()
        expected[doc_id] = (doc_id, len(body), int(cover.sum()), hashlib.sha256(kept).hexdigest())
    return sorted((expected[doc_id] for doc_id, _ in table), key=repr)


def test_repeated_text_matches_all_windows(docs):
    wanted = without_seen_windows(TEXTS)
    many_buckets = RepeatRules(bucket_bytes=sum(len(text or "") for _, text in TEXTS) // 30 + 1)
    for rules in (RepeatRules(), RepeatRules(max_group=0, flush_bytes=100), many_buckets):
        assert rows(remove_repeats(docs, rules), "doc_id", "n_bytes", "n_removed", "kept_sha256") == wanted


def test_lines_repeated_within_one_text_are_found(spark):
    rng = np.random.default_rng(11)
    table = []
    for length, times in ((50, 3), (52, 3), (34, 4), (76, 3), (77, 3), (99, 3)):
        for _ in range(400):
            line, before, after = ("".join(rng.choice(list("abcdefghijklmnop "), n)) for n in (length, 60, 60))
            table.append((len(table), before + line * times + after))
    found = remove_repeats(spark.createDataFrame(table, "doc_id long, text string"))
    assert rows(found, "doc_id", "n_bytes", "n_removed", "kept_sha256") == without_seen_windows(table)


def test_byte_pairs_match_the_library(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    wanted = []
    for doc_id, text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        sums = (hashlib.sha256(part.encode()).hexdigest() for part in (",".join(map(str, ids)), decoded))
        wanted.append((doc_id, len(ids), *sums))
    found = encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"))
    assert rows(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(wanted, key=repr)


def test_token_files_round_trip(spark, docs, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(docs, path, f"{scratch}/tokens")
    tokenizer = Tokenizer.from_file(path)
    ordered = sorted(TEXTS, key=lambda row: (row[0] is not None, row[0] or 0))
    wanted, start = [], 0
    for doc_id, text in ordered:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        wanted.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    found = read_token_files(spark, f"{scratch}/tokens")
    assert rows(found, "doc_id", "start", "n_tokens", "ids_crc32") == sorted(wanted, key=repr)


def test_ranks_of_every_width():
    tokens = np.arange(70_000, dtype="<u4").repeat(2)
    assert (decode_block(*encode_block(tokens), len(tokens)) == tokens).all()


def test_packing_places_every_token_once(docs):
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json")).toPandas()
    total = pieces.drop_duplicates(["doc_id", "doc_tokens"]).doc_tokens.sum() + pieces[pieces.doc_id == 8].doc_tokens.iloc[0]
    assert pieces.length.sum() == total
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert ((sizes & (sizes - 1)) == 0).all() and sizes.max() <= 4096


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(500)]
    texts = []
    for group in range(12):
        base = list(rng.choice(words, 120))
        for copy in range(group):
            texts.append(" ".join([*base[:copy], "new", *base[copy + 1 :]]))
    table = [(n, text) for n, text in enumerate([*texts, None, "", "one two"])]
    bits = []
    for _, text in table:
        own = (text or "").split()
        grams = [" ".join(own[at : at + 4]) for at in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
        bits.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    component = list(range(len(table)))
    for _ in table:
        for a in range(len(table)):
            near = [component[b] for b in range(len(table)) if (bits[a] ^ bits[b]).bit_count() <= 4]
            component[a] = min(near)
    df = spark.createDataFrame(table, "doc_id long, text string")
    wanted = [(n, f"{bits[n]:016x}", component[n]) for n in range(len(table))]
    assert rows(near_duplicates(df), "doc_id", "fingerprint", "component_id") == sorted(wanted, key=repr)
    assert rows(drop_near_duplicates(df), "doc_id") == sorted({(c,) for c in component}, key=repr)


def test_neighbours_reach_recall_and_keep_ties_in_order(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:600] = vectors[100]
    table = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    rules = NeighbourRules(shard_rows=700, block_rows=40, graph=GraphRules(search_beam=80))
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, rules).toPandas()
    hits = 0
    for query in range(0, 1500, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(score, 9)))[:20]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own.score, score[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits / (75 * 20) >= 0.9


def test_repetition_counts_and_verdict(spark):
    clean = " ".join(f"word{n}" for n in range(60))
    table = [(1, clean), (2, "so it goes " * 30), (3, None), (4, clean + "\nsame line\nsame line\n#"), (5, "few words")]
    found = repetition_quality(spark.createDataFrame(table, "doc_id long, text string"))
    assert rows(found, "doc_id", "n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "kept") == [
        (1, 60, 0, 0, 0, True),
        (2, 90, 0, 0, 90, False),
        (3, 0, 0, 0, 0, False),
        (4, 65, 1, 1, 0, True),
        (5, 2, 0, 0, 0, False),
    ]


def test_site_lines_go_where_many_pages_carry_them(spark):
    table = [(n, f"Menu and more\nown text {n}\n", "big") for n in range(40)]
    table += [(100 + n, "copied page\nits content", "big") for n in range(30)]
    table += [(200, "Menu and more\nelsewhere", "small"), (201, None, None)]
    df = spark.createDataFrame(table, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_site_lines(df).collect()}
    assert found[3] == ("own text 3\n", 1) and found[110] == ("copied page\nits content", 0)
    assert found[200] == ("Menu and more\nelsewhere", 0) and found[201] == (None, 0) and len(found) == 72


def test_site_lines_leave_near_copies_whole(spark):
    story = "\n".join(f"Sentence {n} of a story that was printed more than once." for n in range(8))
    table = [(n, f"Menu and more\n{story}\nPrinted on day {n}") for n in range(6)]
    table += [(n, f"Menu and more\nThe page number {n} has a text of its own.\nIn: Sports") for n in range(10, 30)]
    table += [(n, f"Menu and more\nThe page number {n} has a text of its own.") for n in range(30, 90)]
    df = spark.createDataFrame(table, "doc_id long, text string").withColumn("source", F.lit("site"))
    found = {r.doc_id: r.text for r in drop_site_lines(df).collect()}
    assert found[0] == f"{story}\nPrinted on day 0" and found[5] == f"{story}\nPrinted on day 5"
    assert found[10] == "The page number 10 has a text of its own." and len(found) == len(table)


def test_toxicity_on_held_out_documents(spark):
    # The rude words are invented.
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abdelmnorst"), 6)) for _ in range(300)]
    table = []
    for n in range(900):
        text = list(rng.choice(words, 40))
        if n % 5 == 0:
            text[3:5] = [f"zquix{rng.choice(words)}", f"zquix{rng.choice(words)}"]
        table.append((n, " ".join(text), int(n % 5 == 0)))
    df = spark.createDataFrame([*table, (None, None, None)], "doc_id long, text string, toxic int")
    found = score_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic")).toPandas()
    held = found[found.held_out]
    assert len(found) == 901 and len(held) > 200 and ((held.doc_id % 5 == 0) == (held.predicted == 1)).mean() > 0.98
    none = df.select("doc_id", "toxic").where("false")
    assert drop_toxic(df, none).count() == 901


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Site name</header><nav><ul><li><a href=/>Home</a></li></ul></nav>"
        "<div class=cookie-notice>We use cookies on this site, please accept them all.</div>"
        "<article><h1>News &amp; more</h1><p>First <b>bold</b>\n text.<br>Next.<p>Short.</p>"
        "<div class='ad'>Buy this now</div></article><section id=comments><p>I liked this article a lot, thank you!</p>"
        "</section><footer>&copy; us</footer><script>var x = '</p>';</script></body>"
    )
    assert main_text(page) == "News & more\n\nFirst bold text. Next.\n\nShort."
    table = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p" * 2000), (None, "u", "<!-- open")]
    found = extract_pages(spark.createDataFrame(table, "page_id long, url string, html string"))
    assert rows(found, "page_id", "n_chars") == [(1, len(main_text(page))), (2, 0), (3, 0), (4, 0), (None, 0)]


@pytest.mark.parametrize(
    "before",
    [
        "<head><title>t</title><meta charset=utf-8><body>",
        "<head><title>t</title></head><body><svg/>",
        "<body><svg><title/><path d=''/></svg>",
        "<body><div><button></div>",
        "<body><select><option>",
        "<body><object data=x>",
        "<body><object><object>inner</object>outer</object><button>Press</button>",
    ],
)
def test_page_text_goes_on_after_unclosed_elements(before):
    # The markup is broken on purpose.
    article = "<article><p>First text.</p><p>Second text.</p></article><button>Send</button>"
    assert main_text(before + article) == "First text.\n\nSecond text."


@pytest.mark.parametrize(
    "start, end",
    [
        ("<body class='has-sidebar comments-open'><article>", "</article>"),
        ("<body class=sidebar><article>", "</article>"),
        ("<body><article class='post comments-open'>", "</article>"),
        ("<body><form id=page action=/><article>", "</article>"),
        ("<body class=sticky-header><div id=header><main>", "</main>"),
    ],
)
def test_page_text_survives_the_names_of_its_wrappers(start, end):
    text = ["A heading", "The first paragraph has a good number of words in it. " * 4 + "End."]
    text += ["The second one is short."]
    rest = (
        "<nav><a href=/>Home</a></nav><div class='footer-left'>All of this is ours and stays so.</div>"
        "<section id=comments><article class=comment-body>I liked this very much, thank you for it!</article></section>"
    )
    assert main_text(start + "".join(f"<p>{part}</p>" for part in text) + end + rest) == "\n\n".join(text)


def test_a_form_around_a_page_without_an_article_changes_nothing():
    page = "".join(f"<p>Paragraph {n} has a good number of words in it, {'and then some more ' * 5}.</p>" for n in range(3))
    page = f"<div>{page}</div><nav><a href=/>Home</a></nav>"
    assert main_text(f"<form action=/>{page}</form>") == main_text(page) != ""


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (remove_repeats(none), near_duplicates(none), repetition_quality(none), score_toxicity(none, labels)):
        assert found.count() == 0
    assert drop_site_lines(none.withColumn("source", F.lit("s"))).count() == 0
    assert pack_documents(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    write_token_files(none, tokenizer_path("byte_bpe_50k.json"), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).count() == 0
