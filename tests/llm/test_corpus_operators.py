"""The corpus operators against slow independent versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import slow
from tickcast.llm import (
    bpe_automaton, byte_vocabulary, decontamination, html_text, jaccard_join, quality, sanitise, token_counts, toxicity, url_rules, warc,
)
from pyspark.sql import functions as F

# Made-up texts: empty, blank, very long, repeated, with line ends, signs, special strings and invented personal data.
TEXTS = [
    None, "", "  \n\t ", "word", "one two three four", "One two THREE four five six seven", "a b c d e " * 4000,
    "don't  stop \n\n now<|endoftext|> and 漢字 é😀 1234 !!", "x" * 5000, "same line\nsame line\nsame  line\n",
    "mail ann.lee@example.com or 10.0.0.1, 999.1.1.1, card 4111 1111 1111 1111, phone +1 (202) 555-0175", "9" * 3000,
]
DOCUMENTS = [(i, text, "extra") for i, text in enumerate([*TEXTS, *TEXTS[5:8]])]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(DOCUMENTS, "doc_id long, text string, key string")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_vocabulary.load_vocabulary(byte_vocabulary.default_vocabulary_path())


def test_tokens_match_the_library_and_round_trip(documents, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_vocabulary.DEFAULT_FILE))
    encoded = token_counts.count_tokens(bpe_automaton.encode_documents(documents, vocabulary), vocabulary)
    for row in bpe_automaton.decode_documents(encoded, vocabulary).collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == expected and row["n_tokens"] == len(expected)
        assert row["decoded"] == (row["text"] or "") and row["key"] == "extra"


def test_near_duplicates_match_all_pairs(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:n]) for n in (6, 7, 9, 12, 40, 45, 200, 230, 400)]
    texts += [" ".join(words[:300]).replace(f"w{k} ", "changed ") for k in range(5, 290, 19)]
    rows = [*DOCUMENTS, *((100 + i, text, "extra") for i, text in enumerate(texts))]
    found = jaccard_join.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert sorted(map(tuple, found.collect())) == slow.near_duplicate_groups([(i, text) for i, text, _ in rows])


def test_near_duplicates_around_the_threshold_match_all_pairs(spark, monkeypatch):
    # Copies of one text with one to seven changed words: some pairs are just similar enough, others just not.
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    pick, rows = random.Random(7), []
    for i in range(150):
        words = [f"w{k}" for k in range(150)]
        for place in pick.sample(range(150), pick.randint(1, 7)):
            words[place] = f"changed{i}"
        rows.append((i, " ".join(words)))
    found = jaccard_join.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = slow.near_duplicate_groups(rows)
    assert len({group for *_, group in groups}) > 1
    assert sorted(map(tuple, found.collect())) == groups


def test_sketches_compared_in_blocks_lose_no_similar_pair():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 1 << 63, 90, dtype=np.uint64)
    sets = [np.unique(np.append(pick.choice(base, n, replace=False), pick.integers(0, 1 << 63, 6, dtype=np.uint64)))
            for n in pick.integers(40, 90, 80)]
    sketches = jaccard_join.parity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    block = pa.table({"node": np.arange(80), "component": np.arange(80) % 3, "size": [*map(len, sets)], "sketch": sketches})
    found = set(map(tuple, jaccard_join.close_across(block, block.slice(0, 60)).tolist()))
    similar = {(a, b) for b in range(80) for a in range(b) if a < 60 and a % 3 != b % 3
               and 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b]))}
    assert similar and similar <= found


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_join.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_base_spans_match_the_patterns(documents):
    found = documents.select("text", sanitise.list_spans(sanitise.base_spans(F.coalesce("text", F.lit("")))).alias("spans"))
    for row in found.collect():
        assert row["spans"] == slow.personal_data(row["text"] or "")


def test_words_that_reveal_an_entity_are_found_everywhere(spark):
    # Made-up address and nickname: the nickname stands nowhere but beside the address, or alone in one more text.
    beside = [(i, f"letter{i} from bluebird zz@example.com about topic{i} the end") for i in range(12)]
    others = [(100 + i, f"the end of another letter from someone about topic{i}") for i in range(40)]
    rows = spark.createDataFrame([*beside, *others, (999, "bluebird was here"), (1000, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in sanitise.find_personal_data(rows)
             .withColumn("clean", sanitise.sanitise_text(F.col("text"), F.col("spans"))).collect()}
    assert found[999]["clean"] == "[TERM] was here"
    assert found[3]["clean"] == "letter3 from [TERM] [EMAIL] about topic3 the end"
    assert found[100]["clean"] == others[0][1] and found[1000]["clean"] is None


def test_quality_counts_match(spark, documents):
    trusted = spark.createDataFrame([(5,), (6,), (None,)], "doc_id long")
    for row in quality.apply_quality_rules(documents, trusted).collect():
        expected = slow.quality_counts(dict((i, t) for i, t, _ in DOCUMENTS)[row["doc_id"]] or "")
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert not (row["base_failed"] and row["kept"])


def test_toxicity_on_held_out_documents(spark, sf_mid):
    scored = toxicity.score_document_toxicity(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held_out = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert sum(r["predicted"] == r["toxic"] for r in held_out) >= 0.95 * len(held_out)
    assert not any(r["predicted"] and not r["toxic"] for r in held_out)


def test_rare_toxic_words_share_the_counts_of_words_that_begin_like_them(spark):
    # Made-up words: every toxic text has its own form of one insult; ordinary words often begin with the same letter.
    pick = random.Random(5)
    plain = lambda i: " ".join(f"{pick.choice('aeioug')}{pick.choice('bcdfg')}{pick.choice('aeiou')}{pick.choice('lmnr')}{pick.choice('xyz')}" for _ in range(12))
    ending = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(3))
    rows = [(f"{plain(i)} gromblé{ending(i)} {plain(i)}" if i % 5 == 0 else plain(i), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(i, f"{plain(i)} gromblé{ending(i)}" if i % 2 else plain(i)) for i in range(5000, 5040)]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored)


def test_toxicity_without_labels_or_text(spark, documents):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(documents, model).collect())


def test_passages_with_a_few_edits_are_found(spark):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix potions at dawn."
    edited = passage.replace("quick", "quikc").replace("dawn", "dwn")
    rows = [(1, f"before {passage} after"), (2, f"é {edited.upper()}"), (3, passage[:40]), (4, None), (5, ""), (6, passage[::-1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_passages(documents, benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    assert [r["doc_id"] for r in decontamination.drop_contaminated(documents, benchmark).orderBy("doc_id").collect()] == [3, 4, 5, 6]


def test_a_document_that_begins_with_an_edited_passage_is_found(spark):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix potions at dawn."
    rows = [(at, passage[:at] + passage[at + 1:]) for at in range(len(passage))]
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["edits"]) for r in found) == [(at, 1) for at in range(len(passage))]
    assert all(r["start"] <= 1 and r["end"] >= len(passage) - 2 for r in found)


def test_page_text_leaves_out_everything_around_the_article(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; more</h1>"
            "<p>First<b> part\n</b> one<p>Second<script>var x='</p>';</script><form>Name</form></article>"
            "<div class='comments'><p>A long reader comment that is longer than the article itself.</p></div><footer>Foot</footer>")
    rows = spark.createDataFrame([(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", "")], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_main_text(rows).collect()}
    assert texts == {1: "Head & more\nFirst part one\nSecond", 2: "", 3: ""}


@pytest.mark.parametrize("tag", ["article", "main", "div class='post'"])
def test_page_text_keeps_the_introduction_of_an_article_with_sections(spark, tag):
    section = "<section><h2>Part</h2><p>" + "Much longer text of a section. " * 9 + "</p></section>"
    page = f"<body><nav>Menu</nav><{tag}><h1>Head</h1><p>Introduction.</p>{section * 2}<p>End.</p></{tag.split()[0]}><footer>Foot</footer>"
    rows = spark.createDataFrame([(1, "http://a.example/x", page)], "page_id long, url string, html string")
    lines = html_text.extract_main_text(rows).first()["text"].split("\n")
    assert lines[:3] == ["Head", "Introduction.", "Part"] and lines[-1] == "End." and len(lines) == 7


RUNNING = "<p>" + "Some running text. " * 20 + "</p>"
COMMENTS = "<div class='comments'>" + "<article><h1>Re</h1><p>A reader's opinion, longer than all the rest.</p></article>" * 30 + "</div>"


@pytest.mark.parametrize("page, first, last", [
    (f"<body><div class='has-sidebar'><article><h1>Head</h1>{RUNNING}</article><div class='sidebar'>Side</div></div>", "Head", None),
    (f"<body><form id='page'><div class='post'><h1>Head</h1>{RUNNING}</div><footer>Foot</footer></form>", "Head", None),
    (f"<body><article><h1>Head</h1>{RUNNING}<section class='related-work'><h2>Related work</h2><p>Others.</p></section>"
     "<section id='search-trees'><h2>Search trees</h2><p>Trees.</p></section>"
     "<div class='related-posts'><h3>Related posts</h3><a href='/x'>One more post with a long title</a></div></article>", "Head", "Trees."),
    (f"<body><article><h1>Head</h1>{RUNNING}</article>{COMMENTS}", "Head", None),
    ("Only text <b>without</b> a container<div></div>", "Only text without a container", "Only text without a container"),
])
def test_names_of_containers_do_not_hide_an_article(page, first, last):
    lines = html_text.main_text(page, None).split("\n")
    assert (lines[0], lines[-1]) == (first, last or ("Some running text. " * 20).strip())


def test_many_unclosed_tags_keep_all_text():
    page = "<div class='a'>x" * 100_000 + "</section>" * 100_000
    assert html_text.main_text(page, html_text.vote_of("<div class='a'>x")[0]).count("x") == 100_000


def test_pages_with_clashing_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([("http://a.example/", "<p>One", "old", "h", 1)], "url string, html string, text string, host string, votes int")
    assert html_text.extract_main_text(rows).select("text", "host", "votes").collect() == [("One", "h", 1)]
    assert html_text.extract_main_text(rows.limit(0)).count() == 0


def test_archive_gives_every_payload_back(spark, scratch):
    large, rows = b"<p>" + b"x" * 2000, []
    rows = [(1, "http://a/", large), (2, "http://b/", large), (3, None, None), (4, "http://c/\r\nX: y", b"small"), (5, "u", b"small"), (None, "u", large)]
    warc.write_archive(spark.createDataFrame(rows, "capture_id long, uri string, payload binary"), f"{scratch}/archive")
    records = warc.read_records(spark, f"{scratch}/archive").collect()
    assert sorted((r["capture_id"] or 0, bytes(r["payload"])) for r in records) == sorted((i or 0, p or b"") for i, _, p in rows)
    assert {r["capture_id"]: (r["record_type"], r["refers_to"]) for r in records}[1] == ("revisit", 2)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    warc.write_warc_files(warc.read_records(spark, f"{scratch}/archive"), f"{scratch}/files")
    content = b"".join(open(f"{scratch}/files/{f}", "rb").read() for f in sorted(os.listdir(f"{scratch}/files")) if f.startswith("part-"))
    assert slow.warc_payload_sizes(content) == sorted([0, 0, 5, 5, len(large), len(large)])


@pytest.mark.parametrize("job, sql", [(url_rules.judge_page_urls, url_rules.JUDGE_PAGE_URLS_SQL), (warc.archive_pages, warc.ARCHIVE_PAGES_SQL)])
def test_page_jobs_match_sql(spark, odd_root, job, sql):
    import duckdb
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS SELECT * FROM '{odd_root}/pages.parquet'")
    expected = connection.sql(sql)
    found = job(spark, odd_root).select(*expected.columns)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected.fetchall()))


def test_documents_hash_like_their_ids(documents, vocabulary):
    row = bpe_automaton.encode_documents(documents.where("doc_id = 5"), vocabulary).select(
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("digest"), "ids").first()
    assert row["digest"] == hashlib.sha256(",".join(map(str, row["ids"])).encode()).hexdigest()
