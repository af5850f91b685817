"""Sequence packing, periodic runs and conversation repair against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import slow
from tickcast.llm import byte_vocabulary, conversation_repair, periodic_runs, sequence_packing

# Made-up texts: null, empty, blank, special strings, long, repeated, and rows with equal ids.
TEXTS = [(0, None), (1, ""), (2, " \n "), (3, "a b c " * 1500), (4, "x<|endoftext|>y 漢字"), (5, "so " * 2047), (6, "word " * 700),
         (6, "word " * 700), (7, "one two three"), (None, "no id")]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_vocabulary.load_vocabulary(byte_vocabulary.default_vocabulary_path())


def test_packed_sequences_hold_every_token_once(spark, vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_vocabulary.DEFAULT_FILE))
    documents = spark.createDataFrame([(i, text, 1) for i, text in TEXTS], "doc_id long, text string, length int")
    packed = sequence_packing.pack_documents(documents, vocabulary)
    rows = packed.collect()
    pieces = sorted((row["doc_id"] or -1, row["piece"], row["ids"]) for row in rows)
    expected = []
    for key, text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        expected += [(-1 if key is None else key or -1, n, ids[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert pieces == sorted(expected)
    assert all(row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes()) for row in rows)
    sequences = {row["sequence_id"]: row for row in sequence_packing.join_sequences(packed).collect()}
    assert max(len(row["ids"]) for row in sequences.values()) <= 2048
    for row in rows:
        assert sequences[row["sequence_id"]]["ids"][row["offset"]: row["offset"] + row["length"]] == row["ids"]
    assert sum(len(row["ids"]) for row in sequences.values()) == sum(row["length"] for row in rows)


@pytest.mark.parametrize("low, high, pieces", [(1, 2049, 3000), (500, 1200, 3000), (300, 301, 5000), (2048, 2049, 7), (1, 30, 40)])
def test_plans_place_all_pieces_and_waste_little(low, high, pieces):
    counts = np.bincount(np.random.default_rng(5).integers(low, high, pieces), minlength=2049)
    plan = sequence_packing.plan_sequences(counts, 2048)
    placed = np.zeros_like(counts)
    for alike, held in plan:
        assert alike > 0 and sum(length * times for length, times in held) <= 2048
        for length, times in held:
            placed[length] += alike * times
    assert (placed == counts).all()
    fewest = -(-int(counts @ np.arange(2049)) // 2048) if high != 301 else -(-pieces // 6)
    assert sum(alike for alike, _ in plan) <= 1.02 * fewest + 1


def test_pieces_of_a_frequent_length_are_numbered_across_groups(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GROUP_ROWS", 7)
    rows = sequence_packing.place_pieces(spark.range(1000).selectExpr("id % 400 as id", "if(id < 900, 3L, 5L) as length"), 10).collect()
    taken = [(row["sequence_id"], row["offset"] + k) for row in rows for k in range(row["length"])]
    assert len(rows) == 1000 and len(set(taken)) == len(taken) and max(place for _, place in taken) < 10
    with pytest.raises(ValueError):
        sequence_packing.place_pieces(spark.sql("select 11L as length"), 10)


def test_no_documents_need_no_sequences(spark, vocabulary):
    assert sequence_packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_runs_match_trying_every_period(spark):
    pick, rows = random.Random(3), [(0, None), (1, ""), (2, " \t\n"), (3, "a " * 23), (4, "a " * 24), (5, "a\x0bb\n" * 5000)]
    for number in range(10, 260):
        letters, words = pick.choice((1, 2, 3, 20)), []
        while len(words) < pick.choice((5, 40, 150)):
            unit = [chr(97 + pick.randrange(letters)) for _ in range(pick.randint(1, 12))]
            words += unit * pick.choice((1, 2, 5, 9)) + unit[: pick.randint(0, len(unit))]
        rows.append((number, pick.choice(("  ", " ", "\n")).join(words)))
    documents = spark.createDataFrame([(i, t, "x") for i, t in [*rows, rows[-1]]], "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(documents).collect()
    texts, some = dict(rows), 0
    assert len(found) == len(rows) + 1
    for row in found:
        words = slow.WORD.findall(texts[row["doc_id"]] or "")
        expected = slow.runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(run) for run in row["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in dropped)
        some += len(expected)
    assert some > 100


def test_the_reported_run_has_most_periods(spark):
    text = " ".join("ab" * 15 + "xyz" + "cd" * 15 + "q" + "efg" * 9)
    row, plain = periodic_runs.report_runs(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).collect()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 0, 30, 2, 15000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,30,2\n33,30,2\n64,27,3\n").hexdigest()
    assert plain["n_runs"] == 0 and plain["start"] is None and plain["runs_sha256"] == hashlib.sha256(b"").hexdigest()


# Made-up chat turns with odd roles and texts.
ROLES = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
SAID = ["Yes.", "Yes.", "No", "Why? ", "", " \n", "Go!", None]


def test_repairs_match_searching_all_edits(spark):
    pick, conversations = random.Random(2), {}
    for key in [None, *range(300)]:
        conversations[key] = [(n, pick.choice(ROLES), pick.choice(SAID)) for n in sorted(pick.sample(range(30), pick.randint(1, 9)))]
    conversations[7] = [(None, "user", "Hi."), *conversations[7]]
    rows = [(key, *turn, "x") for key, turns in conversations.items() for turn in turns]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    plans = conversation_repair.plan_repairs(frame)
    results = {row["conv_id"]: [] for row in plans.collect()}
    for row in conversation_repair.repair_turns(frame, plans).collect():
        results[row["conv_id"]].append((row["role"], row["text"]))
    reports = conversation_repair.report_repairs(frame).collect()
    assert {row["conv_id"] for row in reports} == set(conversations) and len(reports) == len(conversations)
    for row in reports:
        turns = [(role if role is not None else " ", text if text is not None else " ") for _, role, text in conversations[row["conv_id"]]]
        faults = [slow.fault_of(turn, turns[:i]) for i, turn in enumerate(turns)]
        cost, edits, repaired = slow.repair([(*turn, fault) for turn, fault in zip(turns, faults)])
        numbers = [n for n, _, _ in conversations[row["conv_id"]] if n is not None]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert (row["cost"], row["audit"], results[row["conv_id"]]) == (cost, edits, repaired)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == numbers[-1] - numbers[0] + 1 - len(numbers)
        assert row["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_long_and_missing_conversations(spark):
    turns = spark.range(60_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = conversation_repair.report_repairs(turns).first()
    assert row["cost"] == 0 and row["audit"] == "K" * 60_000
    assert conversation_repair.report_repairs(turns.limit(0)).count() == 0
