"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The ways to edit a conversation are the paths through a lattice of (turns passed,
role written last) with integer costs. An auction finds the shortest ones: a path grows from its
first node along the arc with the lowest price beyond it, and shrinks from a node that is priced too
low, raising that price. Converged prices are the costs still ahead, so the arcs whose price
difference equals their cost are those of cheapest paths, and following the first letter
among them gives the first of all cheapest edit lists.

Nodes are auctioned from the last turn back, so each path ends at the next turn's final prices. The
solver reads a few bytes per turn; texts pass by once, in order, after the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import run_folder

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for a turn that stays although its text breaks off
FAULTY, OTHER = "", "?"  # stand for the initial of a turn that must go, and for roles that fit nowhere
ROWS_AT_ONCE = 1000

# What was written last: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
LEGAL_PAIRS = ("su", "ua", "au")
Turn = tuple[str, bool]  # the role's initial, or FAULTY, and whether the text breaks off
Prices = tuple[int, int, int, int]
AT_END: Prices = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


@cache
def arcs(turn: Turn, state: int) -> list[tuple[str, int, int, bool]]:
    """The edits possible before or at ``turn``, by letter: (letter, cost, state after it, whether it passes the turn)."""
    initial, truncated = turn
    extra, following = TRUNCATED_COST * truncated, NEXT[state]
    found = [(DELETE, COSTS[DELETE], state, True), (INSERT, COSTS[INSERT], following, False)]
    if initial != FAULTY:
        if initial == INITIALS[following]:
            found.append((KEEP, COSTS[KEEP] + extra, following, True))
        elif state == NOTHING and initial == INITIALS[SYSTEM]:
            found.append((KEEP, COSTS[KEEP] + extra, SYSTEM, True))
        found.append((REROLE, COSTS[REROLE] + extra, following, True))
    return found


@cache
def auction(turn: Turn, ahead: Prices) -> Prices:
    """Final prices of the four nodes before ``turn``, given those after it."""
    prices, final = [min(ahead)] * 4, set()  # no arc is cheaper than its price difference at the start
    for origin in range(4):
        path = [origin]
        while path[-1] not in final:
            state = path[-1]
            best, after, passes = min((cost + (ahead if over else prices)[to], to, over) for _, cost, to, over in arcs(turn, state))
            if prices[state] < best:
                prices[state] = best
                if len(path) > 1:
                    path.pop()
            elif passes:
                break
            else:
                path.append(after)
        final.update(path)
    return tuple(prices)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The lowest cost of a repair, and of all edit lists with that cost the first in alphabetical order."""
    # Prices are kept less their minimum, so that equal surroundings are auctioned once.
    prices, base = [AT_END], [0]
    for turn in reversed(turns):
        found = auction(turn, prices[-1])
        prices.append(tuple(price - min(found) for price in found))
        base.append(base[-1] + min(found))
    prices.reverse(), base.reverse()
    letters, state, place = [], NOTHING, 0
    while place < len(turns):
        ahead = base[place] + prices[place][state]
        letter, _, state, passes = next(arc for arc in arcs(turns[place], state) if ahead == arc[1] + (
            base[place + arc[3]] + prices[place + arc[3]][arc[2]]))
        letters.append(letter)
        place += passes
    letters.append(INSERT * (AT_END[state] // COSTS[INSERT]))
    return base[0] + prices[0][NOTHING], "".join(letters)


def read_turns(conversations: DataFrame, key: str) -> DataFrame:
    """Turns with nulls in ``role`` and ``text`` as one blank, and a digest that tells equal turns of a conversation."""
    filled = conversations.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"),
                                  *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def plan_repairs(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation of (key, turn, role, text): its faults, and its cheapest edits.

    Turns are taken by number, nulls first, and those with one number in a fixed order. A turn counts
    for its first fault: ``blank`` (no visible character), ``duplicate`` (role and text of an earlier
    turn) or ``truncated`` (no sentence end). ``gaps`` are missing numbers between the first and the last,
    ``illegal`` neighbouring roles that may not follow each other, ``cost`` and ``audit`` the edits. A null
    key is a conversation too; other columns are dropped. No text is shuffled.
    """
    last = F.expr(r"right(trim(TRAILING ' \t\n\u000B\f\r' FROM text), 1)")
    coded = read_turns(conversations, key).select("key", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), last.alias("last"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def plan(conversation: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        found, illegal, distinct, low, high, before = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, 0, 0, None
        seen: set[str] = set()
        codes: list[Turn] = []
        for _, number, digest, initial, end in turns:
            if number is not None:
                low = low if distinct else number
                distinct += not distinct or number != high
                high = number
            fault = "blank" if not end else "duplicate" if digest in seen else None if end in ".!?" else "truncated"
            if fault:
                found[fault] += 1
            seen.add(digest)
            illegal += before is not None and before + initial not in LEGAL_PAIRS
            before = initial
            known = initial if initial in INITIALS.values() else OTHER
            codes.append((FAULTY, False) if fault in ("blank", "duplicate") else (known, fault == "truncated"))
        cost, audit = cheapest_edits(codes)
        yield conversation, high - low + 1 - distinct if distinct else 0, *found.values(), illegal, cost, audit

    return (by_conversation(coded.repartition("key").sortWithinPartitions("key", "turn", "digest"), plan,
                            ", ".join(f"{c} long" for c in counts) + ", audit string").withColumnRenamed("key", key))


def repair_turns(conversations: DataFrame, plans: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: key, ``number`` (from 0), ``edit``, ``role`` and ``text``.

    ``plans`` is what ``plan_repairs`` gives for the same turns. The rows of a conversation lie
    together and in order. They pass by as a stream behind their plan, so a task holds one list of edits and one batch of
    texts, however long a conversation is.
    """
    turns = read_turns(conversations, key).withColumn("audit", F.lit(None).cast("string"))
    leading = plans.select(F.col(key).alias("key"), "audit")
    both = turns.unionByName(leading, allowMissingColumns=True).select("key", "audit", "role", "text", "turn", "digest")

    def repair(conversation: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, audit, *_ = next(rows)
        number, before = 0, ""
        for edit in audit:
            _, _, role, text, *_ = (None,) * 4 if edit == INSERT else next(rows)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role, text = "assistant" if before == INITIALS[USER] else "user", text or ""
            yield conversation, number, edit, role, text
            number, before = number + 1, role[:1]

    ordered = both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), "turn", "digest")
    return by_conversation(ordered, repair, "number long, edit string, role string, text string").withColumnRenamed("key", key)


def digest_conversations(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, from rows that lie as ``repair_turns`` leaves them."""

    def digest(conversation: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        summary, gap = hashlib.sha256(), ""
        for _, role, text in turns:
            summary.update(f"{gap}{role}:{text}".encode())
            gap = "\n"
        yield conversation, summary.hexdigest()

    turns = repaired.select(F.col(key).alias("key"), "role", "text")
    return by_conversation(turns, digest, "repaired_sha256 string").withColumnRenamed("key", key)


def by_conversation(rows: DataFrame, work: Callable[[object, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass each run of rows with one ``key`` to ``work``, as a stream, and return what it yields."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        source = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = (result for key, turns in groupby(source, key=itemgetter(0)) for result in work(key, turns))
        while some := list(islice(results, ROWS_AT_ONCE)):
            key, *others = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(key, first.column(0).type), *map(pa.array, others)], names)

    names = ["key", *(field.split()[0] for field in schema.split(", "))]
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, {schema}")


def report_repairs(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """``plan_repairs`` with the digest of each repaired conversation; an empty one has that of an empty text."""
    folder = run_folder(conversations.sparkSession, "conversation-repairs")
    plan_repairs(conversations, key).write.parquet(folder)
    plans = conversations.sparkSession.read.parquet(folder)
    digests = digest_conversations(repair_turns(conversations, plans, key), key).withColumnRenamed(key, "_key")
    return (plans.join(digests, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
