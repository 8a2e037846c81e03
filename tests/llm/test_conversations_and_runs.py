"""Conversation repair and periodic runs against brute force; all turns and texts are made up."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import conversation_repair, periodic_runs, queries

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def all_repairs(turns, inserts=("", "u", "a", "ua", "au")):
    """Every sound sequence of edits with its cost, by trying them all."""
    marks = faults(turns)
    options = []
    for (_, role, _), fault in zip(turns, marks):
        stay = [] if fault in ("blank", "duplicate") else [(0, "K", role[:1] or "?"), (2, "R", "u"), (2, "R", "a")]
        options.append([(3, "D", "")] + [(c + (fault == "truncated"), e, i) for c, e, i in stay])
    gaps = [[(2 * len(x), "I" * len(x), x) for x in inserts]] * (len(turns) + 1)
    for path in itertools.product(*itertools.chain(*zip(gaps, options)), gaps[-1]):
        if SOUND.fullmatch("".join(x[2] for x in path)):
            yield sum(x[0] for x in path), "".join(x[1] for x in path)


def run(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, TURNS).withColumns({"conversation": F.lit(1), "piece": F.lit("x")})
    ids = turns.select("conv_id").distinct() if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r["conv_id"]: r for r in queries.conversation_repairs(turns, ids).collect()}


def test_the_cheapest_repair_is_found_and_ties_go_by_letter(spark):
    rng = random.Random(5)
    chats = {i: [(t, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                  rng.choice(["Yes.", "No!", "and", " ", "Why?", "ok.\n"])) for t in range(rng.randint(1, 3))] for i in range(60)}
    got = run(spark, [(i, *turn) for i, turns in chats.items() for turn in turns], ids=[*chats, 99])
    for i, turns in chats.items():
        marks = faults(turns)
        assert (got[i]["cost"], got[i]["audit"]) == min(all_repairs(turns)), turns
        assert [got[i][k] for k in ("blank", "duplicate", "truncated")] == [marks.count(k) for k in ("blank", "duplicate", "truncated")]
    assert (got[99]["cost"], got[99]["audit"], got[99]["repaired_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())


def test_a_conversation_over_many_tasks(spark):
    """A sound one of 5,000 turns with a gap, a blank turn and a repeated one far away."""
    turns = [(7, 2 * t if t > 10 else t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(5000)]
    lines = [f"{r}:{x}" for _, _, r, x in turns]
    extra = [(7, 10_001, "user", "Turn 4."), (7, 10_002, "assistant", "\t")]
    got = run(spark, [*turns, *extra, (8, None, "user", "Hi."), (8, None, "assistant", "Hello.")])
    assert got[7]["audit"] == "K" * 5000 + "DD" and got[7]["cost"] == 6
    assert (got[7]["duplicate"], got[7]["blank"], got[7]["gaps"]) == (1, 1, 10_003 - 5002)
    assert got[7]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[8]["gaps"] == 0 and got[8]["audit"] == "IKKI"  # turns without a number go by role


def test_missing_values_and_repeated_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, None, None), (1, None, None, "Hi.")]
    counts, repaired = conversation_repair.repair(spark.createDataFrame(rows, TURNS))
    got = {r["conv_id"]: (r["audit"], r["blank"], r["duplicate"]) for r in counts.collect()}
    assert got == {None: ("KDDI", 1, 1), 1: ("D", 0, 0)}
    assert repaired.where("conv_id is null").orderBy("place").select("role", "text").collect() == [("user", "Hi."), ("assistant", "")]


def test_empty_table_of_turns(spark):
    counts, repaired = conversation_repair.repair(spark.createDataFrame([], TURNS))
    assert counts.count() == repaired.count() == 0


# -- periodic runs ------------------------------------------------------------

def runs_by_comparison(words, shortest):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > at and end + p - at >= max(shortest, 3 * p):
                found.setdefault((at, end + p), p)
            at = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


@pytest.fixture(scope="module")
def periodic():
    rng = random.Random(11)

    def loop():
        part = [rng.choice(["a", "b", "é", "漢", "x9"][:rng.randint(1, 5)]) for _ in range(rng.randint(1, rng.choice([3, 9, 40])))]
        return (part * rng.randint(1, 9))[:rng.randint(1, 300)]

    texts = [rng.choice([" ", "\n", "  "]).join(itertools.chain(*(loop() for _ in range(rng.randint(0, 6))))) for _ in range(150)]
    # a word sequence without any cube whose halves are easily taken for one another
    return [*texts, None, "", " \t", " ".join("ab"[bin(i).count("1") % 2] for i in range(4096)), texts[3], "one"]


def test_periodic_runs_are_those_found_by_comparison(spark, periodic):
    docs = spark.createDataFrame([(i, t, 5, "n") for i, t in enumerate(periodic)], "doc_id long, text string, doc int, runs string")
    got = {r["doc_id"]: r for r in periodic_runs.find_runs(docs).collect()}
    total = 0
    for i, text in enumerate(periodic):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = runs_by_comparison(words, 24) if len(words) < 4000 else []
        gone = {k for a, n, p in want for k in range(a + p, a + n)}
        assert [tuple(r) for r in got[i]["runs"]] == want
        assert (got[i]["n_words"], got[i]["collapsed_text"]) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
        total += len(want)
    assert total > 150


def test_periodic_runs_of_an_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_the_run_with_most_repetitions_is_reported(spark):
    text = "a b " * 15 + "x " + "c d e " * 15 + "y"
    row = queries.periodic_runs(spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (2, 0, 30, 2, 15000) and row[1][1:6] == (0, None, None, None, None)
    assert row[0]["runs_sha256"] == hashlib.sha256(b"0,30,2\n31,45,3\n").hexdigest()
    assert row[0]["collapsed_sha256"] == hashlib.sha256(b"a b x c d e y").hexdigest()
