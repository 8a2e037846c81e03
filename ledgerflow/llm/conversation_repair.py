"""Repair of chat conversations at the least cost, by one integer dynamic programme.

A sound conversation may begin with a system turn and goes on in pairs of a
user and an assistant turn.  Turns can be kept, given another role or deleted,
and empty ones inserted.  A state says which turn may come next; every edit is
an edge with a weight, and a repair is a path.

A weight is a single integer.  Its high digits are the cost, its low digits
the letters of the edits so far, left-aligned and padded with zeros.  The
smallest integer is therefore the cheapest repair and, of equally cheap ones,
the first in the order of the letters; no rule for ties is needed.

Conversations are cut into pieces of bounded size, so that one with a very
large share of all turns is spread over many tasks.  For each piece the
programme gives the best edits between every two states; joining pieces takes
only these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm.exchange import stored

DELETE, INSERT, KEEP, REROLE = range(1, 5)  # in the order of their letters
LETTERS = "\0DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED = 1  # more for a truncated turn that stays

START, SYSTEM, USER, ASSISTANT = range(4)  # the turn before, by its role
SOUND_ENDS = (START, ASSISTANT)
NEXT = (USER, USER, ASSISTANT, USER)  # the user or assistant turn that may follow
ROLE = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {(START, "s"): SYSTEM} | {(state, ROLE[then][0]): then for state, then in enumerate(NEXT)}

_DIGIT = 3  # bits of a letter
_PIECE_TURNS, _PIECE_CHARS = 1024, 8 << 20
_SPACE = " \t\n\x0b\x0c\r"
_ANY_END = -1

COUNTS = "gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string"


def cheapest(turns: list[tuple[str, bool, int]], ends: Iterable[int]) -> list[tuple[int, str] | None]:
    """Cost and letters of the best edits from each state to one of the states ``ends``.

    ``turns`` are initial of the role, whether the turn may stay, and what it costs then.
    """
    width = _DIGIT * (3 * len(turns) + 2)  # at most two insertions before each turn and at the end
    one = 1 << width
    none = (3 * len(turns) + 100) * one  # more than any repair costs

    def before(letter: int, then: int, more: int = 0) -> int:
        """The weight of ``then`` with an edit put in front."""
        cost, letters = divmod(then, one)
        return (cost + COST[letter] + more) * one + (letter << width - _DIGIT) + (letters >> _DIGIT)

    def inserted(best: list[int]) -> list[int]:
        return [min(best[s], before(INSERT, best[NEXT[s]]), before(INSERT, before(INSERT, best[NEXT[NEXT[s]]])))
                for s in range(len(NEXT))]

    best = inserted([0 if s in ends else none for s in range(len(NEXT))])
    for initial, may_stay, more in reversed(turns):
        after, best = best, []
        for state in range(len(NEXT)):
            options = [before(DELETE, after[state])]
            if may_stay:
                options.append(before(REROLE, after[NEXT[state]], more))
                if (state, initial) in _KEPT:
                    options.append(before(KEEP, after[_KEPT[state, initial]], more))
            best.append(min(options))
        best = inserted(best)
    return [None if w >= none else (w // one, _letters(w % one, width)) for w in best]


def _letters(digits: int, width: int) -> str:
    places = [digits >> shift & 7 for shift in range(width - _DIGIT, -1, -_DIGIT)]
    return "".join(LETTERS[d] for d in places if d)


# -- pieces -------------------------------------------------------------------

@dataclass
class _Piece:
    conversation: object
    turns: list = field(default_factory=list)  # role and text
    edits: list = field(default_factory=list)  # what the programme needs of each turn
    numbers: list = field(default_factory=list)  # distinct turn numbers, rising
    faults: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    chars: int = 0

    def add(self, number: int | None, role: str, text: str, repeated: bool) -> None:
        solid = text.rstrip(_SPACE)
        fault = "blank" if not solid else "duplicate" if repeated else "truncated" if solid[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        self.turns.append({"role": role, "text": text})
        self.edits.append((role[:1], fault in (None, "truncated"), TRUNCATED if fault == "truncated" else 0))
        if number is not None and self.numbers[-1:] != [number]:
            self.numbers.append(number)
        self.chars += len(text)

    def row(self, at: int, ended: bool) -> dict:
        """``ended``: the conversation is known to have no further piece."""
        initials = [x[0] for x in self.edits]
        options = []
        for leave, ends in [(_ANY_END, SOUND_ENDS)] if ended else [(s, (s,)) for s in range(len(NEXT))]:
            options += [{"entry": entry, "exit": leave, "cost": x[0], "audit": x[1]}
                        for entry, x in enumerate(cheapest(self.edits, ends)) if x]
        return {"conversation": self.conversation, "piece": at, "turns": self.turns, "options": options,
                "low": self.numbers[0] if self.numbers else None, "high": self.numbers[-1] if self.numbers else None,
                "numbers": len(self.numbers), "first": initials[0], "last": initials[-1], **self.faults,
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))}


_PIECE = ("piece long, turns array<struct<role:string,text:string>>, options array<struct<entry:int,exit:int,cost:long,audit:string>>, "
          "low long, high long, numbers long, first string, last string, blank long, duplicate long, truncated long, illegal long")


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sorted turns of a task as pieces."""
    at, now, before = TaskContext.get().partitionId() << 33, None, None
    for batch in batches:
        rows = []
        for turn in zip(*(column.to_pylist() for column in batch.columns)):
            conversation, number, role, text, repeated = turn
            ended = now is not None and conversation != now.conversation
            if ended or now and (len(now.turns) >= _PIECE_TURNS or now.chars >= _PIECE_CHARS):
                rows.append(now.row(at, ended))
                at, now = at + 1, None
            now = now or _Piece(conversation)
            now.add(number, role, text, repeated or turn[:4] == before)
            before = turn[:4]
        yield pa.RecordBatch.from_pylist(rows, schema)
    if now:
        yield pa.RecordBatch.from_pylist([now.row(at, ended=False)], schema)


# -- whole conversations ------------------------------------------------------

def _joined(pieces: list[dict]) -> list[dict]:
    """The edits of each piece of one conversation; its counts go with the first one."""
    tails = [{_ANY_END: (0, ""), **dict.fromkeys(SOUND_ENDS, (0, ""))}]
    chosen = []
    for piece in reversed(pieces):
        tail, best = tails[-1], {}
        for o in piece["options"]:
            if o["exit"] in tail:
                cost, letters = tail[o["exit"]]
                best[o["entry"]] = min(best.get(o["entry"], ((float("inf"), ""),)), ((o["cost"] + cost, o["audit"] + letters), o["exit"], o["audit"]))
        tails.append({entry: x[0] for entry, x in best.items()})
        chosen.append(best)
    cost, audit = tails[-1][START]
    low, high = [[p[k] for p in pieces if p[k] is not None] for k in ("low", "high")]
    numbers = sum(p["numbers"] for p in pieces) - sum(a == b for a, b in zip(high, low[1:]))
    counts = {k: sum(p[k] for p in pieces) for k in ("blank", "duplicate", "truncated", "illegal")}
    counts["illegal"] += sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(pieces, pieces[1:]))
    counts |= {"gaps": high[-1] - low[0] + 1 - numbers if low else 0, "cost": cost, "audit": audit}
    out, state, place = [], START, 0
    for piece, best in zip(pieces, reversed(chosen)):
        _, leave, letters = best[state]
        out.append({"conversation": piece["conversation"], "piece": piece["piece"], "entry": state, "place": place,
                    "edits": letters, "counts": counts if piece is pieces[0] else None})
        state, place = leave, place + len(letters) - letters.count("D")
    return out


def _routes(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    own: list[dict] = []
    for batch in batches:
        rows = []
        for piece in batch.to_pylist():
            if own and piece["conversation"] != own[0]["conversation"]:
                rows += _joined(own)
                own = []
            own.append(piece)
        yield pa.RecordBatch.from_pylist(rows, schema)
    if own:
        yield pa.RecordBatch.from_pylist(_joined(own), schema)


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The turns that a repair leaves, in their new roles."""
    for batch in batches:
        for piece in batch.to_pylist():
            rows, turns, state, place = [], iter(piece["turns"]), piece["entry"], piece["place"]
            for letter in piece["edits"]:
                turn = {"role": "", "text": ""} if letter == "I" else next(turns)
                if letter == "D":
                    continue
                state = _KEPT[state, turn["role"][:1]] if letter == "K" else NEXT[state]
                rows.append({"conversation": piece["conversation"], "place": place, "edit": letter,
                             "role": turn["role"] if letter == "K" else ROLE[state], "text": turn["text"]})
                place += 1
            yield pa.RecordBatch.from_pylist(rows, schema)


def _arrow(df: DataFrame, columns: str) -> tuple[str, pa.Schema]:
    """A result schema with the conversation's own type first, for Spark and for Arrow."""
    schema = f"conversation {df.schema['conversation'].dataType.simpleString()}, {columns}"
    return schema, to_arrow_schema(StructType.fromDDL(schema))


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Counts of every conversation, and the turns of the repaired ones.

    Turns are taken by number (those without one first), then by role and text.
    The first fault of each counts: blank (no visible character), duplicate (an
    earlier turn has its role and text) or truncated (it doesn't end in ``.``,
    ``!`` or ``?``).  Blank and duplicate turns must be deleted.

    Counts: ``id_col``, ``gaps`` in the turn numbers, ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles don't follow each other),
    ``cost`` of the repair and its ``audit``, a letter for each edit: D(elete),
    I(nsert), K(eep) or R(erole).  Turns: ``id_col``, ``place`` from 0, ``edit``,
    ``role`` and ``text``.

    A null role or text counts as empty, rows without an id are one
    conversation, and whole repeated rows are duplicates.  Other columns have
    no effect.  An empty table gives two empty ones.
    """
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("number"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest, order = F.sha2("text", 256), F.struct(F.col("number").isNotNull(), "number")
    repeated = (rows.groupBy(F.col("conversation").alias("c"), F.col("role").alias("r"), digest.alias("d"))
                .agg(F.count("*").alias("n"), F.min(order).alias("first")).where("n > 1"))
    marked = rows.join(repeated, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (digest == F.col("d")), "left")
    # a turn's beginning is enough to deal out turns, also where many have one number
    keys = ["conversation", "number", "role", F.substring("text", 1, 64)]
    cut = (marked.select("conversation", "number", "role", "text", F.coalesce(order > F.col("first"), F.lit(False)).alias("repeated"))
           .repartitionByRange(*keys).sortWithinPartitions("conversation", "number", "role", "text"))
    schema, arrow = _arrow(rows, _PIECE)
    pieces = stored(cut.mapInArrow(lambda batches: _cut(batches, arrow), schema), "conversation-pieces")

    schema, routed = _arrow(rows, f"piece long, entry int, place long, edits string, counts struct<{COUNTS}>")
    routes = stored(pieces.drop("turns").repartition("conversation").sortWithinPartitions("conversation", "piece")
                    .mapInArrow(lambda batches: _routes(batches, routed), schema), "conversation-repairs")
    schema, kept = _arrow(rows, "place long, edit string, role string, text string")
    repaired = (pieces.select("piece", "turns").join(routes.drop("counts"), "piece")
                .mapInArrow(lambda batches: _edited(batches, kept), schema))
    counts = routes.where("counts is not null").select(F.col("conversation").alias(id_col), "counts.*")
    return counts, repaired.withColumnRenamed("conversation", id_col)


def digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines.

    Lines are hashed as they come, so a conversation of any length needs little memory.
    """
    rows = repaired.select(F.col(id_col).alias("conversation"), "place", F.concat_ws(":", "role", "text").alias("line"))
    schema, arrow = _arrow(rows, "sha256 string")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            out = []
            for conversation, line in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conversation != now:
                    if state is not None:
                        out.append({"conversation": now, "sha256": state.hexdigest()})
                    now, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist(out, arrow)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conversation": now, "sha256": state.hexdigest()}], arrow)

    return (rows.repartition("conversation").sortWithinPartitions("conversation", "place")
            .mapInArrow(hashed, schema).withColumnRenamed("conversation", id_col))
