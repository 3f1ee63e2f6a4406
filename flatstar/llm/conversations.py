"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty or has an optional system turn and then user and
assistant turns in alternation, the assistant's last. Turns can be kept, given
another role, deleted, or inserted empty; each edit has a cost, and the
cheapest list of edits wins.

Turns are dealt out by conversation and sorted, then read as a stream. The
search carries only a few states from turn to turn, across Arrow batches: for
each place in the pattern, the cheapest edits that lead there. They are kept as
letters. When a conversation gets long, the letters so far are put out as rows
of their own and put together by Spark later, so memory doesn't grow with the
conversation. The search sees roles and faults, but no texts; these move once,
when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.llm.words import SPACES
from flatstar.session import materialize

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Cost of each edit; an undeleted truncated turn adds `UNFINISHED`.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: Turns after which the letters so far are put out.
PIECE = 1024

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where a turn with this initial leads from each place in the pattern.
_NEXT = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
_COMPLETE = (_START, _ASSISTANT)
_LEGAL = {"su", "ua", "au"}
_ROLES = {"u": "user", "a": "assistant"}

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLANNED = "conv_id bigint, piece int, letters array<string>, chosen array<int>, " + ", ".join(f"{c} bigint" for c in _COUNTS)


def _new_role(place: int) -> str:
    """The initial that an inserted or changed turn gets at this place."""
    return next(initial for initial in _NEXT[place] if initial in _ROLES)


def _with_inserts(place: int) -> list[tuple[int, int]]:
    """(place, inserts): where up to two inserted turns lead."""
    once = _NEXT[place][_new_role(place)]
    return [(place, 0), (once, 1), (_NEXT[once][_new_role(once)], 2)]


@lru_cache(maxsize=None)
def _edits(initial: str, fault: int) -> tuple[tuple[int, int, int, str], ...]:
    """Ways to treat one turn: place before, place after, cost and letters, the best for each pair of places."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = UNFINISHED if fault == TRUNCATED else 0
    for before in _NEXT:
        for place, inserts in _with_inserts(before):
            ways = [(place, DELETE, "D")]
            if fault not in (BLANK, DUPLICATE):
                ways.append((_NEXT[place][_new_role(place)], REROLE + extra, "R"))
                if initial in _NEXT[place]:
                    ways.append((_NEXT[place][initial], KEEP + extra, "K"))
            for after, cost, letter in ways:
                offer = (cost + INSERT * inserts, "I" * inserts + letter)
                best[before, after] = min(best.get((before, after), offer), offer)
    return tuple((*places, *offer) for places, offer in best.items())


class Search:
    """Cheapest edits of one conversation, fed with its turns in order.

    `paths` has for each place: cost, rank of the letters already put out, the
    letters since, and the place where those began. Letters always end with the
    turn just read, so none begins another and comparing tuples finds the least.
    """

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.paths = {_START: (0, 0, "", _START)}
        self.origins: list[dict[int, int]] = []
        self.read = self.illegal = self.turns = 0
        self.faults = [0] * 4
        self.last: str | None = None
        self.first_turn = self.last_turn = None

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        self.read += 1
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in _LEGAL
        self.last = initial
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        paths: dict[int, tuple[int, int, str, int]] = {}
        for before, after, cost, letters in _edits(initial if initial in ("s", "u", "a") else "", fault):
            if before in self.paths:
                so_far, rank, done, origin = self.paths[before]
                offer = (so_far + cost, rank, done + letters, origin)
                if after not in paths or offer < paths[after]:
                    paths[after] = offer
        self.paths = paths

    def put_out(self) -> tuple:
        """The letters since the last piece, by place, as a row; the search goes on without them."""
        letters = [self.paths[p][2] if p in self.paths else None for p in _NEXT]
        self.origins.append({place: path[3] for place, path in self.paths.items()})
        order = sorted(self.paths, key=lambda p: self.paths[p][1:3])
        self.paths = {p: (self.paths[p][0], rank, "", p) for rank, p in enumerate(order)}
        return (self.conv_id, len(self.origins) - 1, letters, None, *[None] * len(_COUNTS))

    def end(self) -> tuple:
        """The last piece with the measures, and the place at the end of each earlier piece."""
        cost, _, letters, place = min(
            (cost + INSERT * inserts, rank, letters + "I" * inserts, origin)
            for at, (cost, rank, letters, origin) in self.paths.items()
            for place, inserts in _with_inserts(at)
            if place in _COMPLETE
        )
        chosen = []
        for origins in reversed(self.origins):
            chosen.append(place)
            place = origins[place]
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, len(chosen), [letters], chosen[::-1], min(gaps, 2**63 - 1), *self.faults[1:], self.illegal, cost)


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split(" ")[0] for field in _PLANNED.split(", ")]
    search = None
    for batch in batches:
        rows = []
        for conv_id, is_turn, numbered, turn, initial, fault in batch.itertuples(index=False):
            if search is None or conv_id != search.conv_id:
                if search:
                    rows.append(search.end())
                search = Search(conv_id)
            if is_turn:
                search.add(turn if numbered else None, initial, fault)
                if search.read % PIECE == 0:
                    rows.append(search.put_out())
        yield pd.DataFrame(rows, columns=columns, dtype=object)
    if search:
        yield pd.DataFrame([search.end()], columns=columns, dtype=object)


def _digest() -> Column:
    """Tells turns of a conversation apart by role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation.

    `turns` has conv_id, turn, role and text. Those of a conversation are taken
    by turn, null first; within one turn equal ones stand together and the rest
    in a fixed order. A turn's first fault counts: blank, duplicate (role and
    text seen earlier) or truncated (no `.`, `!` or `?` at its end). illegal
    counts neighbours whose roles can't follow each other, gaps the missing
    turn numbers. audit has the edits' initials in order: Keep, Rerole, Delete
    and Insert; of equally cheap ones, the first in ASCII order.

    Null texts are blank and null roles are like no other. Ids in
    `conversations` that have no turns get zeros and an empty audit. Rows with a
    null conv_id are left out; other columns are ignored.
    """
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    found = turns.filter("conv_id is not null").select(
        "conv_id", "turn", _digest().alias("digest"), F.substring(F.coalesce("role", F.lit("")), 1, 1).alias("initial"), F.coalesce(end, F.lit("")).alias("end")
    )
    fault = F.when(F.col("end") == "", BLANK).when(seen, DUPLICATE).when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    found = found.select("conv_id", F.lit(True).alias("is_turn"), "turn", "digest", "initial", fault.alias("fault"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select("conv_id").distinct()
        none = [F.lit(None).cast("long").alias("turn"), F.lit(b"").alias("digest"), F.lit("").alias("initial"), F.lit(SOUND).alias("fault")]
        found = found.unionByName(ids.select("conv_id", F.lit(False).alias("is_turn"), *none))
    numbered = F.col("turn").isNotNull()
    ordered = found.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    planned = materialize(
        ordered.select("conv_id", "is_turn", numbered.alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "initial", "fault").mapInPandas(_search, _PLANNED)
    )
    ends = planned.filter("chosen is not null")
    pieces = planned.filter("chosen is null").select("conv_id", "piece", "letters").join(ends.select("conv_id", F.col("chosen").alias("way")), "conv_id")
    pieces = pieces.select("conv_id", F.struct("piece", F.get("letters", F.get("way", F.col("piece"))).alias("letters")).alias("p"))
    early = pieces.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list("p")).letters, "").alias("early"))
    audit = F.concat(F.coalesce("early", F.lit("")), F.get("letters", F.lit(0)))
    return ends.join(early, "conv_id", "left").select("conv_id", *_COUNTS, audit.alias("audit"))


def _applied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns: a conversation's first row brings its audit, the others are its turns."""
    state: tuple = (None, "", 0, _START, 0)  # conversation, audit, letters used, place, turns put out

    def inserted(until_end: bool = False) -> Iterator[tuple]:
        nonlocal state
        conv_id, audit, used, place, n = state
        while audit[used : used + 1] == "I":
            initial = _new_role(place)
            yield conv_id, n, _ROLES[initial], ""
            used, place, n = used + 1, _NEXT[place][initial], n + 1
        state = (conv_id, audit, used, place, n)

    for batch in batches:
        rows: list[tuple] = []
        for conv_id, audit, role, text in batch.itertuples(index=False):
            if audit is not None:
                rows += inserted()
                state = (conv_id, audit, 0, _START, 0)
                continue
            rows += inserted()
            _, audit, used, place, n = state
            if audit[used] != "D":
                role = role if audit[used] == "K" else _ROLES[_new_role(place)]
                rows.append((conv_id, n, role, text))
                place, n = _NEXT[place][role[:1]], n + 1
            state = (conv_id, audit, used + 1, place, n)
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])
    yield pd.DataFrame(list(inserted()), columns=["conv_id", "turn", "role", "text"])


def _with_audits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns in the order of `plan_repairs`, each conversation led by its audit."""
    own = turns.filter("conv_id is not null").select(
        "conv_id", F.lit(None).cast("string").alias("audit"), "turn", _digest().alias("digest"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    none = F.lit(None).cast("string")
    lead = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit(b"").alias("digest"), none.alias("role"), none.alias("text"))
    every = own.unionByName(lead).repartition("conv_id")
    return every.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest").select("conv_id", "audit", "role", "text")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0, without gaps), role and text.

    `plans` comes from `plan_repairs` of the same turns. Null texts come back empty.
    """
    return _with_audits(turns, plans).mapInPandas(_applied, "conv_id bigint, turn bigint, role string, text string")


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest of each conversation's `role:text` lines."""
    last, digest = None, hashlib.sha256()
    for batch in _applied(batches):
        done = []
        for conv_id, turn, role, text in batch.itertuples(index=False):
            if conv_id != last:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if last is not None:
        yield pd.DataFrame([(last, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`plan_repairs` with repaired_sha256, the digest of the repaired `role:text` lines joined by line breaks."""
    plans = materialize(plan_repairs(turns, conversations))
    hashed = _with_audits(turns, plans).mapInPandas(_hashed, "conv_id bigint, repaired_sha256 string")
    empty = F.lit(hashlib.sha256().hexdigest())
    return plans.join(hashed, "conv_id", "left").select(plans.columns + [F.coalesce("repaired_sha256", empty).alias("repaired_sha256")])
