"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns can be kept, given another role, deleted
or inserted, each at a cost. The edits form a lattice: a node is the number of
turns read and the role written last, an edge is an edit. Dijkstra's search runs
from both ends at once. When the two heaps meet, all crossings of the least cost
are finished, and of these the one with the least string of edits is taken.

Two different strings of edits of one cost between the same nodes never begin
one another, since what is longer has more insertions, which cost something. So
the least string of a whole is made of the least strings of its parts. This lets
a conversation of any length be cut into pieces: each is solved for every pair of
roles at its borders, in any task, and the pieces are then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import saved

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: What stands at the end so far: nothing, a system turn, a user's turn, an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The one role, besides a first system turn, that may follow each of these.
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: What is known of a piece's repair: its first turn's place, what stood at the end before, its roles and its edits.
STEP = {"first": pa.int64(), "start": pa.int32(), "initials": pa.string(), "edits": pa.string()}
#: Most turns that are solved at once, as a power of two.
PIECE_BITS = 10

Node = tuple[int, int]
Edge = tuple[Node, int, str]


def lattice(initials: str, faults: str) -> tuple[dict[Node, list[Edge]], dict[Node, list[Edge]]]:
    """Edges ahead of and behind every node: the node there, the cost, and the edit's initial.

    ``initials`` has each turn's role, ``faults`` its fault: ``b`` for blank,
    ``d`` for duplicate, ``t`` for truncated, or ``.``.
    """
    nodes = [(i, end) for i in range(len(initials) + 1) for end in range(4)]
    ahead: dict[Node, list[Edge]] = {node: [] for node in nodes}
    behind: dict[Node, list[Edge]] = {node: [] for node in nodes}
    for i, end in nodes:
        edges = [((i, FOLLOWS[end]), INSERT, "I")]
        if i < len(initials):
            edges.append(((i + 1, end), DELETE, "D"))
            if faults[i] not in "bd":
                extra, role = CUT_OFF * (faults[i] == "t"), INITIALS.get(initials[i])
                edges.append(((i + 1, FOLLOWS[end]), REROLE + extra, "R"))
                if role == FOLLOWS[end] or role == SYSTEM and end == NOTHING:
                    edges.append(((i + 1, role), extra, "K"))
        ahead[i, end] = edges
        for node, cost, edit in edges:
            behind[node].append(((i, end), cost, edit))
    return ahead, behind


def cheapest(ahead: dict[Node, list[Edge]], behind: dict[Node, list[Edge]], start: Node, goal: Node) -> tuple[int, str] | None:
    """Least cost from ``start`` to ``goal`` and the least string of edits that has it; None without a way."""
    labels: tuple[dict[Node, tuple[int, str]], ...] = ({start: (0, "")}, {goal: (0, "")})
    # Of nodes of one cost, those that have read fewer turns (going back: more) come first, since keeping a turn is free.
    heaps = ([(0, start[0], "", start)], [(0, -goal[0], "", goal)])
    best = 0 if start == goal else float("inf")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = heaps[0][0][0] > heaps[1][0][0]
        cost, _, edits, node = heappop(heaps[side])
        if labels[side][node] != (cost, edits):
            continue  # a better way was found since
        for other, more, edit in (behind if side else ahead)[node]:
            label = cost + more, edit + edits if side else edits + edit
            if other not in labels[side] or label < labels[side][other]:
                labels[side][other] = label
                heappush(heaps[side], (label[0], -other[0] if side else other[0], label[1], other))
                if other in labels[not side]:
                    best = min(best, label[0] + labels[not side][other][0])
    crossings = [(labels[0][n][0] + labels[1][n][0], labels[0][n][1] + labels[1][n][1]) for n in labels[0].keys() & labels[1].keys()]
    return min(crossings, default=None)


@lru_cache(20_000)
def ways(initials: str, faults: str, starts: tuple[int, ...]) -> list[tuple[int, int, int, str]]:
    """The cheapest repair of a piece between each pair of borders: start, end, cost, edits."""
    ahead, behind = lattice(initials, faults)
    found = ((a, b, cheapest(ahead, behind, (0, a), (len(initials), b))) for a in starts for b in range(4))
    return [(a, b, *way) for a, b, way in found if way]


def join_pieces(pieces: list[dict]) -> dict:
    """The report of one conversation from its pieces in order."""
    paths: dict[int, tuple[int, str, tuple]] = {NOTHING: (0, "", ())}
    for piece in pieces:
        following: dict[int, tuple[int, str, tuple]] = {}
        for way in piece["ways"]:
            if way["start"] in paths:
                cost, edits, parts = paths[way["start"]]
                path = cost + way["cost"], edits + way["edits"], (parts, piece["first"], way["start"], piece["initials"], way["edits"])
                if way["end"] not in following or path[:2] < following[way["end"]][:2]:
                    following[way["end"]] = path
        paths = following
    cost, audit, parts = min((paths[end] for end in (NOTHING, ASSISTANT) if end in paths), key=lambda path: path[:2])
    steps = []
    while parts:
        parts, *step = parts
        steps.append(dict(zip(STEP, step, strict=True)))

    initials = "".join(p["initials"] for p in pieces)
    faults = "".join(p["faults"] for p in pieces)
    turns = [p["turns"] for p in pieces if p["turns"]]
    # Turns ascend, so a number that two pieces share ends one and begins the next.
    distinct = sum(map(len, turns)) - sum(a[-1] == b[0] for a, b in pairwise(turns))
    return {"gaps": turns[-1][-1] - turns[0][0] + 1 - distinct if turns else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
            "cost": cost, "audit": audit, "steps": steps[::-1]}


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, numbered by ``place`` without gaps inside a task, each with its first fault.

    They are dealt out by ranges of their order, so a long conversation lies in several tasks.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    bare = F.rtrim("text", F.lit(BLANKS))
    order = ("conv_id", "turn", "role")
    placed = saved(rows.repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
                   .select("*", F.monotonically_increasing_id().alias("place"),
                           F.when(bare == "", "b").when(~F.right(bare, F.lit(1)).isin(*".!?"), "t").otherwise(".").alias("fault")), "turns")
    said = placed.filter("fault != 'b'").groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    return placed.join(said.select("place", F.lit(True).alias("new")), "place", "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault"))).drop("new")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["start", "end", "cost", "edits"]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        found = []
        for turns, goes_on in zip(batch["letters"].to_pylist(), batch["goes_on"].to_pylist(), strict=True):
            found.append([dict(zip(names, way, strict=True)) for way in ways(
                "".join(t["initial"] for t in turns), "".join(t["fault"] for t in turns), tuple(range(4 if goes_on else 1)))])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "ways"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()) | {
        "audit": pa.string(), "steps": pa.list_(pa.struct(list(STEP.items())))}
    for batch in batches:
        reports = [join_pieces(pieces) for pieces in batch["pieces"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], *(pa.array([r[name] for r in reports], kind) for name, kind in kinds.items())], names=["conv_id", *kinds])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that stands after the edits. An inserted turn has no place, a kept one no new role."""
    for batch in batches:
        rows = []
        for at, (first, end, initials, edits) in enumerate(zip(*(batch[c].to_pylist() for c in STEP), strict=True)):
            read = 0
            for nth, edit in enumerate(edits):
                if edit == "K":
                    end = INITIALS[initials[read]]
                    rows.append((at, first, nth, first + read, None))
                elif edit != "D":
                    end = FOLLOWS[end]
                    rows.append((at, first, nth, None if edit == "I" else first + read, "user" if end == USER else "assistant"))
                read += edit != "I"
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"].take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:4]), pa.array(columns[4], pa.string()),
        ], names=["conv_id", "first", "nth", "place", "new_role"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Turns are taken by number, null first; those of one number by role, then by
    text. A turn's first fault counts: blank, duplicate (its role and text were
    said earlier) or truncated (it ends without ``.``, ``!`` or ``?``). Blank and
    duplicate turns are deleted, truncated ones cost more if they stay. Roles
    count by their first letter; null counts as empty, in roles and texts.

    Returns two tables. The first has for each conversation, null included:
    conv_id, gaps (numbers missing between its first and last turn), blank,
    duplicate, truncated (turns with that fault), illegal (adjacent roles that
    don't go together), cost, audit (the initials of its edits: keep, rerole,
    delete, insert). The second has the turns after repair: conv_id, first and
    nth, which sort a conversation's turns, role and text.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    placed = saved(number_turns(turns), "numbered-turns")
    pieces = placed.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", F.left("role", F.lit(1)).alias("initial"), "fault"))).alias("letters"),
        F.array_sort(F.collect_set("turn")).alias("turns"))
    # A role without letters keeps its place in the string of initials.
    pieces = pieces.withColumn("letters", F.transform("letters", lambda t: t.withField("initial", F.rpad(t["initial"], 1, " "))))
    # Only a piece that begins where pieces are cut may go on with a conversation.
    pieces = pieces.withColumn("goes_on", F.get("letters", F.lit(0))["place"] % (1 << PIECE_BITS) == 0)
    ways_kind = "array<struct<start: int, end: int, cost: long, edits: string>>"
    solved = pieces.mapInArrow(_solve, f"conv_id {key}, piece long, letters {pieces.schema['letters'].dataType.simpleString()}, turns array<long>, goes_on boolean, ways {ways_kind}")
    together = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.get("letters", F.lit(0))["place"].alias("first"),
        *(F.array_join(f"letters.{c}", "").alias(f"{c}s") for c in ("initial", "fault")), "turns", "ways"))).alias("pieces"))
    reports = saved(together.mapInArrow(_join, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                                               "steps array<struct<first: long, start: int, initials: string, edits: string>>"), "repairs")

    edited = reports.select("conv_id", F.inline("steps")).mapInArrow(_expand, f"conv_id {key}, first long, nth long, place long, new_role string")
    stay = edited.filter("place IS NOT NULL").join(placed.select("place", "role", "text"), "place").select(
        "conv_id", "first", "nth", F.coalesce("new_role", "role").alias("role"), "text")
    new = edited.filter("place IS NULL").select("conv_id", "first", "nth", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return reports.drop("steps"), stay.unionAll(new)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of each conversation of ``conversations`` (conv_id, each once), with a digest of its repaired turns.

    ``repaired_sha256`` is taken of the turns as ``role:text``, joined by line
    breaks. A conversation without turns has zeros, no edits and an empty text.
    """
    report, repaired = repair_conversations(turns)
    lines = repaired.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "first", "nth", F.concat("role", F.lit(":"), "text").alias("line")))).alias("lines"))
    digests = lines.select("conv_id", F.sha2(F.array_join("lines.line", "\n"), 256).alias("repaired_sha256"))
    known, found = (df.withColumnRenamed("conv_id", "of") for df in (report, digests))
    result = conversations.select("conv_id").join(known, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return (result.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
            .fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit"]).fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"]))
