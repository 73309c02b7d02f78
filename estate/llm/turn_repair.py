"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation's cheapest edits are a shortest path through a lattice of turns
and of the role that came last. An auction finds it: every node has a price, a
path grows along the arc that is cheapest with the price at its end, and a node
whose price is below that raises it and leaves the path. Final prices are the
exact costs to the end, so the arcs on shortest paths are those that cost just
the difference of their ends' prices. The path returned takes the first letter
in alphabetical order wherever several such arcs leave a node.

Conversations are cut into segments, so one with very many turns is spread over
tasks. A segment's costs from each role to each role are all that the others need.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from estate.session import run_dir

SPACES = " \t\n\v\f\r"
#: What a conversation may hold so far: nothing, a system turn, a user's turn last, an assistant's turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Role that can follow, apart from a system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF = 5
NEVER = 1 << 40
#: Costs after the last turn: an assistant's turn must come last, or no turn at all.
END = (0, 2 * COST[INSERT], COST[INSERT], 0)


def arcs(turn: str, last: int) -> list[tuple[str, int, int, int]]:
    """Edits at ``turn`` when ``last`` came before: letter, cost, turns passed, what comes last then.

    ``turn`` is the role's initial, in upper case if the text is cut off, or
    ``x`` for a turn that must go.
    """
    out = [(DELETE, COST[DELETE], 1, last), (INSERT, COST[INSERT], 0, NEXT[last])]
    if turn != "x":
        extra, role = CUT_OFF * turn.isupper(), turn.lower()
        if role == "s" and last == START:
            out.append((KEEP, COST[KEEP] + extra, 1, SYSTEM))
        elif role == ROLE[NEXT[last]][0]:
            out.append((KEEP, COST[KEEP] + extra, 1, NEXT[last]))
        out.append((REROLE, COST[REROLE] + extra, 1, NEXT[last]))
    return out


@functools.lru_cache(maxsize=1 << 14)
def prices(turns: str, ends: tuple[int, ...] = END) -> list[list[int]]:
    """Cost from each turn and last role to the end, where ``ends`` are the costs after the last turn.

    Paths start at the last turns first and stop at nodes whose price is final.
    """
    price = [[0] * 4 for _ in turns] + [list(ends)]
    for i in reversed(range(len(turns))):
        least = COST[DELETE] if turns[i].isupper() or turns[i] == "x" else 0
        # No path can cost less than this and the cheapest node that can still be reached after the turn.
        price[i] = [least + min(price[i + 1][min(last, USER) :]) for last in range(4)]
        final: set[int] = set()
        for start in range(4):
            path = [start]
            while path[-1] not in final:
                at = path[-1]
                cheapest, passed, to = min((cost + price[i + step][to], step, to) for _, cost, step, to in arcs(turns[i], at))
                if price[i][at] < cheapest:
                    price[i][at] = cheapest
                    if len(path) > 1:
                        path.pop()
                elif passed:
                    break
                else:
                    path.append(to)
            final.update(path)
    return price


def crossing(turns: str) -> list[int]:
    """Cost of a segment from each last role before it to each after it, as 16 numbers."""
    to = [prices(turns, tuple(0 if i == end else NEVER for i in range(4)))[0] for end in range(4)]
    return [min(to[end][start], NEVER) for start in range(4) for end in range(4)]


@functools.lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str, last: int = START, ends: tuple[int, ...] = END) -> tuple[list[tuple[str, int, str | None, str | None]], int]:
    """For each turn its edits' letters, their cost, the turns inserted before it and its new role; and what comes last.

    The role is None for a turn that is deleted and empty for one that is kept as it is.
    """
    price, out = prices(turns, ends), []
    for i, turn in enumerate(turns):
        letters, cost, inserted, letter = "", 0, [], INSERT
        while letter == INSERT:
            letter, paid, step, to = min(a for a in arcs(turn, last) if a[1] + price[i + a[2]][a[3]] == price[i][last])
            letters, cost, last = letters + letter, cost + paid, to
            if letter == INSERT:
                inserted.append(f"{ROLE[last]}:")
        out.append((letters, cost, "\n".join(inserted) or None, {DELETE: None, KEEP: ""}.get(letter, ROLE.get(last))))
    return out, last


def closing(last: int) -> tuple[str, int, str | None, None]:
    """The same for the turns to be inserted after all others."""
    missing = {SYSTEM: ["user:", "assistant:"], USER: ["assistant:"]}.get(last, [])
    return INSERT * len(missing), COST[INSERT] * len(missing), "\n".join(missing) or None, None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a generator of rows to each partition."""
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = function(_rows(batches))
        while part := list(itertools.islice(out, 5000)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in part], kinds)

    kinds = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    return df.mapInArrow(run, schema)


def _illegal(initials: str) -> int:
    """Neighbours of which one can't follow the other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _segments(turns: DataFrame, size: int, kind: str) -> DataFrame:
    """Runs of at most ``size`` turns of one conversation, in order, from distinct turns."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId() << 32
        for conv, group in itertools.groupby(rows, itemgetter(0)):
            while part := list(itertools.islice(group, size)):
                _, _, _, keys, copies, looks, initials = zip(*part)
                looks, initials = "".join(looks), "".join(initials)
                illegal = _illegal(initials) + sum(copies) - len(copies)
                yield conv, number, keys, copies, looks, initials[0], initials[-1], illegal, crossing(looks)
                number += 1

    order = ["conv", "turn", "said"]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "key", "copies", "look", "initial")
    schema = f"conv {kind}, segment long, keys array<binary>, copies array<long>, looks string, opening string, closing string, illegal long, crossing array<long>"
    return _map_rows(ordered, cut, schema)


def _entries(segments: DataFrame, outline: DataFrame) -> DataFrame:
    """What comes last before each segment of a conversation with several, and the costs after it.

    Costs are carried back over the segments, then every segment is solved for
    each role it may start from, and the roles are carried forth.
    """

    def back(table: pa.Table) -> pa.Table:
        rows, ends, out = sorted(table.to_pylist(), key=itemgetter("segment"), reverse=True), list(END), []
        for row in rows:
            out.append({"conv": row["conv"], "segment": row["segment"], "ends": ends})
            ends = [min(row["crossing"][4 * a + b] + ends[b] for b in range(4)) for a in range(4)]
        return pa.Table.from_pylist(out, table.schema.remove(2).append(pa.field("ends", pa.list_(pa.int64()))))

    def forth(table: pa.Table) -> pa.Table:
        rows, last, out = sorted(table.to_pylist(), key=itemgetter("segment")), START, []
        for row in rows:
            out.append({"segment": row["segment"], "ends": row["ends"], "last": last, "final": row is rows[-1]})
            last = row["exits"][last]
        return pa.Table.from_pylist(out, pa.schema([("segment", pa.int64()), ("ends", pa.list_(pa.int64())), ("last", pa.int64()), ("final", pa.bool_())]))

    def solve(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, segment, ends, looks in rows:
            yield conv, segment, ends, [cheapest_edits(looks, last, tuple(ends))[1] for last in range(4)]

    kind = segments.schema["conv"].dataType.simpleString()
    several = outline.where("parts > 1").select("conv", "segment", "crossing")
    ends = several.groupBy("conv").applyInArrow(back, f"conv {kind}, segment long, ends array<long>")
    known = ends.join(segments.select("segment", "looks"), "segment").select("conv", "segment", "ends", "looks")
    exits = _map_rows(known, solve, f"conv {kind}, segment long, ends array<long>, exits array<long>")
    return exits.groupBy("conv").applyInArrow(forth, "segment long, ends array<long>, last long, final boolean")


class ConversationRepair:
    """Faults and cheapest repair of every conversation in ``turns``.

    ``turns`` has one row for each turn, in the order of ``turn_col`` with nulls
    first; turns with equal numbers are ordered by a hash of role and text. A null role
    or text counts as one space. Turns without a conversation id form one
    conversation. A turn's first fault counts: blank, duplicate (role and text
    came earlier in the conversation) or truncated (its last visible character is none of ``.!?``).

    Roles are told by their initials. A repaired conversation is empty, or an
    optional system turn and then user and assistant in turn. Deleting a turn
    costs 2 and is required for blank ones and duplicates, another role costs 1,
    an inserted empty turn 5, and a truncated turn that stays 5 more.

    Equal turns of a conversation are counted before they are ordered, and
    ``size`` turns at most are solved at once, so no conversation is too long.
    """

    def __init__(
        self, turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", size: int = 1024
    ):
        spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "turn-repair")
        self.conv_col = conv_col
        role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
        rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
        said = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
        rows = rows.withColumn("said", said)
        self.rows = rows.withColumn("key", F.unhex(F.sha2(F.concat(F.to_json(F.struct("conv", "turn")).cast("binary"), "said"), 256)))
        kind = self.rows.schema["conv"].dataType.simpleString()

        seen = F.rtrim("text", F.lit(SPACES))
        initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
        fault = F.when(seen == "", "blank").when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
        counted = self.rows.select("conv", "turn", "said", "key", initial.alias("initial"), fault.alias("fault")).groupBy(
            "conv", "turn", "said", "key", "initial", "fault"
        ).agg(F.count("*").alias("copies"))
        again = counted.groupBy("conv", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
        same = counted["conv"].eqNullSafe(again["conv"]) & (counted["said"] == again["said"])
        later = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
        known = counted.join(again, same, "left").select(counted["*"], later.alias("later"))
        plain = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
        gone = F.col("later") | (F.col("fault") == "blank")
        look = F.when(gone, "x").when(F.col("fault") == "truncated", F.upper(plain)).otherwise(plain)
        known.withColumn("look", look).write.parquet(f"{folder}/turns")
        self.turns = spark.read.parquet(f"{folder}/turns")

        _segments(self.turns, size, kind).write.parquet(f"{folder}/segments")
        segments = spark.read.parquet(f"{folder}/segments")
        within = Window.partitionBy("conv")
        self.outline = segments.select("conv", "segment", "crossing", "opening", "illegal", "closing").select(
            "*", F.count("*").over(within).alias("parts"), F.lag("closing").over(within.orderBy("segment")).alias("before")
        )

        def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conv, segment, keys, copies, looks, ends, last, final in rows:
                edits, last = cheapest_edits(looks, last or START, tuple(ends or END))
                for place, (key, n, (letters, cost, inserted, role)) in enumerate(zip(keys, copies, edits)):
                    yield conv, segment, place, key, letters + DELETE * (n - 1), cost + COST[DELETE] * (n - 1), inserted, role
                if final is not False and last in (SYSTEM, USER):
                    letters, cost, inserted, role = closing(last)
                    yield conv, segment, len(keys), None, letters, cost, inserted, role

        solved = segments.join(_entries(segments, self.outline), "segment", "left")
        edited = f"conv {kind}, segment long, place long, key binary, edits string, cost long, inserted string, role string"
        _map_rows(solved.select("conv", "segment", "keys", "copies", "looks", "ends", "last", "final"), edit, edited).write.parquet(f"{folder}/edits")
        self.edits = spark.read.parquet(f"{folder}/edits")

    def repaired(self) -> DataFrame:
        """The repaired turns as lines ``role:text``, in the order of ``segment`` and ``place``.

        Turns inserted before a turn, or after the last one, are further lines of the same row.
        """
        texts = self.rows.select("key", F.col("role").alias("old"), "text").dropDuplicates(["key"])
        kept = self.edits.where("role is not null or inserted is not null").join(texts, "key", "left")
        role = F.when(F.col("role") == "", F.col("old")).otherwise(F.col("role"))
        line = F.concat_ws("\n", "inserted", F.concat(role, F.lit(":"), "text"))
        return kept.select(F.col("conv").alias(self.conv_col), "segment", "place", line.alias("lines"))

    def summary(self) -> DataFrame:
        """One row for each conversation: its faults, the cost and letters of its cheapest edits, and a digest of the result.

        ``gaps`` are turn numbers missing between the least and the greatest,
        ``illegal`` neighbours of which one can't follow the other. A digest
        reads a conversation's lines one by one, whatever their number.
        """

        def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conv, group in itertools.groupby(rows, itemgetter(0)):
                found = hashlib.sha256(next(group)[1].encode())
                for _, lines in group:
                    found.update(b"\n" + lines.encode())
                yield conv, found.hexdigest()

        kind = self.edits.schema["conv"].dataType.simpleString()
        first = F.when(F.col("fault") == "blank", 0).when(F.col("later"), 0).otherwise(1)
        faults = self.turns.groupBy("conv").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
            F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
            F.sum(F.when(F.col("fault") != "blank", F.col("copies") - first).otherwise(0)).alias("duplicate"),
            F.sum(F.when(F.col("fault") == "truncated", first).otherwise(0)).cast("long").alias("truncated"),
        )
        border = F.col("before").isNotNull() & ~F.concat("before", "opening").isin("su", "ua", "au")
        order = self.outline.groupBy("conv").agg(F.sum(F.col("illegal") + border.cast("int")).alias("illegal"))
        letters = F.transform(F.array_sort(F.collect_list(F.struct("segment", "place", "edits"))), lambda e: e["edits"])
        edits = self.edits.groupBy("conv").agg(F.sum("cost").alias("cost"), F.array_join(letters, "").alias("audit"))
        lines = self.repaired().withColumnRenamed(self.conv_col, "conv").repartition("conv").sortWithinPartitions("conv", "segment", "place")
        digests = _map_rows(lines.select("conv", "lines"), digest, f"conv {kind}, repaired_sha256 string")
        out = faults
        for part in (order, edits, digests):
            part = part.withColumnRenamed("conv", "same")
            out = out.join(part, out["conv"].eqNullSafe(part["same"]), "left").drop("same")
        return out.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))).withColumnRenamed("conv", self.conv_col)
