"""Repair of conversations at the least cost, by iterative-deepening A* over edits."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import scratch
from billprep.operators.skew import in_order

# Rows of a conversation that are searched together; longer conversations are put together from such blocks.
BLOCK = 16
KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
UNFINISHED = 3
# What may follow: at the start, after a system, a user and an assistant line. A line from the user or the
# assistant is possible everywhere, never both.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
TURN = (USER, USER, ASSISTANT, USER)
# Lines to add where a conversation may not end.
CLOSING = ("", "II", "I", "")


def _least(initial: str, fault: str) -> int:
    """A lower bound on what a row costs, whatever surrounds it."""
    if fault in "bd":
        return DELETE
    return min(DELETE, (KEEP if initial in NEXT else REROLE) + (UNFINISHED if fault == "t" else 0))


def search(rows: list[str], start: int, goal: int) -> tuple[int, str] | None:
    """The cheapest edits that lead over all ``rows`` from one state to another, of equal ones the first in ASCII order.

    A row is its role's initial and its fault: ``b`` blank, ``d`` duplicate,
    ``t`` truncated or ``-``.  Depth-first searches try the edits D, I, K and R
    in this order under a cost bound that rises to the next cost met, so the
    first path that arrives is the answer.  States that failed with as much to
    spend are not entered again.  The last edit always concerns a row.
    """
    n = len(rows)
    if goal in (START, SYSTEM):  # one row at most is kept on the way
        if start == goal:
            return DELETE * n, "D" * n
        paths = [(DELETE * (n - 1) + (UNFINISHED if r[1] == "t" else KEEP), "D" * i + "K" + "D" * (n - 1 - i))
                 for i, r in enumerate(rows) if r[0] == "s" and r[1] not in "bd"]
        return min(paths, default=None) if (start, goal) == (START, SYSTEM) else None
    rest = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + _least(*rows[i])
    bound = rest[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        beyond = math.inf

        def visit(i: int, state: int, left: int) -> str | None:
            nonlocal beyond
            if left < rest[i]:
                beyond = min(beyond, bound - left + rest[i])
                return None
            if i == n:
                return "" if state == goal else None
            if failed.get((i, state), -1) >= left:
                return None
            initial, fault = rows[i]
            extra = UNFINISHED if fault == "t" else 0
            steps = [("D", DELETE, i + 1, state), ("I", INSERT, i, TURN[state])]
            if fault not in "bd":
                kept = NEXT[initial][state] if initial in NEXT else None
                if kept is not None:
                    steps.append(("K", KEEP + extra, i + 1, kept))
                steps.append(("R", REROLE + extra, i + 1, TURN[state]))
            for edit, cost, j, following in steps:
                path = visit(j, following, left - cost)
                if path is not None:
                    return edit + path
            failed[i, state] = left
            return None

        path = visit(0, start, bound)
        if path is not None:
            return bound, path
        bound = beyond


@lru_cache(1 << 16)
def ways(codes: str) -> tuple[tuple[int, int, int, str], ...]:
    """``(start, goal, cost, edits)`` for all pairs of states that lead over the rows."""
    rows = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    return tuple((s, g, *found) for s in range(4) for g in range(4) if (found := search(rows, s, g)))


def _solve(batches):
    """Search every block for itself."""
    for b in batches:
        found = [";".join(f"{s},{g},{cost},{edits}" for s, g, cost, edits in ways(codes))
                 for codes in b.column(b.schema.get_field_index("codes")).to_pylist()]
        yield b.append_column("ways", pa.array(found, pa.string()))


class _Conversation:
    """Chains the blocks of one conversation and keeps the best way to each state.

    No path to a block's end is the beginning of another, so paths compare as
    their first parts do wherever those differ: an order of the states is enough.
    """

    def __init__(self) -> None:
        self.best = {START: (0, 0)}  # state: cost, place in ASCII order
        self.blocks: list[tuple] = []
        self.last = ""
        self.illegal = 0

    def add(self, first: int, codes: str, found: str) -> None:
        reached: dict[int, tuple] = {}
        for way in found.split(";"):
            s, g, cost, edits = way.split(",")
            if int(s) in self.best:
                before, order = self.best[int(s)]
                offer = (before + int(cost), order, edits, int(s))
                reached[int(g)] = min(reached.get(int(g), offer), offer)
        ranked = sorted(reached, key=lambda g: reached[g][1:3])
        self.best = {g: (reached[g][0], ranked.index(g)) for g in reached}
        initials = self.last + codes[::2]
        self.illegal += sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        self.last = initials[-1]
        self.blocks.append((first, codes, {g: (edits, s) for g, (_, _, edits, s) in reached.items()}))

    def rows(self) -> list[tuple]:
        """``first, illegal, cost, edits, roles`` of every block; the first has the conversation's sums."""
        total = {g: cost + INSERT * len(CLOSING[g]) for g, (cost, _) in self.best.items()}
        state = end = min(total, key=lambda g: (total[g], self.best[g][1]))
        out = []
        for first, codes, reached in reversed(self.blocks):
            edits, state = reached[state]
            edits += "" if out else CLOSING[end]
            out.append((first, 0, 0, edits, _roles(edits, codes[::2], state)))
        first, _, _, edits, roles = out.pop()
        return [(first, self.illegal, total[end], edits, roles), *reversed(out)]


def _roles(edits: str, initials: str, state: int) -> str:
    """The initial of every line's role after its edit; ``-`` where the line is deleted."""
    out, i = [], 0
    for edit in edits:
        if edit != "D":
            state = NEXT[initials[i]][state] if edit == "K" else TURN[state]
        out.append("-" if edit == "D" else "?sua"[state])
        i += edit != "I"
    return "".join(out)


def _chain(batches):
    """Put conversations together from their blocks, which arrive in order."""
    current, known = None, _Conversation()
    for b in batches:
        done = []
        for conv, *block in zip(*(b.column(c).to_pylist() for c in range(4))):
            if conv != current and known.blocks:
                done += [(current, *r) for r in known.rows()]
            if conv != current:
                current, known = conv, _Conversation()
            known.add(*block)
        yield _edited(done, b.schema.field(0).type)
    if known.blocks:
        yield _edited([(current, *r) for r in known.rows()], b.schema.field(0).type)


def _edited(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["conv", "first", "illegal", "cost", "edits", "roles"])


@dataclass(frozen=True)
class RepairedConversations:
    """``conversations`` has a row of figures for each conversation, ``lines`` the repaired lines in order of ``line``."""

    conversations: DataFrame
    lines: DataFrame


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> RepairedConversations:
    """Give every conversation the roles ``(system? (user assistant)+)?`` by the cheapest edits.

    Keeping a row costs nothing, another role 3, deletion 4, a new empty line 3;
    rows without text and repeats of an earlier role and text must be deleted,
    and a text that does not end in ``.``, ``!`` or ``?`` costs 3 if it stays.
    Roles count by their first letter, unknown and null ones fit nowhere.  Rows
    stand in order of turn, null turns first; of equal turns, role and text
    decide.  A null text is blank.  Rows without a conversation id make up one
    conversation.  Other columns are not read.

    ``conversations``: the id, ``gaps`` (turns missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated`` (rows by their first fault),
    ``illegal`` (neighbours whose roles do not follow), ``cost`` and ``audit``,
    the edits' initials in order.  ``lines``: the id, ``line``, ``edit``, role and
    text of what remains.

    Rows are put in order over all conversations and searched in blocks, so a
    conversation of any length spreads over many tasks; one task then chains a
    conversation's blocks, reading a few bytes a row.
    """
    keep = scratch(rows.sparkSession, "conversations")
    c = F.col
    placed = in_order(rows.select(c(conv_col).alias("conv"), c(turn_col).alias("turn"), c(role_col).alias("role"),
                                  c(text_col).alias("text"), F.sha2(c(text_col).cast("binary"), 256).alias("digest"),
                                  F.monotonically_increasing_id().alias("at")),
                      c("conv"), c("turn").asc_nulls_first(), "role", "digest", "at")
    said = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    first = placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = F.left("role", F.lit(1))
    faults = keep(placed.select(
        "conv", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.coalesce(said, F.lit("")).alias("end")).join(first, "place", "left").select(
        "conv", "place", "turn", "initial",
        F.when(c("end") == "", "b").when(c("new").isNull(), "d").when(~c("end").isin(".", "!", "?"), "t")
        .otherwise("-").alias("fault")), "faults")
    blocks = faults.groupBy("conv", F.floor(c("place") / BLOCK).alias("block")).agg(
        F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("rows"))
    blocks = blocks.select("conv", "first", F.array_join(F.transform("rows", lambda r: F.concat(r["initial"], r["fault"])), "")
                           .alias("codes"))
    conv = blocks.schema["conv"].dataType.simpleString()
    solved = keep(blocks.mapInArrow(_solve, f"conv {conv}, first long, codes string, ways string"), "solved")
    edited = keep(solved.repartition("conv").sortWithinPartitions("conv", "first").mapInArrow(
        _chain, f"conv {conv}, first long, illegal long, cost long, edits string, roles string"), "edited")

    count = lambda fault: F.count_if(c("fault") == fault)
    figures = faults.groupBy(c("conv").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    audits = edited.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "edits"))), lambda b: b["edits"]), "").alias("audit"))
    conversations = figures.join(audits, c("id").eqNullSafe(c("conv"))).select(
        c("id").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    step = edited.select("conv", "first", "edits", "roles", F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("k"))
    step = step.select("conv", "k", c("edits").substr(c("k"), F.lit(1)).alias("edit"), c("roles").substr(c("k"), F.lit(1)).alias("to"),
                       (c("first") + F.length(F.replace(F.left("edits", c("k") - 1), F.lit("I"), F.lit("")))).alias("place"))
    step = step.where("edit != 'D'")
    name = F.when(c("to") == "u", "user").otherwise("assistant")
    line = F.struct("place", "k").alias("line")
    stays = step.where("edit != 'I'").join(placed.select("place", "role", "text"), "place").select(
        "conv", line, "edit", F.when(c("edit") == "K", c("role")).otherwise(name).alias("role"), "text")
    new = step.where("edit = 'I'").select("conv", line, "edit", name.alias("role"), F.lit("").alias("text"))
    return RepairedConversations(conversations, stays.unionByName(new).withColumnRenamed("conv", conv_col))


def conversation_digests(lines: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line breaks.

    A conversation's lines pass through one task in order, a batch at a time.
    """
    def run(batches):
        current, digest = None, None
        for b in batches:
            done = []
            for conv, data in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if digest is None or conv != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, sha256(data)
                else:
                    digest.update(b"\n" + data)
            yield _batch(done, b.schema.field(0).type)
        if digest:
            yield _batch([(current, digest.hexdigest())], b.schema.field(0).type)

    def _batch(rows, id_type):
        ids, digests = zip(*rows) if rows else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], [conv_col, "sha256"])

    ordered = lines.repartition(conv_col).sortWithinPartitions(conv_col, "line").select(
        conv_col, F.concat_ws(":", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).cast("binary").alias("data"))
    return ordered.mapInArrow(run, f"{conv_col} {lines.schema[conv_col].dataType.simpleString()}, sha256 string")
