"""Finds faulty turns in conversations and repairs their structure.

A sound conversation is empty, or holds an optional system turn and then user
and assistant turns by turns, the last one by the assistant. Edits lead there:
keep a turn (cost 0), change its role to user or assistant (2), delete it (3),
or insert an empty user or assistant turn (2). Blank turns and turns that
repeat an earlier role and text must be deleted; a truncated turn that stays
costs 1 more. Of the cheapest edit sequences, that whose initials come first in
ASCII order is taken.

The cheapest edits follow from cost vectors: for each state of the pattern, the
cost of everything still to come. Up to a constant there are few such vectors,
so one table holds, for every vector and every possible block of ``BLOCK``
turns, the vector before the block. A conversation is passed from its end to
its start by table lookups, block by block. Then, from the start, each block is
expanded backwards to the vectors between its turns, by which the first initial
of least cost is chosen.

Turns are range-partitioned by conversation and place, so a conversation of any
length is spread over tasks. Each contiguous stretch in a task is summed up as a
function of what follows and precedes it; one row a stretch is enough to join
them. See ``repaired_turns`` for odd rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockseal.llm.worker import stored, worker_state

BLOCK = 4
STRETCH = 1 << 20  # turns summed up at once
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs

# states: nothing yet, after system, after user, after assistant
STATES = range(4)
NEXT_ROLE = "uuau"  # the role that may follow each state, besides a first system turn
AFTER = {"s": 1, "u": 2, "a": 3}
ROLES = ["s", "u", "a", "other"]
SOUND, CUT, FAULTY = range(3)
#: A turn's symbol is its role's place in ROLES times 3, plus SOUND, CUT
#: (truncated) or FAULTY (must be deleted); the last symbol stands for no turn.
NO_TURN = 3 * len(ROLES)
SYMBOLS = NO_TURN + 1
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _options(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Initial, cost and next state of the ways to treat a turn."""
    role, fault = ROLES[symbol // 3], symbol % 3
    ways = [("D", DELETE, state)]
    if fault != FAULTY:
        more = TRUNCATED * (fault == CUT)
        if role == NEXT_ROLE[state] or (role == "s" and state == 0):
            ways.append(("K", KEEP + more, AFTER[role]))
        ways.append(("R", REROLE + more, AFTER[NEXT_ROLE[state]]))
    return ways


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):  # user and assistant
        costs = [min(c, INSERT + costs[AFTER[NEXT_ROLE[s]]]) for s, c in enumerate(costs)]
    return tuple(costs)


class RepairTables:
    """All lookups. Vectors are known by number; 0 is that of the end."""

    def __init__(self):
        end = _with_inserts([0, 99, 99, 0])
        self.vectors, before = [end], []
        for vector in self.vectors:  # grows while it is read
            before.append([])
            for symbol in range(SYMBOLS):
                costs = vector if symbol == NO_TURN else _with_inserts(
                    [min(c + vector[to] for _, c, to in _options(symbol, s)) for s in STATES])
                least = min(costs)
                found = tuple(c - least for c in costs)
                if found not in self.vectors:
                    self.vectors.append(found)
                before[-1].append(self.vectors.index(found))
        #: vector before one turn, by vector after it and symbol
        self.before = np.array(before, dtype=np.int64)
        #: initials, roles and state after a turn, by vector after it, symbol and state before it
        self.steps = [[[self._step(v, x, s) for s in STATES] for x in range(SYMBOLS)] for v in range(len(self.vectors))]
        after = np.array([[[step[2] for step in by_state] for by_state in by_symbol] for by_symbol in self.steps])
        # blocks grow at their front: the new turn comes before those known
        self.block_before, self.block_after = self.before, after
        for _ in range(BLOCK - 1):
            middle = self.block_before  # (vector after, block)
            longer = self.before[middle]  # (vector after, block, new symbol)
            first = after[middle]  # (vector after, block, new symbol, state) -> state between
            v, b = np.ogrid[:middle.shape[0], :middle.shape[1]]
            states = self.block_after[v[..., None, None], b[..., None, None], first]
            self.block_before = longer.transpose(0, 2, 1).reshape(len(self.vectors), -1)
            self.block_after = states.transpose(0, 2, 1, 3).reshape(len(self.vectors), -1, 4)
        #: initials and roles of what is inserted at the end, by state
        self.tails = [("", ""), ("II", "ua"), ("I", "a"), ("", "")]

    def _step(self, vector: int, symbol: int, state: int) -> tuple[str, str, int]:
        if symbol == NO_TURN:
            return "", "", state
        costs = self.vectors[vector]
        total = _with_inserts([min(c + costs[to] for _, c, to in _options(symbol, s)) for s in STATES])
        initials = roles = ""
        while True:
            inserted = AFTER[NEXT_ROLE[state]]
            ways = [(i, to) for i, c, to in _options(symbol, state) if c + costs[to] == total[state]]
            if INSERT + total[inserted] == total[state]:
                ways.append(("I", inserted))
            initial, to = min(ways)
            initials += initial
            roles += "-" if initial == "D" else "sua"[to - 1]
            state = to
            if initial != "I":
                return initials, roles, state

    def blocks(self, symbols: np.ndarray) -> list[int]:
        """Numbers of the blocks of ``symbols``, filled up at the end."""
        filled = np.full(-(-len(symbols) // BLOCK) * BLOCK, NO_TURN, dtype=np.int64)
        filled[: len(symbols)] = symbols
        return (filled.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()

    def summary(self, symbols: np.ndarray) -> np.ndarray:
        """For every vector after a stretch: the vector before it and, for
        each state before it, the state after it."""
        vectors, ends = np.arange(len(self.vectors)), []
        blocks = self.blocks(symbols)
        for block in reversed(blocks):
            ends.append(vectors)
            vectors = self.block_before[vectors, block]
        states = np.tile(np.arange(4), (len(vectors), 1))
        for block, end in zip(blocks, reversed(ends)):
            states = self.block_after[end[:, None], block, states]
        return np.column_stack([vectors, states])

    def trace(self, symbols: np.ndarray, vector: int, state: int) -> list[tuple[str, str]]:
        """Initials and roles for every turn of a stretch, from the vector
        after it and the state before it."""
        ends = []
        for block in reversed(self.blocks(symbols)):
            ends.append(vector)
            vector = int(self.block_before[vector, block])
        out, symbols = [], symbols.tolist()
        for at, end in zip(range(0, len(symbols), BLOCK), reversed(ends)):
            turns, between = symbols[at: at + BLOCK], [end]
            for symbol in reversed(turns[1:]):
                between.append(int(self.before[between[-1], symbol]))
            for symbol in turns:
                initials, roles, state = self.steps[between.pop()][symbol][state]
                out.append((initials, roles))
        return out


def _tables() -> RepairTables:
    return worker_state(("repair tables", BLOCK), RepairTables)


def _stretches(batches):
    """Contiguous turns of a conversation, summed up: the id of the first
    turn, the symbols, the summary, and adjacent roles that do not fit."""
    tables = _tables()
    conv_id, first, parts, size = None, 0, [], 0

    def stretch():
        symbols = np.concatenate(parts)
        return {"conv_id": conv_id, "first": first, "symbols": symbols.astype(np.uint8).tobytes(),
                "summary": tables.summary(symbols).astype("<i4").tobytes(), "misfits": int(misfits(symbols).sum())}

    def batch_of(rows):
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("conv_id", pa.int64()), ("first", pa.int64()), ("symbols", pa.binary()), ("summary", pa.binary()), ("misfits", pa.int64())]))

    for batch in batches:
        convs, at = batch.column("conv_id").to_numpy(zero_copy_only=False), batch.column("at").to_numpy()
        symbols = batch.column("symbol").to_numpy().astype(np.int64)
        cuts = np.flatnonzero((np.diff(convs) != 0) | (np.diff(at) != 1)) + 1
        rows = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
            if a == b:
                continue
            if parts and (conv_id != convs[a] or first + size != at[a] or size >= STRETCH):
                rows.append(stretch())
                parts, size = [], 0
            if not parts:
                conv_id, first = int(convs[a]), int(at[a])
            parts.append(symbols[a:b])
            size += b - a
        if rows:
            yield batch_of(rows)
    if parts:
        yield batch_of([stretch()])


def misfits(symbols: np.ndarray) -> np.ndarray:
    """Whether each turn but the first has a role that can't follow the last."""
    a, b = symbols[:-1] // 3, symbols[1:] // 3
    return ~((b == 1) & ((a == 0) | (a == 2)) | (b == 2) & (a == 1))


def _joined(batches):
    """For the stretches of each conversation, in order: the vector after,
    the state before, and whether it is the last one."""

    def solve(rows):
        maps = [np.frombuffer(r["summary"], "<i4").reshape(-1, 5) for r in rows]
        vector, ends = 0, []
        for m in reversed(maps):
            ends.append(vector)
            vector = int(m[vector, 0])
        state, last_role, out = 0, None, []
        for r, m, end in zip(rows, maps, reversed(ends)):
            border = 0 if last_role is None else int(misfits(np.array([last_role, r["first_symbol"]])).sum())
            out.append({"first": r["first"], "vector": end, "state": state, "last": False, "border": border})
            state, last_role = int(m[end, 1 + state]), r["last_symbol"]
        out[-1]["last"] = True
        return out

    group: list[dict] = []
    schema = pa.schema([("first", pa.int64()), ("vector", pa.int32()), ("state", pa.int32()), ("last", pa.bool_()), ("border", pa.int64())])
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if group and group[0]["conv_id"] != row["conv_id"]:
                out += solve(group)
                group = []
            group.append(row)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
    if group:
        yield pa.RecordBatch.from_pylist(solve(group), schema=schema)


def _edits(batches):
    """Every edit of every stretch: the turn's id, the edit's place at that
    turn, its initial and the role it leaves."""
    tables = _tables()

    def batch_of(turns, edits):
        sizes = [len(initials) for initials, _ in edits]
        step = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.concatenate(turns), sizes)), pa.array(step), pa.array(list("".join([i for i, _ in edits]))),
             pa.array(list("".join([r for _, r in edits])))], names=["at", "step", "edit", "new_role"])

    for batch in batches:
        turns, edits = [], []
        for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            traced = tables.trace(np.frombuffer(row["symbols"], np.uint8).astype(np.int64), row["vector"], row["state"])
            if row["last"]:
                # the state after the last turn shows in the last role that stays
                state = row["state"]
                for role in "".join([roles for _, roles in traced]):
                    state = AFTER.get(role, state)
                initials, roles = tables.tails[state]
                traced[-1] = (traced[-1][0] + initials, traced[-1][1] + roles)
            turns.append(np.arange(row["first"], row["first"] + len(traced)))
            edits += traced
            if len(edits) >= 100_000:
                yield batch_of(turns, edits)
                turns, edits = [], []
        if edits:
            yield batch_of(turns, edits)


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with ``at``, which rises through each conversation, and its
    ``fault``: blank, duplicate, truncated or NULL."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                text("role").alias("role"), text("text").alias("text"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "text", "row"]
    key = [F.xxhash64("role", "text").alias("key"), F.xxhash64(F.lit(1), "role", "text").alias("key2")]
    # `row` only sets equal rows apart, so that very many of them can be dealt to several tasks
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                    .select(F.monotonically_increasing_id().alias("at"), "*", *key), "turns")
    first = placed.groupBy("conv_id", "key", "key2").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    last_character = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(last_character == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~last_character.isin(".", "!", "?"), "truncated"))
    return placed.join(first, "at", "left").select("at", "conv_id", "turn", "role", "text", fault.alias("fault"))


def repaired_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and the edits of ``conversations`` (conv_id, turn, role, text).

    The first table has every turn once: conv_id, at, turn, role, text, fault.
    The second has every edit: conv_id, at and step (their order), edit (Keep,
    Rerole, Delete or Insert by its initial), fault, role and text (as repaired;
    those of deleted turns are still the old ones), and misfits: adjacent roles
    of the original that do not fit, counted at the first turn of a stretch.

    Turns are ordered by ``turn``, NULL first, then by role and text. NULL roles
    and texts count as one space, so such a text is blank. Roles count by their
    first letter; others than s, u and a can't be kept. Rows with a NULL conv_id
    are left out. Repeated rows are duplicates. An empty table gives empty
    tables, and other columns are ignored."""
    turns = stored(marked_turns(conversations.where("conv_id is not null")), "marked-turns")
    role = F.substring("role", 1, 1)
    symbol = (3 * F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(3)
              + F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).when(F.col("fault") == "truncated", CUT).otherwise(SOUND))
    ordered = (turns.select("conv_id", "at", symbol.alias("symbol"))
               .repartitionByRange("at").sortWithinPartitions("at"))
    stretches = stored(ordered.mapInArrow(_stretches, "conv_id long, first long, symbols binary, summary binary, misfits long"), "stretches")
    byte = lambda at: F.conv(F.hex(F.substring("symbols", at, 1)), 16, 10).cast("long")
    solved = (stretches.select("conv_id", "first", "summary", byte(1).alias("first_symbol"), byte(-1).alias("last_symbol"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "first")
              .mapInArrow(_joined, "first long, vector int, state int, last boolean, border long"))
    known = stored(stretches.drop("summary").join(solved, "first"), "solved-stretches")
    # a byte a turn becomes a row an edit: deal stretches to a fixed number of
    # tasks, and join by sorting whatever size Spark expects
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = known.select("first", "symbols", "vector", "state", "last").repartition(tasks, "first").mapInArrow(
        _edits, "at long, step int, edit string, new_role string").hint("merge")
    misfit = known.select(F.col("first").alias("at"), F.lit(0).alias("step"), (F.col("misfits") + F.col("border")).alias("misfits"))
    new_role = F.when(F.col("new_role") == "u", "user").otherwise("assistant")
    made = F.col("edit") == "I"
    return turns, edits.join(turns, "at").join(misfit, ["at", "step"], "left").select(
        "conv_id", "at", "step", "edit", F.when(~made, F.col("fault")).alias("fault"),
        F.when(F.col("edit").isin("K", "D"), F.col("role")).otherwise(new_role).alias("role"),
        F.when(made, "").otherwise(F.col("text")).alias("text"), F.coalesce("misfits", F.lit(0)).alias("misfits"))


def _digests(batches):
    """The edits' initials and the hash of the repaired turns of each
    conversation, whose rows arrive in order; texts are never gathered."""
    conv_id, audit, digest, some = None, [], hashlib.sha256(), False
    names = ["conv_id", "audit", "repaired_sha256"]
    for batch in batches:
        done = []
        for conv, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text"))):
            if conv != conv_id:
                if conv_id is not None:
                    done.append((conv_id, "".join(audit), digest.hexdigest()))
                conv_id, audit, digest, some = conv, [], hashlib.sha256(), False
            audit.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) * some}{role}:{text}".encode())
                some = True
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
    if conv_id is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id]), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=names)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row a conversation: gaps in its turn numbers, blank, duplicate,
    truncated and illegally placed turns, the cost of its repair, the edits'
    initials and the SHA-256 of the repaired turns."""
    turns, edits = repaired_turns(conversations)
    count = lambda condition: F.count_if(condition).cast("long")
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    cost = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", REROLE).when(F.col("edit") == "I", INSERT).otherwise(KEEP)
            + F.when((F.col("fault") == "truncated") & F.col("edit").isin("K", "R"), TRUNCATED).otherwise(0))
    edits = stored(edits.withColumn("cost", cost), "edits")
    costs = edits.groupBy("conv_id").agg(F.sum("misfits").alias("illegal"), F.sum("cost").cast("long").alias("cost"))
    texts = (edits.select("conv_id", "at", "step", "edit", "role", "text").repartition("conv_id")
             .sortWithinPartitions("conv_id", "at", "step").drop("at", "step")
             .mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string"))
    return faults.join(costs, "conv_id").join(texts, "conv_id")
