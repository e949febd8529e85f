"""Repair of conversations whose turns are missing, repeated, empty or out of turn.

A chat model needs turns that alternate: perhaps a system message, then user and
assistant in pairs. Every row of a damaged conversation is reduced to one symbol, its
role and its fault. The cheapest edits that give a proper conversation follow from a
shortest path over four states (nothing yet, after system, user or assistant).

Each symbol moves the costs of the four states by a min-plus matrix. Equal symbols in a
row are one run, and a run of any length is passed with the powers of two of its
matrix, which are kept. The edits are then read off from the first row to the last.
Only symbols take part in this, a byte for each row; texts are streamed past once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamload.llm.corpus import SPACES
from teamload.sources.tables import new_folder

#: Role initials with a place in a conversation, and what is wrong with a row.
ROLES, (SOUND, BLANK, DUPLICATE, TRUNCATED) = "sua", range(4)
#: Costs of the edits, and of leaving a truncated row in.
DELETE, INSERT, REROLE, LEFT_TRUNCATED = 3, 2, 2, 1
#: For each state (start, after s, u, a): the state after an inserted or changed turn.
FOLLOWS = (2, 2, 3, 2)
#: For each role initial: the states that it may follow; the state after it is its number plus one.
ALLOWED = {0: (0,), 1: (0, 1, 3), 2: (2,)}
#: Cost of ending in each state, with the turns still to insert.
END = (0, 2 * INSERT, INSERT, 0)
#: Edits in the script of a repair (insert a user or assistant turn, change to one) and in its audit.
SCRIPT, AUDIT = "dUAkua", "DIIKRR"
FAR = 1 << 60

Costs = tuple[int, ...]
Steps = tuple[Costs, ...]


def keep_cost(symbol: int, state: int) -> int:
    role, fault = divmod(symbol, 4)
    allowed = fault in (SOUND, TRUNCATED) and state in ALLOWED.get(role, ())
    return (LEFT_TRUNCATED if fault == TRUNCATED else 0) if allowed else FAR


def rerole_cost(symbol: int) -> int:
    return {SOUND: REROLE, TRUNCATED: REROLE + LEFT_TRUNCATED}.get(symbol % 4, FAR)


def after(steps: Steps, costs: Costs) -> Costs:
    """Cost of each state before some steps, given the costs after them."""
    return tuple(min(a + b for a, b in zip(row, costs)) for row in steps)


@lru_cache(maxsize=None)
def power(symbol: int, exponent: int) -> Steps:
    """Costs of going from state to state over 2 ** exponent rows with this symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, spent = [FAR] * 4, 0
        for _ in range(4):  # no more than three inserts before a row can help
            row[state] = min(row[state], spent + DELETE)
            row[FOLLOWS[state]] = min(row[FOLLOWS[state]], spent + rerole_cost(symbol))
            if (kept := keep_cost(symbol, state)) < FAR:
                row[symbol // 4 + 1] = min(row[symbol // 4 + 1], spent + kept)
            state, spent = FOLLOWS[state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def advance(symbol: int, count: int, costs: Costs) -> Costs:
    """Costs before ``count`` rows with this symbol."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            costs = after(power(symbol, exponent), costs)
    return costs


def cheapest_script(symbols: bytes) -> tuple[int, str]:
    """Cost of the repair, and of the cheapest repairs the one whose audit comes first in ASCII."""
    runs, ends = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)], [END]
    for symbol, count in reversed(runs):
        ends.append(advance(symbol, count, ends[-1]))
    total, state, script = ends.pop()[0], 0, []
    for symbol, count in runs:
        end = ends.pop()
        later = advance(symbol, count, end)
        for left in range(count - 1, -1, -1):
            now, later = later, advance(symbol, left, end)
            while True:
                to = FOLLOWS[state]
                if DELETE + later[state] == now[state]:
                    script.append("d")
                elif INSERT + now[to] == now[state]:
                    script.append("UA"[to - 2])
                    state = to
                    continue
                elif keep_cost(symbol, state) + later[min(symbol // 4 + 1, 3)] == now[state]:
                    script.append("k")
                    state = symbol // 4 + 1
                else:
                    script.append("ua"[to - 2])
                    state = to
                break
    while END[state]:
        state = FOLLOWS[state]
        script.append("UA"[state - 2])
    return total, "".join(script)


def misplaced(symbols: bytes) -> int:
    """Neighbours that are not system and user, or user and assistant in either order."""
    roles = [(role, sum(1 for _ in run)) for role, run in groupby(s // 4 for s in symbols)]
    legal = sum((a, b) in ((0, 1), (1, 2), (2, 1)) for (a, _), (b, _) in zip(roles, roles[1:]))
    return max(len(symbols) - 1, 0) - legal


def in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its rows by turn; equal turns by role and text."""
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_digest")]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, *order)


def row_symbols(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, symbol) in the order of their conversation."""
    seen = Window.partitionBy("conv_id", "role", "text_digest").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES.decode()))
    marked = rows.select("conv_id", "turn", "role", "text_digest", F.right(trimmed, F.lit(1)).alias("last"))
    fault = F.when(F.col("last") == "", BLANK).when(F.row_number().over(seen) > 1, DUPLICATE)
    fault = fault.when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    place = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (place == 0), len(ROLES)).otherwise(place - 1)
    symbol = 4 * role + fault
    return in_order(marked.withColumn("symbol", symbol.cast("int"))).select("conv_id", "turn", "symbol")


def scripts(symbols: DataFrame) -> DataFrame:
    """What is wrong in each conversation, and the script of its repair."""
    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, script string"
    names = [c.split()[0] for c in columns.split(", ")]

    def result(conv_id: int | None, first: int | None, last: int | None, turns: int, found: bytearray) -> tuple:
        cost, script = cheapest_script(bytes(found))
        counts = [sum(found.count(4 * role + fault) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        gaps = 0 if first is None else min(last - first + 1 - turns, (1 << 63) - 1)
        return conv_id, gaps, *counts, misplaced(found), cost, script

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for conv_id, turn, symbol in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv_id:
                    rows += [] if current is None else [result(*current)]
                    current = [conv_id, None, None, 0, bytearray()]
                if turn is not None and turn != current[2]:
                    current[1:4] = turn if current[1] is None else current[1], turn, current[3] + 1
                current[4].append(symbol)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
            rows = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, result(*current)))], schema)

    schema = pa.schema([(n, pa.string() if n == "script" else pa.int64()) for n in names])
    return symbols.mapInArrow(run, columns)


def repaired_rows(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations (conv_id, role, text), each in one partition and in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    inserted = {"U": "user", "A": "assistant"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits = None, iter("")
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[3] is not None:
                    # The script of the next conversation; what is left of the last one are inserts.
                    out += [(conv_id, inserted[e], "") for e in edits]
                    conv_id, edits = row[0], iter(row[3])
                    continue
                while (edit := next(edits)) in inserted:
                    out.append((conv_id, inserted[edit], ""))
                if edit != "d":
                    out.append((conv_id, row[1] if edit == "k" else inserted[edit.upper()], row[2]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * 3, schema)], schema=schema)
        rest = [(conv_id, inserted[e], "") for e in edits]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rest)) or [[]] * 3, schema)], schema=schema)

    heads = found.select("conv_id", "script", F.lit(0).alias("kind"))
    both = rows.withColumn("kind", F.lit(1)).unionByName(heads, allowMissingColumns=True)
    return in_order(both, "kind").select("conv_id", "role", "text", "script").mapInArrow(run, "conv_id long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines ``role:text``, from rows that come in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != current:
                    done += [] if digest is None else [(current, digest.hexdigest())]
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")


def digested(rows: DataFrame) -> DataFrame:
    """The columns that a repair reads, without nulls, and a digest that stands for the text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.md5(text).alias("text_digest"))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation with its cheapest repair, and the repaired conversations.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A
    row's first fault counts: *blank* (nothing but white space, also null), *duplicate*
    (role and text came before) or *truncated* (no final ``.``, ``!`` or ``?``). The first
    result has the number of each, of missing turns (``gaps``) and of neighbours with the
    wrong roles (``illegal``), the cost, and ``audit`` with a letter for each edit: Keep,
    Rerole, Delete, Insert. The second has the rows (conv_id, role, text) in order.

    Rows without a turn come first, those with equal turns go by role and text. Rows
    without a ``conv_id`` are one conversation, and an empty table has none.
    """
    rows, folder = digested(rows), new_folder(rows.sparkSession, "conversations")
    # Written once, as the report and the repaired rows both need them.
    scripts(row_symbols(rows)).write.parquet(folder)
    found = rows.sparkSession.read.parquet(folder)
    return found.withColumn("audit", F.translate("script", SCRIPT, AUDIT)), repaired_rows(rows, found)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of every conversation in ``conversations`` (conv_id), also of those without rows."""
    found, repaired = repair_conversations(rows)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def of(frame: DataFrame) -> Column:
        return ids.conv_id.eqNullSafe(frame["of"])

    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found, digests = found.withColumnRenamed("conv_id", "of"), conversation_digests(repaired).withColumnRenamed("conv_id", "of")
    both = ids.join(found, of(found), "left").drop("of").alias("found")
    both = both.join(digests, F.col("found.conv_id").eqNullSafe(digests["of"]), "left")
    return both.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
