"""Chat transcripts with legal turns, at the least cost of repair.

A legal conversation is an optional system message, then user and assistant in
turn, ending with the assistant. Turns that break this are merged into the
message before, given another role, or preceded by empty messages. A dynamic
program over the last message's role finds the cheapest repair.

Long conversations are cut into blocks of turns. Each block is first reduced
to its cheapest cost between any two roles; the cheapest way through all
blocks then fixes where each begins and ends, and blocks are repaired and
rendered on their own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trackwise.operators.sequence import SkewSplit, ranked

BLOCK_TURNS = 1024
#: From how many turns on a conversation is numbered by several tasks.
LONG_CONVERSATIONS = SkewSplit(1_000_000, 250_000)
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ("", "system", "user", "assistant")
ROLES = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER,
         "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT, "ai": ASSISTANT}
MERGE, RELABEL, NAME_UNKNOWN, INSERT = 1.0, 2.0, 0.5, 3.0
#: Empty messages needed before a role may follow another; what is missing
#: cannot follow at all.
BETWEEN = {(START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
           (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,), (USER, ASSISTANT): (), (ASSISTANT, USER): ()}
AT_END = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
NO_WAY = float("inf")
ROUTES = "array<struct<part:bigint,first:int,last:int,ends:boolean>>"
RENDERED = "struct<text:string,merged:bigint,relabelled:bigint,inserted:bigint>"


def moves(role: int | None) -> list[tuple[int, int, float]]:
    """``(last role, role given, cost)`` of every way to take a turn."""
    out = []
    for given in (SYSTEM, USER, ASSISTANT):
        name = 0.0 if given == role else NAME_UNKNOWN if role is None else RELABEL
        out.append((given, given, name + MERGE))
        out += [(last, given, name + INSERT * len(empty)) for (last, to), empty in BETWEEN.items() if to == given]
    return out


MOVES = {role: moves(role) for role in (None, SYSTEM, USER, ASSISTANT)}


def role_of(name: str | None) -> int | None:
    return ROLES.get((name or "").strip().lower())


def repair(roles: list[int | None], first: int) -> tuple[list[float], list[list[int]]]:
    """Least cost to each last role from ``first``, and for every turn the
    role before it on the way to each role."""
    cost = [NO_WAY] * 4
    cost[first] = 0.0
    back = []
    for role in roles:
        new, via = [NO_WAY] * 4, [START] * 4
        for last, given, price in MOVES[role]:
            if cost[last] + price < new[given]:
                new[given], via[given] = cost[last] + price, last
        cost = new
        back.append(via)
    return cost, back


def route(costs: list[list[float]]) -> list[tuple[int, int]]:
    """First and last role of each block on the cheapest way through all.
    ``costs`` holds each block's 4 x 4 costs, row by row."""
    total, back = [0.0, NO_WAY, NO_WAY, NO_WAY], []
    for block in costs:
        ways = [min((total[a] + block[4 * a + b], a) for a in range(4)) for b in range(4)]
        total = [w[0] for w in ways]
        back.append([w[1] for w in ways])
    last = min(range(4), key=lambda b: total[b] + INSERT * len(AT_END[b]))
    out = []
    for via in reversed(back):
        out.append((via[last], last))
        last = via[last]
    return out[::-1]


def render(turns: list[dict], first: int, last: int, ends: bool) -> dict:
    """A block's part of the transcript and what was repaired in it.

    A message is closed where the next one opens, so parts of one conversation
    are joined as they are. Markers that a text spells out are broken up.
    """
    roles = [role_of(t["role"]) for t in turns]
    _, back = repair(roles, first)
    given = [last]
    for via in reversed(back):
        given.append(via[given[-1]])
    given.reverse()
    out, counts = [], {"merged": 0, "relabelled": 0, "inserted": 0}

    def open_message(before: int, role: int) -> None:
        out.append(("<|im_end|>\n" if before != START else "") + f"<|im_start|>{NAMES[role]}\n")

    for turn, role, before, now in zip(turns, roles, given, given[1:], strict=False):
        counts["relabelled"] += role != now
        if before == now:
            counts["merged"] += 1
            out.append("\n")
        else:
            for role_between in BETWEEN[before, now]:
                counts["inserted"] += 1
                open_message(before, role_between)
                before = role_between
            open_message(before, now)
        out.append((turn["text"] or "").replace("<|", "< |"))
    if ends:
        for role_between in AT_END[last]:
            counts["inserted"] += 1
            open_message(last, role_between)
        out.append("<|im_end|>\n")
    return {"text": "".join(out), **counts}


def block_costs(turns: pa.Array) -> pa.Array:
    """Costs between any two roles of each block of turns."""
    out = []
    for block in turns:
        roles = [role_of(t["role"]) for t in block.as_py()]
        out.append([c for first in range(4) for c in repair(roles, first)[0]])
    return pa.array(out, pa.list_(pa.float64()))


def block_routes(blocks: pa.Array) -> pa.Array:
    """First and last role of each block of each conversation."""
    out = []
    for own in blocks.to_pylist():
        ways = route([b["costs"] for b in own])
        out.append([{"part": b["part"], "first": first, "last": last, "ends": b is own[-1]}
                    for b, (first, last) in zip(own, ways, strict=True)])
    return pa.array(out, pa.list_(pa.struct([("part", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                                             ("ends", pa.bool_())])))


def rendered(turns: pa.Array, first: pa.Array, last: pa.Array, ends: pa.Array) -> pa.Array:
    """Each block's part of its transcript."""
    parts = [render(t.as_py(), *way) for t, *way in zip(
        turns, first.to_pylist(), last.to_pylist(), ends.to_pylist(), strict=True)]
    return pa.array(parts, pa.struct([("text", pa.string()), ("merged", pa.int64()), ("relabelled", pa.int64()),
                                      ("inserted", pa.int64())]))


def transcripts(conversations: DataFrame) -> DataFrame:
    """Repaired transcripts of ``conv_id, turn, role, text``.

    One row per conversation: ``conv_id, part, n_turns, text, merged,
    relabelled, inserted``. Only one of over :data:`BLOCK_TURNS` turns comes in
    several parts, so that a task never holds all of a huge one; their texts, in
    order of ``part``, make up the transcript.

    Turns are taken by number, those without one last; equal numbers by role
    and text. A null conversation id is a conversation of its own. Unknown or
    null roles are given the one that fits; null texts are empty.
    """
    placed = ranked(conversations.select("conv_id", "turn", "role", "text", F.col("turn").isNull().alias("unnumbered")),
                    "conv_id", ("unnumbered", "turn", "role", "text"), F.coalesce(F.col("turn").cast("long"), F.lit(2 ** 62)),
                    "place", LONG_CONVERSATIONS)
    part = F.floor((F.col("place") - 1) / BLOCK_TURNS)
    turns = F.sort_array(F.collect_list(F.struct("unnumbered", "turn", "role", "text")))
    blocks = placed.groupBy("conv_id", part.alias("part")).agg(turns.alias("turns"))
    ways = (blocks.select("conv_id", "part", F.arrow_udf(block_costs, "array<double>")("turns").alias("costs"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("blocks"))
            .select(F.col("conv_id").alias("of"), F.explode(F.arrow_udf(block_routes, ROUTES)("blocks")).alias("way"))
            .select("of", F.col("way.part").alias("of_part"), "way.first", "way.last", "way.ends"))
    joined = blocks.join(ways, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return joined.select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"),
                         F.arrow_udf(rendered, RENDERED)("turns", "first", "last", "ends").alias("r")).select(
        "conv_id", "part", "n_turns", "r.*")
