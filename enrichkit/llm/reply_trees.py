"""Training conversations from reply trees: the best branches, each formatted as one chat.

A tree's branches run from its root to each message that nobody answered. They
are found by joining the table of replies with itself: each round doubles the
distance a message can look up, so even a chain of thousands of turns takes a
dozen rounds. Only ids take part in that; the texts are joined to the chosen
branches at the end.

A turn is written ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Texts can't forge these marks: one more backslash is put into
every ``<|``, ``<\\|``, ``<\\\\|`` and so on of a text, and taken out when it is
read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.session import cut_lineage

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: Characters after which a long conversation goes on in a further row.
PART_CHARS = 1 << 20

NODE = ["tree_id", "message_id"]


def escape(text: str) -> str:
    """``text`` without ``<|``; :func:`unescape` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def replies_by_turn(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of plain conversations, each a reply to the one before.

    Turns without a number come last; different turns of one number follow
    each other in a fixed order, and repeated rows stay together. Null roles
    and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    messages = turns.select(F.col(conversation).alias("tree_id"), F.xxhash64(turn, role, text).alias("message_id"), F.col(turn).alias("turn"), role.alias("role"), text.alias("text"))
    order = Window.partitionBy("tree_id").orderBy(F.col("turn").asc_nulls_last(), "message_id")
    replies = messages.select(*NODE, "turn").distinct().select(*NODE, F.lag("message_id").over(order).alias("parent_id"))
    return messages.drop("turn").join(replies, NODE)


def branches(replies: DataFrame, best: int | None = None) -> DataFrame:
    """``tree_id, branch, up, message_id``: the messages of each branch, ``up`` counted from its last one.

    ``replies`` has ``tree_id, message_id, parent_id, score``. Branches are
    numbered from 1 by the sum of their scores (null: 0), greatest first and
    ties by last message; ``best`` keeps the first ones. A message whose parent is
    missing is a root. Messages in a circle of replies, or below one, have no
    root and belong to no branch; nor do messages without an id or a tree.
    """
    nodes = replies.groupBy(*NODE).agg(F.min("parent_id").alias("parent_id"), F.max(F.coalesce("score", F.lit(0.0))).alias("score"))
    nodes = cut_lineage(nodes.where("tree_id IS NOT NULL AND message_id IS NOT NULL"), "replies")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = [cut_lineage(nodes.join(parents, ["tree_id", "parent_id"], "left_semi").select(*NODE, F.col("parent_id").alias("to")), "replies-up")]
    messages = nodes.count()
    while not jumps[-1].isEmpty() and 1 << len(jumps) - 1 < messages:
        onward = jumps[-1].select("tree_id", F.col("message_id").alias("to"), F.col("to").alias("next"))
        jumps.append(cut_lineage(jumps[-1].join(onward, ["tree_id", "to"]).select(*NODE, F.col("next").alias("to")), "replies-up"))
    answered = jumps[0].select("tree_id", F.col("to").alias("message_id"))
    last = nodes.join(answered, NODE, "left_anti")
    last = last.join(jumps.pop(), NODE, "left_anti") if len(jumps) > 1 else last  # who can still look up is in or below a circle
    found = [last.select("tree_id", F.col("message_id").alias("last"), "message_id", F.lit(0).cast("long").alias("up"))]
    for distance, jump in enumerate(jumps):
        above = reduce(DataFrame.unionByName, found).join(jump, NODE)
        found.append(cut_lineage(above.select("tree_id", "last", F.col("to").alias("message_id"), (F.col("up") + (1 << distance)).alias("up")), "branch-messages"))
    paths = reduce(DataFrame.unionByName, found)
    scores = paths.join(nodes.select(*NODE, "score"), NODE).groupBy("tree_id", "last").agg(F.sum("score").alias("score"))
    ranked = scores.withColumn("branch", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "last")))
    ranked = ranked if best is None else ranked.where(F.col("branch") <= best)
    return paths.join(ranked, ["tree_id", "last"]).select("tree_id", "branch", "up", "message_id")


def format_branches(messages: DataFrame, best: int | None = None, loss_role: str = "assistant") -> DataFrame:
    """``tree_id, branch, part, text, loss``: every branch of ``messages`` as one formatted conversation.

    ``messages`` has ``tree_id, message_id, parent_id, role, text`` and maybe
    ``score``; :func:`branches` says which are taken. ``loss`` lists the
    stretches of ``text`` to train on, the texts of ``loss_role``, as start and
    end in code points. A very long conversation goes on in further parts, cut
    between turns; its parts lie together in order.
    """
    score = F.col("score").cast("double") if "score" in messages.columns else F.lit(None).cast("double")
    chosen = branches(messages.select(*NODE, "parent_id", score.alias("score")), best)
    turns = messages.select(*NODE, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.join(chosen, NODE).select("tree_id", "branch", "up", "role", "text")
    ordered = turns.repartition("tree_id", "branch").sortWithinPartitions("tree_id", "branch", F.desc("up"), "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key, part, written, size, loss = [], None, 0, [], 0, []
        for batch in batches:
            for tree, branch, role, text in zip(*(batch.column(c).to_pylist() for c in ("tree_id", "branch", "role", "text")), strict=True):
                if key and (key != (tree, branch) or size > PART_CHARS):
                    rows.append((*key, part, "".join(written), loss))
                    part, written, size, loss = part + 1 if key == (tree, branch) else 0, [], 0, []
                key = tree, branch
                head, body = f"{OPEN}{write_role(role)}\n", escape(text)
                if role == loss_role:
                    loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
                written += [head, body, CLOSE]
                size += len(head) + len(body) + len(CLOSE)
            if rows:
                yield formatted_rows(rows, batch.schema.field("tree_id").type)
                rows = []
        if key:
            yield formatted_rows([(*key, part, "".join(written), loss)], pa.int64() if isinstance(key[0], int) else pa.string())

    tree_type = turns.schema["tree_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"tree_id {tree_type}, branch int, part int, text string, loss array<struct<start:int,end:int>>")


def formatted_rows(rows: list[tuple], tree_type: pa.DataType) -> pa.RecordBatch:
    types = [tree_type, pa.int32(), pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["tree_id", "branch", "part", "text", "loss"])


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, or of one of its parts."""
    turns = [turn.split("\n", 1) for turn in text.split(OPEN)[1:]]
    return [(read_role(role), unescape(body[: -len(CLOSE)])) for role, body in turns]


DIGESTS = "tree_id long, branch int, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from its text: turns, the text under the loss mask and sizes.

    ``formatted`` comes straight from :func:`format_branches`, with the parts
    of a conversation together in order; no more than one part is held at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, names = None, [c.split()[0] for c in DIGESTS.split(", ")]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if key != (row["tree_id"], row["branch"]):
                    if key:
                        rows.append((*key, n_turns, turns.hexdigest(), learnt_chars, learnt.hexdigest(), chars))
                    key = row["tree_id"], row["branch"]
                    turns, learnt, n_turns, learnt_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                text = row["text"]
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in row["loss"]:
                    said = unescape(text[span["start"] : span["end"]])
                    learnt.update(said.encode())
                    learnt_chars += len(said)
                chars += len(text)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], DIGEST_TYPES)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, n_turns, turns.hexdigest(), learnt_chars, learnt.hexdigest(), chars), strict=True))], DIGEST_TYPES)

    return formatted.select(F.col("tree_id").cast("long").alias("tree_id"), "branch", "text", "loss").mapInArrow(run, DIGESTS)


DIGEST_TYPES = pa.schema([("tree_id", pa.int64()), ("branch", pa.int32()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
