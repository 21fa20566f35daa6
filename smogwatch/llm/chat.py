"""Reply trees formatted as conversations, one per root-to-leaf path.

Messages name the message they reply to.  Self-joins double the distance they
reach in every round, so a thread of n replies takes log2(n) rounds.  Branches
are ranked by the sum of their messages' scores.  Every step is a DataFrame
operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.tables import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_text(text: Column) -> Column:
    """Write ``<|`` with a backslash inside, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles stand on a line of their own, so line ends in them are written as %0A."""
    return escape_text(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_text(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def thread_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees without branches.

    Each turn replies to the one before it.  Equal turn numbers are ordered by
    role and text; all rows are kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text",
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)
                 ).withColumn("score", F.lit(0.0))


def reply_paths(links: DataFrame) -> DataFrame:
    """Messages of every root-to-leaf path: conv_id, leaf_id, message_id, distance from the leaf.

    ``links`` has conv_id, message_id and parent_id, unique by the first two.  A
    parent that does not exist makes its reply a root, and so does a circle of
    replies the smallest message in it.
    """
    longest = links.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    parents = links.select("conv_id", F.col("message_id").alias("parent_id"))
    reach = materialize(links.select("conv_id", "message_id", "parent_id").join(
        parents, ["conv_id", "parent_id"]).withColumn("least", F.col("parent_id")), "reply_reach")
    answered = reach.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    members = links.join(answered, ["conv_id", "message_id"], "left_anti").select(
        "conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("distance"))
    paths, step = members, 1
    # ``reach`` holds the ancestor ``step`` replies up, and ``paths`` all nearer than that.
    while not reach.isEmpty():
        if step >= longest:
            return reply_paths(cut_circles(links, reach))
        higher = paths.join(reach, ["conv_id", "message_id"]).select(
            "conv_id", "leaf_id", F.col("parent_id").alias("message_id"),
            (F.col("distance") + step).alias("distance"))
        paths = materialize(paths.union(higher), "reply_paths")
        onward = reach.select("conv_id", F.col("message_id").alias("parent_id"),
                              F.col("parent_id").alias("ancestor_id"), F.col("least").alias("further"))
        reach = materialize(reach.join(onward, ["conv_id", "parent_id"]).select(
            "conv_id", "message_id", F.col("ancestor_id").alias("parent_id"),
            F.least("least", "further").alias("least")), "reply_reach")
        step *= 2
    return paths


def cut_circles(links: DataFrame, reach: DataFrame) -> DataFrame:
    """``links`` without the reply of the smallest message of each circle.

    ``reach`` goes up at least as many replies as a conversation has, so its far
    ends lie on circles, and the least message on the way is that of the circle.
    """
    on_circle = reach.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    first = reach.where("message_id = least").join(on_circle, ["conv_id", "message_id"]).select(
        "conv_id", "message_id", F.lit(True).alias("cut"))
    return materialize(links.join(first, ["conv_id", "message_id"], "left").select(
        "conv_id", "message_id", F.when(F.col("cut").isNull(), F.col("parent_id")).alias("parent_id")), "reply_links")


def format_threads(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One formatted conversation per path of each tree, the best ``branches`` or all.

    ``messages`` has conv_id, message_id, parent_id, role, text and score.  The
    result has conv_id, ``branch`` (1 for the highest score, ties by leaf),
    ``formatted`` and ``loss_spans``: where the assistant's texts stand, as
    start and length in characters.  Null roles, texts and scores count as
    empty or 0; other columns are ignored.
    """
    # Written once, so that every join sees the same message numbers.  A struct is
    # never null itself, so joins also match conversations whose id is null.
    messages = materialize(messages.select(F.struct("conv_id").alias("conv_id"), "message_id", "parent_id",
                                           "role", "text", "score"), "chat_messages")
    paths = reply_paths(messages.select("conv_id", "message_id", "parent_id"))
    turns = paths.join(messages, ["conv_id", "message_id"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    opening = F.concat(F.lit(TURN_START), escape_role(role), F.lit("\n"))
    turns = turns.select("conv_id", "leaf_id", "distance", "score", opening.alias("opening"),
                         escape_text(text).alias("body"), (role == "assistant").alias("in_loss"))
    path = Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("distance"))
    end = F.sum(F.length("opening") + F.length("body") + len(TURN_END)).over(path)
    turns = turns.withColumn("start", end - len(TURN_END) - F.length("body"))
    grouped = turns.groupBy("conv_id", "leaf_id").agg(
        F.sum(F.coalesce("score", F.lit(0.0))).alias("score"),
        F.sort_array(F.collect_list(F.struct("start", "opening", "body", "in_loss"))).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn.opening, turn.body, F.lit(TURN_END))), "")
    spans = F.transform(F.filter("turns", lambda turn: turn.in_loss), lambda turn: F.struct(
        turn.start.alias("start"), F.length(turn.body).cast("long").alias("length")))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id"))
    ranked = grouped.select("conv_id", "leaf_id", "score", formatted.alias("formatted"),
                            spans.alias("loss_spans")).withColumn("branch", rank)
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    return ranked.select("conv_id.conv_id", "branch", "formatted", "loss_spans")


def parse_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, as they were before escaping."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda piece, i: i > 0)
    return F.transform(pieces, lambda piece: F.struct(
        unescape_role(F.substring_index(piece, "\n", 1)).alias("role"),
        unescape_text(F.substring_index(F.substr(piece, F.locate("\n", piece) + 1), TURN_END, 1)
                      ).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what their output holds."""
    threads = format_threads(thread_messages(turns))
    parsed = threads.select("conv_id", "formatted", "loss_spans",
                            parse_turns(F.col("formatted")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda span: unescape_text(F.substr(
        F.col("formatted"), (span.start + 1).cast("int"), span.length.cast("int")))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
        loss.alias("loss")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
