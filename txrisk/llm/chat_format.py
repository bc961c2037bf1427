"""Format reply trees as training conversations.

Messages form trees by their parent ids. Path doubling, a chain of self-joins
whose length is the logarithm of the deepest thread, lists the messages of
every root-to-leaf path; paths are ranked by the mean score of their messages
and the best of each tree are written as one text each.

Template: each turn is ``<turn ROLE>``, a line end, the text and
``</turn>`` with a line end. Control strings inside texts are escaped with a
backslash code that ``parse_turns`` reverses, so any text survives unchanged.

Defined results: null texts and roles count as empty; a reply whose parent is
missing starts a tree of its own; a path that runs into a cycle of parents has
no root and is left out; equal scores are ranked by leaf id; messages without a
tree id belong to no conversation and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import written
from txrisk.sources.tables import table_path

CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape_text(text: Column) -> Column:
    """Every backslash becomes ``\\b``; the opening of a turn mark becomes ``\\l``."""
    text = _replace(text, "\\", "\\b")
    return _replace(_replace(text, "<turn", "\\lturn"), "</turn", "\\l/turn")


def escape_role(role: Column) -> Column:
    return _replace(_replace(_replace(role, "\\", "\\b"), "<", "\\l"), ">", "\\g")


def unescape(text: Column) -> Column:
    return _replace(_replace(_replace(text, "\\g", ">"), "\\l", "<"), "\\b", "\\")


def thread_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, distance from the leaf) of every root-to-leaf path."""
    nodes = messages.select("tree_id", "message_id", "parent_id")
    up = written(nodes.join(nodes.select("tree_id", F.col("message_id").alias("parent_id")),
                            ["tree_id", "parent_id"])
                 .select("tree_id", "message_id", F.col("parent_id").alias("above")), "thread-hops")
    roots = nodes.join(up, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    leaves = nodes.join(up.select("tree_id", F.col("above").alias("message_id")),
                        ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                          F.lit(0).cast("long").alias("distance"))
    step, longest = 1, messages.count()
    while step <= longest and not up.isEmpty():
        further = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("distance") + step).alias("distance"))
        paths = written(paths.unionByName(further), "thread-paths")
        up = written(up.join(up.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("top")),
                             ["tree_id", "above"]).select("tree_id", "message_id", F.col("top").alias("above")),
                     "thread-hops")
        step *= 2
    rooted = paths.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id")
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def format_threads(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One formatted conversation for each of a tree's best ``branches`` paths (None: all).

    ``messages``: tree_id, message_id, parent_id, role, text, score; message
    ids are unique in a tree. Returns tree_id, leaf_id, score, branch (rank
    from 1), conversation and loss_spans, the (start, length) in characters of
    the trained turns' texts in the conversation.
    """
    messages = messages.select("tree_id", "message_id", "parent_id", "role", "text",
                               F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    paths = thread_paths(messages)
    ranked = (paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
              .withColumn("branch", F.row_number().over(
                  Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)

    role, text = F.coalesce("role", F.lit("")), escape_text(F.coalesce("text", F.lit("")))
    rendered = messages.select(
        "tree_id", "message_id", (role == TRAINED_ROLE).alias("trained"),
        F.concat(F.lit("<turn "), escape_role(role), F.lit(">\n")).alias("opening"), text.alias("body"))
    size = F.length("opening") + F.length("body") + len(CLOSE)
    in_order = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("distance"))
    turns = (paths.join(ranked.select("tree_id", "leaf_id"), ["tree_id", "leaf_id"])
             .join(rendered, ["tree_id", "message_id"])
             .withColumn("start", F.sum(size).over(in_order) - F.length("body") - len(CLOSE)))
    turn = F.struct("start", F.length("body").cast("long").alias("length"), "trained",
                    F.concat("opening", "body", F.lit(CLOSE)).alias("turn"))
    return (turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .join(ranked, ["tree_id", "leaf_id"])
            .select("tree_id", "leaf_id", "score", "branch",
                    F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("conversation"),
                    F.transform(F.filter("turns", lambda t: t["trained"]),
                                lambda t: F.struct(t["start"], t["length"])).alias("loss_spans")))


def parse_turns(conversation: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    pieces = F.filter(F.split(conversation, CLOSE), lambda p: p != "")
    role = lambda p: F.substring_index(p, ">\n", 1)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring(role(p), F.lit(7), F.length(p))).alias("role"),
        unescape(F.substring(p, F.length(role(p)) + 3, F.length(p))).alias("text")))


def trained_texts(conversation: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss spans, in order."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(conversation, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def turn_chains(turns: DataFrame) -> DataFrame:
    """Rows by turn (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Turns with equal numbers stand in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "turn", "role", "text").select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
        "role", "text", F.lit(0.0).alias("score")).withColumn("parent_id", F.col("message_id") - 1)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given by turn, and describe each as read back from its text."""
    read = format_threads(written(turn_chains(turns), "turn-chains")).select(
        F.col("tree_id").alias("conv_id"), "conversation", parse_turns(F.col("conversation")).alias("turns"),
        F.array_join(trained_texts(F.col("conversation"), F.col("loss_spans")), "").alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"), "conversation")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "conversations")).select("conv_id", "turn", "role", "text")
