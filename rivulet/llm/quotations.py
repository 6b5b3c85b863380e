"""Linking quoted passages in messages to the messages that they quote.

A line that starts with one or more ``>`` quotes an earlier message, at that
many levels.  Neighbouring lines of one level form a passage.  Lines are
normalised (case, white space) and blank ones left out.  A passage belongs to the
latest earlier message of the conversation that says all of its lines in a row.
If none does, it is cut into blocks of 1, 2, 4, ... lines, and every line goes with
the largest block around it that a message says.  So a common line such as "Yes"
follows the passage it is in.  A message answers the one that most lines of its
shallowest linked level belong to.

Runs of lines are compared by hash.  The hash of a run of any length is made
from those of two overlapping runs whose length is a power of two, and messages are
hashed only in the lengths that their conversation quotes.  All of it is done with
Spark's own functions.

A run that is very common in a very long conversation is looked up in stretches
of ``STRETCH`` turns, so no task has to hold all of its uses.

Defined results: a null text has no lines and stays null; empty quoted lines
link nothing; a quotation that matches no earlier message is still removed and
answers nothing; repeated rows are kept and link alike; a message without a turn
answers nothing; messages without a conversation form one conversation; columns with
the names of the new ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import free_name, stored

MARKS = r"^(\s*>)+"
STRETCH = 1024


def quote_level(line: F.Column) -> F.Column:
    """How many quote marks a line starts with."""
    return F.char_length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", ""))


# Hashes of all runs of 1, 2, 4, ... of the hashed ``lines``, one array for each length.
_RUNS = """aggregate(
  if(size(lines) > 1, sequence(0, length(bin(size(lines))) - 2), cast(array() as array<int>)), array(lines),
  (runs, k) -> concat(runs, array(transform(sequence(0, size(lines) - shiftleft(2, k)),
                                            i -> xxhash64(runs[k][i], runs[k][i + shiftleft(1, k)])))))"""
# Hash of the ``n`` lines from line ``i`` on.
_RUN = "xxhash64(runs[length(bin(n)) - 1][i], runs[length(bin(n)) - 1][i + n - shiftleft(1, length(bin(n)) - 1)], n)"
# Lengths of the blocks that a passage is cut into, itself included.
_LENGTHS = "array_union(array(size(lines)), transform(sequence(0, length(bin(size(lines))) - 1), k -> shiftleft(1, k)))"


def _passages(messages: DataFrame, conversation: str, turn: str, text: str) -> DataFrame:
    """``c, t, level, passage, lines`` (hashes); all own lines of a message are one passage of level 0."""
    said = F.trim(F.lower(F.regexp_replace(F.regexp_replace("line", MARKS, ""), r"\s+", " ")))
    lines = (messages.where(F.col(turn).isNotNull()).select(F.col(conversation).alias("c"), F.col(turn).alias("t"), text)
             .distinct().select("c", "t", F.xxhash64(text).alias("message"), F.posexplode(F.split(text, "\n")).alias("i", "line"))
             .select("c", "t", "message", "i", quote_level("line").alias("level"), said.alias("said")).where("said != ''"))
    order = Window.partitionBy("c", "t", "message").orderBy("i")
    # Lines of a passage are as far from the start of the message as from the start of their level.
    place = F.row_number().over(order) - F.row_number().over(Window.partitionBy("c", "t", "message", "level").orderBy("i"))
    return (lines.withColumn("passage", F.when(F.col("level") > 0, place).otherwise(0))
            .groupBy("c", "t", "message", "level", "passage")
            .agg(F.array_sort(F.collect_list(F.struct("i", F.xxhash64("said").alias("said"))))["said"].alias("lines")))


def _answers(messages: DataFrame, conversation: str, turn: str, text: str) -> DataFrame:
    """``c``, ``t``, ``reply_to`` and ``quotes`` of the messages that quote another one."""
    # Written once: several steps read the passages, and finding them costs the most.
    passages = stored(_passages(messages, conversation, turn, text)).withColumn("runs", F.expr(_RUNS))
    quoted = passages.where("level > 0").withColumn("lengths", F.expr(_LENGTHS))
    blocks = quoted.select("c", "t", F.struct("message", "level", "passage").alias("passage"), F.explode(F.expr(
        f"flatten(transform(lengths, n -> transform(sequence(0, size(lines) - n, n), i -> struct(n, i, {_RUN} as run))))"
    )).alias("block")).select("c", "block.run", "t", F.lit(None).cast(messages.schema[turn].dataType).alias("own"),
                              F.struct("passage", "block.n", "block.i").alias("block"))
    wanted = quoted.select(F.col("c").alias("in"), F.explode("lengths").alias("n")).groupBy("in").agg(
        F.collect_set("n").alias("lengths"))
    own = (passages.where("level = 0").join(wanted, F.col("c").eqNullSafe(F.col("in")))
           .select("c", F.explode(F.expr("flatten(transform(filter(lengths, n -> n <= size(lines)), "
                                         f"n -> transform(sequence(0, size(lines) - n), i -> {_RUN})))")).alias("run"), "t")
           .distinct().select("c", "run", "t", F.col("t").alias("own"), F.lit(None).cast(blocks.schema["block"].dataType).alias("block")))
    uses = blocks.union(own).withColumn("stretch", F.floor(F.col("t") / STRETCH))
    # Each stretch starts with the last own use of the run before it.
    before = Window.partitionBy("c", "run").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (uses.groupBy("c", "run", "stretch").agg(F.max("own").alias("own"))
               .withColumn("own", F.max("own").over(before)).where("own is not null")
               .select("c", "run", F.col("own").alias("t"), "own", F.lit(None).cast(blocks.schema["block"].dataType), "stretch"))
    earlier = (Window.partitionBy("c", "run", "stretch").orderBy("t")
               .rangeBetween(Window.unboundedPreceding, -1))
    found = (uses.union(carried).withColumn("source", F.max("own").over(earlier))
             .where("block is not null and source is not null"))
    votes = (found.select("c", "t", "block.passage", "block.n", "source",
                          F.explode(F.expr("sequence(block.i, block.i + block.n - 1)")).alias("line"))
             .groupBy("c", "t", "passage", "line").agg(F.max_by("source", "n").alias("source"))
             .groupBy("c", "t", "passage.level", "source").agg(F.count("*").alias("lines")))
    return votes.groupBy("c", "t").agg(
        F.max(F.struct(-F.col("level"), "lines", "source"))["source"].alias("reply_to"),
        F.array_sort(F.collect_list(F.struct("level", "source", "lines"))).alias("quotes"))


def link_quotes(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                text: str = "text") -> DataFrame:
    """One row per message: its own text, ``quote_levels``, ``reply_to``, ``reply_order`` and ``quotes``.

    ``quotes`` has the level, the source's turn and the number of lines for every
    message quoted at every level; it is null if there is none.
    Sorting a conversation by ``reply_order`` puts every answer after the
    message that it answers.
    """
    c, t, reply, quotes = (free_name(messages.columns, n) for n in ("c", "t", "reply", "quotes"))
    answers = _answers(messages, conversation, turn, text).toDF(c, t, reply, quotes)
    split = F.split(text, "\n")
    own = F.array_join(F.filter(split, lambda x: quote_level(x) == 0), "\n")
    levels = F.coalesce(F.array_max(F.transform(split, quote_level)), F.lit(0))
    others = [x for x in messages.columns if x not in (text, "quote_levels", "reply_to", "reply_order", "quotes")]
    return (messages.join(answers, F.col(conversation).eqNullSafe(F.col(c)) & (F.col(turn) == F.col(t)), "left")
            .select(*others, own.alias(text), levels.alias("quote_levels"), F.col(reply).alias("reply_to"),
                    F.struct(F.coalesce(reply, turn).alias("thread"), F.col(turn).alias("turn")).alias("reply_order"),
                    F.col(quotes).alias("quotes")))
