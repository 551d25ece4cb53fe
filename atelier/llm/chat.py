"""Chat formatting: budgeted windows of whole turns with a loss mask.

Running totals of turn tokens cut a conversation into spans of turns. Each
span becomes one training window. It begins with the conversation's system
turn and a limited number of earlier turns, repeated as context, and the loss
covers only the assistant texts that are new in it. So every assistant text is
a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.words import word_count

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 512
HISTORY = 128
TURN_OVERHEAD = 4

# Control strings of common chat templates begin like this; backslashes after the bracket are escapes.
_ESCAPABLE = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>|<SYS)"
_ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>|<SYS)"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; those already broken get one more."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _header(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(header: Column) -> Column:
    return unescape(F.replace(F.replace(header, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None) -> DataFrame:
    """Training windows from rows (conv_id, turn, role, text).

    Returns ``conv_id``, ``window`` from 1, ``formatted``, ``n_tokens``,
    ``n_repeated`` (leading turns repeated from earlier windows) and ``loss``,
    the (start, length) of each target in characters. ``tokens`` gives the
    length of a turn; without it, its words and a fixed overhead count.

    No window exceeds the budget, system turn and repeated history included,
    but where the system turn and a single other turn do so by themselves; such
    a window repeats nothing else. Null roles and texts are empty. Rows equal
    in ``turn`` follow by role and text. An empty table gives no windows.
    """
    text = F.coalesce("text", F.lit(""))
    cost = F.greatest(F.coalesce(word_count(text) + TURN_OVERHEAD if tokens is None else tokens, F.lit(1)), F.lit(1)).cast("long")
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), cost.alias("cost"))
    placed = clean.withColumn("pos", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    placed = placed.withColumn("is_system", (F.col("pos") == 1) & (F.col("role") == "system"))
    conversation = Window.partitionBy("conv_id")
    running = conversation.orderBy("pos")
    summed = placed.withColumns(
        {
            "tokens": F.when(F.col("is_system"), 0).otherwise(F.col("cost")),
            "left": budget - F.coalesce(F.max(F.when(F.col("is_system"), F.col("cost"))).over(conversation), F.lit(0)),
        }
    )
    summed = summed.withColumn("end", F.sum("tokens").over(running.rowsBetween(Window.unboundedPreceding, 0)))
    # new turns get what the system turn and the history leave, at least half of it without the history
    summed = summed.withColumn("room", F.greatest(F.col("left") - history, F.floor(F.col("left") / 2), F.lit(1)))
    # turns that begin in the same stretch of the running total share a window;
    # the last one may run over the stretch and gets its own if they don't fit together
    summed = summed.withColumn("stretch", F.floor((F.col("end") - F.col("tokens")) / F.col("room")))
    together = F.sum("tokens").over(Window.partitionBy("conv_id", "stretch"))
    runs_over = (F.col("end") > (F.col("stretch") + 1) * F.col("room")) & (together > F.col("room"))
    span = 2 * F.col("stretch") + runs_over.cast("long")
    summed = summed.withColumn("span", span)
    # the system turn belongs to the first window whatever the length of the next turn
    summed = summed.withColumn("span", F.when(F.col("is_system"), F.lead("span").over(running)).otherwise(F.col("span")))
    known = summed.withColumn("window", F.dense_rank().over(conversation.orderBy("span")))
    known = known.withColumns(
        {
            "last_end": F.max("end").over(Window.partitionBy("conv_id", "window")),
            "next_tokens": F.sum("tokens").over(conversation.orderBy("window").rangeBetween(1, 1)),
            "windows": F.max("window").over(conversation),
        }
    )
    free = F.least(F.lit(history), F.col("left") - F.col("next_tokens"))
    near = (F.col("window") < F.col("windows")) & (F.col("last_end") - F.col("end") + F.col("tokens") <= free)
    uses = F.when(F.col("is_system"), F.sequence("window", "windows")).when(near, F.array(F.col("window"), F.col("window") + 1))
    shown = known.withColumn("own", F.col("window")).withColumn("window", F.explode(F.coalesce(uses, F.array("window"))))

    head = F.concat(F.lit(START), _header(F.col("role")), F.lit("\n"))
    parts = shown.select("conv_id", "window", "pos", "role", "cost", (F.col("own") == F.col("window")).alias("new"), head.alias("head"), escape(F.col("text")).alias("body"))
    parts = parts.withColumn("part", F.concat("head", "body", F.lit(END)))
    earlier = Window.partitionBy("conv_id", "window").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("part")).over(earlier), F.lit(0)) + F.char_length("head")
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length")))
    rows = parts.select("conv_id", "window", "pos", "cost", "part", "new", target.alias("target"))
    joined = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("pos", "part"))).alias("parts"),
        F.sort_array(F.collect_list("target")).alias("loss"),
        F.sum("cost").alias("n_tokens"),
        F.count(F.when(~F.col("new"), 1)).alias("n_repeated"),
    )
    return joined.select("conv_id", "window", F.array_join(F.col("parts")["part"], "").alias("formatted"), "n_tokens", "n_repeated", "loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back: ``turns`` (role, text), ``targets`` and ``formatted_chars`` per ``conv_id``."""
    chunks = F.split("formatted", r"<\|im_start\|>")
    fresh = F.slice(chunks, F.col("n_repeated").cast("int") + 2, F.size(chunks))

    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, "\n", 1)
        at = F.char_length(role) + 2
        text = F.substr(chunk, at, F.char_length(chunk) - at + 1 - len(END))
        return F.struct(_role(role).alias("role"), unescape(text).alias("text"))

    target = lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    read = windows.select(
        "conv_id", "window", F.transform(fresh, turn).alias("turns"), F.transform("loss", target).alias("targets"), F.char_length("formatted").alias("chars")
    )
    ordered = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"), F.sum("chars").alias("formatted_chars")
    )
    return ordered.select("conv_id", F.flatten(F.col("w")["turns"]).alias("turns"), F.flatten(F.col("w")["targets"]).alias("targets"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give a digest of the turns and of the targets of each."""
    read = read_windows(format_windows(turns))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join("targets", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
        F.char_length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
