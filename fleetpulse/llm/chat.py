"""Format conversations as training windows of a bounded number of tokens.

Each turn becomes ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Control strings inside a text are escaped by a
backslash after their ``<``, so ``<|`` only ever stands at a mark and the
format can be read back without loss. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """One more backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Escaped as a text is; a line feed, which would end the role, becomes ``<nl>``."""
    kept = F.regexp_replace(escape(role), r"<(\\*)nl>", r"<\\$1nl>")
    return F.replace(kept, F.lit("\n"), F.lit("<nl>"))


def unescape_role(role: Column) -> Column:
    fed = F.replace(role, F.lit("<nl>"), F.lit("\n"))
    return unescape(F.regexp_replace(fed, r"<\\(\\*)nl>", r"<$1nl>"))


def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 length, rounded up: close to byte-pair tokenizers on prose."""
    return F.ceil(F.octet_length(text) / 4).cast("long")


def training_windows(
    turns: DataFrame, budget: int = 2048, history: int = 256, tokens=estimated_tokens
) -> DataFrame:
    """Windows of whole turns from rows (conv_id, turn, role, text).

    A system turn that opens a conversation is repeated at the start of each
    window. The other turns are cut into spans by their running token total,
    in strides of half of what the budget leaves after that turn and
    ``history``; a turn crossing a stride's end goes with the next stride, and
    a turn longer than a stride stands alone. So a window keeps to ``budget``
    unless one turn alone (or the system turn) is too long for it: turns are
    never cut. The last turns of the span before, up to ``history`` tokens,
    are repeated for context.

    Returns conv_id, window (from 0), formatted, repeated (how many leading
    turns stand in an earlier window) and loss: start (from 1) and length, in
    characters, of each assistant text that is to be learned. Repeated turns
    are never in it, so each assistant text is learned once. Null roles and
    texts count as empty; rows that repeat a turn are turns of their own;
    ties in turn go by role and text. No rows give no windows.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("pos")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.select(
        "conv_id",
        F.row_number().over(conversation.orderBy("turn", "role", "text")).alias("pos"),
        "role",
        F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    piece = F.concat("head", "body", F.lit(END + "\n"))
    opening = (F.col("pos") == 1) & (F.col("role") == "system")
    rows = rows.withColumns({"tokens": tokens(piece), "opening": opening})
    kept = F.max(F.when(F.col("opening"), F.col("tokens")).otherwise(0)).over(conversation)
    stride = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - kept) / 2))
    rows = rows.withColumn("stride", stride)
    long = ~F.col("opening") & (F.col("tokens") > F.col("stride"))
    small = F.when(F.col("opening") | long, 0).otherwise(F.col("tokens"))
    rows = rows.withColumns(
        {
            "total": F.sum(F.when(F.col("opening"), 0).otherwise(F.col("tokens"))).over(running),
            "part": F.floor((F.sum(small).over(running) - 1) / F.col("stride")),
            "alone": 2 * F.sum(long.cast("int")).over(running) - long.cast("int"),
        }
    )
    # The opening turn sorts before all spans and takes part in none of them.
    span = F.when(~F.col("opening"), F.struct("alone", "part"))
    rows = rows.withColumn("span", span)
    previous = F.lag("span").over(ordered)
    changed = (F.col("pos") > 1) & previous.isNotNull() & ~F.col("span").eqNullSafe(previous)
    rows = rows.withColumn("changed", changed.cast("int"))
    rows = rows.withColumn("window", F.sum("changed").over(running))
    last = F.max("window").over(conversation)
    reach = F.max("total").over(Window.partitionBy("conv_id", "window"))
    rows = rows.withColumns({"last": last, "reach": reach})
    near = F.col("reach") - F.col("total") + F.col("tokens") <= history
    again = near & (F.col("window") < F.col("last"))
    windows = (
        F.when(F.col("opening"), F.sequence(F.lit(0).cast("long"), F.col("last")))
        .when(again, F.array(F.col("window"), F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    placed = rows.select(
        "conv_id", "pos", "role", "head", "body", F.posexplode(windows).alias("copy", "window")
    )
    inside = Window.partitionBy("conv_id", "window").orderBy("pos")
    size = F.char_length("head") + F.char_length("body") + F.lit(len(END) + 1)
    start = F.sum(size).over(inside) - size + F.char_length("head") + 1
    learned = (F.col("copy") == 0) & (F.col("role") == "assistant")
    target = F.when(
        learned,
        F.struct(start.cast("int").alias("start"), F.char_length("body").alias("length")),
    )
    placed = placed.select(
        "conv_id", "window", "copy", F.struct("pos", piece.alias("piece"), target.alias("loss")).alias("turn")
    )
    grouped = placed.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.sum((F.col("copy") > 0).cast("int")).cast("int").alias("repeated"),
    )
    return grouped.select(
        "conv_id",
        F.col("window").cast("int").alias("window"),
        F.array_join(F.col("turns.piece"), "").alias("formatted"),
        "repeated",
        F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss"),
    )


def read_turns(formatted: Column, repeated: Column) -> Column:
    """The turns of a window that no earlier one has: array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    own = F.slice(pieces, repeated + 2, F.size(pieces))

    def parts(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.char_length(head) + 2, F.char_length(piece))
        text = F.substring(text, F.lit(1), F.char_length(text) - len(END) - 1)
        return F.struct(unescape_role(head).alias("role"), unescape(text).alias("text"))

    return F.transform(own, parts)


def read_targets(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask of a window, unescaped and joined."""
    return F.array_join(
        F.transform(loss, lambda x: unescape(F.substring(formatted, x.start, x.length))), ""
    )


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Per conversation, digests of the turns and targets read back from its windows.

    Two corpora formatted with other budgets agree in n_turns, turns_sha256,
    loss_chars and loss_sha256; formatted_chars shows what repetition costs.
    """
    windows = training_windows(turns, **options)
    read = read_turns(F.col("formatted"), F.col("repeated"))
    said = F.transform(read, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    parts = windows.select(
        "conv_id",
        F.char_length("formatted").cast("long").alias("chars"),
        F.struct(
            "window",
            F.size(read).alias("n"),
            F.array_join(said, "").alias("said"),
            read_targets(F.col("formatted"), F.col("loss")).alias("learned"),
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        F.aggregate("parts.n", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_turns"),
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
