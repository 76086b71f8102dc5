"""Write conversations with typed content as training text, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END, LINE = "<|turn|>", "<|end|>", "<|line|>"
#: Content kinds besides text, and how much of their size makes one token: pixels, milliseconds, pages.
KINDS = {"image": 784.0, "audio": 40.0, "document": 1 / 600}
PARTS = "array<struct<kind: string, text: string, ref: string, size: double>>"


def text_parts(text: Column) -> Column:
    """A message of plain text as typed content parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("size"))).cast(PARTS)


def escaped(text: Column) -> Column:
    """No control string can occur in the result, and ``unescaped`` gives the text back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _visited(part: Column) -> Column:
    """What stands for a part in the text: itself, or a placeholder of its kind."""
    shown = F.coalesce(part["text"], F.lit(""))
    return F.when(part["kind"].isin(*KINDS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escaped(shown))


def _tokens(part: Column) -> Column:
    """How many tokens the placeholder of an attachment expands to, one at least."""
    unit = F.element_at(F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair)), part["kind"])
    return F.greatest(F.ceil(F.coalesce(part["size"], F.lit(0.0)) / unit), F.lit(1)).cast("long")


def format_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``messages`` has conv_id, turn, role and parts (``PARTS``).  A visitor flattens each message's
    parts in order: text is escaped, an image, audio or document part becomes a placeholder and
    an entry of ``attachments`` (turn, kind, ref, tokens).  Messages stand in the order of turn, then role
    and text; repeated rows stay; a null role, text or part list is empty.

    Returns conv_id, formatted, loss (array of start, size in code points: the texts of
    ``learned_role``, markers excluded) and attachments.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
    rows = rows.withColumn("body", F.array_join(F.transform("parts", _visited), ""))
    head = F.concat(F.lit(TURN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    media = F.filter("parts", lambda p: p["kind"].isin(*KINDS))
    rows = rows.select("conv_id", "turn", "role", head.alias("head"), "body",
                       F.transform(media, lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))).alias("media"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    rows = (rows.withColumn("nth", F.row_number().over(order))
            .withColumn("start", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)))
    turns = F.array_sort(F.collect_list(F.struct("nth", F.concat("head", "body", F.lit(END)).alias("shown"), "role", "start",
                                                 F.length("body").alias("size"), "media")))
    chats = rows.groupBy("conv_id").agg(turns.alias("turns"))
    learned = F.filter("turns", lambda t: (t["role"] == learned_role) & (t["size"] > 0))
    return chats.select("conv_id", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"),
                        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["size"].cast("long").alias("size"))).alias("loss"),
                        F.flatten(F.transform("turns", lambda t: t["media"])).alias("attachments"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Take formatted conversations apart: conv_id, turns (array of role, text) and learned (array of text)."""
    shown = F.slice(F.split("formatted", r"<\|turn\|>"), F.lit(2), F.greatest(F.size(F.split("formatted", r"<\|turn\|>")) - 1, F.lit(0)))
    role = lambda t: F.substring_index(t, "\n", 1)
    text = lambda t: F.substr(t, F.length(role(t)) + 2, F.length(t) - F.length(role(t)) - 1 - len(END))
    return chats.select(
        "conv_id", F.transform(shown, lambda t: F.struct(unescaped(F.replace(role(t), F.lit(LINE), F.lit("\n"))).alias("role"),
                                                         unescaped(text(t)).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescaped(F.substr("formatted", (s["start"] + 1).cast("int"), s["size"].cast("int")))).alias("learned"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations of plain text (conv_id, turn, role, text), read them back and sum them up.

    conv_id, n_turns, digests of all turns and of all text under the loss mask, and their sizes.
    """
    chats = format_chats(messages.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    back = read_chats(chats).withColumnRenamed("conv_id", "id")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    sizes = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"))
    return back.join(sizes, F.col("id") == F.col("conv_id")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
