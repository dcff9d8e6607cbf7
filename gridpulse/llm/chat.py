"""Format conversations for training: one text, with the parts to learn marked.

A turn's content is a list of typed parts (text, image, audio, document).
Text is escaped, so that control strings inside it cannot be taken for marks;
every other part becomes a placeholder and is listed as an attachment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
OTHER = "<|attachment|>"
PARTS = "array<struct<type:string,text:string,ref:string,tokens:bigint>>"


def escape(text: Column) -> Column:
    """One more backslash between each ``<`` and ``|`` that stand together or
    have only backslashes between them: no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text before :func:`escape`; control strings stay as they are."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("tokens"))).cast(PARTS)


def flatten_parts(parts: Column) -> Column:
    """A turn's text in the conversation; placeholders stand for attachments.

    Texts that follow each other are escaped as one, so that no control string
    can be put together from several parts.
    """
    def visit(seen: Column, part: Column) -> Column:
        attachment = F.lit(OTHER)
        for kind, own in PLACEHOLDERS.items():
            attachment = F.when(part["type"] == kind, F.lit(own)).otherwise(attachment)
        is_text = F.coalesce(part["type"], F.lit("text")) == "text"
        text = F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))
        closed = F.concat(seen["done"], escape(seen["text"]), attachment)
        return F.struct(F.when(is_text, seen["done"]).otherwise(closed).alias("done"), F.when(is_text, text).otherwise(F.lit("")).alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Conversations as text: conv_id, n_turns, segments, attachments, attachment_tokens.

    ``turns`` has conv_id, turn, role and ``parts`` (see ``PARTS``).  The
    formatted text is the segments' texts joined; a segment's ``loss`` says
    whether it is learned.  Attachments are listed in the order of their
    placeholders, with the reference and the number of tokens that each
    expands to (null: 1).

    A null role is empty, null or missing parts give an empty turn, and null
    conv_ids form one conversation.  A null turn comes first, and turns with
    equal numbers are ordered by role, then content; repeated rows all stay.  Other columns are ignored.
    A conversation is one row, so it must fit in memory.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    role = F.coalesce("role", F.lit(""))
    content = flatten_parts(parts)
    files = F.transform(
        F.filter(parts, lambda p: p["type"] != "text"),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(1)).alias("tokens")),
    )
    turn = F.struct("turn", role.alias("role"), content.alias("content"), files.alias("files"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def marked(t: Column) -> Column:
        name = F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE_BREAK))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(START), name, F.lit("\n")), F.lit(False)),
            segment(t["content"], t["role"] == learned_role),
            segment(F.lit(END + "\n"), F.lit(False)),
        )

    attachments = F.flatten(F.transform("turns", lambda t: t["files"]))
    return ordered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("turns", marked)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a formatted conversation."""
    # Inside a turn the end mark occurs once, since texts are escaped.
    bodies = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def read(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        name = F.replace(F.replace(role, F.lit(START), F.lit("")), F.lit(LINE_BREAK), F.lit("\n"))
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(unescape(name).alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations (conv_id, turn, role, text) and read them back:
    digests of all turns and of the text under the loss mask."""
    text = F.coalesce("text", F.lit(""))
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(text).alias("parts")))
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    output = formatted.select("conv_id", joined.alias("formatted"), learned.alias("learned"))
    read = output.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
