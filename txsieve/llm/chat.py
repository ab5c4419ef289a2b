"""Chat formatting: typed message parts become one marked-up text with a loss mask.

Each message is ``<|role|>``, a line end, its content and ``<|end|>`` with a line end. Parts other than
text leave a placeholder, and their reference and token count are recorded in order. Strings in texts
that could be read as control strings are escaped, and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
#: The role whose texts are learnt.
LEARNT = "assistant"
TEXT = "text"
ATTACHED = ("image", "audio", "document")

#: What starts a control string, of this template or others in common use, and how it is written in a text.
ESCAPES = {
    r"&(?=(amp|lt|#91|#124);)": ("&amp;", "&"),
    r"<(?=\||/?s>)": ("&lt;", "<"),
    r"\[(?=/?INST\])": ("&#91;", "["),
}

PARTS = "array<struct<kind:string,text:string,reference:string,tokens:int>>"


def escape(text: Column) -> Column:
    for pattern, (written, _) in ESCAPES.items():
        text = F.regexp_replace(text, pattern, written)
    return text


def unescape(text: Column) -> Column:
    for written, plain in reversed(ESCAPES.values()):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def visit(part: Column) -> Column:
    """A part as it stands in the formatted text. Parts of an unknown kind leave nothing."""
    placeholder = F.when(part["kind"].isin(*ATTACHED), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
    return F.when(part["kind"] == TEXT, escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.coalesce(placeholder, F.lit("")))


def text_part(text: Column) -> Column:
    """The parts of a message that is only a text."""
    none = F.lit(None)
    part = F.struct(F.lit(TEXT).alias("kind"), text.alias("text"), none.alias("reference"), none.alias("tokens"))
    return F.array(part).cast(PARTS)


def format_chats(messages: DataFrame) -> DataFrame:
    """``conv_id, segments, attachments, attached_tokens`` for the conversations of ``messages``.

    ``messages`` has ``conv_id, turn, role`` and ``parts`` (see ``PARTS``); other columns are ignored.
    ``segments`` (text, learnt) are the formatted text in order; ``learnt`` is its loss mask, set for the
    content of assistant messages. ``attachments`` lists ``kind, reference, tokens`` in the placeholders'
    order, and ``attached_tokens`` adds up what they expand to. Messages follow each other by turn, then role
    and content; repeated rows are repeated messages. NULL turns come first, NULL roles and texts are
    empty, and messages without a conversation form one.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), r"\|", "&#124;")
    parts = F.coalesce("parts", F.array().cast(PARTS))
    rows = messages.select("conv_id", F.struct("turn", role.alias("role"), parts.alias("parts")).alias("message"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))

    def segments(message: Column) -> Column:
        segment = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("learnt"))
        head = F.concat(F.lit("<|"), message["role"], F.lit("|>\n"))
        content = F.array_join(F.transform(message["parts"], visit), "")
        return F.array(segment(head, F.lit(False)), segment(content, message["role"] == LEARNT), segment(F.lit(END), F.lit(False)))

    attached = F.filter(F.flatten(F.transform("messages", lambda m: m["parts"])), lambda p: p["kind"].isin(*ATTACHED))
    return chats.select(
        "conv_id",
        F.flatten(F.transform("messages", segments)).alias("segments"),
        F.transform(attached, lambda p: p.dropFields("text")).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))).alias("attached_tokens"),
    )


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescape(s["text"])), "")


def messages_in(text: Column) -> Column:
    """The messages of a formatted text: ``role`` and ``text``, in which placeholders stay as they are."""
    ended = F.split(text, r"<\|end\|>\n")
    written = F.slice(ended, 1, F.size(ended) - 1)
    role = lambda m: F.regexp_extract(m, r"^<\|([^|]*)\|>\n", 1)
    return F.transform(
        written,
        lambda m: F.struct(
            unescape(F.replace(role(m), F.lit("&#124;"), F.lit("|"))).alias("role"),
            unescape(F.substring(m, F.length(role(m)) + 6, F.length(m))).alias("text"),
        ),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation of ``conversations`` (conv_id, turn, role, text) holds, read back from it."""
    chats = format_chats(conversations.withColumn("parts", text_part(F.col("text"))))
    chats = chats.select("conv_id", formatted(F.col("segments")).alias("formatted"), learnt_text(F.col("segments")).alias("loss"))
    chats = chats.withColumn("messages", messages_in(F.col("formatted")))
    turns = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
