"""Rebuild chats from their event logs and render them as training text.

A chat is logged as it happens: answers stream in as pieces, texts are edited, and
answers are generated anew. The events of each message are folded into its last
text, messages that a new answer made void are left out, and the rest is rendered
with marks around every turn. Only the assistant's words are to be learned.

Rendered text is a list of segments, each marked as learned or not; the training
text is all of them joined. Strings in a message that look like marks get a
backslash, which :func:`read_turns` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDIT = "edit"
REGENERATE = "regenerate"
LEARNED_ROLE = "assistant"
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: What follows the first character of a mark, here or in other common chat templates.
_MARK = r"(?=\||/?s>|/?INST\])"
_FIRST_SEQ = -(1 << 63)


def escape(text: Column) -> Column:
    """Put a backslash into everything that looks like a mark, also where it has some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """The messages that remain of an event log: ``conv_id``, ``opened``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order in the conversation), ``message``,
    ``kind``, ``role`` and ``text``. An event adds its text to its message, which
    the first one opens and gives its role. ``edit`` replaces the text so far.
    ``regenerate`` does too, and withdraws the messages opened since this one.

    Null texts and roles are empty, a null ``kind`` adds text, a null ``seq`` comes
    first. An event delivered twice counts once; different events of one ``seq`` are
    taken in the order of their texts. Messages are folded before conversations are
    put together, so a busy conversation is spread over tasks until then.
    """
    seq = F.coalesce("seq", F.lit(_FIRST_SEQ))
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    messages = events.groupBy("conv_id", "message").agg(
        F.min(F.struct(seq.alias("seq"), role.alias("role"))).alias("first"),
        F.max(F.when(F.col("kind").isin(EDIT, REGENERATE), seq)).alias("replaced"),
        F.max(F.when(F.col("kind") == REGENERATE, seq)).alias("regenerated"),
        F.collect_set(F.struct(seq.alias("seq"), text.alias("text"))).alias("parts"),
    )
    lasting = F.filter(F.sort_array("parts"), lambda x: F.coalesce(x["seq"] >= F.col("replaced"), F.lit(True)))
    before = Window.partitionBy("conv_id").orderBy("first.seq", "message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages.withColumn("restarted", F.max("regenerated").over(before))
        .where("restarted is null or restarted < first.seq")
        .select("conv_id", F.col("first.seq").alias("opened"), "message", F.col("first.role").alias("role"),
                F.array_join(F.transform(lasting, lambda x: x["text"]), "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (``text``, ``learned``).

    Takes what :func:`fold_events` returns. The text of a conversation is one value
    and has to fit in a task.
    """
    turns = F.sort_array(F.collect_list(F.struct("opened", "message", "role", "text")))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    rendered = F.transform("turns", lambda x: F.array(
        segment(F.concat(F.lit(START), escape(x["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escape(x["text"]), x["role"] == LEARNED_ROLE),
        segment(F.lit(END), F.lit(False))))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.flatten(rendered).alias("segments"))


def format_chats(events: DataFrame) -> DataFrame:
    """Training text of every conversation in an event log; an empty log gives no rows.

    See :func:`fold_events` for the columns of ``events`` and :func:`render` for those returned.
    """
    return render(fold_events(events))


def full_text(segments: str | Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def learned_text(segments: str | Column) -> Column:
    """The original text of all segments to be learned, with nothing between them."""
    learned = F.filter(segments, lambda x: x["learned"])
    return F.array_join(F.transform(learned, lambda x: unescape(x["text"])), "")


def read_turns(text: str | Column) -> Column:
    """The (``role``, ``text``) of every turn of a rendered conversation, read from its training text alone."""
    text = F.col(text) if isinstance(text, str) else text
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda x: x != "")
    return F.transform(turns, lambda x: F.struct(
        unescape(F.substr(F.substring_index(x, TEXT, 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substring_index(x, TEXT, -1)).alias("text")))
