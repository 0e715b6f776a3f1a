"""Chats rebuilt from event logs equal a plain fold over the events, and rendering loses nothing."""

from __future__ import annotations

import random

from marquee.llm import chats

SCHEMA = "conv_id bigint, seq bigint, message bigint, kind string, role string, text string, turns string"
#: Pieces of text invented for the test, many of them like the marks of chat templates.
PIECES = ["<|end|>", "<|start|>", "<|text|>", "</s>", "<\\\\|", "<", "|", "\\", "[INST]", "[/INST]", "[\\/INST]", "s>", "\n", "$1", "東京", "word ", "", None]


def folded(events: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    """The last state of every conversation, one event after the other."""
    chats_: dict = {}
    for conv, _, message, kind, role, text in sorted(set(events), key=lambda e: (e[1], e[5] or "")):
        messages = chats_.setdefault(conv, {})
        own = messages.setdefault(message, [role or "", ""])
        if kind == "regenerate":
            place = list(messages).index(message)
            for later in list(messages)[place + 1:]:
                messages[later] = None
        if own:
            own[1] = (text or "") if kind in ("edit", "regenerate") else own[1] + (text or "")
    return {conv: [tuple(m) for m in messages.values() if m] for conv, messages in chats_.items()}


def made_up_log(seed: int) -> list[tuple]:
    """Conversations whose messages stream in, are edited and generated anew; some events arrive twice."""
    draw, events = random.Random(seed), []
    for conv in [None, *range(12)]:
        opened: list[int] = []
        for seq in range(draw.randint(1, 40)):
            text = "".join(draw.choice(PIECES) or "" for _ in range(3)) if draw.random() < 0.9 else None
            kind = draw.choice(["delta", "delta", "edit", "regenerate", None]) if opened else "delta"
            if kind == "delta" and (not opened or draw.random() < 0.5):
                opened.append(len(opened) + 100 * (seq + 1))
                message = opened[-1]
            else:
                message = draw.choice(opened)
                if kind == "regenerate":
                    opened = opened[:opened.index(message) + 1]
            role = draw.choice(["user", "assistant", "system", None, "<|text|>\n"])
            events += [(conv, seq, message, kind, role, text)] * draw.choice([1, 1, 1, 2])
    return events


def test_fold_equals_one_event_after_the_other(spark):
    for seed in range(3):
        events = made_up_log(seed)
        log = spark.createDataFrame([(*e, "extra") for e in random.Random(seed).sample(events, len(events))], SCHEMA)
        formatted = chats.format_chats(log).withColumn("text", chats.full_text("segments"))
        got = formatted.select("conv_id", chats.read_turns("text").alias("turns"), chats.learned_text("segments").alias("learned"), "segments").collect()
        want = folded(events)
        assert {r.conv_id: [tuple(x) for x in r.turns] for r in got} == want
        assert {r.conv_id: r.learned for r in got} == {c: "".join(t for role, t in turns if role == "assistant") for c, turns in want.items()}
        for r in got:
            assert all(mark not in x.text for x in r.segments[1::3] for mark in ("<|", "</s>", "[INST]", "[/INST]"))


def test_empty_log_and_text_without_words(spark):
    assert chats.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, None, None, None, None, None, None)], SCHEMA)
    assert [x.text for x in chats.format_chats(one).first().segments] == ["<|start|><|text|>", "", "<|end|>"]


def test_long_answer_in_many_pieces(spark):
    pieces = [(1, i, 1, "delta", "assistant", f"{i} <|end|> ", "extra") for i in range(5000)]
    row = chats.format_chats(spark.createDataFrame(pieces, SCHEMA)).select(chats.learned_text("segments").alias("text")).first()
    assert row.text == "".join(f"{i} <|end|> " for i in range(5000))
