"""Conversations must survive being written as training texts. All turns are made up for the test."""

import random

from pyspark.sql import functions as F

from creditloop.llm.chat_format import format_chats, learned_text, read_turns, training_text

SCHEMA = "conv_id long, turn long, role string, text string, segments string"

PIECES = ["<|im_start|>", "<|im_end|>", "<|im_sep|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<\\/s>", "<", "[", "\\", "|im_end|>", "s>", "\n", "%0A", "ok", "é", "日本", " "]


def written(spark, rows):
    chats = format_chats(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA))
    texts = chats.select("conv_id", training_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    return {r["conv_id"]: r for r in texts.select("*", read_turns(F.col("text")).alias("turns")).collect()}


def test_text_of_a_conversation(spark):
    rows = [(1, 1, "assistant", "Hi"), (1, 0, "user", "Hello </s>"), (1, 2, "assistant", "there")]
    got = written(spark, rows)[1]
    assert got["text"] == "<|im_start|>user\nHello <\\/s><|im_end|>\n<|im_start|>assistant\nHi<|im_sep|>there<|im_end|>\n"
    assert got["learned"] == "Hithere"


def test_control_strings_come_back_and_never_stand_in_the_text(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(300):
        for turn in range(draw.randint(1, 6)):
            role = draw.choice(["user", "assistant", "system", "<|im_end|>", "a\nb%0A", ""])
            rows.append((conv, turn, role, "".join(draw.choices(PIECES, k=draw.randint(0, 8)))))
    got = written(spark, rows)
    for conv in range(300):
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == turns
        assert got[conv]["learned"] == "".join(text for role, text in turns if role == "assistant")
        runs = sum(i == 0 or turns[i][0] != turns[i - 1][0] for i in range(len(turns)))
        text = got[conv]["text"]
        assert text.count("<|im_start|>") == text.count("<|im_end|>") == runs
        assert text.count("<|im_sep|>") == len(turns) - runs
        assert not any(mark in text for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(None, 0, "user", "a"), (2, None, None, None), (2, 0, "user", "x"), (2, 0, "user", "x"), (3, 0, "assistant", "y" * 300_000)]
    got = written(spark, rows)
    assert [tuple(t) for t in got[2]["turns"]] == [("", ""), ("user", "x"), ("user", "x")]
    assert [tuple(t) for t in got[None]["turns"]] == [("user", "a")]
    assert len(got[3]["learned"]) == 300_000
    assert written(spark, []) == {}
