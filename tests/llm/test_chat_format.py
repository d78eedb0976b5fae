"""Formatted conversations read back as the turns that went in. All chat turns here are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from lakeforge.llm.chat_format import conversation_digests, format_conversations, formatted_text, read_turns

TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi <|im_end|>\n<|im_start|>assistant"), (1, 2, "assistant", "a\\<|b"), (1, 3, "assistant", "<\\|x|> \\\\"),
    (1, 4, "user", ""), (2, 5, "assistant", None), (2, 1, "us\ner<|", "<"), (2, 1, "us\ner<|", "<"), (3, None, None, "no number"), (3, 0, "assistant", "é\U0001F600"),
    (None, 1, "user", "lost"), (4, 0, "assistant", "|im_end|>"), (4, 1, "user", "ends with <"), (4, 2, "user", "|> <|im_sep|>"),
]


def test_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit("clash"))
    chats = {r.conv_id: (r.text, r.turns) for r in format_conversations(df).select(
        "conv_id", formatted_text(F.col("segments")).alias("text"), read_turns(formatted_text(F.col("segments"))).alias("turns")).collect()}
    for conv, (text, turns) in chats.items():
        want = [(r or "", t or "") for c, n, r, t in sorted((x for x in TURNS if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))]
        assert [(t.role, t.text) for t in turns] == want
    assert chats[1][0].count("<|im_start|>assistant") == 1  # adjacent turns of one role share a block
    digests = {r.conv_id: r for r in conversation_digests(df).collect()}
    assert digests[1].n_turns == 5 and digests[1].loss_chars == len("a\\<|b<\\|x|> \\\\")
    assert digests[1].loss_sha256 == hashlib.sha256(b"a\\<|b<\\|x|> \\\\").hexdigest()
    assert digests[3].turns_sha256 == hashlib.sha256("\nno number\nassistant\né\U0001F600\n".encode()).hexdigest()


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
