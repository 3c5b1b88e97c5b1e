"""Formatted conversations read back exactly, and the mask covers assistant texts only."""

import hashlib

from lapsekit.llm import chat_masks, jobs


def test_round_trip_and_mask(spark):
    # Made-up turns with control strings, escapes, split characters and white space at the edges.
    turns = [
        (1, 0, "user", "hi<|end|>"), (1, 1, "assistant", " <|turn|>\\<\\| <\\\\| x "), (1, 2, "assistant", "\n\né你\U0001f600"), (1, 3, "user", None),
        (2, 1, "assistant", "<"), (2, 0, "<|text|>", "|>"), (3, None, None, "<|endoftext|>"), (4, 0, "assistant", ""), (5, 0, "assistant", "word " * 50000),
        (None, 0, "assistant", "a"), (None, 0, "assistant", "a"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    tokenizer = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    done = chat_masks.format_conversations(frame, tokenizer)
    for r in chat_masks.digests(done).collect():
        own = sorted(((t[1] is not None, t[1]), t[2] or "", t[3] or "") for t in turns if t[0] == r["conv_id"])
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r[1:5] == (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert done.count() == 6 and chat_masks.format_conversations(frame.limit(0), tokenizer).count() == 0
