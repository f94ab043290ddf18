"""Chat formatting and its way back; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoloom.llm import chat, documents

MESSAGES = f"conv_id long, turn long, role string, parts array<{chat.PART}>, formatted string"


def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, ref, width, height, seconds, pages


def test_any_text_comes_back(spark):
    rng = random.Random(1)
    bits = ["<", "|", "\\", ">", "<|turn|>", "<|text|>", "<|end|>", "<\\|end|>", "é😀", "\n", "$1", "a"]
    rows = [(c, t, rng.choice(["user", "assistant", "<|turn|>", None, "x<"]),
             rng.choice([None, "", "".join(rng.choices(bits, k=rng.randint(1, 12)))]))
            for c in range(150) for t in range(rng.randint(1, 6))]
    rng.shuffle(rows)
    got = documents.conversation_digests(spark.createDataFrame(
        [(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, no int")).collect()
    want = defaultdict(list)
    for c, _, role, text in sorted(rows, key=lambda r: r[:2]):
        want[c].append((role or "", text or ""))
    assert len(got) == len(want)
    for r in got:
        turns = want[r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["loss_chars"] == len(learned)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_attachments_become_placeholders(spark):
    rows = [(1, 0, "user", [part("text", "Look: <|image|>"), part("image", ref="s3://a.png", width=57, height=28),
                            part("text", "and"), None, part("audio", ref="b.wav", seconds=1.5)], "x"),
            (1, 1, "assistant", [part("text", "Fine"), part("document", ref="c.pdf", pages=2), part("text", "!")], "x"),
            (2, None, None, None, "x"), (2, 0, "assistant", [part(None, "no kind"), part("image")], "x")]
    got = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    first = got[1]["formatted"]
    assert first == ("<|turn|>user<|text|>Look: <\\|image|><|image|><|text|>and<|audio|><|end|>"
                     "<|turn|>assistant<|text|>Fine<|document|><|text|>!<|end|>")
    assert [(first[a["start"]:].split(">")[0], a["kind"], a["ref"], a["tokens"]) for a in got[1]["attachments"]] == [
        ("<|image|", "image", "s3://a.png", 3), ("<|audio|", "audio", "b.wav", 38), ("<|document|", "document", "c.pdf", 3000)]
    assert [first[s["start"]:s["end"]] for s in got[1]["loss"]] == ["Fine", "!"]
    assert got[2]["formatted"] == "<|turn|><|end|><|turn|>assistant<|text|>no kind<|image|><|end|>"
    assert got[2]["n_turns"] == 2 and got[2]["attachments"][0]["tokens"] == 1


def test_unknown_parts_end_the_job(spark):
    rows = spark.createDataFrame([(1, 0, "user", [part("hologram")], "x")], MESSAGES)
    with pytest.raises(Exception, match="unknown kind of content part: hologram"):
        chat.format_conversations(rows).collect()


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")],
                                 "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(rows.withColumn("parts", chat.text_part(F.col("text"))))
    assert [t["text"] for t in made.select(chat.read_turns(F.col("formatted"))).first()[0]] == ["a", "a", "b"]
    assert documents.conversation_digests(rows.limit(0)).collect() == []
