"""Chat formatting: control strings come back as text, wherever parts divide them.  All messages are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.llm import chat


def test_control_strings_divided_over_parts_are_read_back(spark):
    rng, rows, expected = random.Random(5), [], {}
    pieces = ["<|end|>", "<|turn|>", "<|text|>", "</s>", "[INST]", "[/INST]", "<\\|end|>", "<|image|>", "x", "\\", "<", "é\n"]
    for conv in range(200):
        expected[conv] = []
        for turn, role in enumerate(["user", "assistant"] * 2):
            text = "".join(rng.choices(pieces, k=rng.randint(0, 5)))
            cuts = sorted(rng.randint(0, len(text)) for _ in range(rng.randint(0, 6)))
            parts = [("text", text[a:b], None, None) for a, b in zip([0, *cuts], [*cuts, len(text)])]
            rows.append((conv, turn, role, parts))
            expected[conv].append((role, text))
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{chat.PART}>")
    found = chat.format_conversations(messages).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                                       chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == expected
    assert {r.conv_id: r.loss for r in found} == {c: "".join(text for role, text in turns if role == "assistant") for c, turns in expected.items()}


def test_no_messages(spark):
    assert chat.format_conversations(spark.createDataFrame([], f"conv_id long, turn long, role string, content array<{chat.PART}>")).collect() == []
