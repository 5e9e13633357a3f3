"""Chat formatting: everything comes back, whatever the texts hold. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools

from riskweave.llm import chat

PARTS = ["<|im_end|>", "<|im_start|>", "\n", "assistant", "<", "|", "\\", "<\\|", "<|br|>", "x"]


def test_every_mixture_of_control_strings_comes_back(spark):
    texts = ["".join(p) for n in range(4) for p in itertools.product(PARTS, repeat=n)]
    rows = [(i // 3, i % 3, ("user", "assistant", text[:9])[i % 3], text, "x") for i, text in enumerate(texts)]
    rows += [(-1, None, None, None, "x"), (-1, 5, "assistant", "last", "x"), (-1, 5, "assistant", "last", "x"), (None, 0, "user", "no id", "x")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string"))
    back = {r.conversation: r for r in chat.read_back(formatted).collect()}
    source = {}
    for conv, turn, role, text, _ in rows:
        source.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, turns in source.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        assert (back[conv].n_turns, back[conv].turns_sha256, back[conv].loss_chars, back[conv].loss_sha256) == (
            len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learned), digest(learned))


def test_plain_texts_are_not_escaped(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a < b | c \\ d"), (1, 1, "assistant", "yes")], "conv_id int, turn int, role string, text string")
    assert chat.format_conversations(rows).first().formatted == (
        "<|im_start|>user\na < b | c \\ d<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n")
    assert chat.format_conversations(rows.limit(0)).count() == 0
