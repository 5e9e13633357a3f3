"""Token counts and piece ids against the tokenizers' own libraries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskweave.llm import jobs, pieces, token_counts
from riskweave.session import materialize

MODEL, VOCABULARY = "$TOKENIZER_DIR/piece_bpe_32k.model", "$TOKENIZER_DIR/word_bpe_49k.json"
TEXTS = [
    None, "", " ", "  ", "a", "Plain words, isn't it?  Twice  spaced\nand\tmore ", "x<|endoftext|>y <|endoftext|> <|STARTOFTEXT|>", "ΣΟΦΟΣ é é ﬁ",
    "日本語テスト \U0001f600‍\U0001f600", "a" * 3000, "ab " * 4000, "   lead and trail   ", "<s> </s> <0x41> \x00", " x y\x0bz", "don't 'tis 12345 3.14",
    "thingthatingly " * 3 + "unbreakable-antidisestablishmentarianism" * 3,
]


def table(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate([*TEXTS, TEXTS[5]])], "doc_id long, text string, tokens int")


def test_counts_match_the_library(spark):
    library = Tokenizer.from_file(os.path.expandvars(VOCABULARY))
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    counted = token_counts.with_prefix_counts(table(spark), VOCABULARY)
    for r in counted.select("row.text", "tokens").collect():
        assert r.tokens.n_tokens == count(r.text)
        step = max(len(r.tokens.ends) // 20, 1)
        assert all(count((r.text or "")[:e]) == n for e, n in list(zip(r.tokens.ends, r.tokens.counts))[::step])


def test_budgets_and_cuts(spark):
    text = "one two  three four"
    tokens = token_counts.with_prefix_counts(spark.createDataFrame([(text,)], "text string"), VOCABULARY)
    cut = [token_counts.chars_within(F.col("tokens"), n) for n in (0, 1, 2, 3, 99)]
    assert list(tokens.select(*(c.alias(f"c{i}") for i, c in enumerate(cut))).first()) == [0, 3, 8, 14, 19]
    until = [token_counts.tokens_until(F.col("tokens"), F.lit(n)) for n in (0, 3, 6, 19)]
    assert list(tokens.select(*(c.alias(f"c{i}") for i, c in enumerate(until))).first()) == [0, 1, 1, 4]


def test_ids_match_the_library_and_give_the_text_again(spark):
    library = SentencePieceProcessor(model_file=os.path.expandvars(MODEL))
    ids = pieces.with_pieces(table(spark), MODEL)
    for r in ids.select("text", "ids", pieces.decoded(MODEL)("ids").alias("again")).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.again == (r.text or "")
    assert pieces.with_pieces(table(spark).limit(0), MODEL).count() == 0


def test_ids_are_stored_once_without_the_texts(spark, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "materialize", lambda df, name: stored.append(df.columns) or materialize(df, name))
    texts = ["Two  words\n", "▁ sign", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.document_pieces(spark, str(tmp_path)).orderBy("doc_id").collect()
    model = SentencePieceProcessor(model_file=os.path.expandvars(jobs.MODEL))
    assert [r["ids"] for r in rows] == [model.encode(t or "") for t in texts]
    assert [r["restored"] for r in rows] == [model.decode(r["ids"]) == (t or "").replace("▁", " ") for r, t in zip(rows, texts)]
    assert len(stored) == 1 and "text" not in stored[0]


def test_batches_agree_with_merging_one_by_one():
    vocabulary = pieces.vocabulary(MODEL)
    words = sorted({w for t in TEXTS if t for w in t.split()} | {a + b for a in ("an", "ing", "th", "é") for b in ("ation", "er", "日", "sth")})
    for size in {len(w) for w in words if len(w) < 100}:
        equal = [w for w in words if len(w) == size]
        assert vocabulary.encode_equal(equal) == [vocabulary.spelled(vocabulary.merged(w)[0]) for w in equal]
