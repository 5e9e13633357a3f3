"""Token counts of whole texts and of every prefix that ends with a word.

The count after word i is the count after word i - 1 plus the tokens of word i, as no token of
the vocabularies meant here spans white space. Each distinct word is encoded once per worker.
The stored counts then answer how long a text is, where a budget of tokens ends, and what any
cut costs, without encoding again.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose counts a worker keeps at a time.
KNOWN_WORDS = 400_000


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCounts(dict):
    """Tokens by word; unknown words are encoded together."""

    def __init__(self, path: str):
        super().__init__()
        self.path = path

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > KNOWN_WORDS:
            self.clear()
            new = list(words)
        encoded = _tokenizer(self.path).encode_batch_fast(new, add_special_tokens=False)
        self.update(zip(new, map(len, encoded)))


@functools.lru_cache(maxsize=1)
def word_counts(path: str) -> WordCounts:
    """Kept between the tasks of a worker."""
    return WordCounts(path)


def _prefixes(path: str) -> Callable[..., Column]:
    def prefixes(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = word_counts(path)
        for batch in texts:
            rows = []
            for text in batch:
                words = (text or "").replace("\n", " ").split(" ")
                known.learn(set(words))
                counts = np.cumsum([known[w] for w in words])
                ends = np.cumsum([len(w) + 1 for w in words]) - 1
                rows.append((int(counts[-1]), ends, counts))
            yield pd.DataFrame(rows, columns=["n_tokens", "ends", "counts"])

    prefixes.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(prefixes, "n_tokens long, ends array<int>, counts array<int>")


def with_prefix_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``row`` (the whole input row) and ``tokens``: n_tokens, and per word its end in code points
    and the tokens up to there. Null and empty texts have none."""
    return docs.select(F.struct("*").alias("row"), _prefixes(vocabulary)(F.col(text)).alias("tokens"))


def chars_within(tokens: Column, budget: int) -> Column:
    """Length of the longest prefix of whole words with at most ``budget`` tokens."""
    return F.coalesce(F.array_max(F.transform(tokens["counts"], lambda n, i: F.when(n <= budget, F.get(tokens["ends"], i)))), F.lit(0))


def tokens_until(tokens: Column, chars: Column) -> Column:
    """Tokens of the whole words within the first ``chars`` code points."""
    return F.coalesce(F.array_max(F.transform(tokens["ends"], lambda end, i: F.when(end <= chars, F.get(tokens["counts"], i)))), F.lit(0))
