"""SentencePiece encoding and decoding in batches, with the ids of the library.

Words of equal length advance together, one character at a time. For each end, the hashes of the
substrings that end there are looked up among the sorted hashes of the pieces; the piece that
continues a valid encoding is stored as the back-pointer. In a merge (BPE) vocabulary exactly one
does: adjacent pieces are valid if no merge across the cut would have come before those that
made them. So this Viterbi pass needs no scores of whole paths and still gives what merging gives.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Longer words, which hardly repeat, are merged one by one.
LONG_WORD = 48
KNOWN_WORDS = 150_000
#: Leading bits of a hash that tell most substrings from pieces without a search.
FILTER_BITS = 20
NEVER = np.int64(2 ** 62)


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


class Vocabulary:
    """Pieces of a merge model with byte pieces for unknown characters."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=os.path.expandvars(path))
        m, ids = self.model, range(self.model.get_piece_size())
        self.score = {m.id_to_piece(i): m.get_score(i) for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        self.ids = {p: m.piece_to_id(p) for p in self.score}
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.plain = [b"" if m.is_control(i) else bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i)
                      else m.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        made = [(p, *self.merged(p)) for p in self.score if SPACE not in p[1:]]
        whole = sorted((p for p, parts, _ in made if len(parts) == 1), key=lambda p: (len(p) > 1, -self.score[p] if len(p) > 1 else 0, p))
        number = {p: k for k, p in enumerate(whole)}
        self.singles = sum(len(p) == 1 for p in whole)
        self.piece_id = np.array([self.ids[p] for p in whole] + [-1])
        self.length = np.array([len(p) for p in whole] + [1])
        halves = {p: last for p, parts, last in made if len(parts) == 1 and last}
        self.first = np.array([number[halves[p][0]] if p in halves else -1 for p in whole] + [-1])
        self.second = np.array([number[halves[p][1]] if p in halves else -1 for p in whole] + [-1])
        hashes = np.array([_prefix_hashes(_codes([p]))[0, -1] for p in whole], np.uint64)
        self.order = np.argsort(hashes)
        self.keys = hashes[self.order]
        self.seen = np.zeros(2 ** FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.longest = int(self.length.max())
        self.power = np.cumprod(np.r_[np.uint64(1), np.full(2 * self.longest + 1, BASE)], dtype=np.uint64)

    def merged(self, word: str) -> tuple[list[str], tuple[str, str] | None]:
        """Pieces of one word by merging the best pair again and again, and the last pair merged."""
        part, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[float, int, str, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(part) and (best := self.score.get(part[i] + part[after[i]])) is not None:
                heapq.heappush(heap, (-best, i, part[i], part[after[i]]))

        for i in range(len(word)):
            offer(i)
        last = None
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j >= len(part) or part[j] != b:
                continue
            last, part[i], part[j], after[i] = (a, b), a + b, "", after[j]
            if after[j] < len(part):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in part if p], last

    def spelled(self, pieces: list[str]) -> list[int]:
        return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes, -1 for none."""
        out = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        some = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == some, self.order[at], -1)
        return out

    def fits(self, prefix: np.ndarray, row: np.ndarray, cut: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps the cut between the pieces ``left`` and ``right`` of each row.

        The merges beside the cut are undone, last one first. A pair that touches the cut would
        have joined if its merge comes before the next one that takes part of it away.
        """
        out = np.ones(len(left), bool)
        at, until = np.arange(len(left)), np.full(len(left), NEVER)
        while len(at):
            start, end = cut - self.length[left], cut + self.length[right]
            joined = self.find(prefix[row, end] - prefix[row, start] * self.power[end - start])
            broken = (joined >= 0) & (joined < until)
            out[at[broken]] = False
            more = ~broken & (np.maximum(left, right) >= self.singles) & (np.maximum(self.second[left], self.first[right]) >= 0)
            at, row, cut, left, right = at[more], row[more], cut[more], left[more], right[more]
            a, b = np.where(left == len(self.length) - 1, -1, left), np.where(right == len(self.length) - 1, -1, right)
            undo_left = a > b
            # Of equal merges the one further left comes first.
            until = np.where(undo_left, left, right + 1)
            left, right = np.where(undo_left, self.second[left], left), np.where(undo_left, right, self.first[right])
        return out

    def encode_equal(self, words: list[str]) -> list[list[int]]:
        """Ids of words of one length."""
        codes = _codes(words)
        prefix, (n, size) = _prefix_hashes(codes), codes.shape
        unknown = len(self.length) - 1
        back = np.full((size + 1, n), -1)
        for end in range(1, size + 1):
            starts = np.arange(max(end - self.longest, 0), end)
            hashes = prefix[:, end, None] - prefix[:, starts] * self.power[end - starts]
            piece = self.find(hashes.ravel()).reshape(hashes.shape)
            piece[:, -1] = np.where(piece[:, -1] < 0, unknown, piece[:, -1])
            row, k = np.nonzero(piece >= 0)
            piece, cut = piece[row, k], starts[k]
            good = cut == 0
            inner = np.flatnonzero(~good)
            good[inner] = self.fits(prefix, row[inner], cut[inner], back[cut[inner], row[inner]], piece[inner])
            np.maximum.at(back[end], row[good], piece[good])
        out: list[list[int]] = [[] for _ in words]
        at = np.full(n, size)
        while (row := np.flatnonzero(at > 0)).size:
            piece = back[at[row], row]
            for i, p, end in zip(row.tolist(), self.piece_id[piece].tolist(), at[row].tolist()):
                out[i] += [p] if p >= 0 else [self.bytes[b] for b in reversed(words[i][end - 1].encode())]
            at[row] -= self.length[piece]
        return [ids[::-1] for ids in out]


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class WordPieces(dict):
    """Ids (as bytes) by word, words being what stands from one run of spaces to the next."""

    def __init__(self, path: str):
        super().__init__()
        self.vocabulary = vocabulary(path)

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > KNOWN_WORDS:
            self.clear()
            new = list(words)
        equal = defaultdict(list)
        for w in new:
            if len(w) > LONG_WORD or w[1:2] == SPACE:
                self[w] = np.array(self.vocabulary.spelled(self.vocabulary.merged(w)[0]), np.int32).tobytes()
            else:
                equal[len(w)].append(w)
        for group in equal.values():
            self.update(zip(group, (np.array(x, np.int32).tobytes() for x in self.vocabulary.encode_equal(group))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = []
        for text in texts:
            words = self.vocabulary.model.normalize(text).split(SPACE) if text else [""]
            # Each space belongs to the word after it; those before another space join up.
            out, spaces = [words[0]] if words[0] else [], 0
            for w in words[1:-1]:
                spaces += 1
                if w:
                    out.append(SPACE * spaces + w)
                    spaces = 0
            if len(words) > 1:
                out.append(SPACE * (spaces + 1) + words[-1])
            split.append(out)
        self.learn({w for words in split for w in words})
        return [np.frombuffer(b"".join([self[w] for w in words]), np.int32) for words in split]


@functools.lru_cache(maxsize=1)
def word_pieces(path: str) -> WordPieces:
    """Kept between the tasks of a worker."""
    return WordPieces(path)


def decode(ids: np.ndarray, path: str) -> str:
    """The text of ids, without the space that encoding puts in front."""
    plain = vocabulary(path).plain
    return b"".join(plain[i] for i in ids).decode(errors="replace").removeprefix(" ")


#: Texts that are split into words at a time.
TOGETHER = 1024


def encoded(path: str) -> Callable[..., Column]:
    """A function of a text column that gives its ids; null and empty texts have none."""
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = word_pieces(path)
        for batch in texts:
            values = [t or "" for t in batch]
            yield pd.Series([ids for i in range(0, len(values), TOGETHER) for ids in known.encode(values[i:i + TOGETHER])], dtype=object)

    encode.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(encode, "array<int>")


def read_back(path: str) -> Callable[..., Column]:
    """A function of a text column that gives its ids and whether they give the text again, spaces for ``SPACE``."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = word_pieces(path)
        for batch in texts:
            values = [t or "" for t in batch]
            ids = [x for i in range(0, len(values), TOGETHER) for x in known.encode(values[i:i + TOGETHER])]
            same = [decode(x, path) == t.replace(SPACE, " ") for x, t in zip(ids, values)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": pd.Series(same, dtype=bool)})

    run.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, "ids array<int>, restored boolean")


def decoded(path: str) -> Callable[..., Column]:
    """A function of an id column that gives the text."""
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else decode(x, path) for x in ids], dtype=object)

    text.__annotations__ = {"ids": pd.Series, "return": pd.Series}
    return F.pandas_udf(text, "string")


def with_pieces(docs: DataFrame, model: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with a column of ids, which replaces one of that name."""
    return docs.withColumn(into, encoded(model)(F.col(text)))
