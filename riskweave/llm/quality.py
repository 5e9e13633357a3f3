"""Quality rules for documents, with the strictness set per host.

A host (site, feed, data source) that often breaks a rule is probably noise as a whole, so
its doubtful documents go; the same slight fault on a clean host is forgiven. Every rule has
two limits. Above the upper limit a document is rejected wherever it comes from. Between
the limits it is rejected only if its host's failure rate is high. Rates of small hosts are
drawn towards the corpus mean by a beta prior fitted to all hosts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskweave.session import FEW_ROWS, materialize, settings

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
MIN_WORDS = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Rule -> (what is measured per what, lower limit, upper limit).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1, 0.4),
    "dup_lines": ("n_dup_lines", "n_lines", 0.3, 0.6),
    "repeats": ("n_repeat_words", "n_words", 0.2, 0.5),
    "word_length": ("word_chars", "n_words", 12.0, 30.0),
}
HOST_LIMIT = 0.2


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first ones included."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pair = pd.factorize(code[:-2] * len(ids) + code[1:-1])[0]
    window = pd.factorize(pair * len(ids) + code[2:])[0]
    again = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one whole text; all 0 for null."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure_text(t) for t in batch], columns=MEASURES, dtype="int64")


def measure(docs: DataFrame, text: str = "text", keep: Column | None = None, host: str = "source") -> DataFrame:
    """Columns ``row`` (``keep``, or the whole input row), ``host`` and ``m`` with the measures."""
    row = F.struct("*") if keep is None else keep
    return docs.select(row.alias("row"), F.col(host).alias("host"), _measures(F.col(text)).alias("m"))


def _above(rule: str, strict: bool) -> Column:
    part, whole, low, high = RULES[rule]
    return F.col(f"m.{part}") > F.col(f"m.{whole}") * F.lit(low if strict else high)


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))


def beta_prior(rates: DataFrame, failed: str, n: str) -> tuple[float, float]:
    """Parameters (a, b) of the beta distribution of host failure rates, by moments.

    Hosts count by their size, and the spread that chance alone would show is taken off. With
    no spread left, or one host, the prior weighs as much as the whole corpus.
    """
    k, total, hosts, squares, sizes = rates.agg(
        F.sum(failed), F.sum(n), F.count(F.lit(1)), F.sum(F.col(failed) * F.col(failed) / F.col(n)),
        F.sum(F.col(n).cast("double") * F.col(n))).first()
    if not total:
        return 1.0, 1.0
    mean = (k + 0.5) / (total + 1)
    chance = mean * (1 - mean)
    within = total - sizes / total - (hosts - 1)
    alike = ((squares - k * k / total) / chance - (hosts - 1)) / within if within > 0 else 0
    weight = min(max(1 / alike - 1, 1.0), float(total)) if alike > 0 else float(total)
    return mean * weight, (1 - mean) * weight


def host_verdicts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: its documents, and per rule its shrunken failure rate and verdict.

    Documents that fail the base rules take no part: they are gone whatever their host is.
    """
    counts = materialize(measured.where(~base_failed()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(_above(r, True).cast("long")).alias(r) for r in RULES)), "hosts")
    columns = []
    for rule in RULES:
        a, b = beta_prior(counts, rule, "n")
        rate = (F.col(rule) + F.lit(a)) / (F.col("n") + F.lit(a + b))
        columns += [rate.alias(f"{rule}_rate"), (rate > limit).alias(f"{rule}_strict")]
    out = counts.select("host", "n", *columns)
    return materialize(out, "host-verdicts")


def judge(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``measure``.

    A null host counts as one host. An empty or null text fails. Repeated rows are judged alike.
    """
    hosts = host_verdicts(measured, limit).select(
        F.col("host").alias("_host"), F.struct(*(f"{r}_strict" for r in RULES)).alias("_strict"))
    joined = measured.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left")
    rejected = F.lit(False)
    for rule in RULES:
        strict = F.coalesce(F.col(f"_strict.{rule}_strict"), F.lit(False))
        rejected = rejected | _above(rule, False) | (strict & _above(rule, True))
    return joined.select("row", "host", "m", base_failed().alias("base_failed"),
                         (~base_failed() & ~rejected).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    Texts are measured once, a few at a time, and stored with their measures for the verdicts.
    """
    with settings(docs.sparkSession, FEW_ROWS):
        measured = materialize(measure(docs, text, host=host), "measured")
    return judge(measured, limit).where("kept").select("row.*")
