"""Quality rules: measures against a plain count, and host verdicts."""

from __future__ import annotations

import re

import pytest

from riskweave.llm import quality

WORDS = "one two three four five six seven eight nine ten".split()


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), dup, len(covered))


@pytest.mark.parametrize("text", [
    None, "", " \n\t ", "a", "a a a a a", "a b c a b c", "é ü x\x0by\n\nx\n x\nx", "a|b <c> ##\n \n \n", "a b a b a b a",
    "\x85   a\r\nb\r\nb\r\n", "one two three " * 50 + "end"])
def test_measures_match_a_plain_count(text):
    assert quality.measure_text(text) == plain_measures(text)


def prose(i, n=60):
    return " ".join(f"{WORDS[(i + k * k) % 10]}{i}x{k}" for k in range(n))


def test_verdicts_follow_the_host(spark):
    slight = " ".join(f"w{k}" + ("#" if k % 5 == 0 else "") for k in range(100))
    rows = [(i, prose(i), "clean", 1) for i in range(60)] + [(100, slight, "clean", 1)]
    rows += [(200 + i, slight + f" {i}", "noisy", 1) for i in range(40)] + [(300, prose(300), "noisy", 1)]
    rows += [(400, "# " * 80, "clean", 1), (401, None, None, 1), (402, "", "clean", 1), (403, prose(7), None, 1),
             (403, prose(7), None, 1), (None, prose(8, 20_000), "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host int")
    kept = [r.doc_id for r in quality.keep_good(docs).collect()]
    assert sorted(kept, key=str) == sorted([*range(60), 100, 300, 403, 403, None], key=str)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_small_hosts_are_drawn_to_the_mean(spark):
    rates = spark.createDataFrame([(f"h{i}", 100, i % 3) for i in range(30)] + [("tiny", 1, 1)], "host string, n long, bad long")
    a, b = quality.beta_prior(rates, "bad", "n")
    assert (1 + a) / (1 + a + b) < 0.5
    assert quality.beta_prior(rates.limit(0), "bad", "n") == (1.0, 1.0)
