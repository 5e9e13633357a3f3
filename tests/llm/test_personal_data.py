"""Personal data spans against plain regular expressions; all values are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from riskweave.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "none here", "a@b.co", "x a.b+c@d-e.f.g_h@i.jk, é@ü.de q@q", "a@b@c.de a@b..c @x.yz", "1.2.3.4.5.6.7.8 999.1.2.3.4 0255.0.0.000",
    "256.1.1.1 1.1.1.1 12.34", "card 4984679480657546 or 4984-6794 8065-7546, not 4984679480657547", "+1 (684) 555-8031 x +49 30 1234567890123456 +1",
    "é 4111 1111 1111 1111 é +4111 1111 1111 111 1", "+1 (684) 555-8031\n10.0.0.1\nme@x.org " * 40, "a" * 30_000 + " 1 " * 100 + "9" * 9_000 + " z@z.zz",
]


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "phone" and not 10 <= len(number) <= 15:
                continue
            if kind == "card":
                digits = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(number))]
                if not 14 <= len(number) <= 19 or sum(d - 9 * (d > 9) for d in digits) % 10:
                    continue
            out.append((m.start(), rank, kind, m.end()))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(i, t, -1, None) for i, t in enumerate(rows)], "doc_id long, text string, n_chars long, base string")


def test_spans_match_plain_expressions(spark):
    found = personal_data.find_personal_data(table(spark, TEXTS)).select("row.doc_id", "base").collect()
    assert {r.doc_id: [(s.start, s.rank, s.kind, s.end) for s in r.base] for r in found} == {
        i: plain_spans(t) for i, t in enumerate(TEXTS)}


def test_masking_keeps_all_other_text(spark):
    docs = table(spark, TEXTS + TEXTS[:1])
    clean = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert personal_data.sanitise(docs).columns == docs.columns
    assert clean[0].text is None and clean[2].text == "none here" and clean[2].n_chars == 9
    assert clean[3].text == "[EMAIL]"
    assert clean[11].text == "[PHONE]\n[IP]\n[EMAIL] " * 40
    assert not any(plain_spans(r.text) for r in clean.values())
    assert personal_data.sanitise(docs.limit(0)).count() == 0


def other_words(i, n=12):
    return " ".join(f"word{i}x{k}" for k in range(n))


def revealed(spark, rows):
    found = personal_data.find_personal_data(table(spark, rows)).select("row.doc_id", "text", "spans").collect()
    return {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind in ("term", "removed")] for r in found}


def test_words_that_reveal_a_value_are_found(spark):
    rows = [f"note {i} by Zebulon at zeb@made-up.org and {other_words(i)}" for i in range(6)]
    rows += [f"and other note of kind{i} for any{i}@made-up.org here {other_words(100 + i)}" for i in range(60)]
    extra = revealed(spark, rows)
    assert all(extra[i] == ["Zebulon"] for i in range(6)) and not any(extra[i] for i in range(6, 66))


def test_a_revealing_word_is_masked_wherever_it_stands(spark):
    far = "common words " * 20
    rows = [f"write to zeb@made-up.org {far} Zebulon {other_words(i)} {far} Zebulon" for i in range(12)]
    rows += [f"{far} met ZEBULON there, 9-Zebulon, not Zebulon-like xZebulon"]
    rows += [f"{far} write to nobody there, met number {i}" for i in range(2000)]
    extra = revealed(spark, rows)
    assert all(extra[i] == ["Zebulon", "Zebulon"] for i in range(12)) and extra[12] == ["ZEBULON", "Zebulon"]
    assert not any(extra[i] for i in range(13, len(rows)))


def test_ordinary_words_stay_in_a_corpus_of_any_size(spark):
    rows = [f"{other_words(i)} mail any{i}@made-up.org or ask{i // 2} {other_words(i)}" for i in range(3_000)]
    # Edited copies of one text share their words with its address, which tells nothing.
    rows += [f"{other_words(-1, 40)} copy{i} me@made-up.org" for i in range(30)]
    assert not any(revealed(spark, rows).values())


def test_running_totals(spark):
    values = [[], [3], [1, 2, 3, 4, 5], list(range(100))]
    df = spark.createDataFrame([(v,) for v in values], "v array<long>")
    got = [r[0] for r in df.select(personal_data.running(F.col("v"), lambda x, y: x + y)).collect()]
    assert got == [[sum(v[:i + 1]) for i in range(len(v))] for v in values]
