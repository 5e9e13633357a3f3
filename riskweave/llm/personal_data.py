"""Personal data in texts: known forms by pattern, and words that give them away.

Mail addresses, IP addresses, card and phone numbers are found by pattern and checked. Other
words of the same texts can reveal the person after the number itself is gone. How strongly a
word does so is estimated from the corpus: the share of the word's texts that hold the value, with
the lower end of its confidence interval for the share, weighed by the pointwise mutual information
of the two. A word that shares a text or two with a value may do so by chance, in a corpus of any
size, and reveals nothing. Words above one limit are generalised, above a higher one removed,
wherever they stand.

Everything is made of built-in functions. Positions are in code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import materialize

#: Possessive repeats and the look-behinds keep the time linear in the text and the results the same.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this can't hold the kind.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LABELS = {**{kind: f"[{kind.upper()}]" for kind in PATTERNS}, "term": "[TERM]", "removed": ""}
WORD = r"[\p{L}][\p{L}\p{N}'_-]{2,}+"
#: Squared width of the confidence interval, in standard deviations: 95% on one side.
Z2 = 1.645 ** 2
GENERALISE, REMOVE = 0.5, 0.8
#: Texts of one value that share more of their words than this are copies and tell nothing apart.
ALIKE = 0.5


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``merge``, in n log n steps."""
    size = F.size(values)

    def step(done: Column, bit: Column) -> Column:
        by = F.least(F.call_function("shiftleft", F.lit(1), bit), size)
        earlier = F.concat(F.array_repeat(F.lit(None).cast("long"), by), F.slice(done, 1, size - by))
        return F.zip_with(done, earlier, lambda x, y: F.when(y.isNull(), x).otherwise(merge(x, y)))

    steps = F.ceil(F.log2(F.greatest(size, F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), steps), values, step)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.split(F.reverse(number), "")

    def value(digit: Column, i: Column) -> Column:
        twice = 2 * digit.cast("int")
        return F.when(i % 2 == 0, digit.cast("int")).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(F.filter(backwards, lambda d: d != ""), value), F.lit(0), lambda s, d: s + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*+[0-9]{0,3}(?:\.|$)){4}") & F.forall(
            F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "0").cast("int") <= 255)
    if kind == "card":
        return F.when(F.length(digits(found)).between(14, 19), luhn(digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(digits(found)).between(10, 15)
    return F.lit(True)


def _spans(text: Column, found: Column, pattern: str | Column) -> Column:
    """(start, end, value) of each match: the text between matches tells where they are."""
    between = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: (F.length(m) + F.length(gap)).cast("long"))
    return F.zip_with(found, running(steps, lambda x, y: x + y), lambda m, end: F.struct(
        (end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")))


def with_values(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the whole input row), ``text`` (null becomes empty) and ``base``: the checked
    spans (start, rank, kind, end, value) in order."""
    out = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    out = out.select("*", *(F.when(F.col("text").rlike(NEEDS[kind]), F.regexp_extract_all("text", F.lit(p), F.lit(0)))
                            .otherwise(none).alias(f"m_{kind}") for kind, p in PATTERNS.items()))
    kinds = [_checked(rank, kind) for rank, kind in enumerate(PATTERNS)]
    return out.select("row", "text", F.array_sort(F.concat(*kinds)).alias("base"))


def _checked(rank: int, kind: str) -> Column:
    """The valid spans of one kind."""
    found, spans_type = F.col(f"m_{kind}"), "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>"
    spans = F.filter(_spans(F.col("text"), found, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                  s["end"].alias("end"), s["value"].alias("value")))
    return F.when(F.exists(found, lambda m: _valid(kind, m)), named.cast(spans_type)).otherwise(F.array().cast(spans_type))


def _entity(value: Column, kind: Column) -> Column:
    return F.when(kind == "email", F.lower(value)).when(kind == "ip", value).otherwise(digits(value))


def _terms(free: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(free, F.lit(WORD), F.lit(0)), F.lower))


def disclosure(both: Column, with_term: Column, with_entity: Column, texts: int) -> Column:
    """How much of a value a word gives away, from the numbers of texts that have them.

    The lower bound (Wilson) on the share of the word's texts that hold the value, times what
    share of the value's information content the word then carries.
    """
    n = with_term.cast("double")
    p = F.least(both / n, F.lit(1.0))
    bound = (p + Z2 / (2 * n) - F.sqrt(Z2 * (p * (1 - p) / n + Z2 / (4 * n * n)))) / (1 + Z2 / n)
    share = with_entity / F.lit(float(max(texts, 1)))
    return F.when((share < 1) & (bound > share), bound * F.log(bound / share) / -F.log(share)).otherwise(0.0)


def disclosing_terms(found: DataFrame, generalise: float = GENERALISE) -> DataFrame:
    """(term, disclosure): the words that reveal a value, each with the most it reveals of any.

    Takes ``text``, ``base`` and ``free``. Texts count once, however many copies there are. If the
    texts of a value are much alike, as edited copies are, all their words go with the value, and
    none is taken to reveal it.
    """
    found = found.withColumn("content", F.xxhash64("text"))
    contents = materialize(found.groupBy("content").agg(F.count(F.lit(1)).alias("copies")), "contents")
    texts = contents.count()
    entities = F.array_distinct(F.transform("base", lambda s: _entity(s["value"], s["kind"])))
    valued = materialize(found.where(F.size("base") > 0).select("content", entities.alias("entities"), _terms(F.col("free")).alias("terms"))
                         .dropDuplicates(["content"]), "valued")

    # With all its texts holding the value, a word needs so many of them to reach the limit.
    least = generalise * Z2 / (1 - generalise)
    places = valued.select("content", F.explode("entities").alias("entity"))
    # Values that occur in the same texts are revealed by the same words, so one stands for all.
    counts = places.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"), F.bit_xor(F.xxhash64("content")).alias("texts"))
    chosen = materialize(counts.where(F.col("with_entity") >= least).groupBy("texts", "with_entity")
                         .agg(F.min("entity").alias("entity")).drop("texts"), "entities")
    pairs = places.join(chosen, "entity").join(valued.select("content", F.explode("terms").alias("term")), "content")
    both = materialize(pairs.groupBy("entity", "with_entity", "term").agg(F.count(F.lit(1)).alias("both")), "pairs")
    alike = both.groupBy("entity").agg((F.sum(F.col("both") * F.col("both")) / (F.first("with_entity") * F.sum("both"))).alias("alike"))
    wanted = materialize(both.where(F.col("both") >= least).join(alike.where(F.col("alike") <= ALIKE), "entity").drop("alike"), "wanted")

    known = wanted.select("term").distinct()
    repeated = contents.where(F.col("copies") > 1)
    words = found.select("content", F.explode(_terms(F.col("free"))).alias("term")).join(known, "term").join(repeated, "content", "left")
    everywhere = words.groupBy("term").agg(F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("with_term"))
    told = wanted.join(everywhere, "term").select(
        "term", disclosure(F.col("both"), F.col("with_term"), F.col("with_entity"), texts).alias("disclosure"))
    return materialize(told.where(F.col("disclosure") >= generalise).groupBy("term").agg(F.max("disclosure").alias("disclosure")), "terms")


def _term_spans(free: Column, words: Column) -> Column:
    """Every occurrence in a text of ``words``, a map from spelling to disclosure."""
    # A word runs from the first letter of a run of word characters to its end; none needs quoting.
    edge = r"[\p{L}\p{N}'_-]"
    pattern = F.concat(F.lit(rf"(?<!{edge})[\p{{N}}'_-]*+(?:"), F.array_join(F.map_keys(words), "|"), F.lit(rf")(?!{edge})"))

    def named(s: Column) -> Column:
        word = F.regexp_extract(s["value"], r"\p{L}.*", 0)
        removed = F.try_element_at(words, word) >= REMOVE
        return F.struct((s["end"] - F.length(word)).alias("start"), F.when(removed, len(PATTERNS) + 1).otherwise(len(PATTERNS)).alias("rank"),
                        F.when(removed, "removed").otherwise("term").alias("kind"), s["end"].alias("end"))

    return F.transform(_spans(free, F.regexp_extract_all(free, pattern, F.lit(0)), pattern), named)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row``, ``text``, ``base`` and ``spans`` (start, rank, kind, end) of all kinds, in order.

    Repeated rows get the same spans. A null text has none.
    """
    found = with_values(docs, text).select("*", F.xxhash64("row", "text").alias("place"), blanked(F.col("text"), F.col("base")).alias("free"))
    terms = disclosing_terms(found)
    words = F.explode(F.array_distinct(F.regexp_extract_all("free", F.lit(WORD), F.lit(0)))).alias("word")
    told = materialize(found.select("place", words).withColumn("term", F.lower("word")).join(terms, "term").groupBy("place").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "disclosure"))).alias("told")), "told")
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                                   s["kind"].alias("kind"), s["end"].alias("end")))
    return found.join(told, "place", "left").select("row", "text", "base", F.when(F.col("told").isNull(), plain).otherwise(
        F.array_sort(F.concat(plain, _term_spans(F.col("free"), F.col("told"))))).alias("spans"))


def _reached(spans: Column) -> Column:
    """For each span, where the spans before it end; last, where all end."""
    return F.concat(F.array(F.lit(0).cast("long")), running(F.transform(spans, lambda s: s["end"]), lambda x, y: F.greatest(x, y)))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans; all else stays where it is."""
    before = _reached(spans)

    def piece(s: Column, i: Column) -> Column:
        at = F.get(before, i)
        return F.concat(F.substring(text, (at + 1).cast("int"), (s["start"] - at).cast("int")),
                        F.repeat(F.lit(" "), (s["end"] - F.greatest(s["start"], at)).cast("int")))

    tail = F.substring(text, (F.element_at(before, -1) + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(spans, piece), ""), tail))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind's label; spans that overlap become one."""
    before = _reached(spans)
    label = F.create_map(*(F.lit(x) for kv in LABELS.items() for x in kv))

    def piece(s: Column, i: Column) -> Column:
        at = F.get(before, i)
        return F.when(s["start"] >= at, F.concat(
            F.substring(text, (at + 1).cast("int"), (s["start"] - at).cast("int")), label[s["kind"]])).otherwise("")

    tail = F.substring(text, (F.element_at(before, -1) + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(spans, piece), ""), tail))


def sanitise(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with personal data masked in the text, and the length column, if any, set anew.

    Null texts stay null, and texts without findings stay as they are.
    """
    found = find_personal_data(docs, text)
    new = F.when(F.col(f"row.{text}").isNotNull(), masked(F.col("text"), F.col("spans")))
    out = found.select("row", new.alias("new"))
    values = {text: F.col("new"), length: F.length("new").cast(dict(docs.dtypes).get(length, "long"))}
    return out.select(*(values.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))
