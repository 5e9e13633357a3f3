"""Jobs over the tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import (
    bit_slices, html_text, mixing, near_copies, personal_data, pieces, quality, sharding, token_counts, toxicity, vector_codes,
    whitening)
from riskweave.session import FEW_ROWS, materialize, settings

MODEL = "$TOKENIZER_DIR/piece_bpe_32k.model"
VOCABULARY = "$TOKENIZER_DIR/word_bpe_49k.json"
TOKEN_LIMIT = 2048
SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other, by two-word shingles, and which one stays."""
    groups = near_copies.near_copy_groups(_table(spark, data_dir, "documents"), words=2)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it stays."""
    docs = _table(spark, data_dir, "documents")
    measured = materialize(quality.measure(docs, keep=F.struct("doc_id")), "measures")
    return quality.judge(measured).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", "kept")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document: counts of each kind, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, personal_data.PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they give its text again."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    with settings(spark, FEW_ROWS):
        found = materialize(docs.select("doc_id", pieces.read_back(MODEL)("text").alias("found")), "ids")
    return found.select("doc_id", "found.ids", F.size("found.ids").cast("long").alias("n_tokens"), "found.restored")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one."""
    return bit_slices.top_by_inner_product(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is above the context limit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_prefix_counts(docs.select("doc_id", "text"), VOCABULARY)
    return counted.select("row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "tokens.n_tokens", (F.col("tokens.n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.main_text(_table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of equal count, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.xxhash64("doc_id", text).alias("key"))
    return sharding.balanced_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.copies(docs, F.struct("doc_id", F.xxhash64("text").alias("text")))
    return mixed.select("key.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight bytes, and what the code loses, also summed over its label."""
    codes, books = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    codes = materialize(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    return found.select("id", "n", "deviation", "identity_error", each).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        "one.whitened", "one.explained", "identity_error")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a classifier that learned from two thirds of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return toxicity.with_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.LIMIT).cast("int").alias("predicted"))
