"""Named jobs over a folder of tables: each operator on its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.bpe import decode_ids, encode_texts
from harrow.llm.credentials import common_words, find_secrets
from harrow.llm.language_id import fit_language_model, identify_language
from harrow.llm.mixing import mix_sources
from harrow.llm.passages import remove_repeated_passages
from harrow.llm.pseudonyms import pseudonymize
from harrow.llm.similar import similar_groups
from harrow.llm.token_files import read_token_files, write_token_files
from harrow.llm.top_k import nearest
from harrow.sources.scratch import scratch_path
from harrow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_END = 1  # token id written after each document
PSEUDONYM_KEY = "PSEUDONYM_KEY"  # environment variable with the secret key


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key() -> str:
    """The secret of this installation; without one, pseudonyms are stable but anyone can recompute them."""
    return os.environ.get(PSEUDONYM_KEY, "harrow")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, word_tokenizer()).drop("text")
    decoded = decode_ids(encoded, word_tokenizer())
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that the mix of all sources takes, repeats counted."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(docs, "size")
    taken = mix.rows.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    sources = mix.sources.withColumnRenamed("source", "name")
    return (
        docs.join(taken, "doc_id", "left")
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document's passage, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of values replaced."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key())


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count of every document, and the smallest doc_id it is linked to by near copies."""
    return similar_groups(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def write_and_read_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offset, length and checksum of every document, read back from the token files written first."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, word_tokenizer(), DOCUMENT_END)
    found = read_token_files(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def scan_for_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each fixed form, and the places of all, hard-to-guess values included."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, common_words(word_tokenizer()))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    places = lambda spans: F.array_join(F.transform(spans, place), ",")
    fixed = F.filter("secrets", lambda s: s["kind"] != "strong")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(fixed), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
