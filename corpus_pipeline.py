"""From raw documents to token ids, in five stages.

1. Documents whose language cannot be told go; a missing language is filled in.
2. Of each group of near copies, one document stays.
3. Personal data is replaced by pseudonyms.
4. The sources are mixed to their target weights.
5. The texts become token ids.

Each stage is written as Parquet in the session's checkpoint folder and read
again by the next one, so a lost executor costs the running stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.bpe import encode_texts
from harrow.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from harrow.llm.mixing import mix_sources
from harrow.llm.pseudonyms import pseudonymize
from harrow.llm.queries import pseudonym_key, word_count, word_tokenizer
from harrow.llm.similar import similar_groups
from harrow.llm.steps import saved
from harrow.sources.scratch import scratch_path
from harrow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are NULL or have no letters; a NULL ``lang`` becomes the predicted one.

    Without any labelled text there is no model: then every document stays as it is.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs
    known = identify_language(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; documents without words or doc_id stay.

    Rows that repeat both doc_id and text are one document; rows with the same
    doc_id and different texts are several.  Without repeated ids, texts are
    neither numbered nor compared for that.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        copies = similar_groups(docs).where("component_id < doc_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    digested = docs.withColumn("_digest", F.xxhash64("text"))
    pairs = digested.where("doc_id IS NOT NULL").select("doc_id", "_digest").distinct()
    ordered = pairs.repartitionByRange("doc_id", "_digest").sortWithinPartitions("doc_id", "_digest")
    numbers = saved(ordered.withColumn("_number", F.monotonically_increasing_id()), "numbers")
    numbered = digested.join(numbers, ["doc_id", "_digest"], "left")
    copies = similar_groups(numbered, "_number").where("component_id < _number").select("_number").distinct()
    return numbered.join(copies, "_number", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonyms in place of personal data; ``n_chars`` follows the new text."""
    replaced = pseudonymize(docs, pseudonym_key())
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources' words follow their weights; a document can come up to three times."""
    return mix_sources(docs.withColumn("_words", word_count()), "_words").rows.select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    return encode_texts(docs, word_tokenizer()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop near copies", drop_near_copies),
    ("replace personal data", replace_personal_data),
    ("mix sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
