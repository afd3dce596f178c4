"""Ready-made jobs over a folder of Parquet tables, each of the form ``f(spark, tables_dir)``.

They apply the operators of this package, with their default settings, to whole tables. Models that
are trained here leave out a share of the documents, chosen by ``crc32(doc_id)`` (``held_out``), so that
the result can be used to measure them.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.edit_fingerprints import compare_with_next
from paddock.llm.example_pages import example_pages
from paddock.llm.inner_products import largest_inner_products
from paddock.llm.language import fit_language, language
from paddock.llm.main_text import fit_main_text, main_text
from paddock.llm.near_duplicates import duplicate_classes
from paddock.llm.packing import cut_pieces, pack
from paddock.llm.quality import fit_quality, quality, text_statistics
from paddock.llm.sharding import number_rows, shard
from paddock.llm.surrogates import replace_personal_data
from paddock.llm.toxicity import fit_toxicity, toxicity
from paddock.llm.word_bpe import encode
from paddock.session import checkpoint_root


def held_out(parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from training: it falls into one part of several equal ones."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


TEXTS_AT_ONCE = "1000"


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints. Where spark.checkpoint.dir names none, one inside the warehouse is set.

    Also has Spark send texts to Python in smaller batches than the short rows that its default
    suits. Every batch is held several times over, on both sides and outside the heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    return checkpoint_root(spark, fallback=f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_folder(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def language_predictor(documents: DataFrame) -> Callable[[Column | str], Column]:
    """The language column function, trained on the labelled documents that aren't held out."""
    return language(fit_language(documents.where(~held_out())))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with a score from 0 to 1 and a flag for ambiguous texts."""
    documents = _table(spark, tables_dir, "documents")
    predict = language_predictor(documents)
    scored = documents.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def toxicity_scorer(documents: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """The toxicity column function, trained on the labelled documents that aren't held out.

    Where labels of one document disagree, the larger counts.
    """
    labels = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity(fit_toxicity(documents.select("doc_id", "text").join(labels, "doc_id")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to be toxic, from 0 to 1."""
    documents = _table(spark, tables_dir, "documents")
    score = toxicity_scorer(documents, _table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to be of high quality, from 0 to 1.

    Each text is read once: its few statistics are stored, and both training and scoring use them.
    Where labels of one document disagree, the smaller counts.
    """
    documents = _table(spark, tables_dir, "documents")
    kept_out = held_out(parts=3, part=1)
    described = documents.select("doc_id", text_statistics("text").alias("statistics")).checkpoint()
    labels = _table(spark, tables_dir, "labels").where(~kept_out & F.col("quality").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    score = quality(fit_quality(described.join(labels, "doc_id")))
    scored = described.select("doc_id", kept_out.alias("held_out"), score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenizer_path() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode(_table(spark, tables_dir, "documents"), tokenizer_path())
    return encoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, packed into sequences of that length."""
    return pack(cut_pieces(_table(spark, tables_dir, "documents"), tokenizer_path()))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard (0 to 23) and slot of every document after a reproducible shuffle; shard sizes differ by one at most."""
    text = F.encode("text", "UTF-8")
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0).cast("long")).alias("text_crc32"),
    )
    placed = shard(number_rows(documents, "doc_id", "text_crc32", "size"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    extract = main_text(fit_main_text(example_pages()))
    return _table(spark, tables_dir, "pages").select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the largest inner product, in steps of 1/64 for each component."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long")).alias("vector")
    )
    return largest_inner_products(vectors, "vec_id % 20 = 0", k=20)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of nearly equal documents that every document belongs to, named by its smallest doc_id."""
    return duplicate_classes(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit fingerprints of every document and of a half-replaced version of it, and how alike they are."""
    compared = compare_with_next(_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.encode("edited_text", "UTF-8"), 256)
    return compared.select(
        "doc_id", "n_chars", digest.alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def surrogate_secret() -> str:
    """The environment variable SURROGATE_SECRET; keep it to get the same surrogates again.

    Without it every run draws a secret of its own, so nobody can recompute the surrogates.
    """
    return os.environ.get("SURROGATE_SECRET") or secrets.token_hex()


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates, and how many values were replaced."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(documents, surrogate_secret())
    return replaced.withColumnRenamed("_replaced", "n_replaced")
