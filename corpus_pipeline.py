"""Turns raw documents into packed training sequences, one stage after the other.

Each stage takes (spark, documents, tables_dir) and works on all that the stage before it kept. All
but the last return the columns of ``documents``. ``run`` writes every stage's result as Parquet
into the checkpoint folder and reads it back for the next, so a lost executor costs one stage's
tasks, not the whole run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.near_duplicates import drop_near_duplicates
from paddock.llm.packing import cut_pieces, pack
from paddock.llm.queries import language_predictor, shared_folder, surrogate_secret, tokenizer_path, toxicity_scorer
from paddock.llm.surrogates import replace_personal_data


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: those without letters and those that two languages fit alike."""
    shared_folder(spark)
    predict = language_predictor(documents)
    return documents.where(~predict("text")["ambiguous"])


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    shared_folder(spark)
    score = toxicity_scorer(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return documents.where(score("text") < 0.5)


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    shared_folder(spark)
    return drop_near_duplicates(documents)


def replace_private_values(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by surrogates."""
    shared_folder(spark)
    return replace_personal_data(documents, surrogate_secret()).select(documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences; returns the place of every piece."""
    shared_folder(spark)
    return pack(cut_pieces(documents, tokenizer_path()))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", replace_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder of Parquet tables."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
