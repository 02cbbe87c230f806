"""Turn raw documents into token ids for training, in five stages.

Junk is rejected, lines that repeat across documents are removed, one document of each
group of near duplicates stays, the sources are mixed to their target weights in
training order, and the texts are encoded. Each stage takes the session, the documents
that its predecessor kept and the data folder, and its result is written before the
next one starts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.byte_bpe import RANK_FILE, encoded_documents
from tarmac.llm.line_dedup import without_repeated_lines
from tarmac.llm.near_duplicates import without_near_duplicates
from tarmac.llm.rule_ensemble import good_documents
from tarmac.llm.source_mix import training_order
from tarmac.session import shared_path
from tarmac.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    kept = without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return training_order(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", reject_junk),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded documents."""
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
