"""The operators applied to whole tables, with production parameters.

Each function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import language, licenses, mixing, nearest, packing, phrases, pii, quality, secrets, simhash, topk, vector_links
from touchline.llm.spans import by_start, count_of, joined

#: Tokens in a training sequence, and the id that ends a document.
SEQUENCE_TOKENS, END_ID = 1024, 2


def default_rank_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


@F.pandas_udf(T.LongType())
def ids_crc32(tokens: pd.Series) -> pd.Series:
    """CRC-32 of two-byte token ids widened to four bytes."""
    return tokens.map(lambda ids: zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4").tobytes()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), default_rank_file(), SEQUENCE_TOKENS, END_ID)
    return pieces.select("doc_id", "piece", "start", "length", ids_crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document, with a digest of the known kinds."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(by_start(F.concat("known", "random"), secrets.KINDS)).alias("spans"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by target weights takes."""
    docs = read(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, importance=mixing.long_texts_first(F.col("text")))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates and its group."""
    return vector_links.link_vectors(read(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labels."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(F.col("text"), docs.select("doc_id", "text"), learned_quality(spark, docs, data_dir))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def learned_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel | None:
    """A quality model from the labels whose fold isn't held out."""
    return quality.learn_quality(docs, read(spark, data_dir, "labels").where(fold("doc_id", 3) != 1))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document, with a digest of the main kinds."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    main = F.filter("spans", lambda s: s.kind.isin("email", "ip", "card", "phone"))
    return found.select(
        "doc_id",
        *[count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(joined(main), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together most strongly."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 embeddings with the highest scores for every hundredth one."""
    return topk.top_scores(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
