"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame: documents with
the same columns, or, for the last, pieces of training sequences. ``run`` stores
each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import mixing, packing, pii, quality, queries, simhash
from touchline.sources.storage import job_folder, new_run_id, with_row_keys


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row in one column ``row``, so that no column that a stage adds can clash with its own."""
    return docs.select(F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score_quality(F.col("row.text"), whole_rows(docs), queries.learned_quality(spark, docs, data_dir))
    return scored.where(F.col("score") >= 0.5).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, and of several with that id, any one.

    Rows are told apart by keys of their own, as ids may be missing or repeated. A
    row without an id stays only if no near copy has one.
    """
    keyed = with_row_keys(whole_rows(docs), "_key")
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", F.col("_key").alias("key"))
    groups = simhash.near_duplicates(keyed.select(place.alias("place"), "row.text"), shingle_words=3, max_distance=3, id_column="place")
    copies = groups.where(F.col("doc_id.key") != F.col("component_id.key")).select(F.col("doc_id.key").alias("_key"))
    return keyed.join(copies, "_key", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data in the text replaced by its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it; long ones are likelier to be taken."""
    longer = mixing.long_texts_first(F.col("row.text"))
    mixed = mixing.mix_sources(whole_rows(docs), importance=longer, id_column="row.doc_id", text_column="row.text", source_column="row.source")
    taken = mixed.where(F.col("mix.copies") > 0)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "mix.copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece, with the training sequence it belongs to and its place there."""
    return packing.pack_documents(docs, queries.default_rank_file(), queries.SEQUENCE_TOKENS, queries.END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; results lie under the session's shared folder."""
    folder = job_folder(spark, "corpus", new_run_id())
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage={number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
