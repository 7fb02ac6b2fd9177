"""Ready-made jobs over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netentropy.llm.contamination import contaminated
from netentropy.llm.context_mixing import score_texts
from netentropy.llm.inner_product import top_inner_products
from netentropy.llm.language import identify_language, language_samples
from netentropy.llm.lexical_search import rank_documents
from netentropy.llm.mixing import mix_sources
from netentropy.llm.near_duplicates import near_duplicates
from netentropy.llm.quality import GradeModel, grade_texts, train_grades
from netentropy.llm.simhash import similar_fingerprints
from netentropy.llm.suffix_arrays import remove_repeats
from netentropy.llm.suffix_trees import keep_first_passages
from netentropy.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes, half as large again as the whole."""
    return mix_sources(read_table(spark, folder, "documents"), share=1.5, weights=(3, 1, 2), most=2)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its place and number of edits."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fold(buckets: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three folds of four; the third fold is held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs, language_samples(docs, fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


#: Grades of a text: harmful, harmless but poor, good.
GRADES = 3


def quality_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> GradeModel:
    """Learns the three grades from the rated documents."""
    ratings = read_table(spark, folder, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1).alias("grade")
    )
    return train_grades(read_table(spark, folder, "documents") if docs is None else docs, ratings, GRADES)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    docs = read_table(spark, folder, "documents")
    return grade_texts(docs, quality_model(spark, folder, docs), least_grade=GRADES - 1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, in steps of 1/1024."""
    whole = read_table(spark, folder, "embeddings").select("vec_id", "embedding").filter(
        "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_inner_products(whole.select("vec_id", steps.alias("values")), F.col("vec_id") % 100 == 0, k=10)


def _digest(kept: DataFrame) -> DataFrame:
    """What is kept as a SHA-256 digest."""
    return kept.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without strings of 200 bytes that stand anywhere else."""
    return _digest(remove_repeats(read_table(spark, folder, "documents"), length=200))


def documents_with_first_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 20 words that stand earlier."""
    return _digest(keep_first_passages(read_table(spark, folder, "documents"), length=20))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a model of nine tenths of them; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(10) == 0
    scored = score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that fit the terms of each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of three-word shingles, and the groups of documents within two bits."""
    return similar_fingerprints(read_table(spark, folder, "documents"), shingle_words=3, reach=2)
