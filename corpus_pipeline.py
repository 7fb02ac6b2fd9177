"""From raw documents to a training mix, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the stage before it
left. ``folder`` holds the tables that some stages need beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netentropy.llm.contamination import without_contaminated
from netentropy.llm.jobs import GRADES, quality_model
from netentropy.llm.mixing import mix_sources
from netentropy.llm.near_duplicates import near_duplicates
from netentropy.llm.quality import select_texts
from netentropy.llm.suffix_arrays import remove_repeats
from netentropy.session import reliable_checkpoint
from netentropy.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``row_no, doc``: each row as a whole under a number of its own.

    Ids can be missing or stand in several rows, and a column may have any name.
    """
    return reliable_checkpoint(docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("doc")))


def texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the number as ``doc_id``."""
    return rows.select(F.col("row_no").alias("doc_id"), F.col("doc.text").alias("text"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are more likely harmful or poor than good."""
    return select_texts(docs, quality_model(spark, folder, docs), least_grade=GRADES - 1)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    A document without an id is kept only if no other of its group has one.
    """
    rows = numbered(docs)
    groups = near_duplicates(texts(rows)).select(F.col("doc_id").alias("row_no"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", F.xxhash64("doc.text").alias("mark"), "row_no")
    kept = (
        groups.join(rows.select("row_no", order.alias("order")), "row_no")
        .groupBy("component_id").agg(F.min("order").alias("first")).select("first.row_no")
    )
    return rows.hint("merge").join(kept, "row_no", "left_semi").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages that stand earlier too, so that each stays once; ``n_chars`` follows the text.

    A letter that a cut goes through is dropped. A document stays even if all of its text goes.
    """
    rows = numbered(docs)
    cut = remove_repeats(texts(rows), keep_first=True).select(
        F.col("doc_id").alias("row_no"), "kept", (F.col("n_removed") > 0).alias("cut")
    )
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    # What is kept replaces the text, so only whether there was one goes through the join.
    rest = rows.withColumn("doc", F.col("doc").withField("text", F.col("doc.text").isNotNull()))
    text = F.when(F.col("doc.text"), F.when(F.col("cut"), F.replace(whole, F.lit("\ufffd"), F.lit(""))).otherwise(whole))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.join(cut, "row_no").withColumn("text", text).select(doc.alias("doc")).select("doc.*")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with the number of ``copies`` that it takes of each.

    If the documents have a column of that name, the new one gets an underscore more.
    """
    rows, copies = numbered(docs), "copies"
    while copies in docs.columns:
        copies += "_"
    drawn_by = F.xxhash64("doc.doc_id", "doc.text").alias("drawn_by")
    own = rows.select(F.col("row_no").alias("doc_id"), "doc.source", "doc.text", drawn_by)
    taken = mix_sources(own, drawn_by="drawn_by").filter("copies > 0").select(F.col("doc_id").alias("row_no"), F.col("copies").alias("taken"))
    return rows.hint("merge").join(taken, "row_no").select("doc.*", F.col("taken").alias(copies))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", drop_benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, folder))
    return docs
