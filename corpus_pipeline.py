"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept. All but the last return the columns of the documents. `run` writes
every stage below the shared checkpoint folder and reads it again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.exact import exact_groups
from tickframe.llm.mixing import mix_sources, text_quality, word_count
from tickframe.llm.packing import pack_documents
from tickframe.llm.quality import fit_line_model, rate_quality
from tickframe.llm.simhash import near_groups
from tickframe.session import materialize, run_dir


def plain_names(docs: DataFrame) -> DataFrame:
    """`docs` with its columns renamed to c0, c1, ..., which no helper column is called."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs` named by `kept`: (doc_id, mark), a mark being the hash of the text. Of repeated rows one stays."""
    plain = plain_names(docs)
    doc, text = (plain[plain.columns[docs.columns.index(c)]] for c in ("doc_id", "text"))
    names = kept.select(F.col("doc_id").alias("id"), F.col("mark").alias("kept")).distinct()
    marked = plain.select("*", doc.alias("doc"), F.xxhash64(text).alias("mark"))
    found = marked.join(names, F.col("doc").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("kept")), "left_semi")
    first = F.row_number().over(Window.partitionBy("doc", "mark").orderBy("doc"))
    return found.withColumn("first", first).where("first = 1").select(plain.columns).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = fit_line_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rated = rate_quality(docs, model, {f"c{i}": F.col(c) for i, c in enumerate(docs.columns)})
    return rated.where("kept").select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return only_rows(docs, exact_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    first = near_groups(docs).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("r"))
    return only_rows(docs, first.select("r.doc_id", "r.mark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    plain = plain_names(docs)
    doc, text, source = (plain.columns[docs.columns.index(c)] for c in ("doc_id", "text", "source"))
    mixed = mix_sources(plain, word_count(F.col(text)), text_quality(F.col(text)), source, doc).where("mix_copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(plain.columns).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed sequences, one row for each piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
