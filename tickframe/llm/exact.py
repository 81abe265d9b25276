"""Exact deduplication by content-defined chunk recipes.

A text without white space is cut where its own letters say so, each chunk
gets a short identifier that is checked against a strong digest, and texts are
equal when their ordered identifier lists are. Texts are read once and never
shuffled; a shuffle moves some 50 bytes for a thousand characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import materialize, run_dir

#: After 1,000 characters a chunk ends at the next such letter sequence, at the latest after 8,000.
CHUNKS = r"(?s).{1000,8000}?(?:[eai][nrs][^eaionrst][a-z])|.{1,8000}"


def without_spaces(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in " \n\t\r\f\x0b":
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its length in characters, the digest of its text, and its chunks in order as (id, digest)."""
    read = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("mark"), F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        without_spaces(F.col(text_col)).alias("text"))
    return read.select(
        "row", "id", "mark", "chars", F.sha2("text", 256).alias("digest"),
        F.transform(F.regexp_extract_all("text", F.lit(CHUNKS), F.lit(0)), lambda c: F.struct(
            F.xxhash64(c).alias("chunk"), F.unhex(F.sha2(c, 256)).alias("check"))).alias("recipe"))


def verified_lists(recipes: DataFrame) -> DataFrame:
    """(row, id, chars, list): the ordered chunk identifiers of each row.

    Chunks that share a 64-bit identifier but not their SHA-256 are told apart by a number beside it.
    """
    chunks = recipes.select("row", "id", "chars", F.posexplode_outer("recipe").alias("pos", "c")).select("row", "id", "chars", "pos", "c.*")
    known = chunks.where("chunk is not null").select("chunk", "check").distinct()
    shared = known.groupBy("chunk").count().where("count > 1").select("chunk")
    clashes = known.join(shared, "chunk").select(
        "chunk", "check", F.row_number().over(W.partitionBy("chunk").orderBy("check")).alias("variant"))
    parts = F.sort_array(F.collect_list(F.when(F.col("chunk").isNotNull(), F.struct(
        "pos", "chunk", F.coalesce("variant", F.lit(0)).alias("variant")))))
    return chunks.join(clashes, ["chunk", "check"], "left").groupBy("row", "id", "chars").agg(
        F.transform(parts, lambda p: F.struct(p["chunk"].alias("chunk"), p["variant"].alias("variant"))).alias("list"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal but for white space.

    One row per input row: the id, keep_id (of the row that stays: the longest
    original text, then the smallest id), group_size, kept, `digest`, the
    SHA-256 of the text without white space, and `mark`, a hash of the text. Null text is empty, and all empty
    texts are equal. A null id sorts last. Of rows repeated with the same id
    one stays. An empty table gives no rows; other columns are ignored.

    Groups are counted by a combining aggregate and joined back from a written
    table, so the join can split a group that holds a large share of all rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-dedup")
    recipes = materialize(chunk_recipes(docs, id_col, text_col), f"{folder}/recipes")
    lists = materialize(verified_lists(recipes), f"{folder}/lists")
    groups = materialize(lists.groupBy("list").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id", "row")).alias("best")),
        f"{folder}/groups")
    rated = lists.join(groups, "list").select(
        "row", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"))
    return recipes.select("row", F.col("id").alias(id_col), "digest", "mark").join(rated, "row").select(
        id_col, "keep_id", "group_size", "kept", "digest", "mark")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
