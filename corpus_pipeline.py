"""From raw documents to packed training sequences.

Each stage takes what the stage before kept and writes its result as Parquet,
so a lost executor repeats one stage at most. All stages but the last return
the columns of ``documents``; the last returns the layout of the sequences.
Where a stage changes a text, ``n_chars`` follows. Missing texts count as empty,
``doc_id`` is unique and further columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import near_duplicates, packing, quality, repeated_bytes, repeated_lines
from ledgerwatch.llm.tokens import tokenizer_json
from ledgerwatch.operators.joins import keep_keys
from ledgerwatch.session import scratch_path
from ledgerwatch.sources.tables import read_table

#: Documents are near-duplicates from this share of common shingles, in percent.
NEAR_PERCENT = 80


def _in_row(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, all columns but the text once more in ``row``: none can clash with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"))


def _with_text(changed: DataFrame, text: Column, is_changed: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` of documents whose ``text`` may have changed; ``n_chars`` follows it.

    A document that lost every word is gone; one that never had any stays.
    """
    found = changed.select("row", text.alias("text"), is_changed.alias("changed")).filter(~(F.col("changed") & ~F.col("text").rlike(r"\S")))
    kept = {c: F.col("row")[c] for c in columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        kept["n_chars"] = F.when(F.col("changed"), F.char_length("text").cast("long")).otherwise(kept["n_chars"])
    return found.select(*[kept[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Only the ids of rejected documents leave the scoring step, which so needs no memory for whole rows.
    """
    weights = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), weights)
    return keep_keys(docs, scored.filter(F.col("quality_score") < quality.THRESHOLD), ["doc_id"], "left_anti")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines."""
    return _with_text(repeated_lines.delete_repeated_lines(_in_row(docs)), F.col("text"), F.col("removed_lines") > 0, docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs, NEAR_PERCENT)
    return keep_keys(docs, groups.filter(~F.col("kept")), ["doc_id"], "left_anti")


def whole_characters(data: str) -> Column:
    """The bytes in column ``data`` as text, without those of characters that were cut in two.

    Spark marks such bytes with U+FFFD. One that the text had before is written in another way meanwhile.
    """
    text = F.replace(F.replace(F.col(data).cast("string"), F.lit("\x1a"), F.lit("\x1a0")), F.lit("\ufffd"), F.lit("\x1a1"))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(text, F.lit("\x1a1"), F.lit("\ufffd")), F.lit("\x1a0"), F.lit("\x1a"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove byte strings that occurred earlier; a character cut in two goes whole."""
    cut = repeated_bytes.remove_repeated_bytes(docs).filter("n_removed > 0").select("doc_id", whole_characters("kept").alias("left"))
    return _with_text(_in_row(docs).join(cut, "doc_id", "left"), F.coalesce("left", "text"), F.col("left").isNotNull(), docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_json(packing.TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", delete_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
