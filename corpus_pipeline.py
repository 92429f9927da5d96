"""From raw documents to token files for training, in five stages.

Each stage is a function of (spark, docs, folder): it takes the documents that
the stage before it kept and returns those it keeps itself. ``folder`` holds
the other tables (``labels``, ``benchmark``). ``run`` applies the stages in
order and writes each result to the shared scratch folder before the next one
reads it, so a lost executor never repeats an earlier stage.

Every stage takes an empty table, whole texts of any length, and further
columns of any name, which it hands on unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.llm.common import packed, read_table, stored
from biomecast.llm.decontamination import contaminated
from biomecast.llm.mixing import mix_sources
from biomecast.llm.simhash import near_duplicates
from biomecast.llm.token_files import WORD_PIECES, read_token_files, write_token_files
from biomecast.llm.toxicity import fitted_chain
from biomecast.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose probability of being toxic is below one half. Null and empty texts are not toxic."""
    chain = fitted_chain(spark, folder, docs.select("doc_id", "text"))
    return chain.score(packed(docs, "text")).where("p_toxic < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, null ids last.

    Null and empty texts are one group.
    """
    # Ids may be null or repeated, so rows are told apart by numbers; stored, as they could change when computed again.
    rows = stored(packed(docs).withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number")).alias("first")
    kept = (rows.select("number", "row.doc_id").join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
                .groupBy("component_id").agg(first).select("first.number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark. Only the text decides, so ids may be null or repeated."""
    rows = packed(docs).withColumn("content", F.xxhash64("row.text"))
    leaks = contaminated(rows.select(F.col("content").alias("doc_id"), "row.text"), read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("content")).distinct()
    return rows.join(leaks, "content", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files, and return the documents' token ids as read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2,
                      pieces=WORD_PIECES)
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
