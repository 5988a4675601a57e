"""From raw documents to token ids: five stages, each written before the next one reads it."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.functions.hashing import uniform
from shelfwise.llm import byte_bpe, jaccard_join, rule_votes, soft_mixing, toxicity
from shelfwise.llm.tables import keep, read

TOXIC = 0.7


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """Whole rows in one column, ``row``, beside the needed ones, so that no column of theirs clashes with a working one."""
    return docs.select(F.struct("*").alias("row"), *needed)


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    measured = F.col("_measured")
    table = rule_votes.measure(packed(docs, "text"))
    cast = table.filter(~rule_votes.base_failed(measured)).select(rule_votes.votes(measured).alias("votes"))
    return table.filter(rule_votes.verdict(rule_votes.fit_votes(cast), measured)).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier learned from the labelled ones doesn't find toxic."""
    model = toxicity.fit_documents(read(spark, sf_dir, "documents", "doc_id", "text"), read(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(model, F.col("text")) < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most 5-word shingles: the one with the smallest id.

    If several rows have that id, the one whose text has the smallest hash stays.
    Rows without an id can't be told apart and all stay.
    """
    groups = jaccard_join.join_similar(docs, width=5, percent=80)
    chosen = groups.filter("doc_id = component_id").select("doc_id").distinct()
    table = packed(docs, "doc_id", F.xxhash64("text").alias("hash")).join(chosen, "doc_id", "left_semi")
    place = F.row_number().over(W.partitionBy("doc_id").orderBy("hash"))
    kept = table.withColumn("place", place).filter("place = 1").select("row.*")
    return kept.unionByName(docs.filter("doc_id is null"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents at the rates that bring each domain to its target."""
    domains = soft_mixing.labelled_domains(docs, read(spark, sf_dir, "labels"))
    measured = keep(soft_mixing.profiles(docs), "mixing_documents")
    rates = soft_mixing.fit_rates(measured, soft_mixing.fit_domains(measured, domains), soft_mixing.LANGUAGE_MIX)
    table = packed(docs, "doc_id", soft_mixing.text_profile(F.col("text")).alias("profile")).join(rates.select("profile", "rate"), "profile")
    copies = F.floor(F.col("rate") + uniform(17, "mix", "doc_id")).cast("int")
    return table.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ids of the byte-level vocabulary as ``token_ids``."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", judge_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("language mix", mix_languages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
