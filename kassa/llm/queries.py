"""Reports of the corpus operators over a folder of tables.

Each function takes the session and the folder, applies its operator to every
row of its table and returns one row per document, page or piece, with digests
in place of texts.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import chat, context_trees, decontamination, jaccard, language, main_text, packing, quality_rules, sharding, simhash, web_archive
from kassa.session import scratch_path

SEQUENCE_TOKENS = 2048
SHARDS = 16


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def remainder(doc_id: Column, parts: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % parts


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation digests of its turns, and of what its loss mask covers, as read back from the formatted text."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, covered in zip(formatted, spans):
            turns = chat.parse(text)
            loss = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in covered)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat.format_conversations(turns, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return formatted.select("conv_id", read_back("formatted", "loss_spans").alias("r")).select("conv_id", "r.*")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page the text of its article."""
    pages = table(spark, sf_dir, "pages")
    return (pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page its record in a web archive, in the order of URLs and captures.

    The pages carry no capture time; they count as captured one a second in the order of their ids.
    """
    pages = table(spark, sf_dir, "pages").select(
        "page_id", "url", F.timestamp_seconds(F.col("page_id") + 1_704_067_200).alias("captured"), F.col("html").alias("payload"))
    path = scratch_path(spark, "archive")
    capture = web_archive.write_archives(pages, path)
    return web_archive.capture_histories(web_archive.read_archives(spark, path, capture)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how many words lie in passages of the benchmark, and which items those come from."""
    found = decontamination.find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its probability under context trees and under word counts; a seventh is held out of learning."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    scored = context_trees.score_texts(table(spark, sf_dir, "documents"), learn=~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its fingerprint and the smallest id of its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=3, max_distance=2)


def similar_text_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the size of its set of three-word shingles and the smallest id of its group of texts that share nine tenths of theirs."""
    return jaccard.similar_groups(table(spark, sf_dir, "documents"), size=3, percent=90)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its predicted language; a fifth of the documents is held out of learning."""
    docs = table(spark, sf_dir, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = language.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per piece of a document its place in a training sequence and a checksum of its token ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), file, capacity=SEQUENCE_TOKENS, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its counts, whether it fails the fixed rules, and whether it also passes the learned ones."""
    docs = table(spark, sf_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, table(spark, sf_dir, "labels"))
    s = F.col("statistics")
    failed = (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
    return quality_rules.judge_quality(docs.select("doc_id", "text"), rules).select(
        "doc_id", *[s[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its shard of 16, its slot there, and its shard if there were one more."""
    sized = table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
