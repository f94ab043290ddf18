"""Queries over a folder of corpus tables: documents, labels, embeddings and pages.

Each applies one operator, with production settings, to its whole table and
derives a compact result: one row per document, page or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import (bpe, chat, html_text, mixing, phrases, privacy, quality, ranked_search, sharding, similarity_join,
                         toxicity, vector_search)
from geoloom.llm.labelled import labelled_texts
from geoloom.llm.storage import staged
from geoloom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = [1, 2, 3]
SHARDS = 16


def _fold(parts: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_training(spark: SparkSession, folder: str) -> DataFrame:
    """(text, label) of a bounded sample of the labelled documents outside the held-out fold, one in five."""
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).withColumnRenamed("toxic", "label")
    labels = labels.where(_fold(5) != 0)
    return labelled_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), labels)


def quality_training(spark: SparkSession, folder: str) -> DataFrame:
    """(text, label) of a bounded sample of the labelled documents outside the held-out fold, one in four."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).withColumnRenamed("quality", "label")
    labels = labels.where(_fold(4) != 2)
    return labelled_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, by lexicon and context; 0.5 and more is predicted toxic."""
    model = toxicity.fit_toxicity(toxicity_training(spark, folder))
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality; 0.7 and more is predicted good."""
    model = quality.fit_quality(quality_training(spark, folder))
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    return (quality.score_quality(documents, model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of weighted sources takes from every document, repeats counted."""
    sized = staged(read_table(spark, folder, "documents", ["doc_id", "source", "text"])
                   .select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return (mixing.mix_sources(sized, ["doc_id"], SOURCE_WEIGHTS)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "source", "copies"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of what they decode to.

    ``tokenizers`` is the folder of rank files, by default the one that TOKENIZER_DIR names.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = bpe.encode(read_table(spark, folder, "documents", ["doc_id", "text"]), ranks)
    return (bpe.decode(encoded, ranks)
            .select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous shards of near equal bytes over all documents, in the order of their ids."""
    text = F.coalesce("text", F.lit(""))
    sized = (read_table(spark, folder, "documents", ["doc_id", "text"])
             .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                     F.crc32(text.cast("binary")).alias("text_crc32")))
    return (sharding.balanced_shards(sized, ["doc_id", "text_crc32"], "size", SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten greatest inner products of every hundredth vector with all others."""
    vectors = (read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
               .select(F.col("vec_id").alias("id"),
                       vector_search.whole_components(F.col("embedding"), 1024).alias("vector")))
    return (vector_search.top_inner_products(vectors.where("id % 100 = 0"), vectors, 10)
            .withColumnRenamed("id", "vec_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return (read_table(spark, folder, "pages", ["page_id", "url", "html"])
            .withColumn("text", html_text.extract_main_text("html"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of what patterns found, and all spans."""
    found = privacy.find_personal_data(
        read_table(spark, folder, "documents", ["doc_id", "text"]), keep_text=False)
    by_pattern = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, ("email", "ip", "card", "phone")), F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 over 4-word shingles, by the smallest id they reach."""
    return (similarity_join.similarity_groups(
        read_table(spark, folder, "documents", ["doc_id", "text"]), words=4, percent=85, keep_text=False)
        .select("doc_id", "n_shingles", "component_id"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return ranked_search.ranked_search(read_table(spark, folder, "documents", ["doc_id", "text"]),
                                       read_table(spark, folder, "benchmark", ["item_id", "text"]), 10)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words meet most above chance."""
    return phrases.collocations(read_table(spark, folder, "documents", ["lang", "text"]))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formatted conversations of plain texts (conv_id, turn, role, text), read back into digests.

    Gives the turns and the text to learn from as they are found in the formatted
    text, and its length.
    """
    made = chat.format_conversations(conversations.withColumn("parts", chat.text_part(F.col("text"))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (made.withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("learned", chat.learned_text(F.col("formatted"), F.col("loss")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
