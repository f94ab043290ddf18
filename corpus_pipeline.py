"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept and returns a table with
the same columns; the last one adds their tokens. ``run`` applies them in order,
writing every result to the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.llm import bpe, documents, mixing, privacy, similarity_join, toxicity
from geoloom.llm.storage import staged
from geoloom.sources.tables import read_table

#: Documents scored at least this likely to be toxic are rejected.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic, those without text included."""
    model = toxicity.fit_toxicity(documents.toxicity_training(spark, sf_dir))
    scored = toxicity.score_toxicity(docs, model, into="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Groups are linked by a similarity of 0.8 over five-word shingles. Documents
    without words belong to no group and stay; of repeated ones with words one stays.
    """
    grouped = similarity_join.similarity_groups(docs, words=5, percent=80)
    own = Window.partitionBy("group", "component_id").orderBy("doc_id")
    return (grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .withColumn("_place", F.row_number().over(own))
            .where(F.col("group").isNull() | (F.col("_place") == 1)).select(*docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that reveal it; ``n_chars`` follows the new text."""
    found = privacy.find_personal_data(docs)
    return (found.withColumn("text", privacy.redact("text", "spans"))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their target weights."""
    mixed = mixing.mix_sources(docs.withColumn("_size", mixing.word_count(F.col("text"))), ["doc_id"],
                               documents.SOURCE_WEIGHTS, size="_size")
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``token_ids`` in place of their text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], documents.RANK_FILE))
    return bpe.encode(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_weight),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
