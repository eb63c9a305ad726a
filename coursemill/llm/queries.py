"""Each corpus operator over the tables of one folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.centroids import LARGEST, clustered
from coursemill.llm.fingerprints import edited_fingerprints
from coursemill.llm.languages import fit_languages, with_languages
from coursemill.llm.maxent import scored_texts
from coursemill.llm.mixture import mixture_plan, sized_documents, with_repeats
from coursemill.llm.near_duplicates import near_duplicate_groups
from coursemill.llm.neighbours import nearest_vectors
from coursemill.llm.quality import fit_quality, with_quality
from coursemill.llm.repeated_spans import without_repeated_passages
from coursemill.llm.sampling import fold
from coursemill.llm.segmentation import with_tokens
from coursemill.llm.simhash import fingerprint_groups


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document with the smallest doc_id of its group of near-duplicates (80 % of shingles)."""
    return near_duplicate_groups(table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edited_fingerprints(table(spark, base_dir, "documents"), parts)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus, and what was removed."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs)


def cycled_weights(sources: list) -> list[float]:
    """Weights 5, 2 and 1 in turn."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    sizes = sized_documents(table(spark, base_dir, "documents"))
    return with_repeats(sizes, mixture_plan(sizes, cycled_weights, portion=1.5)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from learning."""
    docs = table(spark, base_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = fit_languages(docs.filter("not held_out"))
    return (with_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_spans").alias("spans")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out from learning."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = table(spark, base_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs.filter("not held_out").join(labels, "doc_id"), "quality")
    return (with_quality(docs, model).select("doc_id", "held_out", F.col("quality_score").alias("score"),
                                             (F.col("quality_score") >= 0.3).cast("int").alias("predicted")))


def dropped_merge_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as tokens under merge-dropout, and whether they decode to its exact text."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return with_tokens(docs, tokenizer_model()).select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "lossless")


def tokenizer_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a SentencePiece model file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings by cosine for every fiftieth vec_id."""
    return nearest_vectors(table(spark, base_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document; fold 2 of 7 is held out from learning."""
    return scored_texts(table(spark, base_dir, "documents"), fold("doc_id", 7) == 2)


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings in 40 clusters after five rounds, from the 40 whose vec_id comes first by hash.

    Only vectors of 64 finite components take part, as whole numbers of 256ths; so do not those with a
    component of half a million or more, whose distances would not fit into 64 bits.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * 256 < LARGEST - 1)
    vectors = (table(spark, base_dir, "embeddings").filter((F.size("embedding") == 64) & F.forall("embedding", usable))
               .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("int")).alias("point")))
    start = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256).asc_nulls_last(), "point").limit(40).collect()
    return clustered(vectors, [row.point for row in start], rounds=5).withColumnRenamed("id", "vec_id")


def similar_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document with its SimHash fingerprint and the smallest doc_id of its group (two differing bits)."""
    found = fingerprint_groups(table(spark, base_dir, "documents"), reach=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
