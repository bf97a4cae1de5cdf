"""Ready-made jobs over a folder of corpus tables, each with production settings.

A job takes a SparkSession and the folder, reads its tables whole and returns one row per document,
page, conversation or match, with digests of the texts that it made instead of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import decontamination, language, mixing, quality, ranking, simhash, substring_dedup, toxicity, vectors
from feedlake.session import ensure_checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 20 or more words that occur earlier in the corpus,
    and a digest of the words that stay."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substring_dedup.remove_repeats(documents, window=20).select(
        "doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest doc_id among the documents that chains of
    fingerprints at most 3 bits apart link to it."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(documents, radius=3, shingle=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _not_in_fold(doc_id: Column, folds: int, held: int) -> Column:
    """True for the rows that may be learned from; the fold ``held`` is for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != held


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in 10-word windows of benchmark items, and of which items."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmarks(documents, _table(spark, data_dir, "benchmark"), length=10)
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(ids).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


#: Documents below this number of words have half the odds of being taken once more.
FRAGMENT = 50


def mixed(documents: DataFrame) -> DataFrame:
    """``documents``, which need a ``size`` in words or else a ``text``, with what a mix of their sources takes. Sources
    weigh 5, 2 and 1 in turn."""
    if "size" not in documents.columns:
        documents = documents.withColumn("size", mixing.count_words(F.col("text")))
    return mixing.mix_sources(documents, (5, 2, 1), most=3, preference=F.when(F.col("size") < FRAGMENT, 0.5).otherwise(1.0))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes."""
    ensure_checkpoint_dir(spark)
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixed(documents.checkpoint()).select("doc_id", "size", "source_size", "target", "taken")


#: Score from which a document counts as toxic.
TOXIC = 0.7


def _toxicity_score(documents: DataFrame, data_dir: str) -> Column:
    """The score of each of ``documents``, by a model learned from those among them that have labels."""
    labels = _table(documents.sparkSession, data_dir, "labels").where(_not_in_fold(F.col("doc_id"), 3, 1))
    return toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(documents, labels))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its toxicity score and whether it counts as toxic. A third of the ids is held out of training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = documents.select("doc_id", (~_not_in_fold(F.col("doc_id"), 3, 1)).alias("held_out"), _toxicity_score(documents, data_dir).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def without_toxic(documents: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``documents`` that don't count as toxic."""
    return documents.where(_toxicity_score(documents, data_dir) < TOXIC)


def without_benchmarks(documents: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``documents`` that hold no 10-word window of a benchmark item."""
    benchmark = _table(documents.sparkSession, data_dir, "benchmark")
    found = decontamination.find_benchmarks(documents.select(F.struct("*").alias("row"), "text"), benchmark, length=10)
    return found.where("n_hit = 0").select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the language its text is in. A quarter of the ids is held out of training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    learned = _not_in_fold(F.col("doc_id"), 4, 2)
    model = language.fit_languages(documents.where(learned))
    found = documents.select("doc_id", (~learned).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all vectors."""
    embeddings = _table(spark, data_dir, "embeddings")
    return vectors.nearest(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


#: Score from which a document counts as good.
GOOD = 0.5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality and whether it counts as good. A third of the ids is held out of training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    learned = _not_in_fold(F.col("doc_id"), 3, 1)
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels").where(learned))
    scored = documents.select("doc_id", (~learned).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
