"""Jobs over a folder of text tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    collocations,
    decontamination,
    language_id,
    license_scan,
    mixing,
    personal_data,
    repeats,
    sharding,
    simhash,
    topk_search,
    toxicity,
    url_filter,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _whole_numbers(embeddings: DataFrame, parts: int) -> DataFrame:
    """(vec_id, cells): every component in whole ``parts`` of one, rounded down; vectors with a gap are left out."""
    sound = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * parts))
    return embeddings.where(sound).select("vec_id", cells.alias("cells"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=2)


def best_matching_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the greatest inner product for every twentieth vector, in 64ths.

    Vectors that are NULL or hold a NULL, NaN or infinite component take no part.
    """
    vectors = _whole_numbers(_table(spark, folder, "embeddings"), 64)
    return topk_search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict for the URL of every page."""
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of eight with nearly equal bytes, and its place there."""
    return sharding.shard_documents(_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from every document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and signatures found in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once byte strings that occur again elsewhere are removed."""
    kept = repeats.strip_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the certain kinds, a digest of their places, and all places."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    certain = F.filter("spans", lambda s: s["kind"].isin(*personal_data.CERTAIN))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.CERTAIN],
        F.sha2(F.array_join(F.transform(certain, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, in 256ths.

    Vectors that are NULL or hold a NULL, NaN or infinite component take no part.
    """
    return whitening.whiten(_whole_numbers(_table(spark, folder, "embeddings"), 256), components=4)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations.collocations(_table(spark, folder, "documents"), least=10, absorbed=50, most=2_000)
