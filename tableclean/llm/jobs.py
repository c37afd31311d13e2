"""The operators applied to whole tables: each job takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.llm import decontaminate, licenses, line_dedup, mixing, near_duplicates, neighbours, prefix_tree, secret_scan, toxicity, url_filter
from tableclean.llm.url_filter import Rule
from tableclean.session import join_path

# What the crawl policy says about hosts and their language sections.
URL_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


TOXIC_FROM = 0.3


def held_out() -> Column:
    """Documents that are never trained on, so that scores can be evaluated on them."""
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    return F.coalesce(remainder == 2, F.lit(False))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{table}.parquet"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses stated by documents, as their whole text or in one of their lines."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets left in documents."""
    return secret_scan.scan_secrets(read(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that nearly repeat an earlier line."""
    return line_dedup.match_lines(read(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return near_duplicates.find_near_duplicates(read(spark, folder, "documents"))


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all of their three-word shingles."""
    return prefix_tree.join_similar(read(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the documents kept out of training marked."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


# The mix a training run asks for: shares of tokens by source, language and topic. Each source has its own
# share, so that none outweighs the others; documents of unknown source or language keep theirs.
MIX = {
    "source": {"src0": 0.3, **{f"src{i}": 0.7 / 19 for i in range(1, 20)}},
    "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1},
    "topic": {"software": 0.05, "contact": 0.1, mixing.OTHER: 0.85},
}


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of every document the target mix holds."""
    docs = mixing.add_topic(read(spark, folder, "documents"))
    return mixing.sample_to_mix(docs, MIX).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "rate", "copies")


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
