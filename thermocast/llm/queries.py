"""The operators applied to whole tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.decontamination import contaminated
from thermocast.llm.language_mixture import fit as fit_languages
from thermocast.llm.language_mixture import identify
from thermocast.llm.lattice_dedup import near_vectors
from thermocast.llm.mixing import mix_draws
from thermocast.llm.ngram_join import similar_documents
from thermocast.llm.repeated_passages import repeated_passages
from thermocast.llm.secret_scan import KINDS, listed, secret_spans
from thermocast.llm.sharding import shard_by_bytes, stored_size
from thermocast.llm.token_alignment import align_tokens, count_pairs, link_summary
from thermocast.llm.toxicity import fit, score_toxicity
from thermocast.llm.url_filter import PAGE_PATTERNS, address_rules, filter_urls, pattern_rules
from thermocast.llm.warc import captures, read_records, resolve_revisits, write_archives
from thermocast.llm.whitening import whiten
from thermocast.session import run_dir

SHARDS = 40

#: Sites whose pages a crawl may or may not keep: (verdict, host, path prefix).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards hold near-equal bytes, equal texts together."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.select("*", stored_size(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_by_bytes(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes of each document: words, repeats counted, and the output shards they go to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_draws(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
        F.col("draws").alias("shards"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether site rules and page patterns keep each page, from its url alone."""
    sites = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    patterns = spark.createDataFrame(PAGE_PATTERNS, "verdict string, pattern string, words array<string>")
    rules = address_rules(sites).unionByName(pattern_rules(patterns))
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def find_leaked_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, word for word or with some words changed."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return contaminated(docs, table(spark, tables_dir, "benchmark"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials in every document; ``base_sha256`` digests those of known formats."""
    found = secret_spans(table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("entropy"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def score_documents_for_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word sequences, directly or through others."""
    return similar_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), words=4, percent=85)


def group_near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine reaches 0.93, directly or through others."""
    return near_vectors(table(spark, tables_dir, "embeddings"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of over 50 words that several documents hold word for word."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives of all pages hold of each, after writing them and reading them back."""
    path = f"{run_dir(spark, 'archives')}/warc"
    write_archives(table(spark, tables_dir, "pages"), path)
    found = resolve_revisits(captures(read_records(spark, path, payloads=False)))
    return found.select(
        F.col("page").alias("page_id"), "payload_bytes", F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), F.col("stored_page").alias("refers_to"))


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how common those links are.

    ``tokenizers`` is the folder of both files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return link_summary(aligned, count_pairs(aligned))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and its share, by a model that never sees the held-out quarter."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs.drop("lang"), fit_languages(docs.where(~held_out)))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), F.size("languages").alias("n_languages"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all embeddings, at unit variance."""
    return whiten(table(spark, tables_dir, "embeddings"))
