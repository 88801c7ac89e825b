"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    decontamination,
    divergence,
    fill_middle,
    language,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    site_tree,
    spans,
    warc,
)
from landfall.session import work_dir
from landfall.sources.tables import read_table

#: Weights that the sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard after one is added."""
    text = F.coalesce("text", F.lit(""))
    # Sizes and checksums are taken first, so that no text is shuffled.
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "text",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures of each document and whether the quality rules keep it."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_rules.judge(read_table(spark, sf_dir, "documents").select("doc_id", "text"), names=names)
    base = quality_rules.rejected_by(quality_rules.BASE_RULES, {name: F.col(name) for name in names})
    return judged.select("doc_id", *names, base.isNotNull().alias("base_failed"), "kept")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    smallest = found.groupBy("component", "fingerprint").agg(F.min("doc_id").alias("least"))
    ids = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    return found.join(ids, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = decontamination.find_passages(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3)) == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from the two thirds that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    chain = language.fit_languages(docs.where(~_held_out()))
    found = language.with_language(docs.select("doc_id", "text"), chain)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def _span_report(found: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Counts by kind and digests of the spans that patterns and the tagger found."""
    base = F.filter("spans", lambda s: s["kind"] != spans.OTHER)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds), F.sha2(spans.digest(base), 256).alias("base_sha256"), spans.digest(F.col("spans")).alias("spans")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return _span_report(spans.with_spans(docs, secret_scan.fit_secrets(docs)), secret_scan.FINDERS)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return _span_report(spans.with_spans(docs, personal_data.fit_personal_data(docs)), personal_data.FINDERS)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document, learned from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, sf_dir, "labels").where(~_held_out())
    machine = quality_model.fit_quality(docs, labels, metadata=["n_chars"])
    scored = quality_model.with_quality(docs, machine)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archives of all pages hold for each page, read back from them."""
    folder = work_dir(spark, "warc")
    records = warc.read_archives(warc.write_archives(read_table(spark, sf_dir, "pages"), folder), folder)

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring_index({column}, ':', -1) AS long)")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def fill_in_middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is cut between lines and rearranged, and that it can be put together again."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    made = fill_middle.rearrange(docs)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that are typical of each."""
    return divergence.compare_sources(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = site_tree.extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
