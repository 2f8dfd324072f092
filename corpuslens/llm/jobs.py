"""Jobs that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
)

from corpuslens.llm.decontamination import find_leaks
from corpuslens.llm.html_text import extract_text
from corpuslens.llm.identifiers import IDENTIFIERS
from corpuslens.llm.licenses import scan_licenses
from corpuslens.llm.line_dedup import drop_boilerplate
from corpuslens.llm.pii import REVEALING_TERM_KIND, sanitise
from corpuslens.llm.quality import calibrate, with_counts
from corpuslens.llm.sharding import shuffle_into_shards
from corpuslens.llm.signals import COUNTS
from corpuslens.llm.simhash import near_duplicate_groups
from corpuslens.llm.tables import read_documents, read_pages, read_table, read_tokenizer
from corpuslens.llm.toxicity import fit_toxicity
from corpuslens.workspace import checkpoint


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shuffle the documents into shards of equal row counts and return their shard assignments.

    ``size`` (text bytes plus a separator) and ``text_crc32`` are computed after the shuffle.
    """
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), shards)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and the digests of both results."""
    round_trip = read_tokenizer(spark, tokenizers).round_trip("text").alias("coded")
    docs = read_documents(spark, data_dir).select("doc_id", round_trip)
    token_ids_csv = array_join(col("coded.ids").cast("array<string>"), ",")
    return docs.select(
        "doc_id",
        array_size("coded.ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base checks and the rules calibrated for its language."""
    signals = with_counts(read_documents(spark, data_dir))
    signals = checkpoint(signals.select("doc_id", "lang", *COUNTS, "base_failed"))
    rules = calibrate(signals, read_table(spark, data_dir, "labels"), stratum="lang")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return rules.apply(signals).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", failed_rules
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the three base phrases.
    ``score`` is the highest similarity of any match to its template, or 0 if there are no matches.
    """

    def format_labels(col_name: str) -> Column:
        return array_join(sort_array(array_distinct(f"{col_name}.label")), ",")

    scanned = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn(
        "base", F.filter("licenses", lambda match: match["is_base"])
    ).select(
        "doc_id",
        "n_words",
        array_size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.similarity"), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate from each document and count the dropped lines."""
    cleaned = drop_boilerplate(read_documents(spark, data_dir), host="source")
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents, with the matched benchmark items and minimum edit distance."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (array_size("leaks") > 0).alias("contaminated"),
        array_size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("min_edits"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII identifiers by kind and list all redacted spans.

    ``base_sha256`` hashes the identifier spans and ``sanitised_sha256`` hashes the sanitised text.
    """

    def count_spans(kind: str) -> Column:
        return array_size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    identifier_spans = F.filter(
        "spans", lambda span: span["kind"] != REVEALING_TERM_KIND
    )
    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in IDENTIFIERS],
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(REVEALING_TERM_KIND).alias("n_revealing_terms"),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 to 2 and flag likely toxic documents."""
    docs = read_documents(spark, data_dir)
    scored = fit_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", "toxic", "severity", "grade", "toxic_probability")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    return extract_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "title", "text"
    )
