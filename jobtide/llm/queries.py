"""Predefined corpus queries, each taking a Spark session and a folder of corpus tables.

Each query applies one operator to a whole table and summarises its output, so results are cheap to
store and easy to compare between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import language, packing, quality, tokens, warc
from jobtide.llm.decontamination import find_leaks
from jobtide.llm.frames import read_table, utf8_bytes
from jobtide.llm.near_duplicates import cluster_near_duplicates
from jobtide.llm.repeats import remove_repeats
from jobtide.llm.sharding import assign_shards
from jobtide.llm.url_filter import filter_urls
from jobtide.sources.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SHARDS = 8

URL_RULES = """
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
    AS rules (verdict, host, path)
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum word edit distance."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_leaks(_read_texts(spark, folder), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_distinct("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.distance").alias("min_distance"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document. A quarter are `held_out` from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.detect_language(
        documents, language.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate `URL_RULES` for each page. Pages that match no rule are allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    verdicts = filter_urls(pages, spark.sql(URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    records = warc.build_page_records(read_table(spark, folder, "pages"))
    chunks = warc.read_chunks(
        warc.write_archives(records, new_scratch_path(spark, "warc"))
    )

    # A revisit record has no payload; its headers describe the payload it refers to.
    is_revisit = warc.header("WARC-Type") == "revisit"
    declared_bytes = warc.header("Content-Length", "http_head").cast("long")
    declared_digest = F.substring_index(warc.header("WARC-Payload-Digest"), ":", -1)
    return chunks.filter("is_last").select(
        warc.header("Page-ID").cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        warc.header("WARC-Type").alias("record_type"),
        warc.header("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, filter flags and quality probability."""
    documents = _read_texts(spark, folder)
    model = quality.train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_quality(documents, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    documents = _read_texts(spark, folder)
    pieces = tokenize_documents(documents).drop("ids")
    return packing.pack_pieces(
        pieces, SEQUENCE_TOKENS, expected_pieces=documents.count()
    )


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with a checksum of its ids."""
    tokenizer = tokens.tokenizer_path(TOKENIZER)
    pieces = tokens.tokenize_into_pieces(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's substring deduplication counts and a hash of the remaining text."""
    return remove_repeats(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    text = utf8_bytes("text")
    doc_stats = _read_texts(spark, folder).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return assign_shards(
        doc_stats, F.col("size"), F.col("text_key"), shards=SHARDS
    ).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return cluster_near_duplicates(_read_texts(spark, folder))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
