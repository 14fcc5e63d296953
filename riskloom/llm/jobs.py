"""One job for each corpus operation, with production settings, over the tables of a folder.

Each takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``labels.parquet`` and ``benchmark.parquet``, works on every row and returns its full result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontaminate, lines, mixing, pii, quality, sharding, similar, token_counts, toxicity, urls, warc
from riskloom.llm.common import durable, word_count

#: Weight over training progress: sources of weight 3 fade out, those of weight 1 come in, those of 2 stay.
SCHEDULES = (((0.0, 4.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)), ((0.0, 2.0), (1.0, 2.0)))
SHARDS = 16

URL_RULES = (
    urls.site_rule("allow", "com"),
    urls.site_rule("block", "example.com", "/en/"),
    urls.site_rule("allow", "www.example.com", "/en/"),
    urls.site_rule("block", "net", "/es/"),
    urls.site_rule("block", "net", "/fr/"),
    *(urls.word_rule("block", w) for w in ("spam", "casino", "poker", "pills", "viagra", "porn", "xxx", "torrent", "warez")),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes of each document, and when it is first used.

    Sources share one and a half times all words by weight; none is repeated more than twice.
    """
    sized = durable(table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mix = mixing.mix_sources(sized, "size", SCHEDULES)
    return mix.select("doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("passes")).alias("taken"),
                      F.get("positions", F.lit(0)).alias("first_position")).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of nearly equal bytes; equal texts stay together."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    narrow = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(narrow, SHARDS, carry=("doc_id", "text_crc32"))
    return placed.select("doc.doc_id", "size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages to WARC archives, in ``out_dir`` or a new shared folder, and read their records back."""
    pages = table(spark, tables_dir, "pages")
    if out_dir is None:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        out_dir = os.path.join(shared, f"warc-{uuid.uuid4().hex}")
    warc.write_archives(pages, out_dir)
    return warc.read_archives(spark, out_dir).select(
        F.col("record_key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of every text and whether the quality rules keep the document."""
    judged = quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select(F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every text: counts and a digest of the plain finds, and all spans."""
    found = pii.personal_data(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in pii.KINDS], F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal texts that every document belongs to."""
    return similar.similar_groups(table(spark, tables_dir, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict for the URL of every page."""
    judged = urls.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.pattern")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with how much of it they hold."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled ones outside the held-out fifth."""
    def held_out(frame: DataFrame) -> DataFrame:
        return frame.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, held_out(table(spark, tables_dir, "labels")).where("not held_out"))
    return held_out(toxicity.score_toxicity(docs, model)).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under the pieces of a SentencePiece model.

    ``model_file`` is read where the job is started; by default it is piece_bpe_32k.model in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = token_counts.read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return token_counts.count_tokens(docs, pieces).select("doc_id", "n_tokens", "n_bytes")


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them go because other documents hold them too, and a digest of the rest."""
    left = lines.drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "deduplicated.n_lines", "deduplicated.n_dropped", F.sha2("deduplicated.text", 256).alias("kept_sha256"))
