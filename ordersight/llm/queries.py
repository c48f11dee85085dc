"""Predefined queries that take ``(spark, data_dir)`` and each apply one corpus operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.archive import archive_pages, read_archive
from ordersight.llm.jaccard import jaccard_join
from ordersight.llm.language_id import fit_language_filters, identify_language
from ordersight.llm.language_model import fit_language_model, score_texts
from ordersight.llm.mixing import round_robin_weights, plan_mix
from ordersight.llm.packing import pack_documents
from ordersight.llm.quality import fit_quality_model, score_quality
from ordersight.llm.resampling import fit_importance, resample
from ordersight.llm.search import quantize, top_k
from ordersight.llm.secret_patterns import DETECTORS
from ordersight.llm.secret_scan import EXAMPLE, LIVE, scan_secrets, format_spans
from ordersight.llm.warc import header_field, payload_digest, record_header
from ordersight.sources.storage import create_scratch_folder

SOURCE_WEIGHTS = 5, 2, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 words and return each piece's placement."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with 131,072-word shards and round-robin source weights of 5, 2 and 1.

    ``places`` lists ``shard:position`` for each draw of a document, and ``taken`` is the word count across its draws.
    """
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(
        docs,
        round_robin_weights(*SOURCE_WEIGHTS),
        block_size=1_024,
        blocks_per_shard=128,
    )
    placements = F.sort_array(
        F.collect_list(F.concat_ws(":", "shard", "position"))
    ).alias("places")
    documents = mix.documents.join(
        mix.draws.groupBy("row_key", "copy").agg(placements),
        ["row_key", "copy"],
        "left",
    )
    n_draws = F.zeroifnull(F.array_size("places")).cast("long")
    usage = documents.withColumns(
        {
            "times": n_draws,
            "taken": n_draws * F.col("size"),
            "places": F.concat_ws(",", "places"),
        }
    )
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times", "places"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, quantized to steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to the scratch folder, read the records back, and return their metadata."""
    path = f"{create_scratch_folder(spark)}/archive"
    archive_pages(read_table(spark, data_dir, "pages"), path)
    records = read_archive(spark, path).select(
        record_header("record").alias("header"), "payload"
    )
    return records.select(
        header_field("header", "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
        header_field("header", "WARC-Type").alias("record_type"),
        header_field("header", "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = fit_language_model(docs.where(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    filters = fit_language_filters(docs.where(~held_out()))
    return identify_language(docs, filters).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of potential credentials in each document, and which are classified as live or examples."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    base_kinds = [detector.kind for detector in DETECTORS if detector.is_base]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        *[
            format_spans(filter_findings("verdict", verdict)).alias(f"{verdict}_spans")
            for verdict in (LIVE, EXAMPLE)
        ],
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against ``benchmark`` and its rank in a 10% sample."""
    docs = read_table(spark, data_dir, "documents")
    return resample(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"), longest=1)
    )
