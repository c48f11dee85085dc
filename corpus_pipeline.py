"""Build packed training sequences from raw documents: filter by language and quality, deduplicate, mix, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All stages except the last preserve the schema of ``docs``, including extra columns. Empty input yields empty output.
No stage truncates its input text, regardless of length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight import build_session
from ordersight.llm.frames import stage, stage_result
from ordersight.llm.jaccard import drop_near_duplicates
from ordersight.llm.language_id import fit_language_filters, filter_by_language
from ordersight.llm.mixing import round_robin_weights, apply_mix, plan_mix
from ordersight.llm.packing import pack_documents
from ordersight.llm.quality import fit_quality_model, filter_by_quality
from ordersight.llm.queries import SOURCE_WEIGHTS, held_out, read_table

SHARD_LAYOUT = {"block_size": 2_048, "blocks_per_shard": 512}


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus languages.

    Documents with a null ``lang`` are excluded from training only. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_filters(docs.where(~held_out())))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``. Keep all if there are no usable labels.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs,
        fit_quality_model(docs, read_table(spark, sf_dir, "labels").where(~held_out())),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies, and a repeated row once.

    A null or wordless text is a copy of nothing.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match round-robin source weights 5, 2, 1 (null source last).

    Texts that are null or contain no words are never sampled, and duplicate rows count as separate documents. Each
    output partition, and therefore each file, is one evenly mixed and shuffled shard of about a million words.
    """
    return apply_mix(
        docs,
        plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS), **SHARD_LAYOUT),
        with_places=False,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences per input file, preserving each shard's source mix.

    Long texts are split into chunks. Texts that are null or contain no words get a row with no position.
    ``copy`` distinguishes duplicates within a shard, and :func:`ordersight.llm.packing.assemble_sequences`
    looks up the texts by ``row_key``.
    """
    shard = F.regexp_extract(F.input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    return pack_documents(docs, within=shard)


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet, and only the final one is retained."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage_fn in STAGES[:-1]:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return stage_result(spark, apply_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output",
        help="a new Parquet table for the place of every piece of every document",
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
