"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes `(spark, data_dir)` and applies an operator to an entire table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.llm.bpe import ByteBpe
from weektwo.llm.embeddings import embedding_duplicates
from weektwo.llm.examples import is_held_out
from weektwo.llm.jaccard import jaccard_components
from weektwo.llm.license_templates import CORE_NAMES
from weektwo.llm.licenses import scan_licenses
from weektwo.llm.packing import pack_documents
from weektwo.llm.quality import fit_quality
from weektwo.llm.tasks import spread
from weektwo.llm.tokens import ID_TYPE, TextEncoder, tokenizer_path
from weektwo.llm.toxicity import fit_toxicity
from weektwo.llm.warc import read_warc, write_warc
from weektwo.sources.folders import make_scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
END_OF_DOCUMENT = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 128, 512 and 2048 tokens, in steps for eight devices."""
    encoder = TextEncoder(tokenizer_path(WORD_TOKENIZER), by_word=True)
    document_columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    pieces = pack_documents(documents, encoder, END_OF_DOCUMENT)
    return pieces.select(
        *document_columns, "sequence_id", "offset", "tier", "step", "rank", "ids"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the records back."""
    warc_dir = make_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    headers = F.col("headers")
    return read_warc(spark, warc_dir).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = fit_quality(documents, read_training_labels(spark, data_dir))
    return _predict(documents, model.score("text"), QUALITY_THRESHOLD)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where it mentions any of the four core licenses."""
    matches = F.col("matches")
    core_matches = F.filter(matches, lambda match: match["template"] < len(CORE_NAMES))

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(core_matches).cast("long").alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["containment"]), F.lit(0.0)).alias("score"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_components(read_documents(spark, data_dir))


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences and steps."""
    return pack_training_sequences(read_documents(spark, data_dir)).drop("ids")


def deobfuscated_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    return _predict(documents, model.score("text"), TOXICITY_THRESHOLD)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER))
    round_trip = tokenizer.round_trip("text").alias("trip")
    encoded_df = (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip)
        .select("doc_id", "trip.*")
    )
    return encoded_df.select(
        "doc_id",
        F.expr(f"length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges and cluster at cosine similarity >= 0.95."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
