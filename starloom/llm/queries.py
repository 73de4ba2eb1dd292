"""Queries that run each operator on a full table from a folder of ``<table>.parquet`` files.

Large outputs, such as token ids, are reported as digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, lm_scoring, packing, quality, vector_search
from starloom.llm.document_encoder import DocumentEncoder
from starloom.llm.minhash import MinHash
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.randomness import RandomnessModel, bootstrap_samples
from starloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_store import TokenStore
from starloom.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlTrie, evaluate_urls
from starloom.llm.vocabulary import load_vocabulary, resolve_tokenizer_path
from starloom.operators.joins import attach, key_set
from starloom.session import new_scratch_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

SEQUENCE_TOKENS = 1024
STORED_END_ID = 0
PACKED_END_ID = 2

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

VECTOR_SCALE = 256
QUERY_ID_DIVISOR = 50
NEIGHBOURS = 5

NEAR_COPY_PERCENT = 85


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    encoded = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    encoder = DocumentEncoder(resolve_tokenizer_path(TRAINING_TOKENIZER), STORED_END_ID)
    store.write_texts(read_table(spark, folder, "documents"), encoder)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    kinds = [secret_pattern.kind for secret_pattern in SECRET_PATTERNS]
    return scan_secrets(docs, RandomnessModel.train(bootstrap_samples(docs))).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_secrets(_filter_secrets_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_secrets(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document chunk with its position in a 1,024-token training sequence."""
    chunks = document_pieces(read_table(spark, folder, "documents"))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def document_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with token ids and a checksum."""
    encoder = DocumentEncoder(resolve_tokenizer_path(TRAINING_TOKENIZER), PACKED_END_ID)
    chunks = packing.chunk_documents(docs, encoder, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence length."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(TRAINING_TOKENIZER))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit"
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by the cross-entropy difference between a target and a corpus model.

    The target model is trained on the documents labelled high-quality and non-toxic, so their own
    scores are slightly optimistic.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    approved = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    target = attach(docs, key_set(approved, "doc_id", "approved")).where("approved")
    vocabulary = load_vocabulary(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return lm_scoring.score_documents(
        docs, lm_scoring.fit_models(target, docs, vocabulary)
    )


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, content share and filter result."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    examples = quality.sample_labelled_documents(
        docs, read_table(spark, folder, "labels")
    )
    evaluated = quality.evaluate_quality(docs, quality.train_line_model(examples))
    return evaluated.drop("text", "line_is_content")


def url_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL host and path, matching rule and verdict."""
    evaluated = evaluate_urls(read_table(spark, folder, "pages"), UrlTrie(URL_RULES))
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantized inner product."""
    quantized = vector_search.quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantized)
    queries = vectors.where(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    return vector_search.top_k(queries, vectors, NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and whether it is retained."""
    return near_duplicates(
        read_table(spark, folder, "documents"), MinHash(NEAR_COPY_PERCENT)
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_secrets(secrets: Column) -> Column:
    entries = F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
