"""Predefined queries that run each corpus operator on a data directory, with SQL equivalents where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.batches import configure_arrow_batch_size
from tagtide.llm.compression_bands import fit_quality_rules
from tagtide.llm.decontamination import find_benchmark_items
from tagtide.llm.jaccard_join import near_duplicate_groups
from tagtide.llm.language_id import fit_language_filters
from tagtide.llm.licenses import scan_licenses
from tagtide.llm.line_dedup import dedup_lines
from tagtide.llm.piece_model import PieceModel
from tagtide.llm.quality_classifier import fit_quality_model
from tagtide.llm.quality_rules import apply_quality_rules
from tagtide.llm.sharding import assign_shards
from tagtide.llm.tables import load_corpus_table
from tagtide.llm.tokenization import encode_documents
from tagtide.sources.scratch import materialize

LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
common AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS shingle
    FROM placed
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT target, origin FROM reached JOIN links ON source = doc_id
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, returning each document's line counts and cleaned-text digest."""
    cleaned = dedup_lines(_load_documents(spark, data_dir), min_docs=10)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_size=3, threshold=0.9
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item within 10% edit distance, listing matched items and positions."""
    scanned = find_benchmark_items(
        _load_documents(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of their notices."""
    license_names = F.array_sort(F.array_distinct("licenses.license"))
    scanned = scan_licenses(_load_documents(spark, data_dir))
    return scanned.select(
        "doc_id", license_names.alias("licenses"), F.col("licenses").alias("notices")
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations, its native SentencePiece encoding, and a round-trip check."""
    return encode_documents(
        _load_documents(spark, data_dir), PieceModel(), with_model_ids=True
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, load_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word counts and compression ratios and check them against rules fitted to the corpus."""
    docs = _load_documents(spark, data_dir)
    return apply_quality_rules(docs, fit_quality_rules(docs)).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by document count, with identical texts adjacent."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = _load_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64("text").alias("digest"),
    )
    sharded = assign_shards(materialize(manifest), n_shards=24, key=["digest"])
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = _assign_fold(5) == 0
    filters = fit_language_filters(
        _load_documents(spark, data_dir, "lang").filter(~held_out)
    )
    predictions = filters.identify(_load_documents(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def _load_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
