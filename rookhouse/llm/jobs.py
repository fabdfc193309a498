"""Job entry points that run the corpus operators on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label). Unless a path is given, tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rookhouse.llm import (
    bpe,
    licenses,
    mixing,
    quality,
    stages,
    token_counts,
    url_filters,
    warc,
)
from rookhouse.llm.embedding_duplicates import ForestConfig, find_embedding_components
from rookhouse.llm.fingerprints import fingerprint_documents
from rookhouse.llm.inputs import (
    BPE_FILE,
    SENTENCEPIECE_FILE,
    read_table,
    get_tokenizer_path,
)
from rookhouse.llm.near_duplicates import NearDuplicateConfig, cluster_near_duplicates
from rookhouse.operators.frames import create_literal_df, project
from rookhouse.operators.joins import lookup
from rookhouse.session import new_scratch_path

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def paragraph_fingerprints(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint each document and diff its paragraphs against the text columns named in ``versions``."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"), versions)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = NearDuplicateConfig.threshold
) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag one per cluster to keep."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateConfig(threshold)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for comparison with other tokenizer runs."""
    vocabulary = bpe.BpeVocabulary.load(tokenizer_path or get_tokenizer_path(BPE_FILE))
    encoded = bpe.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, decode_again=True
    )
    return project(
        encoded,
        "doc_id",
        "n_tokens",
        ids_sha256="sha2(ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple] = URL_RULES,
    default: str = "allow",
) -> DataFrame:
    """Allow or block each page using the longest (host, path, verdict) rule that matches its URL."""
    rules_df = create_literal_df(spark, ["host", "path", "verdict"], rules)
    return url_filters.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df, default
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = ForestConfig.threshold
) -> DataFrame:
    """Cluster same-label embeddings by cosine similarity and pick one per connected component to keep."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), ForestConfig(threshold)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Train a quality classifier with 20% of the documents held out, then score every document."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        documents,
        stages.train_quality_classifier(spark, documents, data_dir),
        threshold,
    )
    return project(
        scored, "doc_id", f"{stages.IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation.

    For a BPE-trained vocabulary, also count the tokens produced by applying its merges.
    """
    vocabulary = token_counts.UnigramVocabulary.load(
        tokenizer_path or get_tokenizer_path(SENTENCEPIECE_FILE)
    )
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        documents, vocabulary, with_merges=vocabulary.has_merge_ranks
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages to WARC files with payload deduplication, then read them back and resolve revisit records."""
    archive_dir = archive_dir or new_scratch_path(spark)
    warc.write_warc(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        min_revisit_bytes=min_revisit_bytes,
    )
    return warc.resolve_revisits(
        warc.read_warc(spark, archive_dir, with_payloads=False)
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = stages.SOURCE_WEIGHTS,
    budget: float = stages.WORD_BUDGET,
    max_copies: int = stages.MAX_COPIES,
) -> DataFrame:
    """Build a per-document sampling plan, assigning ``weights`` to sources round-robin.

    The sources share ``budget`` times the corpus word count, with at most ``max_copies`` copies per document.
    """
    mixer = mixing.CorpusMixer(read_table(spark, data_dir, "documents"))
    weighted_sources = mixing.with_cyclic_weights(mixer.group_sizes("source"), weights)
    targets = mixing.with_capped_targets(weighted_sources, budget, max_copies)
    plan = project(
        mixer.plan({"source": targets}, max_copies),
        "*",
        "groups.source",
        taken="size * copies",
    )
    plan_with_targets = lookup(
        plan, project(targets, "target", source="group", source_size="size"), ["source"]
    )
    return plan_with_targets.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )
