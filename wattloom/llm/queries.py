"""Predefined queries. Each takes a Spark session and a folder of Parquet tables, and applies one operator to all rows.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import is_in
from wattloom.llm.additive_models import score_texts
from wattloom.llm.captures import list_archived_pages
from wattloom.llm.chat import collapse_snapshots
from wattloom.llm.clustering import ClusteringConfig, Clusters
from wattloom.llm.decontamination import flag_contaminated
from wattloom.llm.divergence import audit_sources
from wattloom.llm.exact_duplicates import find_exact_duplicates
from wattloom.llm.mixing import mix_sources
from wattloom.llm.near_duplicates import find_near_duplicates
from wattloom.llm.personal_data import find_personal_data
from wattloom.llm.ppm import PpmModel
from wattloom.llm.quality import QualityModel
from wattloom.llm.token_archives import TokenArchive
from wattloom.llm.tokenizing import TextEncoder
from wattloom.llm.toxicity import ToxicityChain
from wattloom.llm.unigrams import UnigramModel
from wattloom.llm.warc_files import read_records, write_archives
from wattloom.operators.columns import project
from wattloom.sources.files import new_scratch_folder

# Labels that cause a document to be rejected. Spam is only used as an input for predicting them.
REJECT_LABELS = ("toxic",)

# PII kinds that can be detected by pattern alone.
_PATTERN_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {n_folds} <=> {fold})"


def collapsed_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conversations that are snapshots of a longer one, and return the rest as ChatML with assistant spans."""
    return collapse_snapshots(read_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list the contents of each page's assembled capture."""
    archive_folder = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_folder)
    return list_archived_pages(read_records(spark, archive_folder))


def fit_toxicity_chain(spark: SparkSession, folder: str) -> ToxicityChain:
    """Fit a classifier chain on the two labeled abuse categories: spam (defined as low quality), then toxic."""
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    return ToxicityChain.fit(
        read_table(spark, folder, "documents"), labels, ["spam", "toxic"]
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    return fit_toxicity_chain(spark, folder).score(
        read_table(spark, folder, "documents"), REJECT_LABELS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the best-matching benchmark item it contains, if any."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch in which each source's share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the id to keep from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern-based kinds."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in _PATTERN_PII_KINDS
    }
    pattern_spans = format_spans(
        f"filter(spans, s -> {is_in('s.kind', _PATTERN_PII_KINDS)})"
    )
    pii_df = find_personal_data(read_table(spark, folder, "documents"))
    return project(
        pii_df,
        ["doc_id"],
        counts
        | {
            "base_sha256": f"sha2({pattern_spans}, 256)",
            "spans": format_spans("spans"),
        },
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one third of the ids from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    scores = QualityModel.fit(
        docs, read_table(spark, folder, "labels").where(f"NOT {held_out}")
    ).score(docs)
    return scores.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models, holding out one seventh of the ids."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 7)
    train_df = docs.where(f"NOT {held_out}")
    unigram_model = UnigramModel.fit(train_df)
    columns = {
        "held_out": held_out,
        "n_tokens": "word_length",
        "n_known": "word_known",
        "train_tokens": f"{unigram_model.tokens}L",
        "base_score": "word_score",
        "score": "byte_score",
        "bits_per_byte": "-byte_score * log2(10) / byte_length",
    }
    return project(
        score_texts(docs, {"word": unigram_model, "byte": PpmModel.fit(train_df)}),
        ["doc_id"],
        columns,
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def archived_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, and read back each document's offset, length and checksum.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    encoder = TextEncoder(
        f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    docs = read_table(spark, folder, "documents")
    archive_folder = new_scratch_folder(spark, "token-archive")
    restored_df = TokenArchive.write(docs, archive_folder, encoder, end_id=2).documents(
        packed=True
    )
    return restored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid embedding to the nearest of 40 centroids after five iterations, and report cluster inertia."""
    config = ClusteringConfig(
        n_clusters=40, dimensions=64, iterations=5, scale=256, seed=2
    )
    clusters = Clusters.fit(read_table(spark, folder, "embeddings"), config)
    summary_exprs = {
        "inertia": "sum(cluster_inertia) OVER ()",
        "centroid_sha256": "sha2(array_join(CAST(centroid AS array<string>), ','), 256)",
    }
    assignments_df = clusters.with_clusters(
        project(clusters.summary(), ["cluster", "cluster_inertia"], summary_exprs)
    )
    return assignments_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", *summary_exprs
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from the other sources in its language, and its top 200 over-represented terms."""
    return audit_sources(read_table(spark, folder, "documents"))
