"""Jobs that run the corpus operators on the tables in a data directory.

Each job returns a report with digests in place of long values, so two runs can be compared row by row.
Call the operators directly to get the token IDs, texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wayfeed.functions import alias_columns
from wayfeed.llm import bpe, merkle, minhash, packing, range_join, substrings, wacz
from wayfeed.llm.frames import store
from wayfeed.llm.language import LanguageModel
from wayfeed.llm.pii import PiiModel
from wayfeed.llm.pii_patterns import PATTERN_ENTITY_TYPES
from wayfeed.llm.toxicity import ToxicityModel
from wayfeed.session import apply_defaults, resolve_output_dir
from wayfeed.sources.inputs import get_input_path

# Selects the 20% holdout set, which is excluded from training so it can be used to evaluate accuracy.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"
TOXIC_FROM = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    apply_defaults(spark)
    return spark.read.parquet(get_input_path(data_dir, name))


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    window: int = 1024,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each document chunk."""
    pieces = packing.pack(
        read_table(spark, data_dir, "documents"),
        bpe.Vocabulary.load(vocabulary),
        window,
    )
    return with_piece_checksums(pieces).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token IDs to each packed chunk."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token IDs and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load(vocabulary)
    ).select(
        "doc_id",
        *alias_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(ids, ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WACZ packages with deduplicated payloads, then read the records back and report them."""
    packages = wacz.write_packages(
        read_table(spark, data_dir, "pages"),
        resolve_output_dir(spark, "web_archive", out_dir),
    )
    records = wacz.read_records(wacz.read_index(packages))
    records = store(
        records.withColumn("payload_bytes", length("payload").cast("long")).drop(
            "payload"
        )
    )
    resolved_df = wacz.resolve_revisits(records, ["payload_bytes", "payload_digest"])
    digest_sql = "substring_index(payload_digest, ':', -1) AS payload_digest"
    return resolved_df.selectExpr(
        "page_id", "payload_bytes", digest_sql, "record_type", "refers_to"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the 80% training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    labelled_df = LanguageModel.fit(docs.filter(f"NOT {HELD_OUT}")).label(docs)
    return labelled_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "size(lang_spans) AS n_spans",
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree per document, with a root hash for equality checks and subtrees for locating later edits."""
    return merkle.fingerprint(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "tree"
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and flag one per cluster to keep."""
    return range_join.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the pattern-confirmed spans."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_table(spark, data_dir, "documents")
    pii_df = PiiModel.fit(docs).find(docs)
    pii_df = pii_df.select(
        "doc_id",
        "pii_spans",
        *alias_columns(certain="filter(pii_spans, span -> span.certain)"),
    )
    counts = {
        f"n_{entity_type}": f"bigint(size(filter(certain, span -> span.kind = '{entity_type}')))"
        for entity_type in PATTERN_ENTITY_TYPES
    }
    digest_sql = f"sha2({serialize_spans_sql('certain')}, 256)"
    return pii_df.select(
        "doc_id",
        *alias_columns(
            **counts, base_sha256=digest_sql, spans=serialize_spans_sql("pii_spans")
        ),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the 80% training split of the documents and labels, and score every document."""
    scored_df = with_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_FROM}) AS predicted",
    )


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity ``score`` from a model trained without the holdout set."""
    return ToxicityModel.fit(
        docs.filter(f"NOT {HELD_OUT}"), labels.filter(f"NOT {HELD_OUT}")
    ).score(docs)


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Remove word sequences seen earlier in the corpus, and report word counts and a digest of the remaining text."""
    deduped_df = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), min_words
    )
    normalized_sql = (
        r"trim(regexp_replace(coalesce(kept_text, ''), '\\s{2,}|[\\t-\\r]', ' '))"
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        *alias_columns(kept_sha256=f"sha2({normalized_sql}, 256)"),
    )


def minhash_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Cluster near-duplicate documents with MinHash LSH and flag one per cluster to keep."""
    lsh_config = minhash.Banding(shingle_words, min_percent)
    return minhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), lsh_config
    )


JOBS = {
    job.__name__: job
    for job in (
        pack_sequences,
        bpe_round_trip,
        web_archive_round_trip,
        identify_languages,
        fingerprint_documents,
        embedding_dedup,
        find_personal_data,
        score_toxicity,
        substring_dedup,
        minhash_dedup,
    )
}
