"""Jobs over the tables of a data folder, each a function of ``(spark, data_dir)``.

They read ``documents``, ``labels`` and ``embeddings`` whole and return one result row
for every document, piece or neighbour. Tokenizer files come from ``tokenizers``, the
folder that the environment variable ``TOKENIZER_DIR`` names by default; the driver
reads them and sends them along with the tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm import (
    bpe, language, licenses, lsh_search, manifest, near_duplicates, packing, quality, ranked_search, token_counts,
    topk_search, toxicity, warc)
from lexispark.llm.batches import id_remainder, small_batches
from lexispark.session import fresh_dir
from lexispark.sources.tables import read_table

#: Every twentieth vector is a query of the vector searches.
QUERY_STEP = 20
#: One document in five (toxicity) or four (language) is held out of training.
TOXICITY_FOLDS, TOXICITY_HELD = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD = 4, 2
#: One document in seven is changed before the manifest is checked.
TAMPERED_FOLDS = 7


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition(name: str, tokenizers: str | None = None) -> str:
    with open(tokenizer_file(name, tokenizers), encoding="utf-8") as file:
        return file.read()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, data_dir, "documents")


def exact_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest quantised inner products of every twentieth embedding."""
    return topk_search.exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def approximate_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest embeddings of every twentieth one, by hashing."""
    return lsh_search.approximate_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(read_documents(spark, data_dir), tokenizer_definition("word_bpe_49k.json", tokenizers))


def count_unigram_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary of 32,000 pieces."""
    pieces = token_counts.read_vocabulary(tokenizer_file("piece_bpe_32k.model", tokenizers))
    return token_counts.count_tokens(read_documents(spark, data_dir), pieces)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for good text, and a sample of half of the accepted ones."""
    docs = read_documents(spark, data_dir)
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return quality.sample(quality.score(docs, model), 0.5)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = read_documents(spark, data_dir), id_remainder(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_duplicates.near_duplicates(read_documents(spark, data_dir))


def scan_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, exact and with typing errors."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = read_documents(spark, data_dir), id_remainder(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD
    found = language.identify(docs, language.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    definition = tokenizer_definition("byte_bpe_50k.json", tokenizers)
    encoded = read_documents(spark, data_dir).select("doc_id", bpe.token_ids(F.col("text"), definition).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.text_of(F.col("ids"), definition), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: length, digest and kind of every record."""
    small_batches(spark)
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), fresh_dir(spark, "warc"))
    records = warc.read_archives(archives).filter(F.col("record_id").startswith(warc.PAGE_URN))
    return records.select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"), "target_uri", "valid")


def search_benchmark_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best by their words."""
    return ranked_search.search_documents(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against a copy in which one in seven has a wrong length."""
    def leaf(n_chars):
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = id_remainder(F.col("doc_id"), TAMPERED_FOLDS) == 0
    found = manifest.manifest(read_documents(spark, data_dir), F.col("lang"), leaf(F.col("n_chars")),
                              claim=F.when(changed, leaf(F.col("n_chars") + 1)))
    digests = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    return found.select("doc_id", *[F.lower(F.hex(c)).alias(c) for c in digests], "verified")
