"""Ready-made runs of this subpackage's operators over the tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import benchmark_overlap, bit_planes, class_maxent, passage_quality, quality_ledger, repeated_passages, sequence_packing, sharding, simhash_trees, toxicity_chain, url_rules, vector_codes
from loadwright.llm.tables import read
from loadwright.llm.url_rules import Rule
from loadwright.session import new_work_dir

PAGE_RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)
#: Names for people, and words that belittle them: a toxic document with one of them belongs to the category.
INSULTS = ("idiot", "moron", "loser", "clown", "scum", "trash")
CONTEMPT = ("stupid", "worthless", "pathetic", "disgusting")
SEQUENCE_LENGTH = 2048
TOXIC = 0.5  # probability from which a document counts as toxic


def word_tokenizer() -> str:
    """The tokenizer file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: Column, folds: int) -> Column:
    """A fold from 0 for each document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"), "url", PAGE_RULES).drop("url")


def document_quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdicts of every document, under the base policy and the latest one."""
    measures = quality_ledger.measure_texts(read(spark, folder, "documents"), "text", ["doc_id"])
    ledger = quality_ledger.write_ledger(measures)
    policies = quality_ledger.POLICIES
    return ledger.withColumns({"base_failed": ~quality_ledger.passes(policies["base"]), "kept": quality_ledger.passes(policies["v2"])})


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash_trees.near_duplicates(read(spark, folder, "documents"), shingle=3, bits=3).select("doc_id", "fingerprint", "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the class model and a unigram one, learned from six sevenths of them."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = class_maxent.score_texts(read(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeated passages of 35 words, and a digest of the words kept."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    cleaned = repeated_passages.remove_repeated_passages(documents, window=35, joint=" ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_words_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a 10-word passage of a benchmark item, and a digest of the items found."""
    found = benchmark_overlap.mark_benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"), length=10)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 ids."""
    return packed(read(spark, folder, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    """Pieces of the documents with a checksum of their ids and their place in the sequences."""
    pieces = sequence_packing.cut_documents(documents, word_tokenizer(), length=SEQUENCE_LENGTH)
    return sequence_packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH)


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their probabilities of insults, contempt and toxicity, by a chain learned from the labels.

    Labels only tell toxic documents from others. The two categories before hold those toxic documents that use
    one of the category's words.
    """
    examples = toxicity_chain.sample_labelled(documents.select("doc_id", "text"), labels.select("doc_id", "toxic"))

    def uses(words: tuple[str, ...]) -> Column:
        return ((F.col("toxic") == 1) & F.coalesce("text", F.lit("")).rlike(rf"(?i)\b({'|'.join(words)})\b")).cast("int")

    categories = examples.withColumns({"insult": uses(INSULTS), "contempt": uses(CONTEMPT)})
    return toxicity_chain.score_chain(documents, toxicity_chain.fit_chain(categories, ["insult", "contempt", "toxic"]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it counts as toxic."""
    scored = with_toxicity(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    return scored.drop("text").withColumn("toxic", F.col("p_toxic") >= TOXIC)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    documents, held_out = read(spark, folder, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 4) == 2
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = passage_quality.fit_attention(toxicity_chain.sample_labelled(documents, labels, limit=passage_quality.EXAMPLES), "quality")
    scored = passage_quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document among 24, its place there, and its shard among 25."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(sizes, "doc_id", 24, grown=25, order=["size", "text_crc32"])


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read from files of bit planes that were just written."""
    store = new_work_dir(spark, "token-ids")
    bit_planes.write_ids(read(spark, folder, "documents"), store, word_tokenizer(), end=2)
    length = (F.octet_length("ids") / 4).cast("long")
    return bit_planes.read_ids(spark, store).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.encode_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.regexp_replace(F.hex("codes"), "(..)00", "$1"))  # each of the 256 entries takes the lower byte
    joined = coded.join(by_label, coded["label"].eqNullSafe(by_label["same"]))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
