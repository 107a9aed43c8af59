"""Entry points of the text operators: one function per query, each taking a
session and the folder holding the tables as Parquet."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import audit, bpe, chat, lines, mixing, neighbours, pii, quality, simhash, spelling, token_files, toxicity, unigram
from orderlens.session import checkpoint_dir, configure


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests per document."""
    encoded = bpe.encode_texts(table(spark, base_dir, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


# Labelled texts the toxicity model is trained on, at most; more change little.
TOXICITY_EXAMPLES = 8_000


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Train on labelled documents, leaving out those held out for measuring."""
    learned = labels.where(~held_out())
    return toxicity.train(toxicity.labelled_sample(docs, learned, "toxic", TOXICITY_EXAMPLES))


def held_out():
    """One document in five, by a checksum of its id, is never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, base_dir, "documents")
    model = toxicity_model(docs, table(spark, base_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-copy group."""
    return simhash.near_copies(table(spark, base_dir, "documents"), shingle=3, distance=2)


def source_weights(names: list) -> list[int]:
    """Weights 5, 2, 1, repeating in the order of the sources."""
    return [(5, 2, 1)[i % 3] for i in range(len(names))]


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = mixing.mix(table(spark, base_dir, "documents"), "array(source)", source_weights, repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def _listed(spans: str):
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document: counts and digest of those in a
    strict format, and the list of all found."""
    docs = table(spark, base_dir, "documents")
    found = pii.find(docs, pii.train(docs))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(_listed("strict"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


# Labelled texts the quality rules are learned from, at most.
QUALITY_EXAMPLES = 10_000


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether fixed limits and learned rules keep it."""
    docs = table(spark, base_dir, "documents")
    labelled = toxicity.labelled_sample(docs, table(spark, base_dir, "labels"), "quality", QUALITY_EXAMPLES)
    rules = quality.learn(quality.with_statistics(labelled, key="label").withColumnRenamed("label", "good"))
    counted = quality.with_statistics(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", *quality.STATISTICS, failed.alias("base_failed"),
                          (~failed & quality.verdict(rules)).alias("kept"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files, and describe what reading them back gives."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(table(spark, base_dir, "documents"), tokenizer_file(), folder, end=1)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, with probabilities learned from all of them."""
    docs = table(spark, base_dir, "documents")
    return unigram.count_tokens(docs, unigram.learn_pieces(docs, tokenizer_file("piece_bpe_32k.model")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(table(spark, base_dir, "embeddings"), "vec_id % 20 = 0", most=20)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Pack conversations into sequences with shared turns, and describe each as read back from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return chat.read_back(chat.pack(turns, ranks), ranks).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(chat.transcript("turns"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its lines, those dropped because an earlier document has them, and a digest of the rest."""
    return lines.drop_repeated_lines(table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# Micro-batches the documents are read in, where there are as many files, and
# bytes of Parquet per bucket of text state.
AUDIT_BATCHES = 4
AUDIT_BUCKET_BYTES = 8 << 20


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language, order of filters and step: documents kept, removed, removed in vain and lost."""
    docs = table(spark, base_dir, "documents")
    # Braces make the path a pattern, so that a single file can be streamed as well as a folder.
    path = f"{base_dir}/{{documents.parquet}}"
    files, size = spark.read.format("binaryFile").load(path).agg(F.count("length"), F.sum("length")).first()
    stream = (spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", -(-files // AUDIT_BATCHES)).parquet(path))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/filter-audit-{uuid.uuid4().hex}"
    cells = audit.count_cells(stream, table(spark, base_dir, "labels"), folder, buckets=1 + size // AUDIT_BUCKET_BYTES)
    return audit.interactions(cells)


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of at least five letters found three times or more, with the form each stands for."""
    words = spelling.count_words(table(spark, base_dir, "documents"))
    return spelling.variants(words.where("n >= 3 AND char_length(word) >= 5"))
