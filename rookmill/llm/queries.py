"""Training-data queries that run the operators with production settings on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.llm import (
    exact_dedup,
    hard_negatives,
    language_id,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    prefix_trie,
    quality,
    simhash,
    token_files,
)
from rookmill.llm.boosted_trees import Forest
from rookmill.llm.tables import is_held_out, repartition_if_small, read_table
from rookmill.llm.tokenizing import get_tokenizer_path
from rookmill.sources import scratch

CLASSIFIER_FOLDS = 4
TEXT_MODEL_FOLDS = 7
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
ANCHOR_INTERVAL = 100


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the ``held_out`` fold."""
    documents = _read_documents(spark, data_dir)
    model = language_id.fit_language_model(
        documents.filter(~is_held_out(CLASSIFIER_FOLDS))
    )
    return _with_holdout_flag(
        language_id.identify_languages(documents, model), CLASSIFIER_FOLDS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    return packing.pack_pieces(
        _with_checksum(build_sequence_pieces(_read_documents(spark, data_dir)))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    hex_fingerprint = F.format_string("%016x", "fingerprint")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    documents = _read_documents(spark, data_dir)
    scores = quality.score_quality(documents, train_quality_model(documents, data_dir))
    return _with_holdout_flag(scores, CLASSIFIER_FOLDS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    folder = scratch.new_folder_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, folder, get_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    return _with_checksum(token_files.read_token_files(spark, folder))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained without the ``held_out`` fold."""
    documents = _read_documents(spark, data_dir)
    model = lm_scoring.fit_text_model(documents.filter(~is_held_out(TEXT_MODEL_FOLDS)))
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    scores = lm_scoring.score_texts(documents, model).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
    return _with_holdout_flag(scores, TEXT_MODEL_FOLDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_mixing_plan(_read_documents(spark, data_dir)).drop("text_hash")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    cleaned = line_dedup.drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five hard negatives for each of five positives per anchor (ids divisible by 100)."""
    is_anchor = F.col("vec_id") % ANCHOR_INTERVAL == 0
    return hard_negatives.mine_hard_negatives(
        repartition_if_small(embeddings), is_anchor
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the conversation prefix trie, with a digest of the ids that end there."""
    nodes = prefix_trie.with_end_digests(
        prefix_trie.build_prefix_trie(turns, conversations)
    )
    leading_columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        *prefix_trie.TOTAL_COLUMNS,
        "ends_sha256",
    ]
    return nodes.select(*leading_columns, "n_ends", "words")


def train_quality_model(documents: DataFrame, data_dir: str) -> Forest:
    """Train a quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_classifier(
        documents, labels.filter(~is_held_out(CLASSIFIER_FOLDS))
    )


def build_mixing_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, cycling source weights 5, 2 and 1, capped at two epochs."""
    weight = mixing.cycle_source_weights(SOURCE_WEIGHTS)
    return mixing.mix_sources(documents, weight, MIX_SHARE, MAX_EPOCHS)


def build_sequence_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence."""
    return packing.tokenize_into_pieces(
        documents, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _with_holdout_flag(df: DataFrame, num_folds: int) -> DataFrame:
    return df.select(
        "doc_id", is_held_out(num_folds).alias("held_out"), *df.drop("doc_id").columns
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
