"""Queries over the corpus vocabulary and inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.functions.text import tokenize
from rookmill.operators import related, tfidf
from rookmill.operators.partitioning import spread
from rookmill.plans import index_patches, indexing, recrawl
from rookmill.sources import scratch
from rookmill.sources.corpus import create_scratch_corpus
from rookmill.sources.tables import read_table


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into a list of index terms."""
    documents = spread(read_table(spark, data_dir, "corpus_docs"))
    return documents.select("id", tokenize("content").alias("tokens"))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's occurrence count and normalized term frequency per document."""
    postings = tfidf.compute_term_frequencies(
        read_table(spark, data_dir, "corpus_docs")
    )
    return postings.select("doc_id", "word", "occurrences", "tf")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's document frequency and smoothed inverse document frequency."""
    documents = read_table(spark, data_dir, "corpus_docs")
    return tfidf.with_idf(tfidf.compute_word_stats(documents), documents.count())


def vocabulary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign word ids in order of first appearance, flagging words added by pending documents."""
    corpus = create_scratch_corpus(spark, data_dir)
    documents = read_table(spark, data_dir, "corpus_docs")
    indexing.extend_vocabulary(corpus, documents.filter("indexed"))
    initial_vocab_size = corpus.read("words").count()
    indexing.extend_vocabulary(corpus, documents.filter("NOT indexed"))
    is_new = (F.col("word_id") > initial_vocab_size).alias("is_new")
    return corpus.read("words").select("word", "word_id", "first_doc_id", is_new)


def index_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the index of the whole corpus, and read its postings back."""
    corpus = create_scratch_corpus(spark, data_dir)
    indexing.build_index(corpus)
    postings = indexing.read_index(corpus.snapshot()).weighted()
    return postings.select("doc_id", "word", "tf", "df", "weight")


def index_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index pending documents with per-batch weights and return all postings."""
    postings = _build_index_incrementally(spark, data_dir, "batch").weighted()
    return postings.selectExpr("doc_id", "word", "weight", "df AS stored_df")


def index_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative error of per-batch weights against a full rebuild for each word."""
    return tfidf.compute_weight_drift(
        _build_index_incrementally(spark, data_dir, "batch")
    )


def index_reweight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index pending documents and return postings weighted as in a full rebuild."""
    postings = _build_index_incrementally(spark, data_dir, "corpus").weighted()
    return postings.select("doc_id", "word", "df", "weight")


def index_patch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a recrawl patch to a copy of the index and return the changed postings."""
    corpus = create_scratch_corpus(spark, data_dir)
    patch_dir = scratch.new_folder_path(spark, "patch")
    indexing.build_index(corpus)
    index_copy = index_patches.copy_index(
        corpus.snapshot(), scratch.new_folder_path(spark, "index")
    )
    with scratch.discarding():
        patch = recrawl.make_recrawl_patch(
            corpus.snapshot(), read_table(spark, data_dir, "page_fetches")
        )
        index_patches.write_patch(patch, patch_dir)
    loaded_patch = index_patches.read_patch(spark, patch_dir)
    index_patches.apply_patch(index_copy, loaded_patch)
    return index_patches.describe_patch(
        loaded_patch, indexing.read_index(index_copy.snapshot())
    )


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five keywords by TF-IDF weight."""
    return tfidf.extract_keywords(
        tfidf.index_documents(read_table(spark, data_dir, "corpus_docs"))
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words, to size the index before building it."""
    return tfidf.estimate_vocabulary(read_table(spark, data_dir, "corpus_docs"))


def approx_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar documents for each document."""
    index = tfidf.index_documents(read_table(spark, data_dir, "corpus_docs"))
    return related.find_related_documents(index)


def _build_index_incrementally(
    spark: SparkSession, data_dir: str, statistics: indexing.StatisticsScope
) -> tfidf.Index:
    """Build the index from documents marked as indexed, then add the pending documents."""
    corpus = create_scratch_corpus(spark, data_dir)
    indexing.build_index(corpus, statistics, include_pending=False)
    indexing.update_index(corpus)
    return indexing.read_index(corpus.snapshot())
