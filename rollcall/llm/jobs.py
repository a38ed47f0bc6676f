"""The training-data operators applied to the stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.main_text import main_text
from rollcall.llm.mixing import source_mixture
from rollcall.llm.ngram_join import near_duplicate_groups
from rollcall.llm.packing import packed_digests
from rollcall.llm.personal_data import personal_data_report
from rollcall.llm.quality import held_out_quality
from rollcall.llm.quality_rules import judge_quality
from rollcall.llm.token_alignment import alignment_report
from rollcall.llm.token_files import stored_token_digests
from rollcall.llm.toxicity import held_out_toxicity
from rollcall.llm.url_filter import judge_urls
from rollcall.llm.vector_dedup import near_duplicate_vectors
from rollcall.operators.common import scratch_path
from rollcall.sources.tables import read_table


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their word triples."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the offending sentences; a third of the labels is held out."""
    return held_out_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    return held_out_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture that favours small sources, with no document used more than twice as often as another."""
    return source_mixture(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces and placed in sequences of 2048 tokens."""
    return packed_digests(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    return personal_data_report(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment_report(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in token files, written to the shared folder and read back."""
    return stored_token_digests(read_table(spark, data_dir, "documents"), scratch_path(spark, "token_files"))
