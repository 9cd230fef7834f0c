"""Training corpus pipeline: language filtering, exact and near deduplication, decontamination and domain mixing.

Each stage takes ``(spark, docs, sf_dir)`` and returns rows of ``docs``, preserving all columns regardless of name.
Empty input produces empty output. ``sf_dir`` contains the ``documents``, ``benchmark`` and ``labels`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.contamination import drop_contaminated
from riskloom.llm.exact_copies import drop_exact_duplicates
from riskloom.llm.language import fit_language_model, filter_by_language
from riskloom.llm.mixing import fit_domain_model, plan_mixture
from riskloom.llm.near_copies import drop_near_duplicates
from riskloom.llm.queries import DOMAIN_TARGETS, labelled_domains, read_corpus_table
from riskloom.llm.staging import staging, stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts that are null, have no letters, or have low confidence.

    Rows with a null ``lang`` are scored like any other. If ``lang`` is always null, all texts with a letter are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% similarity of 5-word shingles. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match each domain's target token share. Texts with no words are dropped."""
    return plan_mixture(
        docs, fit_domain_model(labelled_domains(spark, sf_dir)), DOMAIN_TARGETS
    ).apply(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", deduplicate_exactly),
    ("jaccard_join", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_transform) = STAGES
    with staging(spark) as stage:
        for _, transform in upstream_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return stored(final_transform(spark, docs, sf_dir))
