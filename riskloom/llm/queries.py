"""Predefined queries with signature ``(spark, data_dir)`` that run each operator on a full standard table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chats import format_chats
from riskloom.llm.contamination import measure_contamination
from riskloom.llm.exact_copies import find_exact_duplicates, normalise_whitespace
from riskloom.llm.katz import KatzModel
from riskloom.llm.language import fit_language_model, identify_languages
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.mixing import fit_domain_model, plan_mixture
from riskloom.llm.near_copies import find_near_duplicates
from riskloom.llm.repeated_spans import remove_repeated_spans
from riskloom.llm.rows import select_key_and_text, with_join_hint
from riskloom.llm.secret_scan import BASE_RULES, find_secrets
from riskloom.llm.staging import stored
from riskloom.sources.tables import table_path

# Target share of training tokens per domain. Noisy text is downweighted in favour of the smaller languages.
DOMAIN_TARGETS = {"en": 0.52, "de": 0.14, "fr": 0.14, "es": 0.12, "noisy": 0.08}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled document's ``text`` and ``domain``: its language if quality is good, otherwise noisy."""
    labels = stored(
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .distinct()
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    domain_expr = "CASE quality WHEN 1 THEN lang WHEN 0 THEN 'noisy' END AS domain"
    return docs.join(with_join_hint(labels), "doc_id").selectExpr("text", domain_expr)


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant loss spans, dropping duplicates and prefixes of longer ones."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, flagging coverage of 5% or more as contaminated."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "key.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, linking at Jaccard similarity >= 85% on 4-word shingles."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )
    return groups.select("key.doc_id", "n_shingles", "component_id", "n_links")


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posteriors, sampling rate and copy count for the target token mixture."""
    model = fit_domain_model(labelled_domains(spark, data_dir))
    plan = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), model, DOMAIN_TARGETS
    ).plan
    posterior_cols = [
        F.coalesce(F.col("posteriors")[domain], F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_TARGETS
    ]
    return plan.select("key.doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model fit on 6/7 of the corpus, plus a baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model, scores = KatzModel.fit_and_score(
        docs, held_out=in_fold("doc_id", 2, 7), order=3
    )
    return scores.select(
        "key.doc_id",
        in_fold("key.doc_id", 2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches.

    A base-rule span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    start = F.when(F.col("rule") < len(BASE_RULES), F.col("match_start")).otherwise(
        F.col("start")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(start.alias("start"), "rule", "end", "kind"))
    )
    secrets = find_secrets(docs).groupBy("key").agg(sorted_spans.alias("found"))
    all_spans = F.coalesce("found", F.array())

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(all_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    doc_secrets = select_key_and_text(docs).select("key").join(secrets, "key", "left")
    return doc_secrets.select(
        "key.doc_id",
        *[count_spans(rule.kind) for rule in BASE_RULES],
        F.sha2(
            format_spans(F.filter(all_spans, lambda span: span.rule < len(BASE_RULES))),
            256,
        ).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )


def span_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated sentence spans and repeated passages over 50 words, with removal counts per document."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "key.doc_id", "text", "n_sentences", "n_removed", "n_removed_words"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text, returning each one's canonical id and text SHA-256."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = (
        select_key_and_text(docs)
        .select("key", F.sha2(normalise_whitespace("text"), 256).alias("text_sha256"))
        .distinct()
    )
    return (
        find_exact_duplicates(docs)
        .join(digests, "key")
        .select("key.doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability using a model trained on 4/5 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~in_fold("doc_id", 0, 5)))
    )
    return predictions.select(
        "key.doc_id",
        in_fold("key.doc_id", 0, 5).alias("held_out"),
        "lang_pred",
        "score",
    )
