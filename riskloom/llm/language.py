"""Language identification by logistic regression on character n-grams."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.classifier import TextClassifier, TrainingConfig, fit_classifier
from riskloom.llm.rows import select_key_and_text, anti_join_keys, text_or_empty
from riskloom.llm.staging import stored
from riskloom.llm.text_features import character_ngrams

UNDETERMINED = "und"
LETTER = r"\p{L}"


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextClassifier | None:
    """Fit a classifier that predicts ``lang`` from ``text``.

    Rows with no language label or no letters are ignored. Returns None if no rows remain.
    """
    examples = labelled_docs.select(
        F.col("text").cast("string"), F.col("lang").alias("label")
    )
    return fit_classifier(
        examples.filter(F.col("text").rlike(LETTER)), character_ngrams, config
    )


def identify_languages(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """Return each row's ``key``, the predicted language ``lang_pred`` of its full text, and its probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts when ``model`` is None.
    Ties resolve to the first language in sort order. Duplicate rows get the same result.
    """
    texts = select_key_and_text(docs)
    if model is None:
        return texts.select(
            "key", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    predictions = model.posteriors(
        texts.withColumn("has_letter", F.col("text").rlike(LETTER))
    )
    score = F.array_max("posteriors")
    predicted_language = F.element_at(
        F.lit(list(model.classes)), F.array_position("posteriors", score).cast("int")
    )
    return predictions.select(
        "key",
        F.when(F.col("has_letter"), predicted_language)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), score).otherwise(0.0).alias("score"),
    )


def filter_by_language(
    docs: DataFrame,
    model: TextClassifier | None,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (default: any the model knows) with at least ``min_score``.

    If ``model`` is None, no language can be ruled out, so only texts with no letters are dropped.
    """
    if model is None:
        return docs.filter(text_or_empty(docs).rlike(LETTER))
    predicted_language = F.col("lang_pred")
    is_allowed = (
        predicted_language != UNDETERMINED
        if languages is None
        else predicted_language.isin(list(languages))
    )
    return anti_join_keys(
        docs,
        stored(
            identify_languages(docs, model).filter(
                ~is_allowed | (F.col("score") < min_score)
            )
        ),
    )
