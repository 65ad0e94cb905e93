"""A quality classifier: a factorisation machine over words and structure.

Inputs are the hashed words of a text and measures of its structure. Every
input has a weight and a short vector; a pair of inputs interacts by the
product of their vectors. By the sum-of-squares identity all pairs together
cost one pass over the inputs, so scoring is linear in the text's length.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.line_frequency import words_of
from cohortlens.llm.shared import written

#: The model is fitted on at most so many labelled texts, the ones whose ids
#: have the least hashes.
FITTED_TEXTS = 5000
WORD_BUCKETS, FACTORS = 1024, 4


def structure(text: Column, words: Column) -> dict[str, Column]:
    """Measures between 0 and 1 or so of how a text is built."""
    n = F.greatest(F.size(words), F.lit(1)).cast("double")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    return {
        "n_words": F.log1p(n) / 10,
        "doubled": F.size(F.filter(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: a == b), lambda same: same)) / n,
        "n_letters": F.log1p(length) / 12,
        "word_length": F.least(length / n / 20, F.lit(1.0)),
        "distinct": F.size(F.array_distinct(words)) / n,
        "symbols": F.least(share(r"[#*$%&|<>{}=~^_\\/@+]") * 10, F.lit(1.0)),
        "marks": F.least(share(r"[!?]") * 10, F.lit(1.0)),
        "capitals": share(r"\p{Lu}"),
    }


MEASURES = ["n_words", "doubled", "n_letters", "word_length", "distinct", "symbols", "marks", "capitals"]


def with_inputs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the model's inputs in ``__words`` and ``__<measure>``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("__words", words_of(whole))
    return docs.withColumns({f"__{k}": v.cast("double") for k, v in structure(whole, F.col("__words")).items()})


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = FITTED_TEXTS) -> PipelineModel | None:
    """A model fitted on up to ``most`` of the ``docs`` that ``labels`` marks 0
    or 1. Rows without a text or a label take no part. Without any labelled text
    there is no model; texts of one kind only are an error."""
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("__label"))
    chosen = written(marked.orderBy(F.xxhash64(key), key).limit(most), "fitted-labels")
    rows = written(with_inputs(docs.join(chosen, key).where(F.col("text").isNotNull()).select("text", "__label")).drop("text"), "fitted-texts")
    kinds = rows.select("__label").distinct().count()
    if not kinds:
        return None
    if kinds < 2:
        raise ValueError("the labelled texts need examples of both kinds")
    stages = [
        HashingTF(inputCol="__words", outputCol="__counts", numFeatures=WORD_BUCKETS, binary=True),
        Normalizer(inputCol="__counts", outputCol="__hashed", p=2.0),
        VectorAssembler(inputCols=["__hashed", *(f"__{m}" for m in MEASURES)], outputCol="__inputs"),
        FMClassifier(featuresCol="__inputs", labelCol="__label", probabilityCol="__probability", rawPredictionCol="__raw", predictionCol="__predicted", factorSize=FACTORS, stepSize=0.1, maxIter=50, regParam=1e-5, seed=17),
    ]
    return Pipeline(stages=stages).fit(rows.coalesce(2))


def score_quality(docs: DataFrame, model: PipelineModel | None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score``, the chance that its text is good.

    A null text is scored as an empty one. Only the text is looked at, so
    repeated rows score alike and other columns don't matter; one named
    ``score`` is replaced. An empty table stays empty. Without a model every text
    scores 0.5.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    scored = model.transform(with_inputs(docs, text))
    return scored.select(*docs.columns, vector_to_array("__probability")[1].alias("score"))
