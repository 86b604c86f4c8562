"""Learn what askers want from labelled questions and predict it for all.

A Spark ML pipeline: the question text is normalized (lower case, accents
folded, punctuation dropped) and described by hashed word unigrams and
bigrams plus character trigrams, weighted by IDF, and classified. Training
and scoring are distributed; the model holds one weight per hashed feature
and class, independent of the number of questions. Predictions depend on the text alone, so identical
texts get identical intents.

The default classifier is multinomial naive Bayes: training is a single
aggregation pass over the data. Logistic regression is available and slightly
more accurate, at the price of one distributed pass per solver iteration.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented letters and their plain forms, folded before tokenizing.
ACCENTED = "áéíóúüñàèìòùâêîôûç"
PLAIN = "aeiouunaeiouaeiouc"


def normalized_text(question: Column) -> Column:
    """Lower-cased text with accents folded and punctuation turned into spaces."""
    q = F.translate(F.lower(F.coalesce(question, F.lit(""))), ACCENTED, PLAIN)
    q = F.regexp_replace(q, r"(?U)[^\w\s]", " ")
    return F.trim(F.regexp_replace(q, r"(?U)\s+", " "))


def intent_pipeline(num_features: int = 1 << 14, classifier: str = "naive_bayes") -> Pipeline:
    """The feature and classifier stages; fit it on rows with ``text`` and ``intent``.

    ``classifier`` is ``naive_bayes`` or ``logistic``.
    """
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", minTokenLength=1)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    chars = RegexTokenizer(inputCol="padded", outputCol="chars", pattern=".", gaps=False, toLowercase=False)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_bigrams = HashingTF(inputCol="bigrams", outputCol="tf_bigrams", numFeatures=num_features)
    tf_chars = HashingTF(inputCol="trigrams", outputCol="tf_chars", numFeatures=num_features)
    assembled = VectorAssembler(inputCols=["tf_words", "tf_bigrams", "tf_chars"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    labels = StringIndexer(inputCol="intent", outputCol="label", handleInvalid="keep")
    if classifier == "logistic":
        model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=30)
    else:
        model = NaiveBayes(modelType="multinomial", smoothing=0.1)
    return Pipeline(
        stages=[words, bigrams, chars, trigrams, tf_words, tf_bigrams, tf_chars, assembled, idf, labels, model]
    )


def _prepare(df: DataFrame, col: str) -> DataFrame:
    text = normalized_text(F.col(col))
    return df.withColumn("text", text).withColumn("padded", F.concat(F.lit(" "), text, F.lit(" ")))


def fit_intent_model(
    train: DataFrame, col: str = "question", label_col: str = "intent", classifier: str = "naive_bayes"
) -> PipelineModel:
    """Fit the pipeline on labelled questions."""
    data = _prepare(train.select(col, F.col(label_col).alias("intent")), col)
    return intent_pipeline(classifier=classifier).fit(data)


def predict_intent(model: PipelineModel, df: DataFrame, col: str = "question", id_col: str = "question_id") -> DataFrame:
    """Predicted intent of each row, from its text only."""
    scored = model.transform(_prepare(df.select(id_col, col), col))
    indexer = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).select(id_col, F.col("predicted").alias("intent"))


def holdout_split(questions: DataFrame, id_col: str = "question_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split into training rows and held-out scoring rows.

    Every ``folds``-th question id is held out for measuring accuracy.
    """
    labelled = questions.where(F.col("intent").isNotNull())
    held = F.pmod(F.col(id_col), F.lit(folds)) == 0
    return labelled.where(~held), labelled.where(held)


def accuracy(predicted: DataFrame, truth: DataFrame, id_col: str = "question_id") -> float:
    """Share of rows whose predicted intent equals the label."""
    j = predicted.alias("p").join(truth.select(id_col, F.col("intent").alias("label")), id_col)
    row = j.agg(F.avg((F.col("p.intent") == F.col("label")).cast("double")).alias("a")).collect()[0]
    return float(row["a"] or 0.0)
