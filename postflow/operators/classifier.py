"""A line sentiment classifier learned from human ratings.

Features come from the line text only: its lowercased words and '!'/'?'
marks, with a word prefixed ``NOT_`` when one of the three words before it
is a negation (the negation marking of Das and Chen, 2001), and all-capital
words marked again with ``CAPS_``. Words seen in fewer than three lines are
dropped and a multinomial logistic regression with L2 regularisation is
fitted. Every rating is a training row, so disagreeing raters pull the
model both ways. Out-of-fold predictions use folds by ``line_id`` (all
ratings of a line in one fold), so no line is predicted by a model that
saw it. All fitting and prediction run as Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}_']+|[!?]"
# English negation words that flip the words after them.
NEGATIONS = ("not", "no", "never", "nobody", "nothing", "none", "neither", "nor", "without", "cannot",
             "dont", "don't", "isn't", "won't", "can't", "didn't", "doesn't", "wasn't", "aren't")
NEGATION_SPAN = 3


def line_features(line: Column) -> Column:
    """Negation-marked lowercase words and marks, plus capitalised words."""
    words = F.regexp_extract_all(F.lower(line), F.lit(WORD_PATTERN), 0)
    padded = F.concat(F.array_repeat(F.lit(""), NEGATION_SPAN), words)
    negations = F.array(*[F.lit(w) for w in NEGATIONS])
    marked = F.transform(words, lambda w, i: F.when(
        F.exists(F.slice(padded, i + 1, NEGATION_SPAN), lambda p: F.array_contains(negations, p)),
        F.concat(F.lit("NOT_"), w)).otherwise(w))
    capitals = F.filter(F.split(line, r"\s+"),
                        lambda t: (F.upper(t) == t) & (F.lower(t) != t) & (F.length(t) > 1))
    return F.concat(marked, F.transform(capitals, lambda t: F.concat(F.lit("CAPS_"), F.lower(t))))


def classifier_pipeline(words: int, reg: float = 0.1, min_lines: float = 3.0) -> Pipeline:
    """The pipeline with room for ``words`` different words, so that the vocabulary is never cut."""
    features = SQLTransformer(statement="SELECT * FROM __THIS__")
    vocab = CountVectorizer(inputCol="words", outputCol="features", minDF=min_lines, binary=True, vocabSize=max(words, 1))
    label = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc",
                          handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", regParam=reg,
                            maxIter=60, predictionCol="y_hat")
    return Pipeline(stages=[features, vocab, label, lr])


def with_features(df: DataFrame) -> DataFrame:
    """``df`` with the ``words`` of each line; a table stored with its words is returned as it is."""
    return df if "words" in df.columns else df.withColumn("words", line_features(F.col("line")))


def predict(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """``lines`` with the ``predicted`` label of ``model``."""
    labels = model.stages[2].labels
    decode = IndexToString(inputCol="y_hat", outputCol="predicted", labels=labels)
    # The label indexer needs a label column; a known label keeps every row.
    unlabelled = with_features(lines).withColumn("label", F.lit(labels[0]))
    return decode.transform(model.transform(unlabelled)).drop("label")


def count_words(ratings: DataFrame) -> int:
    """How many different words and marks the rated lines hold."""
    return with_features(ratings).select(F.explode("words")).distinct().count()


def fit(ratings: DataFrame, words: int | None = None) -> PipelineModel:
    """Fit the classifier on every non-null rating; ``words`` is at least their number of different words."""
    rated = ratings.where(F.col("label").isNotNull())
    return classifier_pipeline(count_words(rated) if words is None else words).fit(with_features(rated))


def out_of_fold(ratings: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """One prediction per distinct ``line_id`` from a model trained without its fold.

    Every fold reads the ratings several times, so store large ones :func:`with_features` first.
    """
    ratings = with_features(ratings)
    fold = F.pmod(F.xxhash64(F.col("line_id"), F.lit(seed)), F.lit(folds))
    rated = ratings.where(F.col("label").isNotNull()).withColumn("_fold", fold)
    lines = ratings.select("line_id", "words").dropDuplicates(["line_id"]).withColumn("_fold", fold)
    words = count_words(rated)
    parts = [predict(fit(rated.where(F.col("_fold") != k), words), lines.where(F.col("_fold") == k))
             .select("line_id", "predicted") for k in range(folds)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def majority_labels(ratings: DataFrame) -> DataFrame:
    """Lines whose raters have a strict majority label: ``line_id, majority``."""
    counts = ratings.where(F.col("label").isNotNull()).groupBy("line_id", "label").agg(
        F.count(F.lit(1)).alias("c"))
    per_line = counts.groupBy("line_id").agg(F.sum("c").alias("total"),
                                             F.max_by("label", "c").alias("majority"), F.max("c").alias("top"))
    return per_line.where(F.col("top") * 2 > F.col("total")).select("line_id", "majority")


def accuracy(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Share of strict-majority lines whose prediction equals the majority."""
    joined = predictions.join(majority_labels(ratings), "line_id")
    return joined.agg(F.count(F.lit(1)).alias("lines"),
                      F.avg((F.col("predicted") == F.col("majority")).cast("double")).alias("accuracy"))
