"""Review sentiment scoring: a text classifier trained on the reviewers' own ratings.

The scorer is an MLlib pipeline (tokenizer, hashed term frequencies,
multinomial naive Bayes) trained on rated reviews to predict 1-5 stars from
text, pros and cons.  Training is one pass of per-class term sums (a tree
aggregation), so it costs about one scan of the reviews at any size;
scoring is a per-row projection.  Any other scorer that adds the
same columns (for example a pretrained model behind ``predict_batch_udf``)
can take its place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.text_stats import label_by_rating

MODEL_NAME = "tf-naive-bayes-balanceado-estrellas-v1"
# Matches the words: splitting at all other characters takes Java four times as long.
TOKEN_PATTERN = "[a-záéíóúüñ0-9]{2,}"
HASH_FEATURES = 1 << 18


def review_text(df: DataFrame) -> DataFrame:
    return df.withColumn("texto_modelo", F.concat_ws(
        " ", F.coalesce("texto_resena", F.lit("")), F.coalesce("pros", F.lit("")),
        F.coalesce("contras", F.lit(""))))


def star_class(rating) -> F.Column:
    """0-based class of a 1-5 rating (halves round up)."""
    return (F.least(F.greatest(F.round(rating.cast("double"), 0), F.lit(1.0)), F.lit(5.0)) - 1)


def train_scorer(reviews: DataFrame, balanced: bool = True) -> PipelineModel:
    """Fit the text classifier on reviews that carry a rating.

    Most reviews are five-star ones; with ``balanced`` each class weighs in
    inversely to its size (the class counts, at most five rows, are the only
    thing brought to the driver), so minority classes are still predicted.
    """
    rated = (review_text(reviews.where(F.col("valoracion").isNotNull()))
             .withColumn("label", star_class(F.col("valoracion"))))
    counts = {r.label: r["n"] for r in
              rated.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total, classes = sum(counts.values()), len(counts)
    weights = F.create_map(*[x for label, n in counts.items()
                             for x in (F.lit(label), F.lit(total / (classes * n)))])
    rated = rated.withColumn("peso", weights[F.col("label")] if balanced else F.lit(1.0))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="texto_modelo", outputCol="tokens", pattern=TOKEN_PATTERN,
                       gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES),
        NaiveBayes(modelType="multinomial", smoothing=1.0, featuresCol="features",
                   labelCol="label", weightCol="peso"),
    ])
    fitted = pipeline.fit(rated)
    # The classifier numbers only the classes it saw (in label order); map its
    # output back to star classes, at most five of them.
    seen = sorted(counts)
    cases = " ".join(f"WHEN {i} THEN {float(v)}" for i, v in enumerate(seen))
    to_stars = SQLTransformer(
        statement=f"SELECT *, CASE CAST(prediction AS INT) {cases} END AS clase_estrellas "
                  "FROM __THIS__")
    return PipelineModel(stages=fitted.stages + [to_stars])


def score(model: PipelineModel, reviews: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """Stars 1-5, label, confidence (5 places) and scorer name for every review."""
    scored = model.transform(review_text(reviews))
    stars = (F.col("clase_estrellas") + 1).cast("int")
    return scored.select(
        "resena_id", stars.alias("estrellas_predichas"),
        label_by_rating(stars, "stars").alias("sentimiento"),
        F.round(F.array_max(vector_to_array(F.col("probability"))), 5).cast("decimal(6,5)")
        .alias("confianza"),
        F.lit(model_name).alias("modelo"))


def agreement(reviews: DataFrame, scores: DataFrame, prefix: str = "ram_") -> DataFrame:
    """Per rating class of rated reviews, hits of the predicted label, total and percent."""
    rated = (reviews.where(F.col("producto_id").startswith(prefix)
                           & F.col("valoracion").isNotNull())
             .select("resena_id", label_by_rating(F.col("valoracion"), "validation")
                     .alias("clase")))
    return (rated.join(scores.select("resena_id", "sentimiento"), "resena_id")
            .groupBy("clase")
            .agg(F.count_if(F.col("sentimiento") == F.col("clase")).alias("aciertos"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("porcentaje", F.round(F.col("aciertos") * 100.0 / F.col("total"), 1)))
