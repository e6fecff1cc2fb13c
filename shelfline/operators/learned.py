"""Model-based imputation: predict failed ratings and stock flags from the other fields.

Every listing becomes a bag of tokens: its title's words, the whole title (so a
listing seen again in a later scrape run is recognised), its category, a
five-pound price band (or a missing-price token) and, for the stock model, its
rating. The tokens are hashed into a fixed-width count vector and a
multinomial naive Bayes model is trained on the rows whose field parsed. Both
training and scoring are single distributed passes (training is one
aggregation of token counts per class), and the model's size is fixed by the
hash width, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import is_missing_text, price_inr
from ..session import durable
from . import cleaning as C

HASH_FEATURES = 1 << 18
SMOOTHING = 1.0
PRICE_BAND = 5.0
TITLE_WEIGHT = 8
SEED = 7


def _features(parsed: DataFrame, fills: C.Fills) -> DataFrame:
    band = F.when(F.col("price_gbp").isNull(), F.lit("price:missing")).otherwise(
        F.concat(F.lit("price:"), F.floor(F.col("price_gbp") / PRICE_BAND).cast("string")))
    rating = F.concat(F.lit("rating:"),
                      F.coalesce(F.col("rating"), F.lit(fills.rating)).cast("string"))
    return (parsed
            .withColumn("_title", F.coalesce(F.col("title"), F.lit("")))
            .withColumn("_extra", F.array(
                F.concat(F.lit("title:"), F.lower(F.col("_title"))),
                F.concat(F.lit("category:"), F.coalesce(F.col("category"), F.lit(""))),
                band, rating)))


def _pipeline(label: str, with_rating: bool) -> Pipeline:
    extra = "_extra" if with_rating else "slice(_extra, 1, 3)"
    # The whole title counts TITLE_WEIGHT times, so a listing seen before
    # outweighs the evidence of its separate words.
    repeated = f"array_repeat(_extra[0], {TITLE_WEIGHT - 1})"
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_title", outputCol="_words", pattern="\\W+", toLowercase=True),
        SQLTransformer(statement=f"SELECT *, concat(_words, {extra}, {repeated}) AS _tokens "
                                 "FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=HASH_FEATURES),
        NaiveBayes(featuresCol="_tf", labelCol=label, predictionCol="_pred",
                   probabilityCol="_prob", rawPredictionCol="_raw", smoothing=SMOOTHING,
                   modelType="multinomial"),
    ])


@dataclass
class Holdout:
    accuracy: float
    baseline: float
    n_test: int


def _holdout(model_fit, labelled: DataFrame, label: str, fraction: float = 0.2) -> Holdout:
    train, test = labelled.randomSplit([1 - fraction, fraction], seed=SEED)
    model = model_fit(train)
    scored = model.transform(test)
    row = scored.agg(F.avg((F.col("_pred") == F.col(label)).cast("double")).alias("acc"),
                     F.count(F.lit(1)).alias("n")).first()
    majority = train.groupBy(label).count().orderBy(F.desc("count")).first()
    base = test.agg(F.avg((F.col(label) == F.lit(majority[label] if majority else -1))
                          .cast("double"))).first()[0]
    return Holdout(accuracy=row["acc"] or 0.0, baseline=base or 0.0, n_test=row["n"])


def _rating_fit(train: DataFrame) -> PipelineModel:
    return _pipeline("_label", with_rating=False).fit(train)


def _stock_fit(train: DataFrame) -> PipelineModel:
    return _pipeline("_label", with_rating=True).fit(train)


def learned_rating_impute(raw: DataFrame) -> DataFrame:
    """The clean catalogue with failed ratings predicted by a model instead of the median.

    Adds ``rating_imputed``. The model learns from every listing whose rating
    parsed, dropped rows included, as the median would.
    """
    # Fitting and scoring read the rows several times; store them once.
    parsed = durable(C.parse_listings(raw))
    fills = C.median_fills(parsed)
    data = _features(parsed, fills).withColumn("_label", (F.col("rating") - 1).cast("double"))
    labelled = data.where(F.col("rating").isNotNull())
    if labelled.isEmpty():  # nothing to learn from: the median's own fallback fills every rating
        return C.fill_and_convert(parsed, fills).select(
            "src_order", "title", "category", "price_gbp", "rating", "in_stock", "price_inr",
            F.lit(True).alias("rating_imputed"))
    model = _rating_fit(labelled)
    kept = data.where(F.col("keep"))
    scored = model.transform(kept.where(F.col("rating").isNull()))
    predicted = scored.select("src_order", (F.col("_pred") + 1).cast("int").alias("_predicted"))
    out = kept.join(predicted, "src_order", "left")
    price = F.coalesce(F.col("price_gbp"), F.lit(fills.price))
    return out.select("src_order", "title", "category", price.alias("price_gbp"),
                      F.coalesce("rating", "_predicted").cast("int").alias("rating"), "in_stock",
                      price_inr(price).alias("price_inr"),
                      F.col("rating").isNull().alias("rating_imputed"))


def learned_stock_impute(raw: DataFrame) -> DataFrame:
    """The clean catalogue keeping rows whose stock text failed, with a predicted flag.

    Rows still need a title and a category; ``stock_imputed`` marks the rows
    whose ``in_stock`` comes from the model.
    """
    parsed = durable(C.parse_listings(raw))
    fills = C.median_fills(parsed)
    data = _features(parsed, fills).withColumn("_label", F.col("in_stock").cast("double"))
    labelled = data.where(F.col("in_stock").isNotNull())
    if labelled.isEmpty():  # nothing to learn from: rows without a flag are dropped, which is all
        return C.fill_and_convert(parsed, fills).select(
            "src_order", "title", "category", "price_gbp", "rating", "in_stock", "price_inr",
            F.lit(False).alias("stock_imputed"))
    model = _stock_fit(labelled)
    named = data.where(~is_missing_text(F.col("title")) & ~is_missing_text(F.col("category")))
    scored = model.transform(named.where(F.col("in_stock").isNull()))
    predicted = scored.select("src_order", (F.col("_pred") == 1.0).alias("_predicted"))
    out = named.join(predicted, "src_order", "left")
    price = F.coalesce(F.col("price_gbp"), F.lit(fills.price))
    return out.select("src_order", "title", "category", price.alias("price_gbp"),
                      F.coalesce("rating", F.lit(fills.rating)).cast("int").alias("rating"),
                      F.coalesce("in_stock", "_predicted").alias("in_stock"),
                      price_inr(price).alias("price_inr"),
                      F.col("in_stock").isNull().alias("stock_imputed"))


def rating_holdout(raw: DataFrame) -> Holdout:
    """Held-out accuracy of the rating model against always guessing the commonest rating."""
    parsed = C.parse_listings(raw)
    data = _features(parsed, C.median_fills(parsed)) \
        .withColumn("_label", (F.col("rating") - 1).cast("double"))
    return _holdout(_rating_fit, data.where(F.col("rating").isNotNull()), "_label")


def stock_holdout(raw: DataFrame) -> Holdout:
    """Held-out accuracy of the stock model against the commonest flag."""
    parsed = C.parse_listings(raw)
    data = _features(parsed, C.median_fills(parsed)) \
        .withColumn("_label", F.col("in_stock").cast("double"))
    return _holdout(_stock_fit, data.where(F.col("in_stock").isNotNull()), "_label")
