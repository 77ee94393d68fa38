"""Product category classification based on product names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import bind
from trastienda.functions.literals import relation_label
from trastienda.functions.text import fold_text
from trastienda.operators.keyed import join_skewed, top_n_per_key
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize

# Pseudo-count added to each feature's total, so that rare features get low confidence.
SMOOTHING = 2


def _name_features(name_column: str) -> Column:
    """Extract a name's unigrams and bigrams, plus an empty-string fallback feature shared by all products."""

    def build_ngrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, index: F.concat_ws(" ", word, F.get(words, index + 1))
        )
        return F.array_distinct(F.concat(words, bigrams, F.array(F.lit(""))))

    return bind(
        F.regexp_extract_all(
            fold_text(F.coalesce(name_column, F.lit(""))), F.lit(r"\p{L}+"), 0
        ),
        build_ngrams,
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Compute a leave-one-out `predicted_category` for each row of `products(id, name, category)`.

    The model is a decision list (Yarowsky, 1994): the name's highest-confidence feature determines the
    category. Each product's own label is subtracted from the counts first. This can only swap a
    feature's top category with the runner-up, so only the top two are kept.
    """
    features = materialize(
        products.select(
            "id", "category", F.explode(_name_features("name")).alias("cue")
        )
    )
    label_counts = (
        features.filter(F.col("category").isNotNull())
        .groupBy("cue", "category")
        .agg(F.count("*").alias("votes"))
    )
    top_categories = (
        top_n_per_key(
            label_counts, ["cue"], [F.desc("votes"), F.desc("category")], 2, "place"
        )
        .groupBy("cue")
        .agg(F.collect_list(F.struct("votes", "category")).alias("leaders"))
        .join(label_counts.groupBy("cue").agg(F.sum("votes").alias("all_votes")), "cue")
    )

    def score_leave_one_out(candidate: Column) -> Column:
        category_count = candidate["votes"] - candidate["category"].eqNullSafe(
            F.col("category")
        ).cast("int")
        total_count = F.col("all_votes") - F.col("category").isNotNull().cast("int")
        confidence = category_count / (total_count + SMOOTHING)
        return F.when(
            category_count > 0,
            F.struct(
                confidence.alias("reliability"), candidate["category"].alias("category")
            ),
        )

    prediction = F.max(F.array_max(F.transform("leaders", score_leave_one_out)))
    return (
        join_skewed(features, top_categories, "cue")
        .groupBy("id", "category")
        .agg(prediction["category"].alias("predicted_category"))
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, to impute missing categories and detect mislabelled products."""
    products = read_raw(spark, data_dir, "erp_products", spread=True)
    return predict_categories(
        products.select("id", "name", relation_label("categ_id").alias("category"))
    )
