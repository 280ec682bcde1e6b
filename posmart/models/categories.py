"""Predict categories for new and unclassified products."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from posmart.operators.joins import lookup
from posmart.operators.masters import get_latest_master_rows
from posmart.session import materialize
from posmart.sources.feeds import PRODUCTS

# Feature hashing fixes the number of weights per category, regardless of the number of products.
_TERM_BUCKETS = 1 << 15


def propose_categories(
    deliveries: DataFrame, items: DataFrame, new_since: date
) -> DataFrame:
    """Predict the second-level category of each new or unclassified product.

    Trains a naive Bayes classifier on the names, makers and brands of older, classified
    products. ``known_code`` is the category from the master data, included for comparison.
    """
    is_new = (F.min("delivery_date") >= new_since).alias("is_new")
    known_codes = items.select("item_code", col("item_code2").alias("known_code"))
    products = (
        lookup(get_latest_master_rows(deliveries, PRODUCTS), known_codes, "item_code")
        .join(deliveries.groupBy("jan_code").agg(is_new), "jan_code")
        .select("jan_code", "is_new", "known_code", _extract_terms().alias("terms"))
    )
    products = materialize(products, "product-terms")
    is_training_row = ~col("is_new") & col("known_code").isNotNull()
    training_data = products.filter(is_training_row)
    scoring_data = products.filter(~is_training_row)
    if training_data.isEmpty():
        predicted_code = lit(None).cast("string")
    else:
        label_indexer = StringIndexer(inputCol="known_code", outputCol="label").fit(
            training_data
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_TERM_BUCKETS
        )
        examples = hashing_tf.transform(label_indexer.transform(training_data))
        model = NaiveBayes(modelType="complement", smoothing=0.1).fit(examples)
        scoring_data = model.transform(hashing_tf.transform(scoring_data))
        predicted_code = get(lit(label_indexer.labels), col("prediction").cast("int"))
    return scoring_data.select(
        "jan_code", "is_new", "known_code", predicted_code.alias("predicted_code")
    )


def _extract_terms() -> Column:
    """Return the distinct words of the product name, split on Unicode whitespace, plus the maker and brand codes."""
    words = regexp_extract_all(lower("jan_name"), lit(r"(?U)\S+"), 0)
    codes = [
        concat_ws(" ", lit(column), column) for column in ("maker_code", "brand_code")
    ]
    return array_union(words, array(codes))
