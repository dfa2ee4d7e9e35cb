"""Classifying catalog items into spending categories by their text.

Training finds each word's most frequent category and its precision. Prediction takes a weighted
vote over an item's words. The model is a table with one row per word, trained by aggregation and
applied by a join, so neither the vocabulary size nor the number of categories is limited.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    concat_ws,
    explode,
    lit,
    lower,
    split,
)

from basketry.functions.years import alias_exprs
from basketry.scale.skew import salted_join

# Added to every item, so items with no known words fall back to the most common category.
_FALLBACK_TOKEN = ""
# Votes are scaled to integers, so their sums do not depend on aggregation order.
_VOTE_SCALE = 10**9


def _words(items: DataFrame, *keep: str) -> DataFrame:
    """Explode each item's name, description and brand into distinct lowercase words."""
    text = lower(concat_ws(" ", "item", "description", "brand"))
    words = array_union(split(text, r"\P{L}+"), array(lit(_FALLBACK_TOKEN)))
    return items.select(*keep, explode(words).alias("word"))


def fit_word_votes(labelled_items: DataFrame) -> DataFrame:
    """Return each ``word`` with its most frequent ``category`` and smoothed ``precision``.

    Smoothing adds one negative pseudo-count to down-weight rare words.
    """
    return (
        _words(labelled_items, "category")
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(*alias_exprs(best="max(struct(count, category))", n_items="sum(count)"))
        .selectExpr("word", "best.category", "best.count / (n_items + 1) AS precision")
    )


def predict_categories(items: DataFrame, word_votes: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``predicted_category`` and ``confidence``.

    Votes are weighted by precision cubed, so one discriminative word outweighs many ambiguous ones.
    The confidence is the highest word precision for the winning category. Prediction and confidence
    are null only if the model is empty.
    """
    category_scores = (
        salted_join(_words(items, "item"), word_votes, ["word"], "left")
        .groupBy("item", "category")
        .agg(
            *alias_exprs(
                score=f"sum(bigint(pow(precision, 3) * {_VOTE_SCALE}))",
                confidence="max(precision)",
            )
        )
    )
    return (
        category_scores.groupBy("item")
        .agg(*alias_exprs(best="max(struct(score, category, confidence))"))
        .selectExpr("item", "best.category AS predicted_category", "best.confidence")
    )
