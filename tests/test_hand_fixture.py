"""Operators on small hand-made tables with duplicates, nulls, orphans and ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsight.operators import (
    aggregates,
    collaborative,
    prepare,
    ranking,
    routing,
)

D = dt.date


@pytest.fixture(scope="module")
def products(spark):
    rows = [
        (1, "Kettle", "Kitchen", "Acme", 20.0),
        (1, "Kettle v2", "Kitchen", "Acme", 22.0),
        (1, "Kettle", "Kitchen", "Acme", 20.0),
        (2, "Toaster", "Kitchen", "Acme", 30.0),
        (3, "Blender", "Kitchen", "Bolt", 50.0),
        (4, "Lamp", "Home", "Bolt", 10.0),
        (5, "Rug", "Home", "Acme", 80.0),
        (6, "Sticker", "Kitchen", "Acme", 0.0),
        (7, "Mystery", "Home", None, None),
        (8, "Cup", "Kitchen ", "Acme", 5.0),
    ]
    return spark.createDataFrame(
        rows, "product_id bigint, product_name string, category string, brand string, "
              "price double")


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        (101, 1, 1, 11, 5, D(2024, 1, 5)),
        (102, 1, 2, 11, 5, D(2024, 2, 10)),
        (103, 1, 3, 12, 3, D(2024, 3, 1)),
        (104, 2, 1, 13, 4, D(2024, 1, 20)),
        (105, 2, 2, 13, 2, D(2024, 1, 25)),
        (106, 3, 1, 14, 3, D(2024, 2, 14)),
        (107, 3, 4, 14, 5, D(2024, 3, 20)),
        (108, 3, 4, None, 4, D(2024, 3, 21)),
        (108, 3, 4, None, 4, D(2024, 3, 21)),
        (109, 4, 5, 15, 1, None),
        (110, 4, 9, 15, 5, D(2024, 3, 30)),
        (111, 4, 5, 15, None, D(2024, 3, 30)),
        (112, 5, 2, 16, 6, D(2024, 3, 30)),
    ]
    return spark.createDataFrame(
        rows, "review_id bigint, user_id bigint, product_id bigint, order_id bigint, "
              "rating int, interaction_date date")


@pytest.fixture(scope="module")
def dim(products):
    return prepare.product_dimension(products)


@pytest.fixture(scope="module")
def status(reviews, dim):
    return prepare.review_status(reviews, dim)


@pytest.fixture(scope="module")
def inter(status):
    return prepare.valid_interactions(status)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimension_keeps_smallest_row(dim):
    got = {r.product_id: r for r in dim.collect()}
    assert len(got) == 8
    assert got[1].product_name == "Kettle" and got[1].price == 20.0
    assert got[7].brand is None and got[8].category == "Kitchen "


def test_complete_products_keeps_zero_price(dim):
    ids = [r.product_id for r in prepare.complete_products(dim).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 8]


def test_review_reasons(status):
    reasons = {r.review_id: r.reason for r in status.collect()}
    assert len(reasons) == 12
    assert reasons[110] == "unknown_product"
    assert reasons[111] == "null_rating"
    assert reasons[112] == "rating_out_of_range"
    assert reasons[108] is None


def test_counts_and_reports(inter, dim):
    assert aggregates.interaction_count(inter).first()[0] == 9
    assert rows(ranking.trending_products(inter, dim, 5), "rank", "product_id",
                "interactions") == [(1, 1, 3), (2, 2, 2), (3, 4, 2), (4, 3, 1), (5, 5, 1)]
    assert rows(ranking.top_users(inter, 10), "rank", "user_id", "interactions") == [
        (1, 1, 3), (2, 3, 3), (3, 2, 2), (4, 4, 1)]
    assert rows(ranking.cheapest_products(dim, 3), "rank", "product_id") == [
        (1, 6), (2, 8), (3, 4)]


def test_monthly_keeps_null_dates_apart(inter):
    months = {r.month: r.interactions
              for r in aggregates.monthly_interactions(inter).collect()}
    assert months == {"2024-01-01 00:00:00": 3, "2024-02-01 00:00:00": 2,
                      "2024-03-01 00:00:00": 3, None: 1}


def test_rfm(inter):
    got = {r.user_id: (r.recency, r.frequency, r.monetary)
           for r in aggregates.rfm(inter, "2024-04-01").collect()}
    assert got[1] == (31.0, 3.0, 100.0)
    assert got[3] == (11.0, 3.0, 40.0)
    assert got[4] == (None, 1.0, 80.0)


def test_anchor_products_ties_and_default(spark, inter):
    customers = spark.createDataFrame([(1,), (2,), (3,), (4,), (99,)], "user_id bigint")
    got = {r.user_id: r for r in ranking.anchor_products(inter, customers).collect()}
    assert got[1].product_id == 1 and got[1].rating == 5
    assert got[3].product_id == 4
    assert got[99].product_id == 1 and got[99].brand == "Unknown" and not got[99].has_history


def test_sequences_order_and_repeats(inter):
    got = {r.user_id: r.sequence for r in aggregates.review_sequences(inter).collect()}
    assert got[3] == ["1", "4", "4"]
    assert got[4] == ["5"]


def test_recommendation_scores_cap_and_boost(spark, dim):
    cands = spark.createDataFrame([(1, 2, 4.0), (1, 3, 5.2), (1, 4, 5.6), (1, 5, 3.0)],
                                  "user_id bigint, product_id bigint, raw double")
    plain = rows(collaborative.als_recommendations(cands, dim), "rank", "product_id", "score")
    assert plain == [(1, 3, 5.0), (2, 4, 5.0), (3, 2, 4.0), (4, 5, 3.0)]
    anchors = spark.createDataFrame([(1, "Acme", "Kitchen")],
                                    "user_id bigint, brand string, category string")
    hybrid = rows(collaborative.hybrid_recommendations(cands, dim, anchors),
                  "rank", "product_id", "hybrid_score")
    assert [(r, p) for r, p, _ in hybrid] == [(1, 3), (2, 4), (3, 2), (4, 5)]
    assert [s for _, _, s in hybrid] == pytest.approx([5.7, 5.6, 5.5, 4.0])


def test_intents(spark):
    # Requests made up for the test, including a decomposed accent and blanks.
    texts = ["something CHEAP", "hot và rẻ", "what is hot", "mua nhiều", "photo frame",
             "surprise me", "re nhieu", "rẻ decomposed", "   ", None, "CHEAPEST"]
    df = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)],
                               "request_id bigint, user_id bigint, text string")
    got = [r.intent for r in routing.classify_intent(df).orderBy("request_id").collect()]
    assert got == ["cheap", "cheap", "trending", "trending", "trending", "personal",
                   "personal", "personal", "personal", "personal", "cheap"]


def test_keywords_are_composed():
    import unicodedata

    for word in routing.CHEAP_KEYWORDS + routing.TRENDING_KEYWORDS:
        assert unicodedata.normalize("NFC", word) == word


def test_answer_format(spark):
    intents = spark.createDataFrame([(1, "cheap"), (2, "personal")],
                                    "request_id bigint, intent string")
    got = spark.createDataFrame(
        [(1, 2, "cheap", 7, "Cup", None, 1.005), (1, 1, "cheap", 6, "Sticker", "Acme", None)],
        "request_id bigint, rank int, intent string, product_id bigint, product_name string, "
        "brand string, price double")
    replies = {r.request_id: r.reply for r in routing.format_answers(intents, got).collect()}
    assert replies[1] == "các món giá rẻ\nSticker (Acme) - $n/a\nCup () - $1.01"
    assert replies[2] == "những món phù hợp với sở thích của anh/chị"


def test_same_result_after_repartition(inter):
    a = rows(aggregates.user_baskets(inter), "user_id", "size")
    b = rows(aggregates.user_baskets(inter.repartition(7)), "user_id", "size")
    assert a == b and F is not None
