"""Keyword routing of shopper requests and their formatted answers.

A request is cheap, trending or personal by substring tests on its
lower-cased text; the answer lists three products from the matching list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions import round_half_away
from shopsight.operators.joins import join_dimension

# Keywords in composed (NFC) Unicode, matched as substrings of the
# lower-cased text: "rẻ" (Vietnamese "cheap") and "cheap" mark a cheap
# request; "hot" and "nhiều" ("many") a trending one.
CHEAP_KEYWORDS = ("rẻ", "cheap")
TRENDING_KEYWORDS = ("hot", "nhiều")

# Lead-in of each reply, by intent: "the cheap items", "the best-selling
# items", "the items that suit your taste".
REPLY_PHRASES = {
    "cheap": "các món giá rẻ",
    "trending": "các mặt hàng bán chạy",
    "personal": "những món phù hợp với sở thích của anh/chị",
}


def intent_of(text: F.Column) -> F.Column:
    """'cheap', 'trending' or 'personal' for a text column."""
    low = F.lower(text)
    cheap = F.lit(False)
    for word in CHEAP_KEYWORDS:
        cheap = cheap | low.contains(word)
    trending = F.lit(False)
    for word in TRENDING_KEYWORDS:
        trending = trending | low.contains(word)
    return (
        F.when(F.coalesce(cheap, F.lit(False)), "cheap")
        .when(F.coalesce(trending, F.lit(False)), "trending")
        .otherwise("personal")
    )


def classify_intent(requests: DataFrame) -> DataFrame:
    """One row per request_id with its user and intent."""
    distinct = requests.dropDuplicates(["request_id"])
    return distinct.select("request_id", "user_id", intent_of(F.col("text")).alias("intent"))


def retrieve_by_intent(intents: DataFrame, cheapest: DataFrame, trending: DataFrame,
                       personal: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` products per request from the list of its intent.

    The shared lists (cheapest, trending) hold at most 2k rows and are
    broadcast; personal lists join on user_id with hot customers salted.
    """
    cols = ["rank", "product_id", "product_name", "brand", "price"]
    shared = (
        cheapest.filter(F.col("rank") <= k).select(F.lit("cheap").alias("intent"), *cols)
        .unionByName(
            trending.filter(F.col("rank") <= k).select(F.lit("trending").alias("intent"), *cols)
        )
    )
    by_list = intents.filter(F.col("intent") != "personal").join(F.broadcast(shared), "intent")
    wants = intents.filter((F.col("intent") == "personal") & F.col("user_id").isNotNull())
    mine = personal.filter(F.col("rank") <= k).select("user_id", *cols)
    by_user = join_dimension(wants, mine, "user_id")
    out = ["request_id", "rank", "intent", "product_id", "product_name", "brand", "price"]
    return by_list.select(*out).unionByName(by_user.select(*out))


def format_answers(intents: DataFrame, retrieved: DataFrame) -> DataFrame:
    """One reply per request: the intent's lead-in, then one line per
    product '<name> (<brand>) - $<price>' in rank order."""
    price = F.when(F.col("price").isNull(), F.lit("n/a")).otherwise(
        F.format_string("%.2f", round_half_away(F.col("price"), 2))
    )
    line = F.concat(
        F.lit("\n"), F.coalesce(F.col("product_name"), F.lit("")), F.lit(" ("),
        F.coalesce(F.col("brand"), F.lit("")), F.lit(") - $"), price,
    )
    lines = retrieved.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("_lines")
    )
    phrase = F.create_map(*[F.lit(x) for kv in REPLY_PHRASES.items() for x in kv])[
        F.col("intent")
    ]
    body = F.coalesce(F.array_join(F.transform("_lines", lambda e: e["line"]), ""), F.lit(""))
    return intents.join(lines, "request_id", "left").select(
        "request_id", "intent", F.concat(phrase, body).alias("reply")
    )


CLASSIFY_INTENT_SQL = f"""
SELECT request_id, user_id,
  CASE WHEN contains(lower(text), '{CHEAP_KEYWORDS[0]}') OR contains(lower(text), '{CHEAP_KEYWORDS[1]}')
         THEN 'cheap'
       WHEN contains(lower(text), '{TRENDING_KEYWORDS[0]}')
         OR contains(lower(text), '{TRENDING_KEYWORDS[1]}') THEN 'trending'
       ELSE 'personal' END AS intent
FROM (SELECT DISTINCT request_id, user_id, text FROM shopper_requests)"""
