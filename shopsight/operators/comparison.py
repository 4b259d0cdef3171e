"""Products that the same customers rate alike, by a sparse product of the rating matrix.

The ratings are a matrix of customers and products, whose product with itself
has an entry for every two products with a common customer.  Those pairs are
far more than the ratings, so they never leave the task that adds them up:
products are dealt into groups, every group gets the ratings of all customers
who rated one of its products, and only the best pairs of each product are
passed on.  A customer's ratings are thus copied once per group at most.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import round_half_away
from shopsight.operators.joins import join_dimension
from shopsight.operators.prepare import INTERACTIONS_CTE

GROUPS = 32  # groups of products, each compared with all others by one task
BLOCK = 4_000_000  # ratings that a task holds at once, about, besides those of its own group
SENT = "group int, block int, user_id bigint, ratings binary"
FOUND = "product_id bigint, similar_id bigint, similarity double, common bigint"


def pack(products: np.ndarray, ratings: np.ndarray, squares: np.ndarray) -> bytes:
    """One customer's ratings, by rising product, in few bytes."""
    return zlib.compress(np.diff(products, prepend=0).tobytes() + ratings.tobytes() + squares.tobytes(), 1)


def unpack(packed: list[bytes]) -> tuple[np.ndarray, ...]:
    """The products, ratings and squared norms of several customers, and how many each has."""
    parts = [np.frombuffer(zlib.decompress(x), np.int64).reshape(3, -1) for x in packed]
    products = np.concatenate([x[0].cumsum() for x in parts])
    ratings, squares = (np.concatenate([x[i] for x in parts]).view(float) for i in (1, 2))
    return products, ratings, squares, np.array([x.shape[1] for x in parts])


def deal_out(customers: Iterator[pa.RecordBatch], groups: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Send each customer's ratings to the groups of their products.

    Block -1 holds the ratings of the group's own products, the other blocks
    those of all products.
    """
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                               names=["group", "block", "user_id", "ratings"])

    rows, size = [], 0
    for found in customers:
        starts, flat = found["rated"].offsets.to_numpy(), found["rated"].values
        columns = [flat.field(name).to_numpy() for name in ("product_id", "rating", "square")]
        for i, user in enumerate(found["user_id"].to_pylist()):
            own = [x[starts[i]:starts[i + 1]] for x in columns]
            order = np.argsort(own[0])
            own = [x[order] for x in own]
            mixed = own[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            group, block = mixed % np.uint64(groups), mixed // np.uint64(groups) % np.uint64(blocks)
            touched = np.unique(group).tolist()
            rows += [(g, -1, user, pack(*(x[group == g] for x in own))) for g in touched]
            for b in np.unique(block).tolist():
                packed = pack(*(x[block == b] for x in own))
                rows += [(g, b, user, packed) for g in touched]
                size += len(packed) * len(touched)
                if len(rows) > 10_000 or size > 1 << 24:
                    yield batch(rows)
                    rows, size = [], 0
    if rows:
        yield batch(rows)


def best_pairs(sent: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` products most alike each product of a group, for rows sorted by group and block."""
    rows = (row for batch in sent for row in zip(*(batch[name].to_pylist() for name in (
        "group", "block", "user_id", "ratings"))))
    for _, of_group in itertools.groupby(rows, lambda row: row[0]):
        best = None
        for block, of_block in itertools.groupby(of_group, lambda row: row[1]):
            _, _, users, packed = zip(*of_block)
            products, ratings, squares, counts = unpack(packed)
            if block < 0:
                raters, order = np.repeat(users, counts), np.argsort(products, kind="stable")
                own, raters, marks, norms = products[order], raters[order], ratings[order], np.sqrt(squares[order])
                continue
            found = alike((own, raters, marks, norms), np.array(users), products, ratings, squares, counts, k)
            best = found if best is None else [np.concatenate(x) for x in zip(best, found)]
            order = np.lexsort((best[1], -np.floor(best[2] * 1e6 + 0.5), best[0]))
            best = [x[order] for x in best]
            kept = np.arange(len(order)) - np.searchsorted(best[0], best[0]) < k
            best = [x[kept] for x in best]
        yield pa.record_batch([pa.array(x) for x in best], names=["product_id", "similar_id", "similarity", "common"])


def alike(group: tuple[np.ndarray, ...], users: np.ndarray, products: np.ndarray, ratings: np.ndarray,
          squares: np.ndarray, counts: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best products of one block for each product of the group."""
    own, raters, marks, norms = group
    ids, first, columns = np.unique(products, return_index=True, return_inverse=True)
    lengths, ends = np.sqrt(squares[first]), np.cumsum(counts)
    by_user = np.argsort(users)
    at = by_user[np.minimum(np.searchsorted(users, raters, sorter=by_user), len(users) - 1)]
    here = np.flatnonzero(users[at] == raters)  # the others rated nothing of this block
    own, at, marks, norms = own[here], at[here], marks[here], norms[here]
    dots, common = np.zeros(len(ids)), np.zeros(len(ids), np.int64)
    edges = np.flatnonzero(np.diff(own, prepend=-1, append=-1) != 0) if len(own) else []
    found = []
    for low, high in itertools.pairwise(edges):
        met = []
        for i in range(low, high):
            part = slice(ends[at[i]] - counts[at[i]], ends[at[i]])
            met.append(columns[part])
            dots[met[-1]] += marks[i] * ratings[part]
            common[met[-1]] += 1
        if len(met) > 1:
            few = sum(map(len, met)) * 16 < len(ids)
            near = np.unique(np.concatenate(met)) if few else np.flatnonzero(common)
        else:
            near = met[0]
        cosine = dots[near] / (norms[low] * lengths[near])
        cosine[ids[near] == own[low]] = -np.inf
        least = np.partition(cosine, -k)[-k] - 2e-6 if len(near) > k else -np.inf
        top = np.flatnonzero((cosine >= least) & (cosine > -np.inf))
        top = top[np.lexsort((near[top], -np.floor(cosine[top] * 1e6 + 0.5)))[:k]]
        found.append((np.full(len(top), own[low]), ids[near[top]], cosine[top], common[near[top]]))
        dots[near], common[near] = 0, 0
    if not found:
        return [np.array([], kind) for kind in (np.int64, np.int64, float, np.int64)]
    return [np.concatenate(x) for x in zip(*found)]


def co_rated_products(interactions: DataFrame, k: int = 5, groups: int = GROUPS, block: int = BLOCK,
                      hot_products: DataFrame | None = None) -> DataFrame:
    """The ``k`` products most alike each reviewed one in their customers' ratings.

    A customer's ratings of one product count once, as their mean.  Similarity
    is the cosine of two products' ratings over all customers, rounded to 6
    decimals; ties by product_id.  Only products with a common customer
    qualify.  Returns product_id, rank, similar_id, similarity and
    common_customers.
    """
    ratings = interactions.where("user_id is not null and product_id is not null and rating is not null").groupBy(
        "user_id", "product_id").agg(F.avg("rating").alias("rating")).checkpoint()
    squares = ratings.groupBy("product_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("square"))
    blocks = max(1, math.ceil(ratings.count() / block))
    customers = join_dimension(ratings, squares, "product_id", hot=hot_products).groupBy("user_id").agg(
        F.collect_list(F.struct("product_id", "rating", "square")).alias("rated"))
    best = (customers.mapInArrow(lambda found: deal_out(found, groups, blocks), SENT)
            .repartitionById(groups, "group").sortWithinPartitions("group", "block")
            .mapInArrow(lambda sent: best_pairs(sent, k), FOUND)
            .withColumn("similarity", round_half_away("similarity", 6)))
    nearest = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "similar_id")
    return best.withColumn("rank", F.row_number().over(nearest)).select(
        "product_id", "rank", "similar_id", "similarity", F.col("common").alias("common_customers"))


CO_RATED_PRODUCTS_SQL = f"""WITH {INTERACTIONS_CTE},
ratings AS (
  SELECT user_id, product_id, avg(rating) AS rating FROM interactions
  WHERE user_id IS NOT NULL GROUP BY user_id, product_id),
norms AS (SELECT product_id, sqrt(sum(rating * rating)) AS norm FROM ratings GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS similar_id, sum(a.rating * b.rating) AS dot,
         count(*) AS common_customers
  FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id),
alike AS (
  SELECT p.product_id, similar_id, round(dot / (a.norm * b.norm), 6) AS similarity, common_customers
  FROM pairs p JOIN norms a ON a.product_id = p.product_id JOIN norms b ON b.product_id = similar_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id)
       AS INTEGER) AS rank, similar_id, similarity, common_customers
FROM alike QUALIFY rank <= 5"""
