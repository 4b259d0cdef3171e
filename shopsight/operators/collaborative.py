"""Collaborative filtering with MLlib's alternating least squares.

Ids are mapped to dense integer codes (``encoding``) for the model and
mapped back afterwards.  Predictions and candidate scores are recomputed
as double-precision dot products of the published factors, so every
published score equals the dot product of the published factor lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import round_half_away
from shopsight.operators.joins import join_dimension
from shopsight.session import free_files

# Search space of the tuner: ranks, regularization strengths, iterations.
TUNING_RANKS = (10, 20, 50)
TUNING_REG_PARAMS = (0.05, 0.1, 0.15)
TUNING_MAX_ITERS = (10, 15)


def make_als(rank: int = 10, reg: float = 0.15, iters: int = 10, seed: int = 42) -> ALS:
    """Non-negative explicit ALS over coded ids; cold pairs are dropped.

    Factors are checkpointed in every iteration, upon which the fit deletes
    its earlier shuffle files; else those of ten iterations pile up.
    """
    return ALS(rank=rank, regParam=reg, maxIter=iters, seed=seed, nonnegative=True,
               implicitPrefs=False, coldStartStrategy="drop", userCol="user_idx",
               itemCol="product_idx", ratingCol="rating", checkpointInterval=1)


def coded_ratings(rows: DataFrame, users: DataFrame, products: DataFrame,
                  hot_users: DataFrame | None = None,
                  hot_products: DataFrame | None = None) -> DataFrame:
    """(user_idx, product_idx, rating) for rows of (user_id, product_id, rating)."""
    coded = join_dimension(rows, users.select("user_id", "user_idx"), "user_id", hot=hot_users)
    coded = join_dimension(coded, products.select("product_id", "product_idx"), "product_id",
                           hot=hot_products)
    return coded.select("user_idx", "product_idx", F.col("rating").cast("float").alias("rating"))


def als_fit(train: DataFrame, users: DataFrame, products: DataFrame, rank: int = 10,
            reg: float = 0.15, iters: int = 10, seed: int = 42,
            hot_users: DataFrame | None = None, hot_products: DataFrame | None = None):
    """Fit ALS on training rows (user_id, product_id, rating).

    The coded ratings are persisted for the fit, which reads them once per
    pass, and released afterwards.
    """
    data = coded_ratings(train, users, products, hot_users, hot_products).persist()
    try:
        return make_als(rank, reg, iters, seed).fit(data)
    finally:
        data.unpersist()


def factors(model, users: DataFrame, products: DataFrame) -> DataFrame:
    """Factor lists by side ('user' or 'product') and original id."""
    uf = model.userFactors.join(
        users.select(F.col("user_idx").alias("id"), F.col("user_id").alias("orig")), "id"
    ).select(F.lit("user").alias("side"), "orig", "features")
    pf = model.itemFactors.join(
        products.select(F.col("product_idx").alias("id"), F.col("product_id").alias("orig")), "id"
    ).select(F.lit("product").alias("side"), "orig", "features")
    return uf.unionByName(pf).select(
        "side", F.col("orig").alias("id"),
        F.transform("features", lambda x: x.cast("double")).alias("factors"),
    )


def dot(a: str | F.Column, b: str | F.Column) -> F.Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def als_predict(model, test: DataFrame, users: DataFrame, products: DataFrame,
                hot_users: DataFrame | None = None,
                hot_products: DataFrame | None = None) -> DataFrame:
    """Predicted rating of every warm test row (user and product trained).

    The factors are joined as the floats they are stored as, half the size of
    the doubles they are multiplied as.
    """
    uf = model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("_u")).join(
        users.select("user_idx", "user_id"), "user_idx").drop("user_idx")
    pf = model.itemFactors.select(F.col("id").alias("product_idx"), F.col("features").alias("_p")).join(
        products.select("product_idx", "product_id"), "product_idx").drop("product_idx")
    u, p = (F.transform(side, lambda x: x.cast("double")) for side in ("_u", "_p"))
    warm = join_dimension(test, uf, "user_id", hot=hot_users)
    warm = join_dimension(warm, pf, "product_id", hot=hot_products)
    return warm.select("review_id", "user_id", "product_id", "rating",
                       dot(u, p).alias("prediction"))


STEP, GROUP = 4096, 64  # products scored at once, and those of which only the best score is looked at first


def best_of_slab(people: Iterator[pa.RecordBatch], slab: pa.Table, n: int) -> Iterator[pa.RecordBatch]:
    """Merge each customer's ``best`` products with those of one slab, which
    come by falling length of their factors.

    A matrix product finds the groups of products that may hold one of the best.
    Only those are scored factor by factor, as :func:`dot` does, so that
    products with equal factors score exactly alike.  A customer whose last
    score no later product can reach is left out from there on.
    """
    slab = slab.combine_chunks()
    ids, lengths = slab["product_id"].to_numpy(), slab["length"].to_numpy()
    items = np.zeros((-(-len(ids) // GROUP) * GROUP, len(slab["factors"][0])))
    items[:len(ids)] = slab["factors"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    by_id = np.argsort(ids)
    for batch in people:
        merged = []
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            vectors = part["factors"].flatten().to_numpy().reshape(len(part), -1)
            sizes, found = part["length"].to_numpy(), part["best"].flatten()
            who = np.repeat(np.arange(len(part)), np.diff(part["best"].offsets.to_numpy()))
            score, product = found.field("score").to_numpy(), found.field("product_id").to_numpy()
            owner = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(part["owned"]), 0).to_numpy())
            owned = part["owned"].flatten().to_numpy(zero_copy_only=False)
            place = by_id[np.minimum(np.searchsorted(ids, owned, sorter=by_id), len(ids) - 1)]
            owner, place = owner[ids[place] == owned], place[ids[place] == owned]
            for low in range(0, len(ids), STEP):
                last = np.full(len(part), -np.inf)  # each customer's n-th best score so far
                full = np.flatnonzero(np.bincount(who, minlength=len(part)) == n)
                last[full] = score[np.searchsorted(who, full, "right") - 1]
                open_ = np.flatnonzero(~(last > sizes * lengths[low] * (1 + 1e-9)))
                if not len(open_):
                    break
                scores = vectors[open_] @ items[low:low + STEP].T
                scores[:, len(ids) - low:] = -np.inf
                row = np.full(len(part), -1)
                row[open_] = np.arange(len(open_))
                here = (place >= low) & (place < low + STEP) & (row[owner] >= 0)
                scores[row[owner[here]], place[here] - low] = -np.inf
                scores = scores.reshape(len(open_), -1, GROUP)
                highest = scores.max(axis=2)
                least = last[open_]
                if highest.shape[1] >= n:
                    least = np.maximum(least, np.partition(highest, -n)[:, -n])
                least = least - 1e-12 * sizes[open_] * lengths[low]  # the two ways of adding up differ by less
                rows, at = np.nonzero((highest >= least[:, None]) & (highest > -np.inf))
                near = scores[rows, at]
                which, inner = np.nonzero((near >= least[rows, None]) & (near > -np.inf))
                rows, at = open_[rows[which]], low + at[which] * GROUP + inner
                exact = vectors[rows, 0] * items[at, 0]
                for k in range(1, items.shape[1]):
                    exact += vectors[rows, k] * items[at, k]
                who, score, product = (np.concatenate(both) for both in (
                    (who, rows), (score, exact), (product, ids[at])))
                order = np.lexsort((product, -score, who))
                who, score, product = who[order], score[order], product[order]
                kept = np.arange(len(who)) - np.searchsorted(who, who) < n
                who, score, product = who[kept], score[kept], product[kept]
            merged.append((np.bincount(who, minlength=len(part)), score, product))
        if merged:
            counts, score, product = (np.concatenate(x) for x in zip(*merged))
            at = batch.schema.get_field_index("best")
            kind = batch.schema.field(at).type
            best = pa.StructArray.from_arrays([pa.array(score), pa.array(product)], fields=list(kind.value_type))
            yield batch.set_column(at, batch.schema.field(at), pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), best, type=kind))


def top_products(people: DataFrame, items: DataFrame, n: int = 10, slab_size: int = 32_768) -> DataFrame:
    """The ``n`` products of highest dot product for each customer, exactly.

    ``people`` has user_id, factors and owned (an array of products to leave
    out, or null), ``items`` product_id and factors.  Products are visited by
    falling length of their factors, one slab of bounded size at a time.  A
    customer is finished once no later product can reach their last score, as
    no dot product exceeds the product of the lengths.  Returns user_id, rank,
    product_id and score, ties by product_id.
    """
    length = F.sqrt(dot("factors", "factors"))
    items = items.select("product_id", "factors", length.alias("length")).checkpoint()
    waiting = people.repartition(4 * people.sparkSession.sparkContext.defaultParallelism).select("user_id", "factors", "owned", length.alias("length"), F.expr(
        "cast(array() as array<struct<score: double, product_id: bigint>>)").alias("best"))
    schema, finished, rest = waiting.schema, [], items
    while True:
        slab = rest.orderBy(F.desc("length"), "product_id").limit(slab_size).toArrow()
        if not slab.num_rows:
            break
        last, last_id = slab["length"][-1].as_py(), slab["product_id"][-1].as_py()
        rest = items.where((F.col("length") < last) | ((F.col("length") == last) & (F.col("product_id") > last_id)))
        sent = people.sparkSession.sparkContext.broadcast(slab)
        waiting = waiting.mapInArrow(lambda found, sent=sent: best_of_slab(found, sent.value, n), schema).checkpoint()
        done = F.coalesce((F.size("best") == n) & (
            F.element_at("best", -1)["score"] > F.col("length") * last * (1 + 1e-9)), F.lit(False))
        finished.append(waiting.where(done))
        waiting = waiting.where(~done)
        if slab.num_rows < slab_size or waiting.isEmpty():
            break
    for part in finished:
        waiting = waiting.union(part)
    return waiting.select("user_id", F.posexplode("best").alias("at", "of")).select(
        "user_id", (F.col("at") + 1).alias("rank"), "of.product_id", "of.score")


def als_candidates(model, users: DataFrame, products: DataFrame, n: int = 10,
                   customers: DataFrame | None = None, owned: DataFrame | None = None) -> DataFrame:
    """The ``n`` best products per trained customer, ties by product_id.

    ``customers`` (distinct user_id) limits the scoring to those it holds.
    Products that a customer rated are kept, unless ``owned`` (user_id,
    product_id) names them.
    """
    if customers is not None:
        users = users.join(customers, "user_id", "left_semi")
    as_double = F.transform("features", lambda x: x.cast("double")).alias("factors")
    people = model.userFactors.select(F.col("id").alias("user_idx"), as_double).join(
        users.select("user_idx", "user_id"), "user_idx")
    items = model.itemFactors.select(F.col("id").alias("product_idx"), as_double).join(
        products.select("product_idx", "product_id"), "product_idx")
    if owned is None:
        people = people.withColumn("owned", F.lit(None).cast("array<bigint>"))
    else:
        people = people.join(owned.groupBy("user_id").agg(F.collect_set("product_id").alias("owned")),
                             "user_id", "left")
    return top_products(people, items, n)


def fits_at_once(ratings: int) -> int:
    """How many factorizations to fit side by side: four, and fewer from a million
    ratings on, as the shuffle files of each grow with them."""
    return min(max(1, 4_000_000 // max(ratings, 1)), 4)


def als_tune(train: DataFrame, users: DataFrame, products: DataFrame,
             ranks=TUNING_RANKS, regs=TUNING_REG_PARAMS, iters=TUNING_MAX_ITERS,
             train_ratio: float = 0.8, seed: int = 42, parallelism: int | None = None,
             hot_users: DataFrame | None = None, hot_products: DataFrame | None = None):
    """Validation RMSE of every grid point; returns (rows, best model).

    The training rows are split again (``train_ratio`` to fit); validation
    pairs of unseen users or products are dropped.  The winner has the
    lowest RMSE, ties by smallest rank, then regularization, then
    iterations.  ``parallelism`` fits run side by side, by default as many as
    :func:`fits_at_once` finds for the number of ratings.
    """
    als = make_als(seed=seed)
    grid = (ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(regs))
            .addGrid(als.maxIter, list(iters)).build())
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating",
                                    predictionCol="prediction")
    spark = train.sparkSession
    # A checkpoint, unlike a cache, lets go of the joins' shuffle files before the fits.
    data = coded_ratings(train, users, products, hot_users, hot_products).checkpoint()
    parted = data.withColumn("_part", F.rand(seed))
    fitted = parted.where(F.col("_part") < train_ratio).drop("_part").persist()
    held_out = parted.where(F.col("_part") >= train_ratio).drop("_part").persist()

    def error(params: dict) -> float:
        found = evaluator.evaluate(als.fit(fitted, params).transform(held_out))
        free_files(spark)  # the last ones of the fit, and those of its predictions
        return found

    with ThreadPoolExecutor(parallelism or fits_at_once(data.count())) as pool:
        errors = list(pool.map(inheritable_thread_target(spark)(error), grid))
    fitted.unpersist()
    held_out.unpersist()
    rows = [
        (int(pm[als.rank]), float(pm[als.regParam]), int(pm[als.maxIter]), float(metric))
        for pm, metric in zip(grid, errors)
    ]
    best = min(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    model = als.fit(data, grid[rows.index(best)])
    table = spark.createDataFrame(
        [r + (r == best,) for r in rows],
        "rank int, reg_param double, max_iter int, validation_rmse double, is_best boolean",
    )
    return table, model, best


def als_recommendations(candidates: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` candidates by display score: raw score rounded to 2 places
    and capped at 5.0 (no lower cap), ties by product_id."""
    rounded = round_half_away(F.col("raw"), 2)
    score = F.when(rounded > 5.0, F.lit(5.0)).otherwise(rounded)
    named = join_dimension(candidates.select("user_id", "product_id", "raw"),
                           dimension.select("product_id", "product_name", "brand",
                                            "category", "price"), "product_id")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("product_id"))
    return (
        named.withColumn("score", score)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("user_id", "rank", "product_id", "product_name", "brand", "category",
                "price", "score")
    )


def hybrid_recommendations(candidates: DataFrame, dimension: DataFrame, anchors: DataFrame,
                           k: int = 5, brand_boost: float = 1.0, category_boost: float = 0.5
                           ) -> DataFrame:
    """Re-rank candidates by raw score plus a bonus for sharing the anchor's
    brand (``brand_boost``) and category (``category_boost``).  Null on
    either side earns nothing."""
    named = join_dimension(candidates.select("user_id", "product_id", "raw"),
                           dimension.select("product_id", "product_name", "brand",
                                            "category", "price"), "product_id")
    anchor = anchors.select("user_id", F.col("brand").alias("_ab"),
                            F.col("category").alias("_ac"))
    both = named.join(anchor, "user_id", "left")
    bonus = (
        F.when(F.col("brand") == F.col("_ab"), F.lit(brand_boost)).otherwise(F.lit(0.0))
        + F.when(F.col("category") == F.col("_ac"), F.lit(category_boost)).otherwise(F.lit(0.0))
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("hybrid_score"), F.asc("product_id"))
    return (
        both.withColumn("hybrid_score", F.col("raw") + bonus)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("user_id", "rank", "product_id", "product_name", "brand", "price",
                "hybrid_score")
    )
