"""The shop's scheduled jobs, composed from the operators.

``model_training`` fits and scores every model and appends a scorecard
to the run history; ``recommendation_refresh`` publishes each customer's
plain and boosted recommendation lists; ``customer_panel`` assembles the
per-customer insight panel; ``request_answering`` answers every shopper
request; ``insight_report`` gathers the numbers behind the report charts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import (
    aggregates,
    baskets,
    collaborative,
    content,
    embeddings,
    encoding,
    evaluation,
    prepare,
    ranking,
    routing,
    segments,
    statistics,
)
from shopsight.operators.joins import join_dimension, with_scalars
from shopsight.plans import serving
from shopsight.plans.loads import warehouse
from shopsight.plans.models import ALS_ITERS, ALS_RANK, ALS_REG, SEED, RatingData
from shopsight.plans.tables import AS_OF, ShopTables
from shopsight.session import files_freed
from shopsight.sources import read_latest, write_version
from shopsight.sources.sinks import append_run, committed_runs, read_runs

SCORECARD_SCHEMA = "model string, metric string, value double, params string, run_at timestamp"


def _append_history(spark: SparkSession, source_dir: str, card: DataFrame) -> DataFrame:
    """Append a scorecard to the run history; return the appended rows."""
    path = f"{warehouse(spark, source_dir)}/model_scorecard"
    runs = committed_runs(spark, path)
    run = max(runs) + 1 if runs else 0
    append_run({"card": card}, {"card": f"{path}/card"}, path, run, {"rows": card.count()})
    history = read_runs(spark, f"{path}/card", path, SCORECARD_SCHEMA)
    return history.filter(F.col("run_at") == card.select(F.max("run_at")).first()[0])


def _quality(t: ShopTables, data: RatingData, model, als_params: dict) -> list:
    """Quality rows of the four models: factorization, rules, clusters,
    embeddings."""
    spark = t.spark
    predicted = collaborative.als_predict(model, data.test, data.users, data.products,
                                          data.hot_users, data.hot_products)
    test_rmse = evaluation.rmse(predicted).first()["rmse"]
    fp_model, n, c = baskets.fit_fp_growth(aggregates.order_baskets(t.interactions))
    rules = baskets.association_rules(fp_model).persist(StorageLevel.MEMORY_AND_DISK)
    lift = baskets.average_lift(rules).first()
    rules.unpersist()
    rfm = aggregates.rfm(t.interactions, AS_OF).persist(StorageLevel.MEMORY_AND_DISK)
    scaled = segments.scale_features(rfm)
    clusters = segments.kmeans_segments(scaled, rfm, k=3, seed=SEED)
    sil = segments.silhouette(scaled, clusters).first()["silhouette"]
    rfm.unpersist()
    vocab = embeddings.vocabulary_size(t.click_log).first()["products"]
    return [
        ("als", "rmse", test_rmse, als_params),
        ("fp_growth", "avg_lift", lift["avg_lift"],
         {"baskets": n, "min_count": c, "min_support": 0.0005, "min_confidence": 0.01,
          "rules": lift["rules"]}),
        ("kmeans", "silhouette", sil, {"k": 3, "seed": SEED, "distance": "squared_euclidean"}),
        ("word2vec", "vocabulary_size", float(vocab),
         {"vector_size": 50, "min_count": 1, "max_iter": 5, "seed": SEED}),
    ]


def model_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the models with their default settings, score them and append one
    row per model to the run history."""
    t = ShopTables(spark, source_dir)
    data = RatingData(t)
    params = {"rank": ALS_RANK, "reg_param": ALS_REG, "max_iter": ALS_ITERS, "seed": SEED}
    rows = _quality(t, data, data.fit(), params)
    return _append_history(spark, source_dir, evaluation.model_scorecard(spark, rows))


def model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly training: tune and fit the factorization on the full grid,
    mine rules, cluster customers, learn embeddings, save the models and
    append their quality to the run history."""
    t = ShopTables(spark, source_dir)
    data = RatingData(t)
    model, (rank, reg, iters, _) = serving.tune_als(t, data)
    serving.publish_vectors(t)
    params = {"rank": rank, "reg_param": reg, "max_iter": iters, "seed": SEED, "tuned": True}
    with files_freed(spark):
        rows = _quality(t, data, model, params)
    return _append_history(spark, source_dir, evaluation.model_scorecard(spark, rows))


def recommendation_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every customer's top-5 plain and boosted lists from the tuned
    factorization; return both lists, tagged by ``list``."""
    t = ShopTables(spark, source_dir)
    cands = serving.raw_candidates(*serving.saved_als(t, serving.TUNED)).persist(
        StorageLevel.MEMORY_AND_DISK)
    plain = collaborative.als_recommendations(cands, t.dimension)
    hybrid = collaborative.hybrid_recommendations(cands, t.dimension, t.buyer_anchors)
    base = warehouse(spark, source_dir)
    write_version(plain, f"{base}/recommendations_plain")
    write_version(hybrid, f"{base}/recommendations_hybrid")
    cands.unpersist()
    return (
        read_latest(spark, f"{base}/recommendations_plain")
        .select(F.lit("plain").alias("list"), "user_id", "rank", "product_id", "score")
        .unionByName(
            read_latest(spark, f"{base}/recommendations_hybrid")
            .select(F.lit("hybrid").alias("list"), "user_id", "rank", "product_id",
                    F.col("hybrid_score").alias("score"))
        )
    )


def _as_list(df: DataFrame, name: str) -> DataFrame:
    """Per customer, product ids ordered by rank, as column ``name``."""
    return df.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_id"))),
                    lambda e: e["product_id"]).alias(name)
    )


def customer_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per known customer: segment, anchor, and the product lists
    of every recommender (trending, same category, same brand, similar by
    attributes, collaborative, hybrid, bought together, similar by clicks).
    A shop without basket rules gets products of the anchor's category as
    ``bought_together``.  Published models are used where there are any."""
    t = ShopTables(spark, source_dir)
    anchors = t.anchors.persist(StorageLevel.MEMORY_AND_DISK)
    complete = prepare.complete_products(t.dimension).checkpoint(eager=True)
    # These searches need nothing from each other, and learning from clicks
    # keeps few cores busy, so they run side by side.
    with ThreadPoolExecutor() as pool:
        near, like, scored = (pool.submit(inheritable_thread_target(spark)(search)) for search in (
            lambda: embeddings.embedding_neighbors(serving.saved_vectors(t), anchors, t.dimension),
            lambda: content.cosine_similar(complete, encoding.encode_attributes(complete), anchors),
            lambda: serving.raw_candidates(*serving.saved_als(t, serving.TUNED, serving.DEFAULT))))
        rfm = aggregates.rfm(t.interactions, AS_OF).checkpoint(eager=True)
        clusters = segments.kmeans_segments(segments.scale_features(rfm), rfm, k=3, seed=SEED)
        fp_model, _, _ = baskets.fit_fp_growth(aggregates.order_baskets(t.interactions))
        rules = baskets.association_rules(fp_model).persist(StorageLevel.MEMORY_AND_DISK)
        neighbors, alike = near.result(), like.result()
        cands = scored.result().persist(StorageLevel.MEMORY_AND_DISK)
    labels = segments.label_segments(clusters)
    profile = segments.customer_profiles(t.customers, clusters, labels)
    plain = collaborative.als_recommendations(cands, t.dimension)
    hybrid = collaborative.hybrid_recommendations(cands, t.dimension, anchors)
    trending = ranking.trending_products(t.interactions, t.dimension, 5)
    together = baskets.bought_together(rules, t.dimension)
    instead = baskets.bought_together_fallback(rules, t.dimension, anchors)

    owners = anchors.select("user_id", F.col("product_id").alias("anchor_id"))

    def by_anchor(found: DataFrame) -> DataFrame:
        """The neighbours of each anchor product as one list."""
        return _as_list(found.withColumnRenamed("anchor_id", "user_id"), "near").withColumnRenamed(
            "user_id", "anchor_id")

    shared = with_scalars(
        trending.agg(F.transform(F.array_sort(F.collect_list(
            F.struct("rank", "product_id"))), lambda e: e["product_id"]).alias("trending")),
        together.agg(F.transform(F.array_sort(F.collect_list(
            F.struct("rank", "consequent"))), lambda e: e["consequent"]).alias("together")))
    panel = (
        profile.join(anchors.select("user_id", F.col("product_id").alias("anchor_id"),
                                    "has_history"), "user_id", "left")
        .join(_as_list(content.same_category(t.dimension, anchors), "same_category"),
              "user_id", "left")
        .join(_as_list(content.same_brand(t.dimension, anchors), "same_brand"), "user_id", "left")
        .join(_as_list(plain, "collaborative"), "user_id", "left")
        .join(_as_list(hybrid, "hybrid"), "user_id", "left")
        .join(_as_list(instead, "instead"), "user_id", "left")
    )
    for name, found in (("similar_by_attributes", alike), ("similar_by_clicks", neighbors)):
        lists = join_dimension(owners, by_anchor(found), "anchor_id")
        panel = panel.join(lists.select("user_id", F.col("near").alias(name)), "user_id", "left")
    panel = with_scalars(panel, shared).withColumn(
        "bought_together", F.when(F.size("together") > 0, F.col("together"))
        .otherwise(F.col("instead"))).drop("together", "instead")
    path = f"{warehouse(spark, source_dir)}/customer_panel"
    write_version(panel, path)
    rules.unpersist()
    cands.unpersist()
    anchors.unpersist()
    return read_latest(spark, path)


def request_answering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every shopper request with three products chosen by intent:
    the cheapest, the trending, or the customer's boosted
    recommendations."""
    t = ShopTables(spark, source_dir)
    intents = routing.classify_intent(t.requests).persist(StorageLevel.MEMORY_AND_DISK)
    askers = intents.filter("intent = 'personal' and user_id is not null").select("user_id").distinct()
    cands = serving.raw_candidates(*serving.saved_als(t, serving.TUNED, serving.DEFAULT), askers)
    hybrid = collaborative.hybrid_recommendations(cands, t.dimension, t.buyer_anchors)
    got = routing.retrieve_by_intent(
        intents, ranking.cheapest_products(t.dimension, 3),
        ranking.trending_products(t.interactions, t.dimension, 5), hybrid, k=3,
    )
    answers = routing.format_answers(intents, got)
    path = f"{warehouse(spark, source_dir)}/request_answers"
    write_version(answers, path)
    intents.unpersist()
    return read_latest(spark, path)


REPORT_SCHEMA = "figure string, series string, label string, x double, y double"


def insight_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbers behind every report figure in one long table
    (figure, series, label, x, y), published as a table."""
    t = ShopTables(spark, source_dir)
    inter = t.interactions
    stats = aggregates.rollup_stats(t.rollup).persist(StorageLevel.MEMORY_AND_DISK)
    parts = [
        aggregates.category_shares(t.rollup).select(
            F.lit("category_share").alias("figure"), F.lit("interactions").alias("series"),
            F.col("category").alias("label"), F.col("interactions").cast("double").alias("x"),
            F.col("share").alias("y")),
        aggregates.monthly_interactions(inter).select(
            F.lit("monthly_trend"), F.lit("interactions"), F.col("month"),
            F.lit(None).cast("double"), F.col("interactions").cast("double")),
        stats.select(F.lit("product_scatter"), F.col("product_id").cast("string"),
                     F.lit("avg_rating_vs_price"), F.col("price"), F.col("avg_rating")),
        stats.select(F.lit("product_reviews"), F.col("product_id").cast("string"),
                     F.lit("total_reviews_vs_price"), F.col("price"),
                     F.col("total_reviews").cast("double")),
        statistics.correlation_matrix(stats).select(
            F.lit("correlation"), F.col("x"), F.col("y"), F.lit(None).cast("double"),
            F.col("corr")),
        statistics.histogram(stats).select(
            F.lit("rating_histogram"), F.col("bin").cast("string"), F.lit("count"),
            F.col("lower"), F.col("count").cast("double")),
        statistics.density(stats).select(
            F.lit("price_density"), F.col("point").cast("string"), F.lit("density"), F.col("x"),
            F.col("density")),
    ]
    figures = ("n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker")
    parts.append(statistics.box_summary(stats).select("column", F.explode(F.array(*[
        F.struct(F.lit(f).alias("name"), F.col(f).cast("double").alias("value")) for f in figures
    ])).alias("f")).select(F.lit("box"), "column", "f.name", F.lit(None).cast("double"), "f.value"))
    parts.append(statistics.sample_n(stats).select(
        F.lit("product_sample"), F.col("product_id").cast("string"), F.lit("avg_rating_vs_price"),
        F.col("price"), F.col("avg_rating")))
    sample = statistics.systematic_sample(stats)
    parts.append(statistics.qq_points(sample).select(
        F.lit("qq"), F.col("i").cast("string"), F.lit("price"), F.col("theoretical"),
        F.col("sample")))
    parts.append(statistics.pp_points(sample).select(
        F.lit("pp"), F.col("i").cast("string"), F.lit("price"), F.col("empirical"),
        F.col("theoretical")))
    report = parts[0]
    for p in parts[1:]:
        report = report.union(p)
    path = f"{warehouse(spark, source_dir)}/insight_report"
    write_version(report, path)
    stats.unpersist()
    return read_latest(spark, path)
