"""Model jobs: payment classifiers, total-amount regressions, tuning, clustering, topics,
embeddings, recommendations, frequent patterns and similarity joins."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import models, similarity
from meterline.operators.cells import cell_errors, split_cells
from meterline.operators.cooccurrence import similar_items
from meterline.operators.joins import bounded_broadcast
from meterline.operators.neighbors import nearest_neighbors
from meterline.operators.ranking import ranking_quality
from meterline.operators.sequences import frequent_sequences
from meterline.operators.text import word_sets
from meterline.plans.trips import BRONZE_SQL, load_bronze
from meterline.sources.storage import cut_lineage, run_folder
from meterline.sources.tables import read_table


def _quality_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def classify_card_payment_linear(spark: SparkSession, root: str) -> DataFrame:
    """Card versus cash from trip features with logistic regression; held-out AUC and accuracy."""
    train, test = models.split(models.payment_rows(load_bronze(spark, root, keep=("payment_type",))))
    model = models.linear_classifier().fit(train)
    n, auc, acc = models.classification_quality(model, test)
    return _quality_rows(spark, [(n, auc, acc)], "test_rows bigint, auc double, accuracy double")


def calibrate_card_payment(spark: SparkSession, root: str) -> DataFrame:
    """The card classifier's score of every held-out trip, and the probability that a monotone fit makes of it."""
    bronze = load_bronze(spark, root, keep=("payment_type",))
    train, test = models.split(models.payment_rows(bronze, ("taxi_type", "pickup_ts")), drawn_by=models.PAYMENT_ROW)
    if train.isEmpty():
        return spark.createDataFrame([], CALIBRATED_SCHEMA)
    model = models.linear_classifier().fit(train)
    score = vector_to_array("probability")[1].alias("raw_score")
    calibrated = models.calibrate(model.transform(train).select("label", score),
                                  model.transform(test).select("taxi_type", "pickup_ts", "label", score), "raw_score", "label")
    return calibrated.select("taxi_type", "pickup_ts", F.col("label").cast("int"), "raw_score",
                             F.col("calibrated").alias("card_probability"))


CALIBRATED_SCHEMA = "taxi_type string, pickup_ts timestamp_ntz, label int, raw_score double, card_probability double"


def classify_card_payment_trees(spark: SparkSession, root: str) -> DataFrame:
    """Card versus cash with a tree, a forest and boosted trees; held-out AUC and accuracy each."""
    trips = models.payment_rows(load_bronze(spark, root, keep=("payment_type",)))
    train, test = split_cells(trips, ["trip_distance", "fare_amount", "tip_amount"], ["passenger_count", "pickup_hour"],
                              models.SEED, classes=True)
    rows = []
    for name, est in models.classifiers().items():
        n, auc, acc = models.classification_quality(est.fit(train), test)
        rows.append((name, n, auc, acc))
    return _quality_rows(spark, rows, "model string, test_rows bigint, auc double, accuracy double")


def regress_total_amount(spark: SparkSession, root: str) -> DataFrame:
    """Linear model of total amount on distance, duration, riders and hour; held-out error."""
    from pyspark.ml.regression import LinearRegression

    train, test = models.total_amount_parts(load_bronze(spark, root))
    model = LinearRegression(maxIter=50, weightCol="weight").fit(models.least_squares_points(train, models.TOTAL_FEATURES))
    n, rmse, r2 = models.regression_quality(model, test)
    return _quality_rows(spark, [(n, rmse, r2, [float(c) for c in model.coefficients])],
                         "test_rows bigint, rmse double, r2 double, coefficients array<double>")


def regress_total_amount_trees(spark: SparkSession, root: str) -> DataFrame:
    """Tree-ensemble regressions of total amount; held-out error per model."""
    train, test = split_cells(models.total_amount_rows(load_bronze(spark, root)), ["trip_distance", "duration_min"],
                              ["riders", "pickup_hour"], models.SEED)
    rows = []
    for name, est in models.regressors().items():
        n, rmse, r2 = cell_errors(est.fit(train).transform(test))
        rows.append((name, n, rmse, r2))
    return _quality_rows(spark, rows, "model string, test_rows bigint, rmse double, r2 double")


def evaluate_total_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Regression metrics of the charged total against the sum of its fare components, per fleet."""
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "congestion_surcharge"]
    bronze = load_bronze(spark, root)
    pred = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    return models.prediction_errors(bronze.withColumn("prediction", pred), "taxi_type", "prediction", "total_amount")


EVALUATE_TOTAL_PREDICTIONS_SQL = f"""
WITH bronze AS ({BRONZE_SQL}),
r AS (SELECT taxi_type, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
             + congestion_surcharge AS p, total_amount AS y FROM bronze),
r2 AS (SELECT * FROM r WHERE p IS NOT NULL AND y IS NOT NULL),
m AS (SELECT taxi_type, avg(y) AS ym FROM r2 GROUP BY 1),
s AS (SELECT taxi_type, count(*) AS n, sum((p - y) ^ 2) AS sse, sum(abs(p - y)) AS sae, sum((y - ym) ^ 2) AS sst
      FROM r2 JOIN m USING (taxi_type) GROUP BY 1)
SELECT taxi_type, n, sse / n AS mse, sqrt(sse / n) AS rmse, sae / n AS mae,
       CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2 FROM s
"""


def tune_total_amount_model(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated RMSE of each regularisation setting of the total-amount regression."""
    train, _ = models.total_amount_parts(load_bronze(spark, root))
    rows = models.tune_linear(train, models.TOTAL_FEATURES, [0.0, 0.1, 1.0], [0.0, 0.5], folds=3)
    return _quality_rows(spark, rows, "reg_param double, elastic_net double, cv_rmse double")


def cluster_pickups(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Trip clusters by pickup hour, distance and amount from k-means, bisecting k-means and mixtures."""
    return models.cluster_profiles(models.cluster_rows(load_bronze(spark, root)), k)


def document_topics(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per document its mixture over k learned topics and the dominant topic."""
    return models.topic_mixtures(read_table(spark, root, "documents"), k)


def word_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per document the average of learned word vectors."""
    return models.document_vectors(read_table(spark, root, "documents"))


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    """(customer, part, order, day) of every line item whose order is known."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey")
    return (lines.join(orders, lines.l_orderkey == orders.o_orderkey)
            .filter(F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull())
            .select(F.col("o_custkey").cast("int").alias("customer"), F.col("l_partkey").cast("int").alias("part"),
                    F.col("o_orderkey").alias("order"), F.col("o_orderdate").alias("day")))


def _purchase_counts(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer", "part").agg(F.count(F.lit(1)).cast("float").alias("purchases"))


def recommend_parts(spark: SparkSession, root: str) -> DataFrame:
    """Top ten parts per customer from factorised customer-part purchase counts."""
    return models.recommendations(_purchase_counts(_purchases(spark, root)), 10)


def evaluate_part_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommended parts, and the parts bought most, against each customer's latest order, which neither has seen."""
    return judge_recommendations(_purchases(spark, root))


def judge_recommendations(purchases: DataFrame, cuts: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """(k, customers, precision and ndcg of both lists) from ``purchases`` (customer, part, order, day).

    The latest order of every customer with more than one is held out; all other orders are learned from.
    """
    spark = purchases.sparkSession
    purchases = cut_lineage(purchases.filter(F.col("day").isNotNull()))
    latest = purchases.groupBy("customer").agg(F.max(F.struct("day", "order"))["order"].alias("latest"),
                                               (F.min("order") < F.max("order")).alias("has_others"))
    marked = purchases.join(latest, "customer").withColumn("held_out", F.col("has_others") & (F.col("order") == F.col("latest")))
    relevant = cut_lineage(marked.filter("held_out").select("customer", "part").distinct())
    learned = cut_lineage(marked.filter("not held_out").select("customer", "part", "order"))
    most = max(cuts)
    bought = (learned.distinct().groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "part").limit(most).select("part").collect())
    popular = spark.createDataFrame([(r["part"], i) for i, r in enumerate(bought, 1)], "part int, rank int")
    customers = relevant.select("customer").distinct().count()
    if not customers:
        return _quality_rows(spark, [(k, 0, None, None, None, None) for k in cuts], RECOMMENDATION_SCHEMA)
    suggested = models.recommendations(_purchase_counts(learned), most)
    plain = ranking_quality(relevant, popular, "customer", "part", list(cuts), for_all=True)
    model = ranking_quality(relevant, suggested, "customer", "part", list(cuts))
    return _quality_rows(spark, [(k, customers, plain[k][0], model[k][0], plain[k][1], model[k][1]) for k in cuts],
                         RECOMMENDATION_SCHEMA)


RECOMMENDATION_SCHEMA = ("k int, customers bigint, popular_precision double, model_precision double, popular_ndcg double, "
                         "model_ndcg double")


def frequent_part_sets(spark: SparkSession, root: str, min_baskets: int = 3) -> DataFrame:
    """Sets of parts bought together in at least three orders, with their support count."""
    baskets = (read_table(spark, root, "lineitem").filter(F.col("l_partkey").isNotNull())
               .groupBy("l_orderkey").agg(F.collect_set("l_partkey").alias("items")))
    return models.frequent_itemsets(baskets, min_baskets, baskets.count())


def similar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of parts whose orders are alike by at least 0.1 (cosine)."""
    pairs = similar_items(read_table(spark, root, "lineitem"), "l_orderkey", "l_partkey", 0.1)
    return pairs.select(F.col("a").alias("part_a"), F.col("b").alias("part_b"), "similarity")


SIMILAR_PARTS_SQL = """
WITH p AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM p GROUP BY 1),
c AS (SELECT a.p AS a, b.p AS b, count(*) AS shared FROM p a JOIN p b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT a AS part_a, b AS part_b, shared / sqrt(x.n * y.n) AS similarity
FROM c JOIN n x ON x.p = a JOIN n y ON y.p = b WHERE shared / sqrt(x.n * y.n) >= 0.1
"""


def brand_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules of the form 'orders with these brands also hold that brand', from 1% support and 15% confidence.

    The brands that the rules suggest for each order are written beside them.
    """
    parts = read_table(spark, root, "part").filter(F.col("p_brand").isNotNull()).select(
        F.col("p_partkey").alias("l_partkey"), "p_brand")
    baskets = cut_lineage(read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey")
                          .join(bounded_broadcast(parts), "l_partkey")
                          .groupBy("l_orderkey").agg(F.collect_set("p_brand").alias("items")))
    rules, suggestions = models.association_rules(baskets, "0.01", 0.15)
    suggestions.select("l_orderkey", "suggested").write.parquet(run_folder(spark, "brand_suggestions"))
    return rules


def frequent_event_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Event-type sequences (up to three long) contained in at least half of the users' histories."""
    events = read_table(spark, root, "events").filter(F.col("ts").isNotNull())
    return frequent_sequences(events, "user_id", "event_type", ["ts", "event_id"], 0.5, 3)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, distance) for documents and benchmark items within Jaccard distance 0.6."""
    docs = word_sets(read_table(spark, root, "documents"), "doc_id")
    items = word_sets(read_table(spark, root, "benchmark"), "item_id")
    return similarity.jaccard_join(docs, items, 0.6).select(
        F.col("left_id").alias("doc_id"), F.col("right_id").alias("item_id"), "distance")


def _whole_vectors(spark: SparkSession, root: str) -> DataFrame:
    """(id, v) of the embeddings with 64 finite values."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return read_table(spark, root, "embeddings").filter((F.size("embedding") == 64) & usable).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("v"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The two nearest neighbours of every embedding vector."""
    return nearest_neighbors(_whole_vectors(spark, root), 2).select(
        F.col("id").alias("vec_id"), "rank", F.col("neighbor").alias("neighbor_id"), "distance")


def embedding_near_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of embedding vectors within the 0.1% quantile of all pairwise distances."""
    emb = read_table(spark, root, "embeddings")
    ok = F.col("embedding").isNotNull() & (F.size("embedding") == 64) & F.forall("embedding", lambda x: x.isNotNull())
    vectors = emb.filter(ok).select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    pairs = similarity.closest_pairs(vectors, 0.001)
    if pairs is None:
        return spark.createDataFrame([], "vec_a bigint, vec_b bigint, distance double")
    return pairs.select(F.col("a").alias("vec_a"), F.col("b").alias("vec_b"), "distance")
