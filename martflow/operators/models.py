"""Models over the shop's behaviour: customer clusters, cart propensity,
recommendations and a demand forecast.

Training data are built with DataFrame aggregates and joins; the learners
are Spark ML estimators, which train on the executors. Only model
parameters (a handful of centres or coefficients) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.events import micros, timed_events
from martflow.operators.marts import spread_orders
from martflow.operators.ranking import top_k_per_group, with_global_position

DAY_US = 86400 * 1_000_000
#: What a product in the customer's cart gains over its share of buyers.
CART_LIFT = 0.001


# --- customer clusters -------------------------------------------------------------


def _nearest(features: list[str], centres: list[tuple[int, list[float]]]) -> tuple[Column, Column]:
    """(cluster, distance) of the nearest centre; ties go to the lower cluster id."""
    dists = [
        (cid, F.sqrt(sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(features, centre))))
        for cid, centre in centres
    ]
    best_d = F.least(*[d for _, d in dists]) if len(dists) > 1 else dists[0][1]
    cluster = None
    for cid, d in dists:
        cluster = F.when(d == best_d, cid) if cluster is None else cluster.when(d == best_d, cid)
    return cluster, best_d


def customer_kmeans_clusters(enriched: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k clusters of customers by ln(1 + orders) and ln(1 + spend), standardised.

    Spark ML's k-means (k-means|| start) gives the first centres; Lloyd steps
    then move each centre to the mean of its members until no customer
    changes cluster, so every customer is nearest to its own cluster's mean.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    per = spread_orders(enriched).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.greatest(F.lit(0.0), F.coalesce(F.sum("total_amount").cast("double"), F.lit(0.0))).alias("spent"),
    )
    raw = per.select(
        "customer_id",
        F.log1p(F.col("orders").cast("double")).alias("_f1"),
        F.log1p("spent").alias("_f2"),
    ).checkpoint()
    stats = raw.agg(
        F.avg("_f1"), F.stddev_pop("_f1"), F.avg("_f2"), F.stddev_pop("_f2"), F.count(F.lit(1))
    ).first()
    if not stats[4]:
        return enriched.sparkSession.createDataFrame([], "customer_id bigint, cluster int, distance double")
    m1, s1, m2, s2 = (float(v or 0.0) for v in stats[:4])
    s1, s2 = s1 or 1.0, s2 or 1.0
    feats = raw.select(
        "customer_id", ((F.col("_f1") - m1) / s1).alias("x"), ((F.col("_f2") - m2) / s2).alias("y")
    ).checkpoint()
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-8).fit(vec)
    centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    assigned = None
    while True:
        cluster, dist = _nearest(["x", "y"], centres)
        current = feats.select("customer_id", "x", "y", cluster.alias("cluster"))
        if assigned is not None:
            moved = current.join(assigned.select("customer_id", F.col("cluster").alias("_old")), "customer_id")
            if moved.where(F.col("cluster") != F.col("_old")).limit(1).count() == 0:
                break
        assigned = current.checkpoint()
        means = assigned.groupBy("cluster").agg(F.avg("x"), F.avg("y")).collect()
        centres = sorted((int(r[0]), [float(r[1]), float(r[2])]) for r in means)
    cluster, dist = _nearest(["x", "y"], centres)
    return feats.select(
        "customer_id", cluster.cast("int").alias("cluster"), dist.cast("double").alias("distance")
    )


# --- cart propensity -----------------------------------------------------------------


def labelled_carts(events: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Distinct carts with label 1 when the same customer buys the product within the horizon.

    Purchases are reduced to their first and last time per (customer,
    product, day). A purchase within 24 hours of a cart lies on the cart's
    day or the next one, so two equi-joins decide the label; nothing pairs
    every cart with every purchase.
    """
    ev = timed_events(events).where(F.col("product_id").isNotNull()).withColumn("_t", micros("event_time"))
    ev = ev.withColumn("_day", F.to_date("event_time"))
    carts = ev.where(F.col("event_type") == "add_to_cart").select(
        "event_id", "customer_id", "product_id", "event_time", "_t", "_day"
    )
    buys = (
        ev.where(F.col("event_type") == "purchase")
        .groupBy("customer_id", "product_id", "_day")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    )
    keys = ["customer_id", "product_id", "_day"]
    same = buys.select(*keys, F.col("_last").alias("_same_last"))
    nxt = buys.select("customer_id", "product_id", F.date_sub("_day", 1).alias("_day"), F.col("_first").alias("_next_first"))
    horizon = horizon_hours * 3600 * 1_000_000
    return (
        carts.join(same, keys, "left")
        .join(nxt, keys, "left")
        .withColumn(
            "label",
            (
                F.coalesce(F.col("_same_last") >= F.col("_t"), F.lit(False))
                | F.coalesce(F.col("_next_first") <= F.col("_t") + horizon, F.lit(False))
            ).cast("double"),
        )
        .drop("_same_last", "_next_first")
    )


def _rate(df: DataFrame, key: str, prior: float, weight: float, name: str) -> DataFrame:
    return df.groupBy(key).agg(
        ((F.sum("label") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(name),
        F.count(F.lit(1)).alias(f"{name}_n"),
    )


def _logit(c: Column) -> Column:
    return F.log(c / (1 - c))


def _log_loss(df: DataFrame, score: Column) -> float:
    eps = 1e-6
    p = F.least(F.greatest(score, F.lit(eps)), F.lit(1 - eps))
    return df.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]


def purchase_propensity(events: DataFrame, split: str = "2024-08-01") -> DataFrame:
    """Probability that a cart turns into a purchase within a day.

    Features are smoothed purchase rates of the cart's product and customer
    and the customer's cart volume, all learnt from carts before ``split``.
    A logistic regression is kept only if it beats the constant training
    rate on the last two training weeks; otherwise that rate is the score.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    carts = labelled_carts(events).checkpoint()
    cut = dt.date.fromisoformat(split)
    train = carts.where(F.col("_day") < F.lit(cut))
    score_rows = carts.where(F.col("_day") >= F.lit(cut))
    base = train.agg(F.avg("label")).first()[0]
    if base is None:
        base = 0.5

    def featurise(history: DataFrame, rows: DataFrame) -> DataFrame:
        prior = history.agg(F.avg("label")).first()[0] or base
        prod = _rate(history, "product_id", prior, 20.0, "_prod_rate")
        cust = _rate(history, "customer_id", prior, 20.0, "_cust_rate")
        out = rows.join(prod, "product_id", "left").join(cust, "customer_id", "left")
        return out.select(
            "*",
            _logit(F.coalesce("_prod_rate", F.lit(prior))).alias("_f_prod"),
            _logit(F.coalesce("_cust_rate", F.lit(prior))).alias("_f_cust"),
            F.log1p(F.coalesce("_cust_rate_n", F.lit(0)).cast("double")).alias("_f_volume"),
        )

    assembler = VectorAssembler(inputCols=["_f_prod", "_f_cust", "_f_volume"], outputCol="features")
    lr = LogisticRegression(labelCol="label", regParam=0.01, maxIter=50)
    valid_cut = cut - dt.timedelta(days=14)
    early = train.where(F.col("_day") < F.lit(valid_cut))
    valid = train.where(F.col("_day") >= F.lit(valid_cut))
    use_model = False
    if early.limit(1).count() and valid.limit(1).count():
        trial = lr.fit(assembler.transform(featurise(early, early)))
        scored = trial.transform(assembler.transform(featurise(early, valid)))
        model_loss = _log_loss(scored, vector_to_array(F.col("probability"))[1])
        early_rate = early.agg(F.avg("label")).first()[0]
        const_loss = _log_loss(valid, F.lit(early_rate))
        use_model = model_loss < const_loss
    if use_model:
        final = lr.fit(assembler.transform(featurise(train, train)))
        out = final.transform(assembler.transform(featurise(train, score_rows)))
        score = vector_to_array(F.col("probability"))[1]
    else:
        out = score_rows
        score = F.lit(float(base))
    return out.select("event_id", "customer_id", "product_id", score.cast("double").alias("score"))


# --- recommendations ----------------------------------------------------------------------


def product_recommendations(
    enriched: DataFrame, events: DataFrame, products: DataFrame, k: int = 10, cart_lift: float = CART_LIFT
) -> DataFrame:
    """The k best products that each buying customer has not bought, out of the whole catalogue.

    The score is the share of buyers who bought the product, plus ``cart_lift``
    if the customer put it in the cart. Whoever bought b products finds k
    others among the k + b most popular ones, so each customer is joined with
    that many places of the popularity list; candidates grow linearly with
    customers and purchases.
    """
    bought = (
        enriched.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        # Else all orders of a customer stay in the task that joined them.
        .repartition("customer_id", "product_id")
        .distinct()
        .checkpoint()
    )
    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = F.lit(float(customers.count() or 1))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    catalogue = (
        products.where(F.col("product_id").isNotNull())
        .select("product_id")
        .distinct()
        .join(buyers, "product_id", "left")
        .select("product_id", (F.coalesce("_buyers", F.lit(0)) / total).alias("_share"))
    )
    places = with_global_position(catalogue, [F.desc("_share"), F.asc("product_id")], "_place").select(
        "product_id", "_share", "_place"
    )
    popular = customers.select(
        "customer_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") + k - 1)).alias("_place")
    ).join(places, "_place")
    carted = (
        events.where((F.col("event_type") == "add_to_cart") & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
        .join(customers, "customer_id", "left_semi")
        .join(places, "product_id")
    )
    candidates = (
        popular.select("customer_id", "product_id", F.col("_share").alias("score"))
        .unionByName(carted.select("customer_id", "product_id", (F.col("_share") + cart_lift).alias("score")))
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
    )
    return top_k_per_group(candidates, ["customer_id"], [F.desc("score"), F.asc("product_id")], k).select(
        "customer_id", F.col("rank").cast("int"), "product_id", F.col("score").cast("double")
    )


# --- demand forecast ---------------------------------------------------------------------


def category_demand_forecast(enriched: DataFrame, horizon: int = 14, half_life_days: float = 14) -> DataFrame:
    """Daily units per category for the ``horizon`` days after the data ends.

    The forecast of a day is the mean of all earlier days that fall on its
    weekday, those without sales counting as 0. A day weighs half as much as one
    ``half_life_days`` later. A weekday that the data lack gets the mean of all days.
    """
    dated = enriched.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
    start, last = dated.agg(F.min("order_date"), F.max("order_date")).first()
    if last is None:
        return enriched.sparkSession.createDataFrame([], "category string, forecast_date date, units double")
    daily = dated.groupBy("category", "order_date").agg(F.sum("quantity").cast("double").alias("units"))
    cats = dated.select("category").distinct()
    calendar = cats.select("category", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("order_date"))
    series = calendar.join(daily, ["category", "order_date"], "left").withColumn(
        "units", F.coalesce("units", F.lit(0.0))
    ).withColumn("_dow", F.dayofweek("order_date"))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), "order_date") / half_life_days)
    mean = F.sum(F.col("units") * weight) / F.sum(weight)
    level = series.groupBy("category").agg(mean.alias("_level"))
    shape = series.groupBy("category", "_dow").agg(mean.alias("_dow_mean"))
    future = cats.select(
        "category",
        F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))).alias(
            "forecast_date"
        ),
    ).withColumn("_dow", F.dayofweek("forecast_date"))
    return (
        future.join(level, "category")
        .join(shape, ["category", "_dow"], "left")
        .select(
            "category",
            "forecast_date",
            F.coalesce(F.col("_dow_mean"), F.col("_level")).cast("double").alias("units"),
        )
    )
