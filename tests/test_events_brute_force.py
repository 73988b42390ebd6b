"""Jobs without SQL statements, checked against brute-force versions in pandas."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martflow.operators import baskets, events, graph, models, sampling
from martflow.plans import shop


def _pandas_sessions(ev: pd.DataFrame, gap_minutes=30):
    ev = ev.sort_values(["customer_id", "event_time", "event_id"])
    out = []
    for cid, g in ev.groupby("customer_id"):
        start = prev = None
        rows = []
        for r in g.itertuples():
            if prev is not None and (r.event_time - prev).total_seconds() > gap_minutes * 60:
                out.append((cid, rows))
                rows = []
            rows.append(r)
            prev = r.event_time
        out.append((cid, rows))
    return {
        (cid, rows[0].event_time): (
            rows[-1].event_time,
            len(rows),
            sum(1 for x in rows if x.event_type == "view"),
            any(x.event_type == "purchase" for x in rows),
        )
        for cid, rows in out
    }


@pytest.mark.parametrize("chunk_minutes", [60, 7])
def test_chunked_sessions_equal_a_per_customer_pass(spark, odd, chunk_minutes):
    ev = events.timed_events(shop.raw(spark, odd, "events")).toPandas()
    ev["event_time"] = pd.to_datetime(ev["event_time"])
    expected = _pandas_sessions(ev)
    got = events.sessionize_events(shop.raw(spark, odd, "events"), 30, chunk_minutes).collect()
    got = {
        (r["customer_id"], pd.Timestamp(r["session_start"])): (
            pd.Timestamp(r["session_end"]), r["events"], r["views"], r["purchased"]
        )
        for r in got
    }
    assert got == expected


def test_pagerank_matches_power_iteration(spark, sf0001):
    edges_df, nodes_df = events.view_transitions(shop.raw(spark, sf0001, "events"))
    nodes = [r[0] for r in nodes_df.collect()]
    edges = [(r["src"], r["dst"], r["weight"]) for r in edges_df.collect()]
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for s, d, w in edges:
        out[s] += w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([1.0 if out[p] == 0 else 0.0 for p in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
    got = {row["id"]: row["rank"] for row in graph.pagerank(nodes_df.withColumnRenamed("product_id", "id"), edges_df).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p, i in idx.items():
        assert got[p] == pytest.approx(r[i], rel=1e-6, abs=1e-9)


def _brute_pairs(enriched_pdf, min_customers):
    pdf = enriched_pdf[enriched_pdf["order_date"].notna()]
    both = defaultdict(set)
    for (c, d), g in pdf.groupby(["customer_id", "order_date"]):
        for a, b in itertools.combinations(sorted(set(g["product_id"])), 2):
            both[(a, b)].add(c)
    buyers = pdf.groupby("product_id")["customer_id"].nunique().to_dict()
    return {
        (a, b): (len(cs), buyers[a])
        for (a, b), cs in both.items()
        if len(cs) >= min_customers
    }


@pytest.mark.parametrize("min_customers", [1, 2, 4])
def test_bought_together_equals_brute_force(spark, odd, min_customers):
    enriched = shop.enriched(spark, odd)
    expected = _brute_pairs(enriched.toPandas(), min_customers)
    got = baskets.frequently_bought_together(enriched, min_customers=min_customers).collect()
    got_map = {(r["product_a"], r["product_b"]): (r["customers_both"], r["customers_a"]) for r in got}
    assert got_map == expected
    for r in got:
        assert r["confidence"] == pytest.approx(r["customers_both"] / r["customers_a"])


def test_frequent_itemsets_equal_brute_force(spark, sf0001):
    enriched = shop.enriched(spark, sf0001)
    pdf = enriched.select("customer_id", "product_id").distinct().toPandas()
    baskets_by_c = pdf.groupby("customer_id")["product_id"].apply(frozenset).tolist()
    threshold = math.ceil(0.05 * len(baskets_by_c))
    counts = defaultdict(int)
    for b in baskets_by_c:
        for size in range(1, 4):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] += 1
    expected = {k: v for k, v in counts.items() if v >= threshold}
    got = {tuple(r["items"]): r["support"] for r in baskets.frequent_itemsets(enriched, 0.05).collect()}
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    for items, support in got.items():
        for sub in itertools.combinations(items, len(items) - 1):
            if sub:
                assert got[sub] >= support


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    enriched = shop.enriched(spark, sf001)
    a = sampling.sample_orders_by_category(enriched, 0.1, 7)
    b = sampling.sample_orders_by_category(enriched.repartition(3), 0.1, 7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    pop = enriched.select("category", "order_id").distinct().groupBy("category").count().collect()
    kept = {r["category"]: r["count"] for r in a.groupBy("category").count().collect()}
    for r in pop:
        n = r["count"]
        assert abs(kept.get(r["category"], 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    from martflow.operators import approx

    raw = shop.raw(spark, sf001, "events")
    exact = {
        r[0]: r[1]
        for r in events.timed_events(raw).groupBy(F.to_date("event_time")).agg(F.count_distinct("customer_id")).collect()
    }
    for r in approx.approx_daily_active_customers(raw).collect():
        assert abs(r["approx_customers"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]
    union = approx.approx_active_customers_over(approx.daily_customer_sketches(raw)).first()[0]
    total = events.timed_events(raw).select("customer_id").distinct().count()
    assert abs(union - total) <= 0.05 * total


def test_kmeans_members_are_nearest_to_their_own_centre(spark, sf001):
    enriched = shop.enriched(spark, sf001)
    got = models.customer_kmeans_clusters(enriched).toPandas()
    assert got["customer_id"].is_unique
    assert got["cluster"].between(0, 4).all()
    per = enriched.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("o"),
        F.greatest(F.lit(0.0), F.coalesce(F.sum("total_amount").cast("double"), F.lit(0.0))).alias("s"),
    ).toPandas()
    x = np.log1p(per["o"].astype(float))
    y = np.log1p(per["s"].astype(float))
    per["x"] = (x - x.mean()) / x.std(ddof=0)
    per["y"] = (y - y.mean()) / y.std(ddof=0)
    df = per.merge(got, on="customer_id")
    centres = df.groupby("cluster")[["x", "y"]].mean()
    pts = df[["x", "y"]].to_numpy()
    d = np.sqrt(((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(df)), [list(centres.index).index(c) for c in df["cluster"]]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, df["distance"], atol=1e-9)


def test_generators_do_not_depend_on_partitioning(spark):
    from martflow.sources import generate

    a = generate.generate_customers(spark, 300, 5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_customers(spark, 300, 5)
        oa = generate.generate_orders(spark, a, generate.generate_products(spark, 20, 5), 500, 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ob = generate.generate_orders(spark, a.repartition(7), generate.generate_products(spark, 20, 5), 500, 5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(oa.collect()) == sorted(ob.collect())
    rows = oa.toPandas()
    assert rows["order_id"].is_unique and len(rows) == 500
    assert set(rows["status"]) <= {"paid", "cancelled", "refunded"}
    assert rows["quantity"].between(1, 5).all()
    assert rows["order_date"].between("2024-05-01", "2024-06-30").all()
    other = generate.generate_customers(spark, 300, 6)
    assert sorted(other.collect()) != sorted(a.collect())


def test_expanded_events_follow_the_orders(spark, odd):
    from martflow.sources import generate

    ev = generate.expand_order_events(shop.raw(spark, odd, "orders")).toPandas()
    assert ev["event_id"].is_unique
    views = ev[ev["event_type"] == "view"]
    assert (views["event_id"] % 3 == 1).all()
    assert views["event_time"].str.endswith("23:52:00").all()


def test_recommendations_skip_bought_products_and_rank_by_score(spark, sf001):
    enriched = shop.enriched(spark, sf001)
    recs = models.product_recommendations(
        enriched, shop.raw(spark, sf001, "events"), shop.raw(spark, sf001, "products")
    ).toPandas()
    bought = enriched.select("customer_id", "product_id").distinct().toPandas()
    clash = recs.merge(bought, on=["customer_id", "product_id"])
    assert clash.empty
    assert not recs.duplicated(["customer_id", "product_id"]).any()
    assert recs["rank"].between(1, 10).all()
    for _, g in recs.sort_values(["customer_id", "rank"]).groupby("customer_id"):
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (g["score"].diff().dropna() <= 1e-12).all()
    # Everyone gets ten, or all that is left of the catalogue.
    listed = {r[0] for r in shop.raw(spark, sf001, "products").select("product_id").collect()}
    left = len(listed) - bought[bought["product_id"].isin(listed)].groupby("customer_id").size()
    assert recs.groupby("customer_id").size().to_dict() == left.clip(upper=10)[left > 0].to_dict()


def test_propensity_scores_are_probabilities_for_later_carts(spark, sf001):
    got = models.purchase_propensity(shop.raw(spark, sf001, "events")).toPandas()
    assert got["event_id"].is_unique
    assert got["score"].between(0, 1).all()


def test_ranking_works_out_its_graph_once(spark):
    read = spark.sparkContext.accumulator(0)
    steps = spark.sparkContext.parallelize([(1, 2, 3), (2, 3, 1), (3, 1, 2), (1, 3, 1)], 2)
    edges = spark.createDataFrame(steps.map(lambda step: read.add(1) or step), "src long, dst long, weight long")
    ranks = graph.pagerank(spark.range(1, 5), edges, max_iter=5).collect()
    assert len(ranks) == 4 and abs(sum(row["rank"] for row in ranks) - 1) < 1e-9
    assert read.value == 4
