"""Sales periods, view paths and monthly overlaps against exhaustive or exact versions. Rows made here are invented."""

import collections
import datetime as dt
import itertools
import math

import numpy as np
import pytest

from martflow.operators import approx, paths, periods
from martflow.operators.events import timed_events
from martflow.plans import shop
from martflow.schemas import EVENTS


def cost_of(values, starts):
    parts = np.split(values, starts[1:])
    penalty = 3 * math.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in parts)


def test_no_split_costs_less():
    rnd = np.random.default_rng(3)
    for n in range(4, 13):
        for _ in range(20):
            values = rnd.integers(0, 4, n) * 10.0 + 500 * (np.arange(n) >= rnd.integers(1, n))
            splits = [
                [0, *cuts]
                for k in range(n // 2)
                for cuts in itertools.combinations(range(2, n - 1), k)
                if all(b - a >= 2 for a, b in itertools.pairwise([0, *cuts, n]))
            ]
            least = min(cost_of(values, s) for s in splits)
            fewest = min(len(s) for s in splits if math.isclose(cost_of(values, s), least, abs_tol=1e-6))
            found = periods.best_split(values, 2)
            assert found in splits and len(found) == fewest
            assert math.isclose(cost_of(values, found), least, abs_tol=1e-6)


def test_lasting_shifts_are_found_and_short_or_flat_series_stay_whole(spark):
    first = dt.date(2024, 3, 1)
    levels = {"North": [100.0] * 20 + [300.0] * 15 + [50.0] * 9, "East": [5.5] * 60, "West": [1.0] * 6 + [900.0] * 6, "Coast": [7.0]}
    rows = [(r, first + dt.timedelta(days=i), v + i % 2) for r, days in levels.items() for i, v in enumerate(days)]
    found = periods.steady_periods(spark.createDataFrame(rows, "region string, order_date date, gmv double"))
    got = collections.defaultdict(list)
    for r in found.orderBy("region", "start_date").collect():
        got[r.region].append(((r.start_date - first).days, (r.end_date - first).days, r.change and round(r.change)))
    assert got == {
        "North": [(0, 19, None), (20, 34, 200), (35, 43, -250)], "East": [(0, 59, None)], "West": [(0, 11, None)], "Coast": [(0, 0, None)],
    }


def test_periods_cover_every_day_once(spark, odd):
    from martflow.operators.analytics import daily_gmv_series

    days = collections.Counter((r.region, r.order_date) for r in daily_gmv_series(shop.enriched(spark, odd)).collect())
    covered = collections.Counter(
        (r.region, r.start_date + dt.timedelta(days=i))
        for r in shop.gmv_change_points(spark, odd).collect()
        for i in range((r.end_date - r.start_date).days + 1)
    )
    assert covered == days and set(covered.values()) == {1}


def followed_paths(views, min_customers):
    """All frequent paths, by searching every customer's views again for each longer path."""
    found, waiting = {}, [((), [(v, 0) for v in views])]
    while waiting:
        path, rest = waiting.pop()
        longer = collections.defaultdict(list)
        for seen, start in rest:
            for product in set(seen[start:]):
                longer[product].append((seen, seen.index(product, start) + 1))
        for product, rest in longer.items():
            if len(rest) >= min_customers:
                found[*path, product] = len(rest)
                waiting.append(((*path, product), rest))
    return {path: n for path, n in found.items() if len(path) > 1}


@pytest.mark.parametrize("scale,min_share", [("odd", 0.02), ("sf0001", 0.05)])
def test_view_paths_equal_a_search_of_whole_histories(spark, request, scale, min_share):
    events = shop.raw(spark, request.getfixturevalue(scale), "events")
    views = collections.defaultdict(list)
    for r in timed_events(events.where("event_type = 'view' and product_id is not null")).orderBy("event_time", "event_id").collect():
        views[r.customer_id].append(r.product_id)
    expected = followed_paths(list(views.values()), math.ceil(round(min_share * len(views), 6)))
    found = paths.frequent_view_paths(events, min_share).collect()
    assert expected and len(found) == len(expected)
    assert {tuple(r.path): r.customers for r in found} == expected
    assert all(r.length == len(r.path) for r in found)


def test_paths_repeat_products_only_when_viewed_again(spark):
    event = lambda i, customer, product, time="10:00:00", kind="view": (i, customer, f"2024-03-01 {time}", kind, product)
    rows = [event(1, 1, 5), event(1, 1, 5), event(2, 1, 5), event(3, 1, 6), event(4, 2, 5), event(5, 2, 6, "09:00:00"), event(6, 2, 7, kind="search"), event(7, None, 5)]
    found = paths.frequent_view_paths(spark.createDataFrame(rows, EVENTS), 0.5)
    assert {tuple(r.path): r.customers for r in found.collect()} == {(5, 5): 1, (5, 6): 1, (5, 5, 6): 1, (6, 5): 1}
    assert paths.frequent_view_paths(spark.createDataFrame([], EVENTS)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_monthly_overlaps_are_close_to_exact_counts(spark, request, scale):
    root = request.getfixturevalue(scale)
    active = collections.defaultdict(set)
    for r in timed_events(shop.raw(spark, root, "events")).selectExpr("trunc(event_time, 'month') as month", "customer_id").distinct().collect():
        active[r.month].add(r.customer_id)
    found = {(r.month_a, r.month_b): r for r in shop.customer_overlap_by_month(spark, root).collect()}
    assert set(found) == set(itertools.combinations(sorted(active), 2))
    for (a, b), r in found.items():
        exact = (active[a] | active[b], active[a] & active[b], active[a] - active[b], active[b] - active[a])
        for estimate, customers in zip((r.active_either, r.kept, r.lost, r.gained), exact, strict=True):
            assert abs(estimate - len(customers)) <= 0.05 * len(exact[0])


def test_small_sketches_stay_within_their_error(spark):
    # 60,000 invented customers, of whom a third come in both months; the sketches hold 16,384 entries.
    events = spark.range(80000).selectExpr(
        "id as event_id", "id % 60000 as customer_id",
        "if(id < 40000, '2024-03-05 10:00:00', '2024-04-05 10:00:00') as event_time", "'view' as event_type", "1L as product_id",
    )
    r = approx.customer_overlap_by_month(approx.monthly_customer_sketches(events)).first()
    assert [r.active_either, r.kept, r.lost, r.gained] == pytest.approx([60000, 20000, 20000, 20000], abs=0.05 * 60000)
