"""Episodes, routes and calibration on readings made up for the tests."""

import datetime as dt
import itertools
import random

from citysense.operators import health as H
from citysense.operators.archive_stats import ALPHASENSE_PM25, PLANTOWER_PM25, calibrate_particle_sensors

HOURLY = "community_area string, sensor_path string, hour_start bigint, avg_value double"


def test_episodes_run_on_through_hours_without_data(spark):
    hours = {0: 40.0, 1: 2.0, 30: 15.0, 60: 15.00004, 100: 15.0001}
    rows = [("Loop", H.PM25_PATH, h * 3600, v) for h, v in hours.items()] + [("Loop ", H.PM25_PATH, 0, 16.0), ("Loop", "other", 0, 99.0), ("Loop", H.PM25_PATH, 7200, None)]
    got = sorted(tuple(r) for r in H.alert_episodes(spark.createDataFrame(rows, HOURLY)).collect())
    # 40 and 2 give 21 until the first leaves the window; 15 and 15.00004 aren't above 15 to 4 places.
    assert got == [("Loop", 0, 24 * 3600, 24, 40.0), ("Loop", 100 * 3600, 124 * 3600, 24, 15.0001), ("Loop ", 0, 24 * 3600, 24, 16.0)]


def test_routes_are_the_cheapest(spark):
    rng = random.Random(6)
    (south, north), (west, east) = H.GRID
    cells = list(itertools.product(range(south, north + 1), range(west, east + 1)))
    rows, costs = [], {}
    for day in range(2):
        known = {c: rng.choice([-1.0, 0.5, 1.0, 20.0]) for c in rng.sample(cells, 900)}
        mean = sum(known.values()) / len(known)
        costs[dt.date(1970, 1, 1 + day)] = {c: max(known.get(c, mean), 0) for c in cells}
        rows += [(a / 100, o / 100, H.PM25_PATH, day * 86400, v) for (a, o), v in known.items()] + [(41.0, -87.6, H.PM25_PATH, day * 86400, 500.0)]
    got = H.least_exposure_routes(spark.createDataFrame(rows, "lat double, lon double, sensor_path string, hour_start bigint, avg_value double")).collect()
    assert len(got) == 2 * len(cells)
    for day, cost in costs.items():
        best = dict.fromkeys(cells, float("inf")) | {H.CENTRE: cost[H.CENTRE]}
        changed = True
        while changed:  # relax every edge until nothing improves
            changed = False
            for a, o in cells:
                low = min(best.get(c, float("inf")) for c in ((a + 1, o), (a - 1, o), (a, o + 1), (a, o - 1))) + cost[a, o]
                if low < best[a, o] - 1e-9:
                    best[a, o], changed = low, True
        for r in (r for r in got if r.day == day):
            route = [(round(c.lat * 100), round(c.lon * 100)) for c in r.route]
            assert route[0] == H.CENTRE and route[-1] == (round(r.lat * 100), round(r.lon * 100))
            assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in itertools.pairwise(route))
            assert abs(sum(cost[c] for c in route) - r.exposure) < 1e-6 and abs(best[route[-1]] - r.exposure) < 1e-6


def test_calibration_needs_three_days_and_a_spread(spark):
    def days(node, pairs):
        for day, (x, y) in enumerate(pairs, 1):
            for path, value in ((PLANTOWER_PM25, x), (ALPHASENSE_PM25, y)):
                yield (f"2026/01/{day:02d} 05:00:00", node, *path.split("."), "NA", value)
    rows = [*days("line", [("1", "3"), ("2", "5"), ("3", "7"), ("4", "NA")]), *days("two", [("1", "1"), ("2", "2")]), *days("same x", [("1", "1"), ("1", "2"), ("1", "3")]),
            *days("same y", [("1", "4"), ("2", "4"), ("3", "4")]), *days("one sensor", [("1", "NA")])]
    got = {r.node_id: tuple(r)[1:] for r in calibrate_particle_sensors(spark.createDataFrame(rows, "timestamp string, node_id string, subsystem string, sensor string, parameter string, value_raw string, value_hrf string")).collect()}
    assert got == {"line": (3, 2.0, 1.0, 1.0), "two": (2, None, None, None), "same x": (3, None, None, None), "same y": (3, 0.0, 4.0, None)}


def test_city_map_estimates_without_the_cells_own_values(spark):
    schema = "lat double, lon double, sensor_path string, hour_start bigint, avg_value double"
    at = lambda day, a, o, v: (a, o, H.PM25_PATH, day * 86400, v)
    rows = [at(0, 41.70, -87.70, 5.0), at(0, 41.70, -87.70, 7.0), at(0, 41.72, -87.70, -2.0), at(0, 40.0, -87.7, 900.0), at(1, 41.80, -87.60, 3.0), at(2, 41.80, -87.60, None)]
    got = {(r.day.day, r.lat, r.lon): (r.measured, r.estimated, r.pm25) for r in H.city_map(spark.createDataFrame(rows, schema)).collect()}
    cells = (H.GRID[0][1] - H.GRID[0][0] + 1) * (H.GRID[1][1] - H.GRID[1][0] + 1)
    assert len(got) == 2 * cells
    assert got[1, 41.70, -87.70] == (6.0, -2.0, 6.0) and got[1, 41.72, -87.70] == (-2.0, 6.0, -2.0)
    measured, estimated, shown = got[1, 41.71, -87.70]
    assert measured is None and abs(estimated - 2.0) < 1e-6 and shown == estimated
    assert got[2, 41.80, -87.60] == (3.0, None, 3.0) and got[2, 41.65, -87.93] == (None, 3.0, 3.0)
