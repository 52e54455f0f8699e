"""Test iterative, approximate and fuzzy algorithms against pure Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from harvestlake.analytics import queries
from harvestlake.analytics.overlap import find_overlapping_commodities
from harvestlake.analytics.sketches import approx_trade_lanes
from harvestlake.operators.components import connected_components
from harvestlake.operators.cooccurrence import cooccurrence
from harvestlake.operators.fuzzy_join import find_fuzzy_matches
from harvestlake.operators.lane_matrix import LaneMatrix
from harvestlake.quality.queries import unmatched_name_suggestions
from harvestlake.statements import load_statement
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    get_executed_plan,
    read_table,
    record,
    settings,
    write_tables,
)


def read_shipments(data_dir):
    columns = ("commodityCode", "countryCode", "weekEndingDate", "weeklyExports")
    rows = (
        tuple(row[name] for name in columns) for row in read_table(data_dir, "exports")
    )
    return [row for row in rows if None not in row and row[-1] > 0]


def marginal_totals(cells, axis):
    totals = Counter()
    for key, value in cells.items():
        totals[key[axis]] += value
    return totals


def test_smoothing_matches_recurrence_across_arrow_batches(spark, data_dir):
    expected, state = [], {}
    lane_weeks = connect_duckdb(data_dir).sql(load_statement("lane_weeks")).fetchall()
    for *lane, week_ending, quantity in sorted(lane_weeks):
        level, trend = float(quantity), 0.0
        if tuple(lane) in state:
            prev_level, prev_trend = state[tuple(lane)]
            level = 0.3 * quantity + 0.7 * (prev_level + prev_trend)
            trend = 0.1 * (level - prev_level) + 0.9 * prev_trend
        state[tuple(lane)] = level, trend
        expected.append((*lane, week_ending, quantity, level))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        assert_rows_equal(queries.smooth_weekly_exports(spark, data_dir), expected)


def test_proportional_fitting(spark, data_dir):
    tons = {2022: Counter(), 2023: Counter()}
    tonnage_records = connect_duckdb(data_dir).sql(load_statement("weighed_records"))
    shipments = tonnage_records.filter("weeklyExports > 0 AND countryCode IS NOT NULL")
    for row in shipments.to_arrow_table().to_pylist():
        lane = row["commodityCode"], row["countryCode"]
        tons.get(row["reportingYear"], Counter())[lane] += (
            row["weeklyExports"] * row["factor"]
        )
    targets = [marginal_totals(tons[2023], axis) for axis in (0, 1)]
    fitted = {
        k: v for k, v in tons[2022].items() if k[0] in targets[0] and k[1] in targets[1]
    }
    for axis in (0, 1) * 20:
        totals = marginal_totals(fitted, axis)
        fitted = {
            k: v * targets[axis][k[axis]] / totals[k[axis]] for k, v in fitted.items()
        }
    expected = [(*k, tons[2022][k], float(tons[2023][k]), v) for k, v in fitted.items()]
    assert_rows_equal(queries.balance_trade_matrix(spark, data_dir), expected)


def test_network_rank(spark, data_dir):
    edges = Counter()
    for commodity, country, _ in {row[:3] for row in read_shipments(data_dir)}:
        edges[("commodity", commodity), ("country", country)] += 1
        edges[("country", country), ("commodity", commodity)] += 1
    out_weights = marginal_totals(edges, 0)
    scores = {node: 1 / len(out_weights) for node in out_weights}
    for _ in range(20):
        contribs = marginal_totals(
            {k: scores[k[0]] * w / out_weights[k[0]] for k, w in edges.items()}, 1
        )
        scores = {
            node: 0.15 / len(out_weights) + 0.85 * contribs[node]
            for node in out_weights
        }
    assert_rows_equal(
        queries.trade_network_rank(spark, data_dir),
        [(*k, v) for k, v in scores.items()],
    )


def test_country_join_uses_sort_merge_above_broadcast_limit(spark):
    cells_df = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 3)], "commodityCode long, countryCode long"
    )
    for limit, join_strategy in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
        with LaneMatrix(cells_df, broadcast_limit=limit) as matrix:
            joined_df = matrix.with_values(cells_df.groupBy("countryCode").count())
            assert join_strategy in get_executed_plan(joined_df)
            assert joined_df.count() == 3


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(3).sample(range(300), 300)
    edges = [(1, a, b) for a, b in zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(2, n, n + 1) for n in range(100)] + [
        (2, 900, n) for n in range(500, 600)
    ]
    edges += [(2, 700, 700), (2, None, None), (2, 0, 1)]
    edges_df = spark.createDataFrame(edges, "year long, node long, neighbour long")
    expected = [(1, n, 0) for n in range(1, 300)] + [(2, n, 0) for n in range(1, 101)]
    expected += [(2, n, 500) for n in (*range(501, 600), 900)]
    assert_rows_equal(connected_components(edges_df, ["year"]), expected)


def test_cooccurrence_across_multiple_tiles(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(-5, 20), rng.randrange(8)) for _ in range(60)]
    expected = Counter((a, b) for basket in baskets for a in basket for b in basket)
    df = spark.createDataFrame([(basket,) for basket in baskets], "basket array<long>")
    assert_rows_equal(
        cooccurrence(df, items_per_tile=4), [(*k, n) for k, n in expected.items()]
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("max_crowd", [64, 1])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_crowd):
    rng, alphabet = random.Random(7), "abé𝒳"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [*range(16), 23, 24, 25, 40] * 4
    candidates = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    candidates |= {apply_random_edits(text) for text in sorted(candidates)}
    texts = {apply_random_edits(text) for text in sorted(candidates) for _ in range(4)}
    pairs = ((t, c) for t in texts for c in candidates if abs(len(t) - len(c)) <= 2)
    matches_df = find_fuzzy_matches(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame([(text,) for text in candidates], "candidate string"),
        max_crowd,
    )
    assert_rows_equal(
        matches_df, [(t, c, d) for t, c in pairs if (d := edit_distance(t, c)) <= 2]
    )


def assert_nearest_names(spark, data_dir):
    names = {row["commodityName"] for row in read_table(data_dir, "commodities")} - {
        None
    }
    sheet_names = {row["Name"] for row in read_table(data_dir, "category_sheet")} - {
        None
    }
    expected = []
    for name in names - sheet_names:
        normalized = name.strip(" ").lower()
        distances = [
            (edit_distance(normalized, s.strip(" ").lower()), s)
            for s in sheet_names - names
        ]
        distance, suggestion = min(
            (d for d in distances if d[0] <= 2), default=(None, None)
        )
        expected.append((name, suggestion, distance))
    assert_rows_equal(unmatched_name_suggestions(spark, data_dir), expected)


def test_name_suggestions(spark, data_dir):
    assert_nearest_names(spark, data_dir)


def test_name_suggestions_break_ties_and_compare_full_names(spark, tmp_path):
    long_prefix = "Wheat, including " + "durum, " * 60
    names = ["Oats", "Oats", "Rye", "Crème", "Taken", "Takes", "", None]
    names += [long_prefix + "spelt", long_prefix + "emmer"]
    sheet_names = [
        " OATS ",
        "oats",
        "Ryes",
        "Bye",
        "Creme",
        "Taken",
        None,
        long_prefix + "splt",
    ]
    data_dir = write_tables(
        tmp_path,
        commodities=list(enumerate(names)),
        category_sheet=[(s,) for s in sheet_names],
    )
    assert_nearest_names(spark, data_dir)


def test_lane_estimates(spark, data_dir):
    lanes_by_period = defaultdict(set)
    for commodity, country, week_ending, _ in read_shipments(data_dir):
        for period in (f"{week_ending:%Y-%m}", f"{week_ending:%Y}", "all"):
            lanes_by_period[period].add((commodity, country))
    expected = [(period, len(lanes)) for period, lanes in lanes_by_period.items()]
    assert_rows_equal(queries.approx_trade_lanes(spark, data_dir), expected)


def test_high_cardinality_lane_estimates_ignore_duplicates(spark):
    exports_df = spark.range(150_000).selectExpr(
        "id DIV 50 AS commodityCode",
        "id % 50 AS countryCode",
        "make_timestamp_ntz(2023, 1 + id % 2, 1, 0, 0, 0) AS weekEndingDate",
        "1 AS weeklyExports",
    )
    estimates = dict(approx_trade_lanes(exports_df).collect())
    exact_counts = {
        "2023-01": 75_000,
        "2023-02": 75_000,
        "2023": 150_000,
        "all": 150_000,
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)
    assert (
        dict(approx_trade_lanes(exports_df.union(exports_df).repartition(40)).collect())
        == estimates
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table(data_dir, "exports"):
        if (row["weeklyExports"] or 0) > 0:
            groups[row["countryCode"], row["unitId"]].append(row["weeklyExports"])
    result = queries.approx_shipment_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for country, unit, count, *estimates in result:
        values = groups[country, unit]
        assert count == len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert sum(v <= estimate for v in values) >= (q - 0.01) * count
            assert sum(v < estimate for v in values) <= (q + 0.01) * count


def assert_overlaps(result_df, shipments):
    sets = defaultdict(set)
    for commodity, *shipment in shipments:
        sets[commodity].add(tuple(shipment))
    pairs = combinations(sorted(sets), 2)
    jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    rows = result_df.collect()
    estimates = {(a, b): overlap for a, b, overlap in rows}
    assert len(estimates) == len(rows)
    assert all(
        jaccard[pair] >= 0.15 and abs(jaccard[pair] - est) <= 0.1
        for pair, est in estimates.items()
    )
    high_overlap_pairs = {pair for pair, overlap in jaccard.items() if overlap >= 0.25}
    assert len(high_overlap_pairs - estimates.keys()) <= math.floor(
        len(high_overlap_pairs) / 20
    )


def test_overlapping_commodities(spark, data_dir):
    assert_overlaps(
        queries.approx_overlapping_commodities(spark, data_dir),
        read_shipments(data_dir),
    )


def test_overlaps_for_threshold_pairs_identical_sets_and_large_sets(spark):
    ranges = {code: range(1, 9) for code in range(5)} | {5: range(3, 11)}
    ranges |= {
        6: range(10_000, 25_000),
        7: range(19_000, 34_000),
        8: range(31_000, 46_000),
    }
    for n in range(100, 140):
        ranges |= {n: range(n * 50, n * 50 + 20), -n: range(n * 50 + 12, n * 50 + 32)}
    shipments = [
        (code, amount) for code, amounts in ranges.items() for amount in amounts
    ]
    exports_df = create_df(
        spark, "exports", [record(code, shipped=amount) for code, amount in shipments]
    )
    assert_overlaps(find_overlapping_commodities(exports_df), shipments)
