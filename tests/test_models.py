"""Model tests: which rows are scored, performance against simple baselines on held-out data, and data leakage."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from draughtline import VoyageRun
from draughtline.learning import choices, queries
from draughtline.learning.exports import forecast_monthly_tonnes
from draughtline.learning.models import fit_probability, with_hierarchical_median
from draughtline.learning.passages import predict_transits
from draughtline.sources.scratch import materialize
from draughtline.trade.movements import reconcile_movements
from tests.odd_tables import generate_edge_case_tables
from tests.support import create_df, sql, collect_tuples, write_tables


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def realistic(folder, sample_folder):
    """Whether the dataset has a learnable signal; the edge-case tables are random."""
    return folder == sample_folder


def assert_matches_sql(result, columns, folder, query):
    assert sorted(collect_tuples(result.select(columns))) == sorted(sql(folder, query))


def test_predict_direction(spark, folder, realistic):
    result = queries.predict_direction(spark, folder).toArrow()
    expected_sql = """
        SELECT rec_id, 'TEST', side FROM prepare_reports WHERE side IS NOT NULL AND operation_date >= '2024-07-01'
        UNION ALL SELECT rec_id, 'SCORE', NULL FROM infer_direction WHERE direction NOT IN ('LOAD', 'DISCHARGE')
    """
    assert_matches_sql(result, ["rec_id", "row_use", "actual"], folder, expected_sql)
    assert all(
        0 <= prob <= 1 and (side == "LOAD") == (prob >= 0.5)
        for *_, side, prob in collect_tuples(result)
    )
    if realistic:
        test_rows = [
            (actual, predicted)
            for _, split, actual, predicted, _ in collect_tuples(result)
            if split == "TEST"
        ]
        baseline_errors = min(
            sum(actual != side for actual, _ in test_rows)
            for side in ("LOAD", "DISCHARGE")
        )
        assert (
            sum(actual != predicted for actual, predicted in test_rows)
            <= 0.35 * baseline_errors
        )


def test_predict_quantity(spark, folder, realistic):
    result = queries.predict_quantity(spark, folder).toArrow()
    expected_sql = """
        SELECT rec_id, if(trusted, 'TEST', 'SCORE'), dwt, if(trusted, quantity, NULL)
        FROM (
            SELECT *, (quantity BETWEEN 1000 AND dwt) IS TRUE AS trusted
            FROM number_grain_reports
            JOIN vessel_tonnage USING (imo)
        )
        WHERE dwt >= 1000 AND (NOT trusted OR operation_date >= '2024-07-01')
    """
    assert_matches_sql(
        result, ["rec_id", "row_use", "dwt", "actual"], folder, expected_sql
    )
    assert all(
        0 <= predicted <= float(dwt)
        for _, _, dwt, _, predicted in collect_tuples(result)
    )
    if realistic:
        error_ratio_sql = (
            "SELECT sum(abs(predicted - actual)) / sum(dwt - actual) FROM result"
        )
        assert sql(folder, error_ratio_sql, result=result)[0][0] <= 0.35


def test_reports_after_cutoff_do_not_leak_into_training(spark, odd_folder, tmp_path):
    def perturb_report(report):
        if not report["operation_date"] or report["operation_date"] < date(2024, 7, 1):
            return report
        return {**report, "direction": "DISCHARGE", "quantity": Decimal(1_000)}

    def collect_predictions(query, source):
        reports = VoyageRun.over(spark, source).numbered
        input_cols = [
            "imo",
            "poi",
            "port_country",
            "port_city",
            "grade",
            "operation_date",
            "date_arrive",
        ]
        result = query(spark, source)
        return {
            row[:-1]: row[-1]
            for row in collect_tuples(
                reports.join(result, "rec_id").select(*input_cols, result.columns[-1])
            )
        }

    tables = generate_edge_case_tables()
    perturbed_folder = write_tables(
        tmp_path,
        **{**tables, "agent_reports": [*map(perturb_report, tables["agent_reports"])]},
    )
    for query in (queries.predict_direction, queries.predict_quantity):
        before, after = collect_predictions(query, odd_folder), collect_predictions(
            query, perturbed_folder
        )
        common_keys = before.keys() & after.keys()
        assert len(common_keys) > 200
        assert [after[key] for key in common_keys] == pytest.approx(
            [before[key] for key in common_keys]
        )


def test_predict_destination(spark, folder, realistic):
    result = queries.predict_destination(spark, folder).toArrow()
    labelled_sql = """
        SELECT rec_id, r.date_depart, min(v.date_arrive) AS arrived,
            first(lo_country_code ORDER BY v.date_arrive, poi_arrive) AS label
        FROM prepare_reports r
        JOIN build_voyages v USING (rec_id)
        JOIN places ON places.poi = poi_arrive
        WHERE side = 'LOAD' AND v.date_arrive IS NOT NULL AND lo_country_code IS NOT NULL
        GROUP BY ALL
    """
    expected_sql = f"""
        SELECT rec_id, 'TEST', label FROM ({labelled_sql}) WHERE date_depart >= '2024-07-01'
        UNION ALL SELECT rec_id, 'SCORE', NULL FROM open_voyages
    """
    assert_matches_sql(result, ["rec_id", "row_use", "actual"], folder, expected_sql)
    train_labels = sql(
        folder,
        f"SELECT label FROM ({labelled_sql}) WHERE date_depart < '2024-07-01' AND arrived < '2024-07-01'",
    )
    assert set(collect_tuples(result.select(["predicted"]))) <= set(train_labels)
    if realistic:
        hits_sql = """
            SELECT count(*) FILTER (predicted = actual), count(*) FILTER (declared = actual)
            FROM result
            JOIN (SELECT rec_id, min(country) AS declared FROM resolve_declared_ports GROUP BY ALL) USING (rec_id)
        """
        [(model_hits, baseline_hits)] = sql(folder, hits_sql, result=result)
        assert model_hits >= baseline_hits


def test_learn_discharge_choice(spark, folder, realistic):
    candidates = sql(
        folder,
        """
        SELECT rec_id, (operation_date < '2024-07-01') IS TRUE, list((c.date_arrive, c.poi)),
            (SELECT coalesce(list(poi_arrive), []) FROM apply_manual_voyages m WHERE m.rec_id = r.rec_id)
        FROM prepare_reports r
        JOIN classify_cargo_calls c USING (imo)
        WHERE side = 'LOAD' AND unloads_grain
          AND c.date_arrive BETWEEN r.date_depart AND r.date_depart + INTERVAL 80 DAY
        GROUP BY rec_id, operation_date
        """,
    )
    predictions = sorted(collect_tuples(queries.learn_discharge_choice(spark, folder)))
    model_hits = baseline_hits = 0
    for (rec_id, before_cutoff, calls, manual_pois), prediction in zip(
        sorted(candidates), predictions, strict=True
    ):
        labels = set(manual_pois) & {poi for _, poi in calls}
        _, split, poi, arrival, hit = prediction
        assert (arrival, poi) in calls
        assert prediction[:2] == (
            rec_id,
            ("TRAIN" if before_cutoff else "TEST") if labels else "SCORE",
        )
        assert hit == (poi in labels if labels else None)
        model_hits += split == "TEST" and hit
        baseline_hits += split == "TEST" and min(calls)[1] in labels
    if realistic:
        assert model_hits >= 0.9 * baseline_hits > 0


def test_selected_discharge_is_best_of_all_calls_in_time_window(spark, odd_folder):
    run = VoyageRun.over(spark, odd_folder)
    earliest_candidates = materialize(
        choices.add_candidate_features(choices.generate_candidates(run), run), "options"
    )
    calls = run.unloading_visits.selectExpr(
        "imo", "poi AS poi_arrive", "drops > 0 AS dropped", "date_arrive"
    )
    pairs = (
        run.briefs.where("side = 'LOAD'")
        .select("rec_id", "imo", "date_depart")
        .join(calls, "imo")
    )
    all_candidates = pairs.where(
        "date_arrive BETWEEN date_depart AND date_depart + INTERVAL 80 DAYS"
    )
    prob = choices.fit_candidate_probability(earliest_candidates)
    assert all_candidates.count() > earliest_candidates.count()
    expected = choices.select_best_candidates(
        choices.add_candidate_features(all_candidates, run), prob
    )
    assert sorted(
        collect_tuples(choices.select_best_candidates(earliest_candidates, prob))
    ) == sorted(collect_tuples(expected))


def test_predict_transit_time(spark, folder, realistic):
    result = queries.predict_transit_time(spark, folder).toArrow()
    key_cols = result.column_names[:6]
    assert_matches_sql(
        result,
        key_cols,
        folder,
        f"SELECT {', '.join(key_cols)} FROM cargo_movements WHERE date_depart >= '2024-07-01'",
    )
    for _, _, departure, _, arrival, _, actual, predicted in collect_tuples(result):
        assert actual == pytest.approx((arrival - departure).total_seconds() / 86_400)
        assert 0 <= predicted < 400
    if realistic:
        median_sql = "SELECT median(epoch(date_arrive - date_depart)) / 86400 FROM cargo_movements"
        error_ratio_sql = f"""
            SELECT sum(abs(predicted_days - actual_days))
                / sum(abs(({median_sql} WHERE date_arrive < '2024-07-01') - actual_days))
            FROM result
        """
        assert sql(folder, error_ratio_sql, result=result)[0][0] <= 0.7


def test_arrivals_after_cutoff_do_not_leak_into_transit_model(spark, odd_folder):
    run = VoyageRun.over(spark, odd_folder)
    movements = reconcile_movements(run)
    delayed_arrival = F.expr(
        "if(date_arrive >= TIMESTAMP_NTZ '2024-07-01', date_arrive + INTERVAL 30 DAY, date_arrive)"
    )
    before, after = (
        sorted(
            collect_tuples(
                predict_transits(df, run.tables).drop("date_arrive", "actual_days")
            )
        )
        for df in (movements, movements.withColumn("date_arrive", delayed_arrival))
    )
    assert before == after


def test_cluster_vessels(spark, folder):
    result = queries.cluster_vessels(spark, folder).toArrow()
    expected_sql = """
        SELECT imo, count(*), count(DISTINCT poi),
            count(*) FILTER (poi IN (SELECT poi FROM place_cargo WHERE cmdty = 'R')) / count(*)
        FROM (SELECT DISTINCT imo, poi, date_arrive FROM enrich_port_calls WHERE imo IS NOT NULL)
        GROUP BY imo
    """
    assert_matches_sql(
        result, ["imo", "visits", "places_seen", "grain_share"], folder, expected_sql
    )
    features = np.column_stack(
        [np.log(result["visits"]), np.log(result["places_seen"]), result["grain_share"]]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array(result["cluster_id"])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_forecast_exports(spark, folder, realistic):
    result = queries.forecast_exports(spark, folder).toArrow()
    expected_sql = """
        SELECT origin, depart_month, tonnes FROM export_pace WHERE depart_month BETWEEN '2024-07-01' AND '2024-09-01'
    """
    assert_matches_sql(
        result, ["origin", "depart_month", "actual_tonnes"], folder, expected_sql
    )
    trailing_mean_sql = (
        "sum(if(depart_month BETWEEN '2023-07-01' AND '2024-06-01', tonnes, 0)) / 12"
    )
    baselines = dict(
        sql(
            folder,
            f"SELECT origin, {trailing_mean_sql} FROM export_pace GROUP BY origin",
        )
    )
    for origin, _, _, baseline, forecast in collect_tuples(result):
        assert baseline == pytest.approx(float(baselines[origin]))
        assert 0 <= forecast < np.inf
    if realistic:
        error_ratio_sql = """
            SELECT sum(abs(forecast_tonnes - actual_tonnes)) / sum(abs(baseline_tonnes - actual_tonnes)) FROM result
        """
        assert sql(folder, error_ratio_sql, result=result)[0][0] <= 1.05


def test_forecast_captures_seasonality_and_ignores_future_data(spark):
    def get_tonnes(year, month):
        return 10**9 if (year, month) >= (2024, 7) else 900 if 6 <= month <= 10 else 100

    months = [(year, month) for year in range(2021, 2025) for month in range(1, 13)]
    series = [
        ("AA", date(year, month, 1), Decimal(get_tonnes(year, month)))
        for year, month in months
    ]
    forecast = forecast_monthly_tonnes(
        create_df(
            spark, "origin string, depart_month date, tonnes decimal(28,3)", series
        )
    )
    assert [row[-1] for row in collect_tuples(forecast)] == pytest.approx(
        [900] * 3, rel=0.1
    )


def test_score_unusual_voyages(spark, folder):
    ranked = queries.score_unusual_voyages(spark, folder).toArrow().sort_by("rank")
    key_cols = ["rec_id", "date_depart", "poi_depart", "date_arrive", "poi_arrive"]
    published = sql(folder, f"SELECT DISTINCT {', '.join(key_cols)} FROM build_voyages")
    assert set(collect_tuples(ranked.select(key_cols))) == set(published)
    assert ranked["rank"].to_pylist() == list(range(1, len(published) + 1))
    scored_rows = collect_tuples(ranked.select(["days", "main_reason", "score"]))
    sort_keys = [
        (days is not None and days <= 0, reason == "INCOMPLETE", score)
        for days, reason, score in scored_rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)
    assert sort_keys[0][0] and sort_keys[-1] >= (False, False, 0)


def test_models_fall_back_with_insufficient_training_data(spark):
    df = create_df(
        spark,
        "kind string, value double, outcome boolean",
        [("a", 1.0, True), (None, None, None)],
    )
    assert (
        collect_tuples(
            df.select(fit_probability(df, [F.col("value")], F.col("outcome")))
        )
        == [(2 / 3,)] * 2
    )
    medians = with_hierarchical_median(
        df, df.where("value > 5"), F.col("value"), [["kind"]], default=7.0
    )
    assert collect_tuples(medians.select("typical")) == [(7.0,)] * 2
