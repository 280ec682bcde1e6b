"""The models beat simple baselines on held-out data, avoid data leakage, and handle edge cases."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from posmart.models.forecast import volume_forecast
from posmart.models.lapse import lapse_scores
from posmart.models.offers import offers
from posmart.operators.sales import sold_between
from posmart.queries import modelling
from posmart.queries.inputs import QueryInputs
from tests.sql_check import assert_same_rows, fetch_rows

on_every_extract = pytest.mark.parametrize(
    "extract", ["medium", "awkward", "empty"], indirect=True
)


@on_every_extract
def test_segment_clusters_are_compact_and_converged(spark, extract, medium_extract):
    rows = fetch_rows(
        """
        SELECT * FROM result FULL JOIN (
            SELECT member, list(item_code1) AS codes
            FROM readable_lines JOIN current_products USING (jan_code) JOIN single_items USING (item_code)
            WHERE member <> '0000000000' AND item_code1 IS NOT NULL
            GROUP BY member HAVING count(*) >= 10
        ) USING (member)
        """,
        extract,
        modelling.member_taste_segments(spark, extract),
    )
    assert all(
        row.line_count == len(row.codes) and row.segment in range(6) for row in rows
    )
    if extract != medium_extract:
        return
    codes = sorted({code for row in rows for code in row.codes})
    profiles = np.array(
        [[row.codes.count(code) / row.line_count for code in codes] for row in rows]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def area_under_curve(scores, labels):
    positives = np.array(scores)[labels]
    negatives = np.sort(np.array(scores)[~labels])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


@on_every_extract
def test_lapse_scores_meet_baseline_auc_and_are_calibrated(
    spark, extract, medium_extract
):
    rows = fetch_rows(
        """
        SELECT * FROM result FULL JOIN (
            SELECT member, DATE '2024-03-31' - max(sale_date) FILTER (sale_date < '2024-04-01') AS idle,
                   max(sale_date) < '2024-04-01' AS gone
            FROM restated_lines
            WHERE member <> '0000000000' AND sale_date BETWEEN '2023-04-01' AND '2024-06-30'
            GROUP BY member HAVING idle IS NOT NULL
        ) USING (member)
        """,
        extract,
        modelling.member_lapse_scores(spark, extract),
    )
    assert all((row.recency_days, row.lapsed) == (row.idle, row.gone) for row in rows)
    scores = [row.lapse_probability for row in rows]
    labels = np.array([row.gone for row in rows])
    assert all(0 <= score <= 1 for score in scores)
    if extract == medium_extract:
        recency_auc = area_under_curve([row.idle for row in rows], labels)
        assert area_under_curve(scores, labels) >= recency_auc
        assert np.mean(scores) == pytest.approx(labels.mean(), abs=0.1)


@on_every_extract
def test_offers_exclude_past_purchases_and_beat_best_seller_baseline(
    spark, extract, medium_extract
):
    offers_by_member = defaultdict(list)
    for row in sorted(modelling.product_recommendations(spark, extract).collect()):
        offers_by_member[row.member].append(row)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    buyers_by_product = defaultdict(set)
    for row in fetch_rows(
        "FROM readable_lines WHERE quantity > 0 AND member <> '0000000000'", extract
    ):
        if row.sale_date <= date(2024, 3, 31):
            train_purchases[row.member].add(row.jan_code)
            buyers_by_product[row.jan_code].add(row.member)
        else:
            holdout_purchases[row.member].add(row.jan_code)

    assert offers_by_member.keys() == train_purchases.keys()
    best_sellers = sorted(
        buyers_by_product, key=lambda code: (-len(buyers_by_product[code]), code)
    )
    hits = baseline_hits = 0
    for member, rows in offers_by_member.items():
        candidates = [
            code for code in best_sellers if code not in train_purchases[member]
        ]
        codes = {row.jan_code for row in rows}
        scores = [row.score for row in rows]
        assert [row.offer_rank for row in rows] == list(range(1, len(codes) + 1))
        assert codes <= set(candidates) and len(codes) == len(candidates[:10])
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        hits += len(codes & holdout_purchases[member])
        baseline_hits += len(holdout_purchases[member].intersection(candidates[:10]))
    if extract == medium_extract:
        assert hits > 1.2 * baseline_hits


@on_every_extract
def test_forecast_beats_seasonal_naive_baseline(spark, extract, medium_extract):
    rows = fetch_rows(
        """
        SELECT * FROM result FULL JOIN (
            SELECT office, DATE '2024-06-01' + n AS sale_date,
                   count(*) FILTER (l.sale_date = DATE '2024-06-01' + n) AS actual,
                   count(*) FILTER (l.sale_date = DATE '2024-05-25' + n % 7) AS naive
            FROM readable_lines l, (SELECT CAST(range AS INTEGER) AS n FROM range(14))
            GROUP BY office, n HAVING bool_or(sale_month = '2024-05-01')
        ) USING (office, sale_date)
        """,
        extract,
        modelling.store_volume_forecast(spark, extract),
    )
    assert all(
        (row.actual_lines, row.naive_lines) == (row.actual, row.naive) for row in rows
    )
    assert all(0 <= row.forecast_lines < np.inf for row in rows)
    if extract == medium_extract:
        sum_squared_error = sum((row.forecast_lines - row.actual) ** 2 for row in rows)
        assert sum_squared_error < sum((row.naive - row.actual) ** 2 for row in rows)


@on_every_extract
def test_predicted_categories_meet_accuracy_threshold(spark, extract, medium_extract):
    rows = fetch_rows(
        """
        SELECT * FROM result FULL JOIN (
            SELECT jan_code, item_code2,
                   jan_code NOT IN (SELECT jan_code FROM jan_source WHERE delivery_date < '2024-01-01')
                       AS recent
            FROM current_products LEFT JOIN single_items USING (item_code)
        ) USING (jan_code)
        """,
        extract,
        modelling.product_category_fill(spark, extract),
    )
    train_rows = [row for row in rows if row.item_code2 and not row.recent]
    prediction_rows = [row for row in rows if row.recent or not row.item_code2]
    assert all(row.is_new is None for row in train_rows)
    assert all(
        (row.is_new, row.known_code) == (row.recent, row.item_code2)
        for row in prediction_rows
    )
    assert {row.predicted_code for row in prediction_rows} <= (
        {row.item_code2 for row in train_rows} or {None}
    )
    if extract == medium_extract:
        assert (
            np.mean(
                [
                    row.predicted_code == row.known_code
                    for row in prediction_rows
                    if row.known_code
                ]
            )
            >= 0.75
        )


@pytest.mark.parametrize("model", [lapse_scores, offers, volume_forecast])
def test_sales_after_cutoff_do_not_affect_predictions(spark, small_extract, model):
    inputs = QueryInputs(spark, small_extract)
    cutoff = date(2024, 3, 31)
    model_args = (inputs.id_map, cutoff) if model is lapse_scores else (cutoff,)
    with_future_sales, without_future_sales = (
        model(sales_df, *model_args).drop("lapsed", "actual_lines").toArrow()
        for sales_df in (inputs.lines, inputs.lines.filter(sold_between(last=cutoff)))
    )
    assert_same_rows(with_future_sales, without_future_sales)
