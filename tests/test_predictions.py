"""Models return complete, valid predictions, avoid data leakage, and beat simple baselines on holdout data."""

import math
from datetime import timedelta

import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import (
    feed,
    create_df,
    make_item,
    create_long_df,
    make_order,
    make_product,
    read_rows,
    stored,
    write_dataset,
)
from tests.support.marks import parametrize_jobs, on_empty_tables
from tillhouse.models import demand, prices, segments
from tillhouse.queries import predictions
from tillhouse.queries.predictions import CUTOFF

PAIR_COLUMNS = ["user_id", "product_id"]


def run_job(job, spark, dataset_dir) -> pd.DataFrame:
    return job(spark, dataset_dir).toArrow().to_pandas()


def table(dataset_dir, name) -> pd.DataFrame:
    return pd.read_parquet(f"{dataset_dir}/{name}.parquet")


def to_pair_index(df: pd.DataFrame) -> pd.MultiIndex:
    return pd.MultiIndex.from_frame(df[PAIR_COLUMNS])


@pytest.fixture(scope="module")
def history(sf_dir):
    items = table(sf_dir, "stored_order_items")
    in_holdout = items.order_ts.between(
        CUTOFF, CUTOFF + timedelta(days=14), inclusive="left"
    )
    return items[items.order_ts < CUTOFF], items[in_holdout]


@pytest.fixture(scope="module")
def large_enough(history):
    """Return whether there are enough training rows to measure accuracy; the edge-case dataset is too small."""
    return len(history[0]) > 5000


@parametrize_jobs(predictions.predict_reorder)
def test_reorder_probabilities(result, history, large_enough):
    train, holdout = history
    actual = result.to_pandas()
    expected = train.groupby(PAIR_COLUMNS).order_id.nunique()
    assert actual.set_index(PAIR_COLUMNS).prior_orders.sort_index().equals(expected)
    assert actual.probability.between(0, 1).all()
    if large_enough:
        reordered = to_pair_index(actual).isin(to_pair_index(holdout))
        mean_rank = actual.probability.rank()[reordered].mean()
        assert (mean_rank - (reordered.sum() + 1) / 2) / (~reordered).sum() > 0.75
        assert actual.probability.mean() == pytest.approx(reordered.mean(), rel=0.3)


@parametrize_jobs(predictions.recommend_products)
def test_recommendations(result, history, large_enough):
    train, holdout = history
    actual = result.to_pandas()
    ranks = list(range(1, min(10, train.product_id.nunique()) + 1))
    by_score = actual.sort_values(["score", "product_id"], ascending=[False, True])
    assert by_score.groupby("user_id").rank_no.agg(list).to_dict() == dict.fromkeys(
        train.user_id, ranks
    )
    assert (
        to_pair_index(actual).is_unique
        and actual.product_id.isin(train.product_id).all()
    )
    assert actual.score.map(math.isfinite).all()
    if large_enough:
        purchases = holdout[holdout.user_id.isin(train.user_id)].drop_duplicates(
            PAIR_COLUMNS
        )
        baseline = purchases.product_id.isin(
            train.product_id.value_counts().index[:10]
        ).sum()
        assert (
            to_pair_index(actual).isin(to_pair_index(holdout)).sum() > 1.05 * baseline
        )


@parametrize_jobs(predictions.segment_customers)
def test_segments(result, sf_dir, large_enough):
    items = table(sf_dir, "stored_order_items").merge(
        table(sf_dir, "stored_products"), "left", "product_id"
    )
    profiles = pd.crosstab(
        items.user_id,
        items.department.map(repr).where(items.department.notna(), "none"),
    )
    actual = result.to_pandas().set_index("user_id").sort_index()
    assert (
        actual.item_count.equals(profiles.sum(axis=1))
        and actual.segment.between(0, 7).all()
    )
    shares = profiles.div(actual.item_count, axis=0)
    distances = ((shares - shares.groupby(actual.segment).transform("mean")) ** 2).sum(
        axis=1
    )
    assert actual.squared_distance.tolist() == pytest.approx(
        distances.tolist(), abs=1e-12
    )
    if large_enough:
        assert distances.sum() <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()


@parametrize_jobs(predictions.forecast_product_demand)
def test_demand_forecast(result, history, large_enough):
    train, holdout = history
    actual = result.to_pandas()
    days = [CUTOFF.date() + timedelta(n) for n in range(14)]
    item_counts = train.product_id.value_counts().sort_index()
    forecast = actual.pivot(
        index="product_id", columns="forecast_date", values="forecast"
    )
    assert list(forecast.columns) == days and list(forecast.index) == list(
        item_counts.index
    )
    assert (actual.history_items == actual.product_id.map(item_counts)).all()
    assert ((forecast >= 0) & (forecast < math.inf)).all(axis=None)

    def compute_daily_demand(items, dates):
        counts = pd.crosstab(items.product_id, items.order_ts.dt.date)
        return counts.reindex(
            index=item_counts.index, columns=dates, fill_value=0
        ).to_numpy()

    def compute_loss(predicted):
        return (
            ((predicted - compute_daily_demand(holdout, days)) ** 2).sum(axis=1)
            / item_counts
        ).sum()

    if large_enough:
        seasonal_baseline = compute_daily_demand(
            train, [day - timedelta(7) for day in days[:7]] * 2
        )
        assert compute_loss(forecast.to_numpy()) <= 0.8 * compute_loss(
            seasonal_baseline
        )


@parametrize_jobs(predictions.infer_departments)
def test_department_predictions(result, sf_dir, large_enough):
    stored_products = read_rows(sf_dir, "stored_products")
    stored_ids = {None} | {row["product_id"] for row in stored_products}
    feed_rows = {
        r["line_id"]: r
        for r in read_rows(sf_dir, "feed_products")
        if r["product_id"] not in stored_ids
    }
    actual = collect_rows(result)
    assert sorted(row["line_id"] for row in actual) == sorted(feed_rows)
    train_labels = {
        row["department"]
        for row in stored_products
        if row["department"] and row["product_name"]
    }
    for row in actual:
        feed_row = feed_rows[row["line_id"]]
        assert (row["product_id"], row["sent_department"]) == (
            feed_row["product_id"],
            feed_row["department"] or None,
        )
        assert row["predicted_department"] in (
            {None} if feed_row["product_name"] is None else train_labels
        )
    if large_enough:
        labeled = [
            row
            for row in actual
            if row["sent_department"] and row["predicted_department"]
        ]
        assert sum(
            row["sent_department"] == row["predicted_department"] for row in labeled
        ) >= 0.65 * len(labeled)


def test_department_prediction_uses_case_insensitive_tokens(spark, tmp_path):
    names_by_department = {
        "Camping": ["Red tent", "Blue tent"],
        "Pantry": ["Red tea", "Green tea", "Rice"],
    }
    examples = [
        (department, name)
        for department, names in names_by_department.items()
        for name in names
    ]
    dataset_dir = write_dataset(
        tmp_path,
        stored_products=[
            stored(make_product(n, *example)) for n, example in enumerate(examples)
        ],
        feed_products=feed(
            {
                1: [
                    make_product(10 + n, name=name)
                    for n, name in enumerate(["TENT", "x tent", "?"])
                ]
            }
        ),
    )
    actual = run_job(predictions.infer_departments, spark, dataset_dir).sort_values(
        "line_id"
    )
    assert actual.predicted_department.tolist() == ["Camping", "Camping", "Pantry"]


@parametrize_jobs(predictions.estimate_order_totals)
def test_order_estimates(result, sf_dir, large_enough):
    orders = table(sf_dir, "stored_orders").set_index("order_id").sort_index()
    orders = orders.join(
        table(sf_dir, "stored_order_items").order_id.value_counts(), how="inner"
    )
    train = orders[orders.order_ts < CUTOFF]
    holdout = orders[orders.order_ts >= CUTOFF]
    actual = result.to_pandas().set_index("order_id").sort_index()
    assert actual.item_count.equals(holdout["count"]) and actual.total_amount.equals(
        holdout.total_amount
    )
    assert actual.estimated_amount.between(0, 1e300).all()
    if large_enough:
        baseline = holdout["count"] * (train.total_amount / train["count"]).median()
        errors = [
            (estimate - holdout.total_amount).abs().median()
            for estimate in (actual.estimated_amount, baseline)
        ]
        assert errors[0] <= 0.5 * errors[1]


def test_injected_anomalies_are_flagged_with_reasons(spark, tmp_path):
    stored_ids = range(1, 41)
    dataset_dir = write_dataset(
        tmp_path,
        stored_orders=[stored(make_order(n, amount=20.0 + n % 3)) for n in stored_ids],
        stored_order_items=[
            stored(make_item(10 * n + p, n, p)) for n in stored_ids for p in (1, 2)
        ],
        feed_orders=feed(
            {
                1: [
                    make_order(100, amount=21.0),
                    make_order(101, amount=2100.0),
                    make_order(102, amount=0.0),
                    make_order(103, amount=21.0, date="2052-03-01"),
                    make_order(104, amount=21.0, user_id=2),
                    make_order(105, amount=-1.0),
                    make_order(106, amount=21.0),
                    make_order(107, "2052-03-01", 21.0),
                    make_order(108, "2005-03-01", 21.0),
                    make_order(109, amount=21.0, order_timestamp="2025-03-01 03:17:00"),
                    make_order(1, amount=0.5),
                ]
            }
        ),
        feed_order_items=feed(
            {1: [make_item(10 * n + p, n, p) for n in range(100, 106) for p in (1, 2)]}
        ),
    )
    flagged = {
        row["order_id"]: row["reasons"]
        for row in collect_rows(predictions.flag_suspect_orders(spark, dataset_dir))
    }
    assert flagged == {
        101: "amount_unlike_basket,amount_unlike_customer",
        102: "amount_unlike_basket",
        103: "date_unlike_timestamp",
        104: "items_of_other_users",
        107: "placed_after_landing",
        108: "placed_long_before_landing",
        109: "unusual_hour",
        1: "amount_unlike_basket",
    }


def test_segmentation_separates_buyers_of_long_tail_departments(spark):
    common_purchases = [
        (user, department)
        for user in range(80)
        for department in range(130)
        for _ in range(2)
    ]
    items = create_long_df(
        spark,
        "user_id product_id",
        common_purchases + [(user, 130 + user % 8) for user in range(80)] * 9,
    )
    products = spark.range(138).selectExpr(
        "id AS product_id", "string(id) AS department"
    )
    actual = segments.segment_by_department(items, products).toPandas()
    assert actual.segment.nunique() == 8 and actual.squared_distance.sum() < 1e-9


def test_oldest_history_affects_forecast_trend(spark):
    def compute_mean_forecast(old_daily_items, recent_daily_items=10):
        counts_by_age = {
            age: recent_daily_items if age <= 56 else old_daily_items
            for age in range(1, 81)
        }
        days = [
            str(CUTOFF.date() - timedelta(age))
            for age, count in counts_by_age.items()
            for _ in range(count)
        ]
        items = create_df(
            spark,
            "stored_order_items",
            [stored(make_item(n, day=day)) for n, day in enumerate(days)],
        )
        return demand.forecast(items, CUTOFF).toPandas().forecast.mean()

    assert (
        compute_mean_forecast(18) < 9
        and compute_mean_forecast(10) == pytest.approx(10)
        and compute_mean_forecast(2) > 11
    )
    assert compute_mean_forecast(19, recent_daily_items=0) == pytest.approx(19)


def test_tighter_convergence_tolerance_improves_price_fit(spark):
    baskets = [[1, 1, 2], [1, 2, 2]] * 100
    totals = [sum(10**p for p in basket) for basket in baskets]
    orders = create_long_df(spark, "order_id total_amount", enumerate(totals))
    items = create_long_df(
        spark,
        "order_id product_id",
        [(n, p) for n, basket in enumerate(baskets) for p in basket],
    )
    loose_fit, tight_fit = (
        dict(prices.PriceModel.fit(orders, items, tol).prices.collect())
        for tol in (0.1, 0.01)
    )
    assert abs(tight_fit[2] - 100) < 0.4 * abs(loose_fit[2] - 100)


def test_flags_100x_amounts_with_few_false_positives(spark, data_dir, tmp_path):
    source_dir = str(data_dir / "sf0.01")
    table_names = (
        "feed_orders",
        "feed_order_items",
        "stored_orders",
        "stored_order_items",
    )
    tables = {name: read_rows(source_dir, name) for name in table_names}
    unique_orders = (
        pd.DataFrame(tables["feed_orders"])
        .drop_duplicates("order_id", keep=False)
        .dropna()
    )
    has_standard_ts = unique_orders.order_timestamp.str.fullmatch(
        r"2025-0[4-6]-[012]\d [01]\d:[0-5]\d:[0-5]\d"
    )
    outlier_ids = set(
        unique_orders[
            has_standard_ts & unique_orders.total_amount.between(20, 200)
        ].order_id[::50]
    )
    for row in tables["feed_orders"]:
        if row["order_id"] in outlier_ids:
            row["total_amount"] *= 100
    flagged_ids = set(
        run_job(
            predictions.flag_suspect_orders, spark, write_dataset(tmp_path, **tables)
        ).order_id
    )
    assert len(outlier_ids) > 20 and outlier_ids <= flagged_ids
    assert len(flagged_ids - outlier_ids) < 0.05 * len(tables["feed_orders"])


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_reorder,
        predictions.recommend_products,
        predictions.forecast_product_demand,
    ],
)
def test_post_cutoff_items_do_not_leak_into_predictions(spark, data_dir, tmp_path, job):
    source_dir = str(data_dir / "sf0.001")
    train = [
        row
        for row in read_rows(source_dir, "stored_order_items")
        if row["order_ts"] < CUTOFF
    ]
    actual_df = job(spark, write_dataset(tmp_path, stored_order_items=train))
    assert_same_rows(actual_df, collect_rows(job(spark, source_dir)), tolerance=1e-6)


def test_post_cutoff_amounts_do_not_leak_into_estimates(spark, data_dir, tmp_path):
    source_dir = str(data_dir / "sf0.001")
    orders = [
        row | {"total_amount": 1.0} if row["order_ts"] >= CUTOFF else row
        for row in read_rows(source_dir, "stored_orders")
    ]
    masked_dir = write_dataset(
        tmp_path,
        stored_orders=orders,
        stored_order_items=read_rows(source_dir, "stored_order_items"),
    )
    actual_df, expected_df = (
        predictions.estimate_order_totals(spark, path).drop("total_amount")
        for path in (masked_dir, source_dir)
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


@on_empty_tables
@parametrize_jobs(
    predictions.predict_reorder,
    predictions.recommend_products,
    predictions.segment_customers,
    predictions.forecast_product_demand,
    predictions.infer_departments,
    predictions.estimate_order_totals,
    predictions.flag_suspect_orders,
)
def test_empty_tables_return_no_rows(result):
    assert collect_rows(result) == []
