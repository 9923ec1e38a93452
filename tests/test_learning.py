"""Tests for the ML models: holdout accuracy, look-ahead leakage, and small or edge-case inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import with_day
from starmart.learning import offers, queries
from starmart.learning.categories import impute_categories
from starmart.learning.forecast import forecast_channels
from starmart.learning.lapse import lapse_scores
from starmart.learning.matching import link_users
from starmart.learning.segments import MEASURES, segment_customers
from starmart.sources.tables import DataFolder
from tests.builders import row_multiset, jan, sale, make_sales_df, values


@pytest.fixture
def data(spark, data_dir):
    return DataFolder(spark, data_dir)


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


class TestSegments:
    def test_clusters_are_compact_and_ordered_by_spend(self, spark, data_dir):
        buyers = queries.customer_segments(spark, data_dir).toPandas()
        points, labels = (
            np.log1p(buyers[list(MEASURES)].to_numpy(float)),
            buyers.segment.to_numpy(),
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
        assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
        assert list(centroids[:, 2]) == sorted(centroids[:, 2])

    @pytest.mark.parametrize("amounts", [[], ["5"], ["5", "5"], ["5", "900"]])
    def test_fewer_points_than_segments(self, spark, amounts):
        rows = [
            sale(jan(1), amount, customer=id_) for id_, amount in enumerate(amounts)
        ]
        labels = values(
            segment_customers(make_sales_df(spark, *rows), date(2025, 1, 1)), "segment"
        )
        assert len(labels) == len(amounts)
        assert set(labels) == set(range(len(set(amounts))))


class TestLapse:
    AS_OF = date(2024, 7, 1)

    def test_scores_meet_auc_and_calibration_thresholds_without_leakage(
        self, spark, data
    ):
        scored = queries.customer_lapse_scores(spark, data.path)
        buyers = scored.toPandas()
        recency_auc = compute_roc_auc(buyers.recency_days, buyers.lapsed)
        assert compute_roc_auc(buyers.lapse_score, buyers.lapsed) >= recency_auc - 0.02
        assert abs(buyers.lapse_score.mean() - buyers.lapsed.mean()) <= 0.1
        train_df = (
            data.sales().where("time_id < TIMESTAMP_NTZ '2024-07-01'").repartition(3)
        )
        assert row_multiset(
            lapse_scores(train_df, self.AS_OF).drop("lapsed")
        ) == row_multiset(scored.drop("lapsed"))

    def test_scoring_eligibility_and_lapse_label_boundaries(self, spark):
        purchases = {
            1: [datetime(2023, 7, 1), datetime(2025, 1, 1)],
            2: [datetime(2024, 6, 30, 23), datetime(2024, 12, 31, 23)],
            3: [datetime(2023, 6, 30, 23), datetime(2024, 7, 1)],
        }
        rows = [
            sale(time, customer=id_)
            for id_, times in purchases.items()
            for time in times
        ]
        refund = sale(datetime(2024, 8, 1), "-1")
        scored = lapse_scores(make_sales_df(spark, *rows, refund), self.AS_OF)
        assert row_multiset(scored.drop("lapse_score")) == row_multiset(
            [(1, 366, True), (2, 1, False)]
        )
        assert all(0 <= score <= 1 for score in values(scored, "lapse_score"))


class TestForecast:
    START = date(2024, 12, 1)

    def test_outperforms_seasonal_naive_baseline_without_leakage(self, spark, data):
        forecast = queries.channel_revenue_forecast(spark, data.path)
        daily = forecast.toPandas()
        actual = daily.actual_sold.astype(float)
        baseline = daily.baseline_sold.astype(float)
        assert (daily.forecast_sold - actual).abs().sum() < (
            baseline - actual
        ).abs().sum()
        assert (
            np.isfinite(daily.forecast_sold).all() and (daily.forecast_sold >= 0).all()
        )
        train_df = (
            data.sales().where("time_id < TIMESTAMP_NTZ '2024-12-01'").repartition(3)
        )
        recomputed = forecast_channels(train_df, data.sales("channels"), self.START, 31)
        assert row_multiset(recomputed.drop("actual_sold")) == row_multiset(
            forecast.drop("actual_sold")
        )

    def test_applies_seasonality_from_six_years_earlier(self, spark, table):
        def make_month(year, month, amount, channel):
            return [
                sale(datetime(year, month, day), amount, channel=channel)
                for day in range(4, 25)
            ]

        def forecast(*rows):
            sales = make_sales_df(spark, *rows)
            channels = table("channel_id bigint", (1,), (2,))
            return values(
                forecast_channels(sales, channels, self.START, 10), "forecast_sold"
            )[-1]

        recent = make_month(2024, 11, "10", channel=1)
        assert forecast(*recent) == 10
        assert (
            forecast(
                *recent, *make_month(2018, 11, "1", 2), *make_month(2018, 12, "3", 2)
            )
            == 30
        )

    def test_baseline_and_actuals_for_sparse_channels(self, spark, table):
        rows = [
            *(
                sale(datetime(2024, 11, 24, 9), "-3"),
                sale(datetime(2024, 12, 8, 23), "2"),
            ),
            sale(datetime(2020, 1, 1), None, channel=2),
            *(sale(datetime(2024, 12, 1), channel=3), sale(jan(1), channel=9)),
        ]
        channels = table("channel_id bigint", (1,), (2,), (3,))
        forecast = forecast_channels(
            make_sales_df(spark, *rows), channels, self.START, 8
        )
        assert row_multiset(forecast.select("channel_id", "forecast_sold")) == {
            (1, 0): 8,
            (2, 0): 8,
        }
        assert row_multiset(
            forecast.where("actual_sold != 0 OR baseline_sold != 0")
        ) == row_multiset(
            [(1, date(2024, 12, 1), 0, -3, 0), (1, date(2024, 12, 8), 2, -3, 0)]
        )


class TestOffers:
    SPLIT = date(2024, 10, 1)

    def test_offers_match_brute_force_top_k_and_outperform_popularity_baseline(
        self, spark, data
    ):
        lines = with_day(data.shop("orders"), "order_date")
        lines = lines.dropna(subset=["user_id", "product_id", "order_date"])
        history = defaultdict(set)
        holdout = defaultdict(set)
        rules = defaultdict(dict)
        for row in lines.collect():
            (history if row.order_date < self.SPLIT else holdout)[row.user_id].add(
                row.product_id
            )
        train_df = lines.where(F.col("order_date") < self.SPLIT).dropna(
            subset="cart_id"
        )
        carts = train_df.groupBy("cart_id").agg(F.collect_set("product_id")).collect()
        cooccurrences = Counter((a, b) for _, cart in carts for a in cart for b in cart)
        for (a, b), pair_count in cooccurrences.items():
            confidence = pair_count / (cooccurrences[a, a] + offers.PRIOR_CARTS)
            if pair_count >= 2 and confidence >= offers.MIN_CONFIDENCE:
                rules[a][b] = confidence
        buyer_counts = Counter(
            product for products in history.values() for product in products
        )
        by_popularity = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )

        offers_by_user = defaultdict(list)
        for offer in (
            queries.product_recommendations(spark, data.path)
            .sort("offer_rank")
            .collect()
        ):
            offers_by_user[offer.user_id].append(offer)
        assert offers_by_user.keys() == history.keys()
        hits = baseline_hits = 0
        for user, rows in offers_by_user.items():
            candidates = [
                product for product in by_popularity if product not in history[user]
            ]
            scores = {
                product: sum(
                    rules[antecedent].get(product, 0) for antecedent in history[user]
                )
                + offers.POPULARITY_WEIGHT * buyer_counts[product] / len(history)
                for product in candidates
            }
            top_scores = pytest.approx(
                sorted(scores.values(), reverse=True)[:10], abs=1e-5
            )
            assert [row.offer_rank for row in rows] == list(range(1, 11))
            assert [row.score for row in rows] == top_scores
            assert [scores[row.product_id] for row in rows] == top_scores
            assert all(
                row.bought_later == (row.product_id in holdout[user]) for row in rows
            )
            hits += sum(row.bought_later for row in rows)
            baseline_hits += len(holdout[user].intersection(candidates[:10]))
        assert hits > 1.3 * baseline_hits

    def test_recommends_all_unpurchased_products_in_small_catalog(self, table):
        rows = [(None, 1, 1), (None, 1, 2), (None, 1, 3), (None, 2, 1), (None, 3, 3)]
        lines = table("cart_id bigint, user_id bigint, product_id bigint", *rows)
        expected = [(2, 1, 3), (2, 2, 2), (3, 1, 1), (3, 2, 2)]
        assert row_multiset(offers.recommend(lines).drop("score")) == row_multiset(
            expected
        )


class TestCategories:
    COLUMNS = "prod_id bigint, prod_name string, prod_desc string, prod_category string"

    def test_held_out_predictions_match_most_labels(self, spark, data):
        products = queries.product_category_fill(spark, data.path).toPandas()
        labelled = products.dropna(subset="prod_category")
        assert len(products) == data.sales("products").count()
        assert set(products.predicted_category) <= set(labelled.prod_category)
        assert (labelled.predicted_category == labelled.prod_category).mean() >= 0.8
        expected = products.prod_category.fillna(products.predicted_category)
        assert products.filled_category.equals(expected)

    def test_product_label_does_not_leak_into_its_own_prediction(self, table):
        rows = [(id_, "kettle", None, "kitchen") for id_ in range(30)]
        rows += [(id_, None, "LOUD speaker", "audio") for id_ in range(30, 45)]
        rows += [(45, "loud", "unique words", "own"), (46, None, None, "own")]
        rows += [(47, "Loud!", "", None)]
        imputed_df = impute_categories(table(self.COLUMNS, *rows)).where(
            "prod_id >= 45"
        )
        assert row_multiset(imputed_df) == row_multiset(
            [
                (45, "own", "audio", "own"),
                (46, "own", "kitchen", "own"),
                (47, None, "audio", "audio"),
            ]
        )

    def test_prediction_is_null_without_training_labels(self, table):
        products = table(self.COLUMNS, (1, "kettle", None, None))
        assert row_multiset(impute_categories(products)) == row_multiset(
            [(1, None, None, None)]
        )


class TestMatching:
    """Tests for record linkage between users and customers. All personal data is synthetic."""

    USERS = (
        "user_id bigint, first_name string, last_name string, age bigint, city string, "
        "state string, snapshot_date date"
    )
    CUSTOMERS = (
        "cust_id bigint, cust_first_name string, cust_last_name string, cust_year_of_birth bigint, "
        "cust_city string, cust_state_province string"
    )
    DAY = date(2024, 6, 30)

    def test_each_match_rule_links_its_variant_without_false_positives(self, table):
        rng = random.Random(5)

        def make_name():
            return "".join(rng.choices("bcdfghklmnprstaeiou", k=8)).title()

        perturbations = {
            "exact": lambda f, l, a, c: (
                f" {f.upper()}",
                l.replace("e", "é"),
                a - 1,
                c,
            ),
            "same_state": lambda f, l, a, c: (f, l, a, make_name()),
            "last_name_misspelt": lambda f, l, a, c: (f, l[:3] + l[4:], a, c),
            "first_name_misspelt": lambda f, l, a, c: (f[:2] + "x" + f[3:], l, a, c),
            "age_unknown": lambda f, l, a, c: (f, l, None, c),
            "first_name_unknown": lambda f, l, a, c: ("", l, a, c),
            "a parent": lambda f, l, a, c: (f, l, a + 25, c),
            "a twin": lambda f, l, a, c: (make_name(), l, a, c),
        }
        accounts, users, expected = [], [], []
        for id_, scenario in enumerate([*perturbations] * 20):
            first = make_name()
            last = make_name()
            age = rng.randint(18, 60)
            city = make_name()
            accounts.append((1000 + id_, first, last, 2024 - age, city, "North"))
            users.append(
                (
                    id_,
                    *perturbations[scenario](first, last, age, city),
                    "North",
                    self.DAY,
                )
            )
            if not scenario.startswith("a "):
                expected.append((id_, 1000 + id_, scenario))
        links = link_users(table(self.USERS, *users), table(self.CUSTOMERS, *accounts))
        assert row_multiset(links.drop("match_score")) == row_multiset(expected)

    def test_relocated_user_matches_only_when_candidate_is_unique(self, table):
        accounts = [
            (10, "Ann", "Lee", 1990, "Old", "East"),
            (11, "Bo", "Ng", 1990, "Old", "East"),
        ]
        accounts += [(12, "Bo", "Ng", 1990, "Other", "West")]
        users = [
            (id_, *accounts[id_][1:3], 34, "New", "South", self.DAY) for id_ in (0, 1)
        ]
        links = link_users(table(self.USERS, *users), table(self.CUSTOMERS, *accounts))
        assert row_multiset(links.drop("match_score")) == row_multiset(
            [(0, 10, "moved")]
        )

    def test_fuzzy_match_allows_one_typo_except_in_short_names(self, table):
        names = [
            ("abcde" * 30, "abcde" * 29 + "abxde"),
            ("Dahl", "Dehl"),
            ("Lee", "Lea"),
        ]
        accounts = [
            (i, "Ann", last, 1990, "Old", "East") for i, (last, _) in enumerate(names)
        ]
        users = [
            (i, "Ann", last, 34, "Old", "East", self.DAY)
            for i, (_, last) in enumerate(names)
        ]
        links = link_users(table(self.USERS, *users), table(self.CUSTOMERS, *accounts))
        assert row_multiset(links.select("user_id", "cust_id")) == row_multiset(
            [(0, 0), (1, 1)]
        )

    def test_null_age_does_not_match_when_candidate_birth_years_conflict(self, table):
        people = [
            ("Ann", 1960),
            ("Ann", 1990),
            ("Bo", 1990),
            ("Bo", 1990),
            ("Bo", None),
        ]
        accounts = [
            (i, name, "Lee", year, "Old", "East")
            for i, (name, year) in enumerate(people)
        ]
        users = [
            (i, people[i][0], "Lee", None, "Old", "East", self.DAY) for i in (1, 3)
        ]
        links = link_users(table(self.USERS, *users), table(self.CUSTOMERS, *accounts))
        assert row_multiset(links.drop("match_score")) == row_multiset(
            [(3, 2, "age_unknown")]
        )

    def test_duplicate_users_link_to_same_account_using_address_history(self, table):
        accounts = [(id_, "Ann", "Lee", 1990, "Old", "North") for id_ in (10, 11)]
        users = [
            (id_, "Ann", "Lee", 34, "Old", "North", date(2024, 1, 1)) for id_ in (1, 2)
        ]
        users += [
            (1, "Ann", "Lee", 34, "New", "South", self.DAY),
            (3, *[None] * 5, self.DAY),
        ]
        customers = table(self.CUSTOMERS, *accounts, (12, *[None] * 5))
        links = link_users(table(self.USERS, *users), customers)
        assert row_multiset(links) == row_multiset(
            [(1, 10, "exact", 1), (2, 10, "exact", 1)]
        )

    def test_person_key_is_unique_and_every_user_maps_to_one_person(self, spark, data):
        people = queries.cross_source_customer_match(spark, data.path).toPandas()
        bridge = queries.user_person_bridge(spark, data.path).toPandas()
        user_ids = set(values(data.shop_history("users"), "user_id")) - {None}
        assert people.person_key.is_unique
        assert sorted(people.cust_id.dropna()) == values(
            data.sales("customers"), "cust_id"
        )
        assert sorted(bridge.user_id) == sorted(user_ids)
        user_count_by_person = dict(zip(people.person_key, people.shop_users))
        assert Counter(bridge.person_key) == Counter(user_count_by_person)
        assert 0.25 < bridge.cust_id.notna().mean() < 0.4
