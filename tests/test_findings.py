"""Tests for the data quality and timing reports, using small synthetic datasets that can be verified by hand."""

from unicodedata import normalize

import pytest

from fareband.plans.monitoring import band_roc_areas
from fareband.plans.quality import category_spelling_variants, implausible_offers
from fareband.plans.timing import booking_curve, journey_price_moves
from tests.support import offer, rows_of, utc, write_tables


def test_variants_map_to_most_frequent_spelling(spark, tmp_path):
    variants = ["ÉLAN", "Elan", "Élan ", normalize("NFD", "Élan")]
    origins = ["Élan", "Élan", *variants, "Élans", "É lan", None]
    tables = write_tables(
        tmp_path,
        ticket_offers=[offer(id, origin=name) for id, name in enumerate(origins)],
    )
    assert rows_of(category_spelling_variants(spark, tables)) == [
        ("origin", v, 1, "Élan", 2) for v in sorted(variants)
    ]


def test_implausible_offers_list_all_failed_checks(spark, tmp_path):
    offers = [
        *map(offer, range(5)),
        offer(5, price=100.0, arrival=None),
        offer(6, price=200.0, duration=120.0),
        offer(7, arrival=utc(2024, 2, 29, 10)),
        *[offer(8, price=-1.0)] * 2,
    ]
    assert rows_of(
        implausible_offers(spark, write_tables(tmp_path, ticket_offers=offers))
    ) == [
        (6, "high_price,duration_off_timetable", 200.0, 20.0, 1),
        (7, "arrival_before_departure", 20.0, 20.0, 1),
        (8, "negative_price", -1.0, 20.0, 2),
    ]


@pytest.fixture
def one_journey(tmp_path) -> str:
    """Write offers for one train departing on 1 March, observed on four days in February (twice on one day)."""
    snapshots = [
        (1, 9, 10.0),
        (3, 9, 99.0),
        (3, 18, 12.0),
        (27, 9, 30.0),
        (28, 9, 25.0),
    ]
    offers = [
        offer(id, insert_date=utc(2024, 2, *time), price=price)
        for id, (*time, price) in enumerate(snapshots)
    ]
    return write_tables(
        tmp_path,
        ticket_offers=offers,
        band_cuts=[{"column_name": "price", "cut_no": 1, "cut": 20.0}],
    )


def test_booking_curve_groups_by_full_weeks_before_departure(spark, one_journey):
    weekly_stats = rows_of(
        booking_curve(spark, one_journey).drop("origin", "destination")
    )
    assert weekly_stats == [
        (0, 2, 25.0, 25.0, 30.0),
        (3, 2, 12.0, 12.0, 99.0),
        (4, 1, 10.0, 10.0, 10.0),
    ]


def test_price_moves_use_latest_price_per_day(spark, one_journey):
    assert rows_of(journey_price_moves(spark, one_journey)) == [
        ("Alder", "Birch", 1, 3, 2, 1, 1)
    ]


def test_roc_auc_counts_ties_as_half(spark, tmp_path):
    base_record = {"case_id": 0, "model_name": "m", "prediction": 0}
    log = [
        base_record
        | {
            "log_id": log_id,
            "label": label,
            "probability": [probability, 1 - probability, *[0.0] * 13],
        }
        for log_id, (label, probability) in enumerate(
            [(0, 0.75), (0, 0.5), (1, 0.5), (1, 0.25)]
        )
    ]
    auc_rows = rows_of(
        band_roc_areas(spark, write_tables(tmp_path, prediction_log=log * 2))
    )
    assert auc_rows[:3] == [
        ("m", 0, 2, 2, 0.875),
        ("m", 1, 2, 2, 0.875),
        ("m", 2, 0, 4, None),
    ]
