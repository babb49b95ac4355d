"""Completion curves and running trials on small rows."""

from datetime import date

import pytest

from trialkit.plans import lifetimes

SCHEMA = "study_key string, phase string, start_date date, end_date date, completed boolean"
TODAY = date(2024, 1, 11)


def test_open_trials_stay_at_risk_until_today(spark):
    rows = [
        ("a", "PHASE1", date(2024, 1, 1), date(2024, 1, 3), True),
        ("b", "PHASE1|PHASE2", date(2024, 1, 1), date(2024, 1, 3), False),
        ("c", "phase 1", date(2024, 1, 1), date(2024, 1, 6), True),
        ("d", "PHASE1", date(2024, 1, 8), None, False),
        ("e", "PHASE1", date(2024, 1, 1), None, False),
        ("f", None, date(2024, 1, 1), date(2024, 1, 1), True),
    ]
    curve = lifetimes.completion_survival(spark.createDataFrame(rows, SCHEMA), TODAY).orderBy("phase", "days").collect()
    assert [tuple(r)[:4] for r in curve] == [("NOT_SPECIFIED", 0, 1, 1), ("PHASE1", 2, 5, 1), ("PHASE1", 5, 2, 1)]
    assert [r.open_share for r in curve] == pytest.approx([0, 0.8, 0.4])


def test_running_trials_are_carried_over_years(spark):
    rows = [
        ("a", None, date(2020, 5, 1), None, False),
        ("b", None, date(2020, 5, 1), date(2022, 1, 1), True),
        ("c", None, date(2022, 1, 1), date(2022, 1, 1), True),
        ("d", None, date(2021, 3, 1), date(2022, 2, 1), True),
    ]
    days = lifetimes.active_trials(spark.createDataFrame(rows, SCHEMA)).orderBy("day").collect()
    assert [tuple(r) for r in days] == [
        (date(2020, 5, 1), 2, 0, 2),
        (date(2021, 3, 1), 1, 0, 3),
        (date(2022, 1, 1), 1, 2, 2),
        (date(2022, 2, 1), 0, 1, 1),
    ]
    assert lifetimes.active_trials(spark.createDataFrame([], SCHEMA)).count() == 0
