"""Four users: two return exactly on days 14 and 28, and two fall on either side of the cohort maturity cutoff."""

from datetime import date

from tests.helpers import make_visit

APRIL, OCTOBER, NOVEMBER = (date(2024, month, 1) for month in (4, 10, 11))
LAST_WEEK = date(2024, 10, 28)

TABLES = {
    "app_visits": [
        *[
            make_visit(1, "2024-04-01 12:00"),
            make_visit(1, "2024-04-15 12:00", "social"),
        ],
        *[
            make_visit(2, "2024-04-01 13:00"),
            make_visit(2, "2024-04-01 13:00"),
            make_visit(2, "2024-04-29 13:00"),
        ],
        *[make_visit(3, "2024-10-31 23:59", None), make_visit(3, "2024-11-01")],
        make_visit(4, "2024-11-01", "organic"),
    ],
    "app_orders": [
        (1, "2024-04-02", 20.0),
        (2, "2024-04-29 13:00", 50.0),
        (3, "2024-10-30", 4.0),
        (9, "2024-05-01", 1.0),
    ],
    "ad_costs": [
        ("2024-04-01", "search", 6.0),
        ("2024-04-01", "search", 4.0),
        ("2024-04-01", "radio", 3.0),
        ("2024-10-31", "search", 8.0),
    ],
}


def expected_roi_rows(num_weeks):
    roi_by_cohort = {APRIL: {0: 100.0, 4: 600.0}, LAST_WEEK: {0: -50.0}}
    return [
        ("search", cohort, *map(roi_by_week.get, range(num_weeks)))
        for cohort, roi_by_week in roi_by_cohort.items()
    ]


EXPECTED = {
    "channel_scorecard": [
        ("search", 3, 0.75, 8 / 9, 3, 6.0, 0.6, 8.0, 1 / 3, 2 / 3, 1 / 3, True),
        ("organic", 1, 0.25, 1.0, 0, *[None] * 6, False),
    ],
    "monthly_stickiness": [
        *[(APRIL, channel, 2, 4 / 3, 2 / 3) for channel in (None, "search")],
        *[(OCTOBER, channel, 1, 1.0, 1.0) for channel in (None, "search")],
        *[(month, "organic", 0, 0.0, 0.0) for month in (APRIL, OCTOBER)],
        *[(NOVEMBER, channel, 1, 1.0, 1.0) for channel in ("organic", "search")],
        (NOVEMBER, None, 2, 2.0, 1.0),
    ],
    "acquisition_by_channel": [
        ("search", APRIL, 2, 1.0),
        ("search", LAST_WEEK, 1, 0.5),
        ("organic", LAST_WEEK, 1, 0.5),
        ("search", None, 3, 0.75),
        ("organic", None, 1, 0.25),
    ],
    "monthly_unit_economics": [
        (APRIL, 2, 5.0, 20.0, 10.0, 1.0, 2.0),
        (OCTOBER, 1, 8.0, 4.0, 4.0, -0.5, 0.5),
    ],
    "monthly_channel_economics": [
        (APRIL, "search", 2, 5.0, 20.0, 10.0, 1.0, 2.0),
        (OCTOBER, "search", 1, 8.0, 4.0, 4.0, -0.5, 0.5),
    ],
    "roi_matrix": expected_roi_rows(10),
    "roi_matrix_long": expected_roi_rows(32),
    "channel_overlap": [
        ("search", 5, 3, "both"),
        ("radio", 0, 1, "costs_only"),
        *[(channel, 1, 0, "visits_only") for channel in ("social", "organic", None)],
    ],
}
