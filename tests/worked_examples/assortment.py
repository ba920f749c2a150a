"""Retail example with a main-period revenue of 1000 and five items that fall on class and month boundaries."""

from datetime import date

from tests.helpers import make_invoice_line as line
from tests.worked_examples import ExpectedResult

STEADY = "10001"
SOLD_OUT = "10002"
NEW = "10003"
WEAK = "10004"
FADED = "10005"

MAIN_PERIOD_LINES = [
    *[line(100, STEADY, 40, "2010-12-09 23:59")] * 2,
    line(101, STEADY, 40, "2011-01-15", customer=4),
    *[
        line(100 + month, STEADY, 40 if month < 6 else 60, f"2011-{month:02}-15")
        for month in range(2, 12)
    ],
    line(200, SOLD_OUT, 200, "2011-05-31 23:59", customer=2),
    *[line(300, NEW, 150, "2011-06-01", customer=None)] * 3,
    line(400, WEAK, 20, "2011-03-01", customer=3),
    line(401, WEAK, 10, "2011-07-31", customer=4),
    line(500, FADED, 20, "2011-02-28", customer=3),
]
PREVIOUS_PERIOD_LINES = [
    line(1, FADED, 400, "2010-03-01"),
    line(2, SOLD_OUT, 20, "2010-05-31 23:59"),
    line(3, SOLD_OUT, 50, "2010-06-01"),
    line(4, STEADY, 10, "2010-01-15"),
    line(5, STEADY, 10, "2010-07-15"),
    line(6, "10006", 10, "2010-05-31"),
    # Not yet cancelled at the backtest cutoff, so that year's revenue is 512 instead of 500.
    line(7, "10007", 12, "2010-02-01"),
    line("C8", "10007", -12, "2010-12-01"),
]
HOLDOUT_PERIOD_LINES = [
    line(900, STEADY, 30, "2011-12-01"),
    line(901, WEAK, 10, "2011-12-02"),
    line(902, "10009", 10, "2011-12-02"),
    line(903, FADED, 5, "2011-12-03"),
    line("C904", FADED, -5, "2011-12-04"),
]

TABLES = {
    "invoice_lines": MAIN_PERIOD_LINES + PREVIOUS_PERIOD_LINES + HOLDOUT_PERIOD_LINES
}

UNCHANGED = (1, 20.0, 3.0, 1, 1)

EXPECTED = {
    "delisting_backtest": [
        ("delist", 1, 20.0, 2000 / 512, 100.0, 60.0, 1, 0, 0, 0),
        ("check_status", 2, 40.0, 2200 / 512, 0.0, 0.0, 0, 0, 0, 2),
        ("both_lists", 3, 60.0, 4200 / 512, 100 / 3, 60.0, 1, 0, 0, 2),
    ],
    "threshold_sweep": [
        *[
            ("rarity", thresholds, *UNCHANGED)
            for thresholds in ("6/5", "12/10", "24/15", "36/25", "12/none")
        ],
        *[
            ("stopped_by", month, *UNCHANGED)
            for month in ("2011-02", "2011-03", "2011-05")
        ],
        *[("stopped_by", month, 0, 0.0, 0.0, 0, 2) for month in ("2011-07", "2011-08")],
        *[
            ("seasonal_corr", min_corr, *UNCHANGED)
            for min_corr in ("0.4", "0.5", "0.6", "0.7", "0.8")
        ],
        ("new_from", "2011-03", 0, 0.0, 0.0, 0, 1),
        *[("new_from", month, *UNCHANGED) for month in ("2011-06", "2011-09")],
        ("group", "CZ", 2, 40.0, 5.0, 1, 1),
    ],
    "lost_revenue": [(1, 1, 200.0, 50.0, 1.5, 300.0)],
    "former_hits": [
        (FADED, "A", 1, 400.0, 20.0, date(2011, 2, 1), False, 1, 400.0, 20.0)
    ],
    "customer_exposure": [
        (1, 0.05, 0, 0.0, 0.0, 0.0),
        (2, 0.2, 1, 50.0, 10.0, 5.0),
        (3, 0.5, 1, 40.0, 20.0, 4.0),
        (4, 1.0, 0, 0.0, 0.0, 0.0),
    ],
    "duplicate_sensitivity": [(1, 0.15, 2, 0, 2, 1, 0)],
    "holdout_validation": [
        ("keep", 1, 1, 100.0, 30.0, 60.0),
        ("delist", 1, 1, 100.0, 10.0, 20.0),
        *[
            (recommendation, 1, 0, 0.0, 0.0, 0.0)
            for recommendation in ("check_stock", "check_status", "watch_new")
        ],
    ],
    "abc_transitions": ExpectedResult(
        [
            *[
                ("C", "A", 1),
                ("B", "A", 1),
                ("not_sold", "B", 1),
                ("not_sold", "C", 1),
                ("A", "C", 1),
            ],
            *[
                ("A", "total", 1),
                ("B", "total", 1),
                ("C", "total", 1),
                ("not_sold", "total", 2),
            ],
            *[
                ("total", "A", 2),
                ("total", "B", 1),
                ("total", "C", 2),
                ("total", "total", 5),
            ],
        ],
        where="item_count > 0",
    ),
    "top_items": [
        *[(scope, 1, STEADY, "MUG", 600.0, 60.0) for scope in ("all", "A")],
        *[(scope, 2, SOLD_OUT, "MUG", 200.0, 20.0) for scope in ("all", "A")],
        *[
            (*scope_and_rank, NEW, "MUG", 150.0, 15.0)
            for scope_and_rank in (("all", 3), ("B", 1))
        ],
        *[
            (*scope_and_rank, WEAK, "MUG", 30.0, 3.0)
            for scope_and_rank in (("all", 4), ("C", 1))
        ],
        *[
            (*scope_and_rank, FADED, "MUG", 20.0, 2.0)
            for scope_and_rank in (("all", 5), ("C", 2))
        ],
    ],
    "top_z_items": [
        ("stopped", 1, SOLD_OUT, "MUG", 200.0, 20.0),
        ("stopped", 2, FADED, "MUG", 20.0, 2.0),
        ("new", 1, NEW, "MUG", 150.0, 15.0),
        ("unexplained", 1, WEAK, "MUG", 30.0, 3.0),
    ],
    "z_reasons": [
        ("new", 1, 25.0, 150.0, 15.0),
        ("stopped", 2, 50.0, 220.0, 22.0),
        ("unexplained", 1, 25.0, 30.0, 3.0),
    ],
    "class_summary": [
        ("abc", "A", 2, 40.0, 800.0, 80.0),
        ("abc", "B", 1, 20.0, 150.0, 15.0),
        ("abc", "C", 2, 40.0, 50.0, 5.0),
        ("xyz", "X", 1, 20.0, 600.0, 60.0),
        ("xyz", "Z", 4, 80.0, 400.0, 40.0),
    ],
    "abc_xyz_grid": [
        ("A", 1, 0, 1, 60.0, 0.0, 20.0),
        ("B", 0, 0, 1, 0.0, 0.0, 15.0),
        ("C", 0, 0, 2, 0.0, 0.0, 5.0),
    ],
    "monthly_sales_yoy": [
        (date(2010, 12, 1), 40.0, 1, 0.0, 0, None),
        (date(2011, 1, 1), 40.0, 1, 10.0, 1, 3.0),
        (date(2011, 2, 1), 60.0, 2, 0.0, 0, None),
        (date(2011, 3, 1), 60.0, 2, 400.0, 1, -0.85),
        (date(2011, 4, 1), 40.0, 1, 0.0, 0, None),
        (date(2011, 5, 1), 240.0, 2, 30.0, 2, 7.0),
        (date(2011, 6, 1), 210.0, 2, 50.0, 1, 3.2),
        (date(2011, 7, 1), 70.0, 2, 10.0, 1, 6.0),
        *[(date(2011, month, 1), 60.0, 1, 0.0, 0, None) for month in range(8, 12)],
    ],
    "returns_summary": [(1, 12, 12.0, 0.012)],
}
