"""Five registered users, of whom the two from the ads channel place orders, and one unregistered visitor."""

from datetime import date
from math import atan, erfc, pi, sqrt

from tests.worked_examples import ExpectedResult

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
ADS = '{"channel": "ads"}'
DIRECT = '{"channel": "direct"}'

TABLES = {
    "market_users": [
        (1, "2024-01-01", ADS),
        (2, "02.01.2024", ADS),
        (3, "2024/01/03", DIRECT),
        (4, "2024-01-31", DIRECT),
        (5, "2024-01-05", ADS[:-1]),
    ],
    "market_orders": [
        (1, 1, "p1", "2024-01-10", 1, 10.0),
        (2, 2, "unknown", "2024-01-10", 1, 30.0),
        (3, 9, "p1", "2024-02-01", 1, 5.0),
        (4, None, "p1", "2024-02-01", 1, None),
    ],
    "market_events": [
        *[(1, 1, "2024-01-10", "page_view")] * 2,
        (2, 3, "2024-01-11", "page_view"),
        (3, None, "2024-01-12", "product_view"),
        (4, 1, "2024-01-10", "add_to_cart"),
        (5, 9, "2024-01-31 23:59", "add_to_cart"),
    ],
    "market_products": [("p1", "Kite", "toys", 10.0)],
    "market_costs": [
        ("2024-01-01", "ads", 40.0),
        ("2024-01-01", "ads", 40.0),
        ("2024-01-01", "radio", 20.0),
    ],
}

# Two-sided p-values for z = 2 (standard normal) and t = 2 (Student's t with one degree of freedom).
RATE_P = erfc(2 / sqrt(2))
MEAN_P = 1 - 2 * atan(2) / pi

EXPECTED = {
    "market_monthly_kpis": [
        (JANUARY, 4, 4 / 3, 1 / 3, 5, 2, 2, 40.0, 0.5, 20.0, 10.0, 20.0),
        (FEBRUARY, 1, 1.0, 1.0, 0, 2, 1, 5.0, 1.0, 2.5, 5.0, 5.0),
    ],
    "market_segment_kpis": [
        ("all", "all", 5, 2, 2, 40.0, 0.4, 20.0, 8.0, 20.0),
        ("channel", "ads", 2, 2, 2, 40.0, 1.0, 20.0, 20.0, 20.0),
        ("channel", "direct", 2, 0, 0, 0.0, 0.0, None, 0.0, None),
        ("category", "toys", 5, 1, 1, 10.0, 0.2, 10.0, 2.0, 10.0),
    ],
    "market_channel_mix": [
        (JANUARY, "ads", 2, 0.5, 80.0, 0.8, 40.0, 0.5),
        (JANUARY, "direct", 2, 0.5, 0.0, 0.0, 0.0, None),
        (JANUARY, "radio", 0, 0.0, 20.0, 0.2, 0.0, 0.0),
    ],
    "market_purchase_funnel": ExpectedResult(
        [
            (None, 1, "page_view", 2, 100.0, None),
            (None, 2, "product_view", 0, 0.0, 0.0),
            (None, 3, "add_to_cart", 2, 100.0, 0.0),
            (None, 4, "checkout_start", 0, 0.0, 0.0),
            (None, 5, "checkout_complete", 0, 0.0, 0.0),
            ("ads", 1, "page_view", 1, 100.0, None),
            ("ads", 3, "add_to_cart", 1, 100.0, 0.0),
            ("direct", 1, "page_view", 1, 100.0, None),
        ],
        where="channel IS NULL OR users > 0",
    ),
    "market_segment_tests": [
        ("channel", "ads", 2, 2, 1.0, 0.0, RATE_P, 20.0, 0.0, MEAN_P),
        ("channel", "direct", 2, 2, 0.0, 1.0, RATE_P, 0.0, 20.0, MEAN_P),
    ],
}
