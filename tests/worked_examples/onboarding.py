"""Eight days of history, and an experiment whose test arm reaches ten users only on its last day."""

from datetime import date
from math import erfc, sqrt

from tests.helpers import make_product_event as event
from tests.worked_examples import ExpectedResult


def make_historical_event(user_id, event_name, day, **kwargs):
    return event(
        user_id, event_name, f"2025-04-0{day}", None, f"2025-04-0{day}", **kwargs
    )


TABLES = {
    "product_events": [
        *[make_historical_event(day, "install / open_web", day) for day in range(1, 9)],
        make_historical_event(9, "registration", 8),
        make_historical_event(1, "first_deposit", 1, amount=30.0),
        make_historical_event(1, "second_deposit", 1, amount=15.0),
        make_historical_event(2, "first_deposit", 2),
        *[
            make_historical_event(1, "asset_purchase", 1, risk_level=risk)
            for risk in ("low", "high")
        ],
        make_historical_event(2, "asset_purchase", 2, risk_level="low"),
        *[
            event(
                f"c{user_index}", "asset_purchase", arm="control", risk_level="medium"
            )
            for user_index in range(10)
        ],
        *[
            event(f"t{user_index}", "asset_purchase", risk_level="medium")
            for user_index in range(9)
        ],
        *[
            event(f"t{user_index}", "second_deposit", amount=10.0)
            for user_index in range(4)
        ],
        event("t9", "second_deposit", "2025-06-03", first="2025-06-04", amount=10.0),
        event(
            "t9",
            "asset_purchase",
            "2025-06-04",
            first="2025-06-04",
            risk_level="medium",
        ),
    ]
}

Z = 0.5 / sqrt(0.25 * 0.75 * 0.2)
# Two-sided p-value for t = 3 under Student's t-distribution with 9 degrees of freedom.
WELCH_P_VALUE = 0.01495636391

EXPECTED = {
    "experiment_daily_trend": [
        (date(2025, 6, 2), 10, 9, 0.0, 40 / 9, None),
        (date(2025, 6, 3), 10, 9, 0.0, 50 / 9, None),
        (date(2025, 6, 4), 10, 10, 0.0, 5.0, WELCH_P_VALUE),
    ],
    "first_risk_conversion": [
        ("low", 1, 0, 0, 0.0, *[None] * 5, False),
        ("high", 1, 0, 0, 1.0, *[None] * 5, False),
        ("medium", 0, 10, 10, None, 0.0, 0.5, 0.5, Z, erfc(Z / sqrt(2)) / 2, True),
    ],
    "history_deposits": [(9, 2, 45.0, 5.0, 22.5)],
    "new_user_trend": ExpectedResult(
        [
            ("all", "all", date(2025, 4, 1), 1, None, 4 / 3),
            *[
                ("all", "all", date(2025, 4, day), 1, None, 8 / 9)
                for day in (2, 3, 6, 7)
            ],
            ("all", "all", date(2025, 4, 4), 1, 1.0, 8 / 9),
            ("all", "all", date(2025, 4, 5), 1, 8 / 7, 8 / 9),
            ("all", "all", date(2025, 4, 8), 2, None, 4 / 3),
            ("country", "BR", date(2025, 4, 8), 1, None, 1.0),
            ("platform", "web", date(2025, 4, 8), 1, None, 1.0),
        ],
        where="dimension = 'all' OR first_dt = '2025-04-08'",
    ),
}
