"""Two users per arm with orders on window boundaries, and one user who registered a day after the cutoff."""

from math import pi, tan

VIDEO_CHANNEL_PARAMS = '{"channel": "short_video"}'

TABLES = {
    "market_users": [
        *[
            (user_id, "2024-01-01", VIDEO_CHANNEL_PARAMS, arm)
            for user_id, arm in enumerate(["control", "control", "test", "test"])
        ],
        (4, "2024-01-02", VIDEO_CHANNEL_PARAMS, "test"),
    ],
    "market_orders": [
        (1, 2, "p1", "2024-01-21 23:59", 1, 10.0),
        (2, 3, "p1", "2024-01-22", 1, 10.0),
        (3, 2, "p1", "2024-03-01", 1, 8.0),
        (4, 0, "p1", "2024-03-30", 1, None),
        (5, 1, "p1", "2024-03-31", 1, 99.0),
    ],
}

# 97.5% quantile of Student's t-distribution with one degree of freedom.
T = tan(0.475 * pi)

EXPECTED = {
    "market_bonus_break_even": [
        (21, 2, 2, 0, 1, 5.0, 5 - 5 * T, 5 + 5 * T, 1, 10.0),
        (60, 2, 2, 0, 2, 10.0, None, None, 1, 20.0),
        (90, 2, 2, 1, 2, 14.0, 14 - 4 * T, 14 + 4 * T, 1, 28.0),
    ]
}
