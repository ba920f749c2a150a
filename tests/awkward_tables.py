"""Random low-cardinality input tables with frequent ties, duplicates, nulls and boundary values.

All data, including the malformed JSON and dates, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from tallyhouse.operators.experiments.events import STAGES
from tallyhouse.operators.marketplace.kpis import PURCHASE_STEPS


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return (
        _generate_listening_tables(rng)
        | _generate_shop_tables(rng)
        | _generate_onboarding_tables(rng)
        | _generate_subscription_tables(rng)
        | _generate_marketplace_tables(rng)
    )


def _draw(rng, count, **choices):
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def _generate_timestamps(start, days, hours=(0,)):
    start_ts = datetime.fromisoformat(start)
    return [
        start_ts + timedelta(days=day, hours=hour) for day in days for hour in hours
    ]


def _generate_listening_tables(rng):
    days = [
        "2024-09-01",
        "2024-09-02",
        "2024-09-10",
        "2024-09-11",
        "2024-10-05",
        "2024-12-12",
    ]
    auditions = _draw(
        rng,
        400,
        audition_id=[None, *range(25)],
        puid=[None, "", "u1", "u2", "U2", "u3"],
        msk_business_dt_str=[
            *days,
            *days,
            None,
            "2024-9-1",
            "2024-09-31",
            "2024-09-01 ",
            "2024-09-01\n",
        ],
        adult_content_flg=[None, True, False, False],
        kids_content_flg=[None, True, False],
        hours=[None, 0.5, float("nan"), float("inf")],
        hours_sessions_long=[
            None,
            0.0,
            2.05,
            2.05,
            1.0,
            float("nan"),
            float("inf"),
            1e9,
        ],
        main_content_id=[None, "", "t1", "t2", "t3", "unknown"],
        usage_geo_id_name=[None, "North", "north", "Юг"],
        usage_country_name=[None, "Utopia", "Erewhon"],
    )
    negative_hours_row = {
        "msk_business_dt_str": "2024-10-05",
        "hours_sessions_long": -900.0,
        "audition_id": 99,
    }
    auditions.append(
        negative_hours_row | {"adult_content_flg": True, "main_content_id": "t1"}
    )
    catalog = _draw(
        rng,
        20,
        main_content_id=[None, "", "t1", "t2", "t3"],
        main_content_type=[None, "Book", "Audiobook"],
        main_content_name=[None, 'A, "b"', " a\nb ", "\U0001f600", "￮"],
        main_content_duration_hours=[None, 1.5, float("nan")],
    )
    return {"auditions": auditions, "content_catalog": catalog}


def _generate_shop_tables(rng):
    timestamps = [
        datetime(2009 + month // 12, month % 12 + 1, 1) for month in range(10, 37)
    ]
    timestamps += _generate_timestamps(
        "2010-12-09", [0, 1], [0, 23]
    ) + _generate_timestamps("2011-11-30", [0], [23])
    timestamps.sort()
    lines = []
    for product_index in range(45):
        code = f"{10000 + product_index // 2}{'A' * (product_index % 2)}"
        start_index = rng.choice([0, 0, 0, 14, 23, 26])
        active_timestamps = timestamps[
            start_index : rng.choice([start_index + 2, start_index + 22, None, None])
        ]
        for timestamp in rng.choices(
            active_timestamps, k=150 if product_index < 4 else rng.choice([2, 8, 25])
        ):
            invoice_prefix = rng.choice(["", "", "", "", "C", "C", "A"])
            quantity = rng.choice([1, 1, 2, 2, 6, 0, -1])
            lines.append(
                {
                    "invoice": f"{invoice_prefix}{900000 + timestamps.index(timestamp) + rng.choice([0, 0, 1, 50])}",
                    "stock_code": rng.choice(
                        [code] * 9 + [code.lower(), f"{code} ", "M", "m", "gift_1"]
                    ),
                    "description": rng.choice(
                        [None, "MUG", "MUG ", "\tmug", 'A, "B"', " "]
                    ),
                    "quantity": -quantity if invoice_prefix == "C" else quantity,
                    "invoice_date": timestamp,
                    "price": rng.choice(
                        [9.9 if product_index < 4 else 0.1] * 8 + [0.0, -1.0]
                    ),
                    "customer_id": rng.choice([None, 1, 1, 2, 3, product_index + 10]),
                    "country": rng.choice([None, "Utopia"]),
                }
            )
    excluded_line = {
        "invoice": "900001",
        "stock_code": "20417",
        "quantity": 5,
        "price": 2.0,
    }
    lines += [
        excluded_line | {"invoice_date": timestamps[20]},
        *_generate_co_purchases(),
    ]
    return {"invoice_lines": lines + rng.sample(lines, len(lines) // 5)}


def _generate_co_purchases():
    """Yield invoice lines pairing a best seller with cheap items: one rare, one less rare, one discontinued."""
    january = datetime(2011, 1, 5)
    july = datetime(2011, 7, 5)
    timestamps_by_code = {
        "30001": [january] * 5 + [july],
        "30002": [january] * 13 + [july],
        "30003": [january] * 40,
    }
    for code, timestamps in timestamps_by_code.items():
        for customer_id, timestamp in enumerate(timestamps):
            order = {
                "invoice": f"{code}{customer_id}",
                "invoice_date": timestamp,
                "customer_id": customer_id,
                "quantity": 1,
            }
            yield order | {"stock_code": code, "price": 0.01}
            yield order | {"stock_code": "30000", "price": 30.0}


def _generate_onboarding_tables(rng):
    events = []
    for user_id in range(120):
        first_ts = rng.choice(
            _generate_timestamps("2025-06-02", [0, 1, 2, 4, 5, 6, 7, 9, 10], [0, 23])
        )
        arm = rng.choice([None, "control", "test"])
        for row in _draw(
            rng,
            10,
            country_code=[None, "BR", "MX"],
            platform=[None, "web", "mobile"],
            first_ts=[first_ts] * 80 + [first_ts + timedelta(days=1)],
            event_ts=[
                first_ts + timedelta(hours=hours) for hours in (-30, 0, 0, 1, 167, 168)
            ],
            event_name=[*STAGES, "Registration"],
            amount=[None, 0.0, 0.1, 20.0, 55.55, -5.0],
            risk_level=[None, "low", "medium", "high", "other"],
            ab_group=[arm] * 60 + [None, "control", "test", "Test"],
        ):
            events.append(
                row | {"user_id": f"u{user_id}", "first_dt": row["first_ts"].date()}
            )
    return {"product_events": events}


def _generate_subscription_tables(rng):
    start_times = _generate_timestamps(
        "2024-04-06", [0, 1, 2, 56, 154, 205, 208, 209], [0, 23]
    )
    offsets = [
        timedelta(hours=hours) for hours in (0, 0, 2, 335, 336, 671, 672, 1703, 1704)
    ]
    visits, orders = [], []
    for user_id in range(120):
        timestamps = [
            start + offset for start in [rng.choice(start_times)] for offset in offsets
        ]
        channels = (
            [None, "search", "Search", "video", "organic"] if user_id % 9 else [None]
        )
        visits += _draw(
            rng, 1, user_id=[user_id], channel=channels, session_start=timestamps[:1]
        )
        visits += _draw(
            rng,
            user_id % 4,
            user_id=[user_id],
            channel=channels,
            session_start=timestamps,
        )
        orders += _draw(
            rng,
            user_id % 3,
            user_id=[user_id] * 9 + [-1],
            event_dt=[
                *timestamps,
                timestamps[0] - timedelta(hours=1),
                timestamps[0] - timedelta(days=9),
            ],
            revenue=[None, 0.0, 0.1, 3.3, -3.3],
        )
    costs = _draw(
        rng,
        25,
        dt=[start.date() for start in start_times] + [date(2024, 4, 9)],
        channel=["search", "video", "radio"],
        costs=[None, 0.0, 0.1, 3.3],
    )
    return {
        "app_visits": visits + visits[:20],
        "app_orders": orders + orders[:9],
        "ad_costs": costs,
    }


def _generate_marketplace_tables(rng):
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        '{"channel": "cut',
        '{"page": "a"} tail',
        "{'page': 'a'}",
    ]
    profiles = _draw(
        rng,
        30,
        channel=["short_video", "short_video", "short_video", "search", None],
        device=["phone", "", None],
        region=["Юг", 'a"b'],
        segment=["only"],
        nested=[{"channel": "inner"}],
    )
    users = _draw(
        rng,
        100,
        registration_date=[
            "2024-01-31",
            "01.02.2024",
            "2024/04/10",
            "2024-04-11",
            "2024-06-01",
        ]
        * 3
        + [None, "", "2024-02-30", "1.2.2024", "2024/01-31"],
        user_params=[*map(json.dumps, profiles), *invalid_payloads],
        bonus_group=[None, "control", "test", "control", "test"],
    )
    user_ids = [None, -1, *range(60)]
    product_ids = [None, "p1", "p2", "p3", "P1"]
    timestamps = _generate_timestamps(
        "2024-01-30", [0, 1, 2, 21, 22, 23, 71, 92], [0]
    ) + _generate_timestamps("2024-02-21", [0], [23])
    view_params = _draw(
        rng,
        20,
        page=["home", None],
        product_id=product_ids,
        banner=[{"product_id": "p2"}],
    )
    events = _draw(
        rng,
        300,
        user_id=user_ids,
        event_ts=timestamps,
        event_type=[None, *PURCHASE_STEPS],
        event_params=[*map(json.dumps, view_params), *invalid_payloads],
    )
    events = [row | {"event_id": event_id} for event_id, row in enumerate(events)]
    events.append({"event_id": -1, "event_ts": datetime(2024, 9, 1)})
    orders = _draw(
        rng,
        150,
        user_id=user_ids,
        product_id=product_ids,
        order_ts=timestamps,
        total_price=[None, 0.0, 0.1, 7.7],
    )
    return {
        "market_users": [
            row | {"user_id": user_id} for user_id, row in enumerate(users)
        ],
        "market_events": events + events[:30],
        "market_orders": [
            row | {"order_id": order_id} for order_id, row in enumerate(orders)
        ],
        "market_products": [
            ("p1", "One", "toys", 1.0),
            ("p2", None, None, None),
            ("p3", "", "food", 2.0),
        ],
        "market_costs": _draw(
            rng,
            10,
            cost_month=[date(2024, month, 1) for month in (1, 2, 3)],
            channel=["search", "short_video", "radio"],
            spend=[None, 0.0, 7.7],
        ),
    }
