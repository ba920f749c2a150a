"""Declared schemas of the input tables: column names and Spark types, in file order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

INPUT_SCHEMAS: dict[str, Schema] = {
    "content_catalog": {
        "main_content_id": "string",
        "main_content_type": "string",
        "main_content_name": "string",
        "main_content_duration_hours": "double",
        "published_topic_title_list": "string",
        "main_author_id": "string",
    },
    "auditions": {
        "usage_geo_id": "bigint",
        "audition_id": "bigint",
        "puid": "string",
        "usage_platform_ru": "string",
        "msk_business_dt_str": "string",
        "app_version": "string",
        "adult_content_flg": "boolean",
        "hours": "double",
        "hours_sessions_long": "double",
        "kids_content_flg": "boolean",
        "main_content_id": "string",
        "usage_geo_id_name": "string",
        "usage_country_name": "string",
    },
    "invoice_lines": {
        "invoice": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "bigint",
        "invoice_date": "timestamp_ntz",
        "price": "double",
        "customer_id": "bigint",
        "country": "string",
    },
    "product_events": {
        "user_id": "string",
        "country_code": "string",
        "platform": "string",
        "first_ts": "timestamp_ntz",
        "first_dt": "date",
        "event_ts": "timestamp_ntz",
        "event_name": "string",
        "amount": "double",
        "asset": "string",
        "risk_level": "string",
        "ab_group": "string",
    },
    "app_visits": {
        "user_id": "bigint",
        "channel": "string",
        "device": "string",
        "region": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
    },
    "app_orders": {
        "user_id": "bigint",
        "event_dt": "timestamp_ntz",
        "revenue": "double",
    },
    "ad_costs": {"dt": "date", "channel": "string", "costs": "double"},
    "market_users": {
        "user_id": "bigint",
        "registration_date": "string",
        "user_params": "string",
        "bonus_group": "string",
    },
    "market_events": {
        "event_id": "bigint",
        "user_id": "bigint",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
        "event_params": "string",
    },
    "market_orders": {
        "order_id": "bigint",
        "user_id": "bigint",
        "product_id": "string",
        "order_ts": "timestamp_ntz",
        "quantity": "int",
        "total_price": "double",
    },
    "market_products": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "list_price": "double",
    },
    "market_costs": {"cost_month": "date", "channel": "string", "spend": "double"},
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
