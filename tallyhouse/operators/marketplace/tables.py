"""Parse and enrich the raw marketplace tables, which contain JSON fields and mixed date formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.dates import as_date, parse_mixed_format_date
from tallyhouse.functions.money import to_cents
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.json_fields import extract_json_fields
from tallyhouse.sources.workspace import is_broadcastable

USER_FIELDS = ("channel", "device", "region", "segment")
EVENT_FIELDS = ("page", "product_id")


def with_registration_date(users: DataFrame) -> DataFrame:
    """Replace the `registration_date` string with the parsed date `registered`, or null if it is invalid."""
    return users.withColumn(
        "registered", parse_mixed_format_date("registration_date")
    ).drop("registration_date")


def prepare_users(users: DataFrame) -> DataFrame:
    """Parse `registered` and the `USER_FIELDS`. Rows with malformed JSON or dates are kept, with nulls."""
    if is_broadcastable(users):
        # Spark would read the table in a single task, but parsing costs far more than reading.
        users = users.repartition(
            users.sparkSession.sparkContext.defaultParallelism, "user_id"
        )
    return with_registration_date(
        extract_json_fields(users, "user_params", USER_FIELDS)
    )


def order_aggs() -> list[Column]:
    """Return aggregate expressions for the order count and the total amount in `cents`."""
    return [
        F.count("*").alias("orders"),
        sum_or_zero(to_cents("total_price")).alias("cents"),
    ]


def with_order_totals(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `orders` and `cents` totals to every user. Orders with no matching user are dropped."""
    totals = orders.groupBy("user_id").agg(*order_aggs())
    return users.join(totals, "user_id", "left").fillna(0, ["orders", "cents"])


def with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `category` and `list_price`, which are null for unknown products."""
    product_lookup = products.select("product_id", "category", "list_price")
    return lookup_join(df, product_lookup, ["product_id"], "left")


def product_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Extract the `EVENT_FIELDS` from each event's JSON and join the product attributes."""
    return with_products(
        extract_json_fields(events, "event_params", EVENT_FIELDS), products
    )


def flatten_events(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate events and left join their product and user attributes."""
    profile_cols = ["registered", *USER_FIELDS]
    enriched_events = product_events(events.distinct(), products)
    profiles = prepare_users(users).select("user_id", *profile_cols)
    joined = lookup_join(enriched_events, profiles, ["user_id"], "left", probe=events)
    return joined.select(
        "event_id",
        "user_id",
        "event_ts",
        as_date("event_ts").alias("event_date"),
        "event_type",
        *EVENT_FIELDS,
        "category",
        "list_price",
        *profile_cols,
    )
