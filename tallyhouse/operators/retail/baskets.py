"""Market basket analysis of low-revenue (C) items bought together with best sellers (A).

A normal order yields at most `tile_size / 2` pairs per line. An order that would yield more than
`tile_size` squared pairs is "wide" and would skew the join. When all pairs are requested, it is split
into tiles processed by different tasks; when only stable pairs are requested, it is usually not
expanded at all. Results are exact either way.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import as_fraction, ratio
from tallyhouse.operators.core.components import connected_components
from tallyhouse.operators.core.frames import union_and_sum, union_by_name
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.ranking import top_n_per_group
from tallyhouse.operators.retail.classes import classify_abc
from tallyhouse.operators.retail.settings import ShopSettings
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import is_broadcastable, store

TILE_SIZE = 128

_PAIR_COLUMNS = ["c_item", "c_orders", "a_item", "a_orders"]


class Baskets:
    """The class A and class C items in each order of one period.

    `items` provides each item's `abc` class and `orders` count; items missing from it are ignored.
    """

    def __init__(self, sales: DataFrame, items: DataFrame, tile_size: int = TILE_SIZE):
        item_classes = items.filter(F.col("abc").isin("A", "C")).select(
            "stock_code", "abc", "orders"
        )
        lines = sales.select("invoice", "stock_code", "customer_id")
        classified = lookup_join(lines, item_classes, ["stock_code"], "inner")
        order_items = classified.groupBy("invoice", *item_classes.columns).agg(
            F.min("customer_id").alias("buyer")
        )
        self._tile = tile_size
        self._bought = store(order_items, "baskets")
        self._c_rows = self._side("C", "c_item", "c_orders")
        self._a_rows = self._side("A", "a_item", "a_orders").drop("buyer")

    def _side(self, abc_class: str, item_col: str, orders_col: str) -> DataFrame:
        df = self._bought.filter(F.col("abc") == abc_class).drop("abc")
        return df.withColumnsRenamed({"stock_code": item_col, "orders": orders_col})

    @cached_property
    def _sizes(self) -> DataFrame:
        return store(
            _count_items_per_order(self._c_rows, self._a_rows).filter(
                F.col("c_items") > 0
            ),
            "order-sizes",
        )

    def pairs(self) -> DataFrame:
        """Return every pair of C and A items that co-occur in an order, with buyer counts and confidence."""
        return _compute_pair_metrics(
            self._shared_orders(self._c_rows, self._wide_orders(self._sizes))
        )

    def stable_pairs(self, settings: ShopSettings) -> DataFrame:
        """Return the pairs that meet the support, confidence and buyer count thresholds."""
        min_support = _required_joint_orders(settings)
        wide_orders = self._wide_orders(self._sizes)
        if wide_orders is None:
            pair_counts = self._shared_orders(self._c_rows, None)
        else:
            pair_counts = self._shared_orders_of_candidates(wide_orders, min_support)
        pairs = _compute_pair_metrics(
            pair_counts.filter(F.col("a_orders") >= min_support)
        )
        return pairs.withColumn(
            "buyers", F.col("customers") + F.col("anonymous_orders")
        ).filter(
            (F.col("joint_orders") >= min_support)
            & (F.col("buyers") >= settings.min_joint_buyers)
        )

    def attachment(self) -> DataFrame:
        """Compute the count and share of C item purchases made in an order with any A item."""
        attached_count = sum_or_zero("c_items", where=F.col("a_items") > 0)
        return self._sizes.agg(
            sum_or_zero("c_items").alias("c_purchases"),
            attached_count.alias("with_a_item"),
            ratio(attached_count, F.sum("c_items")).alias("with_a_share"),
        )

    def _wide_orders(self, order_sizes: DataFrame) -> DataFrame | None:
        """Return the orders whose materialized sizes exceed the pair limit, or None if there are none."""
        wide_orders = order_sizes.filter(
            F.col("c_items") * F.col("a_items") > self._tile**2
        )
        return None if wide_orders.isEmpty() else store(wide_orders, "wide-orders")

    def _shared_orders(
        self, c_rows: DataFrame, wide_orders: DataFrame | None
    ) -> DataFrame:
        """Count the `shared` orders for each pair and buyer."""
        if wide_orders is None:
            joined = c_rows.join(self._a_rows, "invoice")
        else:
            c_tiled = self._tiled(c_rows, wide_orders, own="c", other="a")
            a_tiled = self._tiled(self._a_rows, wide_orders, own="a", other="c")
            joined = c_tiled.join(a_tiled, ["invoice", "c_tile", "a_tile"])
        return joined.groupBy(*_PAIR_COLUMNS, "buyer").agg(F.count("*").alias("shared"))

    def _tiled(
        self, df: DataFrame, wide_orders: DataFrame, own: str, other: str
    ) -> DataFrame:
        """Salt the join key: hash each item to one tile of its own side and replicate it across the other side's."""

        def num_tiles(side: str) -> Column:
            return F.coalesce(F.ceil(F.col(f"{side}_items") / self._tile), F.lit(1))

        salted = lookup_join(df, wide_orders, ["invoice"], "left").select(
            *df.columns,
            F.pmod(F.xxhash64(f"{own}_item"), num_tiles(own)).alias(f"{own}_tile"),
            F.explode(F.sequence(F.lit(0), num_tiles(other) - 1)).alias(
                f"{other}_tile"
            ),
        )
        # An explicit partition count stops AQE from coalescing tiles, which have small input but large join output.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return salted.repartition(num_partitions, "invoice", "c_tile", "a_tile").hint(
            "merge"
        )

    def _shared_orders_of_candidates(
        self, wide_orders: DataFrame, min_support: Column
    ) -> DataFrame:
        """Like `_shared_orders`, but counts are complete only for pairs that can reach `min_support`.

        If up to `min_support - 1` of an item's orders are deferred, each of its stable pairs still occurs
        in the remaining orders. Its widest orders, at most `tile_size` of them, are therefore only checked
        for the candidate pairs found in the rest.
        """
        wide_c_rows = lookup_join(
            self._c_rows, wide_orders.select("invoice", "a_items"), ["invoice"], "inner"
        )
        widest_orders = top_n_per_group(
            wide_c_rows, ["c_item"], [F.desc("a_items"), "invoice"], self._tile
        )
        deferred = widest_orders.filter(F.col("position") < min_support).select(
            "c_item", "invoice", "buyer"
        )
        deferred = store(deferred, "set-aside")
        remaining_c_rows = self._c_rows.join(
            deferred, ["c_item", "invoice"], "left_anti"
        )

        size_deltas = deferred.groupBy("invoice").agg((-F.count("*")).alias("c_items"))
        remaining_wide_orders = self._wide_orders(
            union_and_sum([wide_orders, size_deltas], ["invoice"])
        )

        partial_counts = store(
            self._shared_orders(remaining_c_rows, remaining_wide_orders),
            "shared-orders",
        )
        partial_support = partial_counts.groupBy(_PAIR_COLUMNS).agg(
            F.sum("shared").alias("so_far")
        )
        # Collect each item's deferred orders (at most `tile_size`) into one row, so skewed items can be salted.
        deferred_by_item = deferred.groupBy("c_item").agg(
            F.collect_list(F.struct("invoice", "buyer")).alias("aside")
        )
        candidates = lookup_join(
            partial_support, deferred_by_item, ["c_item"], "inner", probe=partial_counts
        )
        viable = candidates.filter(
            F.col("so_far") + F.size("aside") >= min_support
        ).select(*_PAIR_COLUMNS, F.inline("aside"))
        confirmed = viable.join(self._a_rows, ["invoice", "a_item"], "left_semi")
        deferred_counts = confirmed.select(
            *_PAIR_COLUMNS, "buyer", F.lit(1).alias("shared")
        )
        return union_and_sum(
            [partial_counts, deferred_counts], [*_PAIR_COLUMNS, "buyer"]
        )


def _compute_pair_metrics(pair_counts: DataFrame) -> DataFrame:
    pairs = pair_counts.groupBy(_PAIR_COLUMNS).agg(
        F.sum("shared").alias("joint_orders"),
        F.count("buyer").alias("customers"),
        sum_or_zero("shared", where=F.col("buyer").isNull()).alias("anonymous_orders"),
    )
    return pairs.withColumn("confidence", ratio("joint_orders", "c_orders"))


def _count_items_per_order(c_rows: DataFrame, a_rows: DataFrame) -> DataFrame:
    return (
        union_by_name([c_rows, a_rows])
        .groupBy("invoice")
        .agg(F.count("c_orders").alias("c_items"), F.count("a_orders").alias("a_items"))
    )


def _required_joint_orders(settings: ShopSettings) -> Column:
    """Return the minimum joint orders a C item needs to meet both the support and confidence thresholds."""
    min_confidence = as_fraction(settings.min_confidence)
    orders_for_confidence = F.ceil(
        F.col("c_orders") * min_confidence.numerator / min_confidence.denominator
    )
    return F.greatest(orders_for_confidence, F.lit(settings.min_joint_orders))


def build_basket_items(sales: DataFrame, settings: ShopSettings) -> DataFrame:
    """Build the minimal item table for `Baskets`, with each item's ABC class and distinct order count."""
    items = sales.groupBy("period", "stock_code").agg(
        F.sum("cents").alias("cents"), F.count_distinct("invoice").alias("orders")
    )
    return classify_abc(items, settings).select("stock_code", "abc", "orders", "cents")


def stable_pairs(
    sales: DataFrame,
    items: DataFrame,
    settings: ShopSettings,
    tile_size: int = TILE_SIZE,
    among: Column | None = None,
) -> DataFrame:
    """Find the stable pairs in one period's sales, for all C items or only those matching `among`.

    Items below the minimum support are pruned. When `among` is given, a large sales table is also
    filtered to the orders containing a selected item before any shuffle.
    """
    frequent_items = items.filter(F.col("orders") >= settings.min_joint_orders)
    if among is not None:
        frequent_items = frequent_items.filter((F.col("abc") == "A") | among)
        if not is_broadcastable(sales):
            lines = sales.select("invoice", "stock_code", "customer_id")
            sales = store(
                _filter_orders_containing(
                    lines, frequent_items.filter(F.col("abc") == "C")
                ),
                "wanted-orders",
            )
    return Baskets(sales, frequent_items, tile_size).stable_pairs(settings)


def _filter_orders_containing(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Return all lines of the orders that contain any of the given items."""
    matching_lines = lookup_join(
        sales, items.select("stock_code"), ["stock_code"], "left_semi"
    )
    return lookup_join(
        sales, matching_lines.select("invoice").distinct(), ["invoice"], "left_semi"
    )


def with_lift(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `lift`: the pair's confidence divided by the A item's share of all orders in the period."""
    total_orders = sales.agg(F.count_distinct("invoice")).scalar()
    return pairs.withColumn(
        "lift", ratio("confidence", ratio("a_orders", total_orders))
    )


def select_best_companions(pairs: DataFrame) -> DataFrame:
    """Select each C item's stable pair with the most joint orders, and therefore the highest confidence."""
    output_cols = ["a_item", "joint_orders", "buyers", "confidence", "lift"]
    best_pair = F.min_by(
        F.struct(*output_cols), F.struct(-F.col("joint_orders"), "a_item")
    )
    per_item = pairs.groupBy("c_item").agg(
        best_pair.alias("best"), F.count("*").alias("partners")
    )
    return per_item.select(
        "c_item", "best.*", F.col("partners").alias("stable_partners")
    )


def find_companion_groups(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Group items into connected components of stable pairs, with each group's size and revenue."""
    components = connected_components(pairs, "c_item", "a_item").toDF(
        "stock_code", "group_id"
    )
    members = components.join(items.select("stock_code", "abc", "cents"), "stock_code")
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_items"),
        from_cents(F.sum("cents")).alias("group_revenue"),
    )
    joined = lookup_join(members, group_totals, ["group_id"], "inner")
    return joined.select(
        "stock_code", "abc", "group_id", "group_items", "group_revenue"
    )
