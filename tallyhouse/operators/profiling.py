"""Generic data profiling: nulls, duplicates, time coverage, frequencies and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnLike,
    as_column,
    explode_records,
    quoted,
    sum_or_zero,
)
from tallyhouse.functions.dates import as_date, month_start
from tallyhouse.functions.money import CENTS_PER_UNIT, from_cents
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.core.frames import (
    union_and_sum,
    create_literal_df,
    union_by_name,
    union_with_labels,
)
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.quantiles import (
    percentile_of_ranked,
    rank_distinct_values,
)
from tallyhouse.operators.core.ranking import with_running_totals
from tallyhouse.sources.workspace import store

SUMMARY_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99, "p999": 0.999}

_FLOAT_TYPES = ("float", "double")
_KIND_BY_TYPE = {
    "bigint": "integer",
    "double": "number",
    "timestamp_ntz": "timestamp",
    "string": "text",
}


def _non_missing_flags(df: DataFrame) -> list[Column]:
    """Return a non-missing flag for each column. NaN counts as missing; blank strings do not."""
    values = [
        F.nanvl(quoted(name), F.lit(None)) if dtype in _FLOAT_TYPES else quoted(name)
        for name, dtype in df.dtypes
    ]
    return [value.isNotNull() for value in values]


def digest(df: DataFrame, time_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate by day, `group_cols` and null pattern (`filled`), so several profiles can share one scan.

    Each group has its `row_count`, number of `duplicates`, `first_ts` and `last_ts`.
    """
    ts = F.col(time_col).cast("timestamp_ntz")
    grouped = count_row_occurrences(df).groupBy(
        as_date(ts), F.array(*_non_missing_flags(df)).alias("filled"), *group_cols
    )
    stats = grouped.agg(
        *duplicate_aggs(), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )
    return stats.select(
        "filled", *group_cols, "row_count", "duplicates", "first_ts", "last_ts"
    )


def profile_nulls(df: DataFrame, digest_df: DataFrame | None = None) -> DataFrame:
    """Report each column's data type and missing values, from one scan of `df` or its precomputed `digest`."""
    if digest_df is None:
        source, weight, flags = df, F.lit(1), _non_missing_flags(df)
    else:
        source, weight = digest_df, F.col("row_count")
        flags = [F.col("filled")[index] for index in range(len(df.columns))]
    non_missing_counts = F.array(*[sum_or_zero(weight, where=flag) for flag in flags])
    counts = source.agg(
        sum_or_zero(weight).alias("row_count"), non_missing_counts.alias("filled")
    )
    column_counts = counts.select(
        "row_count", F.posexplode("filled").alias("index", "filled_count")
    )
    null_count = F.col("row_count") - F.col("filled_count")
    return column_counts.select(
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("position"),
        F.get(F.lit([dtype for _, dtype in df.dtypes]), "index").alias("data_type"),
        "row_count",
        null_count.alias("null_count"),
        ratio(null_count, "row_count").alias("null_share"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's type category, non-null count and exact distinct count in one scan."""
    renamed = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    # Unpivot into one value column per data type, leaving the others null, to avoid casting to string.
    value_cols = {dtype: f"slot_{index}" for index, (_, dtype) in enumerate(df.dtypes)}
    unpivot_expr = explode_records(
        {
            "index": index,
            "is_filled": F.isnotnull(name),
            **dict.fromkeys(value_cols.values()),
        }
        | {value_cols[dtype]: F.col(name)}
        for index, (name, dtype) in enumerate(renamed.dtypes)
    )
    counts = (
        count_row_occurrences(renamed.select(unpivot_expr))
        .groupBy("index")
        .agg(
            F.sum("copies").alias("row_count"),
            sum_or_zero("copies", where="is_filled").alias("filled_count"),
            F.count_if("is_filled").alias("distinct_count"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            {
                "index": index,
                "column_name": name,
                "kind": _KIND_BY_TYPE.get(dtype, dtype),
            }
            for index, (name, dtype) in enumerate(df.dtypes)
        ],
    )
    return column_metadata.join(counts, "index", "left").drop("index").fillna(0)


def count_null_patterns(
    df: DataFrame, missing: Mapping[str, str], shares: Mapping[str, Column]
) -> DataFrame:
    """Count rows per combination of null columns, with the share of those rows that meets each condition."""
    null_flags = [
        F.col(column).isNull().alias(name) for name, column in missing.items()
    ]
    patterns = df.groupBy(null_flags).agg(
        F.count("*").alias("row_count"),
        *[
            ratio(F.count_if(condition), F.count("*")).alias(name)
            for name, condition in shares.items()
        ],
    )
    row_share = ratio("row_count", F.sum("row_count").over(Window.partitionBy()))
    return patterns.select(*missing, "row_count", row_share.alias("row_share"), *shares)


def period_coverage(timestamps: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the time range, row count and active days of single-column DataFrames, per month and overall."""
    ts = F.col("moment").cast("timestamp_ntz")
    span_cols = [ts.alias("first_ts"), ts.alias("last_ts"), F.lit(1).alias("row_count")]
    return compute_coverage_from_spans(
        {table: df.toDF("moment").select(span_cols) for table, df in timestamps.items()}
    )


def compute_coverage_from_spans(spans: Mapping[str, DataFrame]) -> DataFrame:
    """Like `period_coverage`, but from row counts per intraday span. Empty tables still get an overall row."""
    span_aggs = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    span_aggs.append(sum_or_zero("row_count").alias("row_count"))
    daily = (
        union_with_labels(spans, "table_name")
        .groupBy("table_name", as_date("first_ts").alias("day"))
        .agg(*span_aggs)
    )
    month_and_overall = F.explode(F.array(month_start("day"), F.lit(None)))
    periods = daily.filter(F.col("first_ts").isNotNull()).withColumn(
        "period_month", month_and_overall
    )
    table_spine = create_literal_df(
        daily.sparkSession, [{"table_name": table} for table in spans]
    )
    by_period = union_by_name([periods, table_spine]).groupBy(
        "table_name", "period_month"
    )
    return by_period.agg(*span_aggs, F.count("day").alias("active_days"))


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`. Nulls compare as equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))


def duplicate_aggs() -> list[Column]:
    """Return aggregates over `count_row_occurrences`: total rows, and duplicates beyond the first occurrence."""
    return [
        sum_or_zero("copies").alias("row_count"),
        sum_or_zero(F.col("copies") - 1).alias("duplicates"),
    ]


def count_duplicates_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total and duplicate rows in each named table."""
    totals = {
        name: count_row_occurrences(df).agg(*duplicate_aggs())
        for name, df in tables.items()
    }
    return union_with_labels(totals, "table_name")


def value_counts(fields: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values of single-column DataFrames, including null, and rank them by descending frequency."""
    values = union_with_labels(
        {name: df.toDF("field_value") for name, df in fields.items()}, "field"
    )
    counts = values.groupBy("field", "field_value").agg(F.count("*").alias("row_count"))
    ranked = with_running_totals(
        counts, [F.desc("row_count"), F.asc_nulls_last("field_value")], ["field"]
    )
    return ranked.select("field", "position", "field_value", "row_count")


def describe_numbers(
    measures: Mapping[str, DataFrame],
    percentiles: Mapping[str, float] = SUMMARY_PERCENTILES,
) -> DataFrame:
    """Compute summary statistics and exact percentiles of single-column DataFrames from their value counts."""
    numeric_dfs = {
        name: df.toDF("value").select(F.col("value").cast("double"))
        for name, df in measures.items()
    }
    ranked = rank_distinct_values(
        union_with_labels(numeric_dfs, "measure"), "value", ["measure"]
    )
    value, frequency = F.col("value"), F.col("copies")
    means = ranked.groupBy("measure").agg(
        (F.sum(value * frequency) / F.sum(frequency)).alias("centre")
    )
    with_means = ranked.join(F.broadcast(means), "measure")
    measure_spine = create_literal_df(
        ranked.sparkSession, [{"measure": name} for name in measures]
    )
    sum_squared_deviations = F.sum(F.pow(value - F.col("centre"), 2) * frequency)
    return (
        union_by_name([with_means, measure_spine])
        .groupBy("measure")
        .agg(
            sum_or_zero(frequency).alias("value_count"),
            F.sum(value * frequency).alias("total"),
            F.max("centre").alias("mean"),
            F.sqrt(ratio(sum_squared_deviations, F.sum(frequency) - 1)).alias(
                "std_dev"
            ),
            F.min(value).alias("minimum"),
            *[
                percentile_of_ranked("value", q).alias(name)
                for name, q in percentiles.items()
            ],
            F.max(value).alias("maximum"),
        )
    )


def compute_histogram(
    df: DataFrame, value: ColumnLike, bins: int, count_col: str, margin: float = 0.5
) -> DataFrame:
    """Count rows in equal-width bins, including empty bins. Only the last bin includes its upper edge.

    If all values are equal, the range is padded by `margin` on each side. Integer values with an integer
    margin are binned without rounding error.
    """
    counts = df.groupBy(as_column(value).alias("value")).agg(
        F.count("*").alias(count_col)
    )
    counts = store(counts.dropna(), "histogram-values")
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, margin).otherwise(0)
    value_range = counts.agg(
        (min_value - padding).alias("low"),
        (max_value - min_value + 2 * padding).alias("width"),
    )
    is_integral = dict(value_range.dtypes)["width"] in ("int", "bigint")
    value_range = value_range.dropna().select(F.struct("low", "width").alias("span"))

    lower_bound = F.col("span.low")
    width = F.col("span.width")
    bin_number = F.col("bin")
    scaled = (F.col("value") - lower_bound) * bins
    bin_index = (
        F.call_function("div", scaled, width)
        if is_integral
        else F.floor(scaled / width)
    )
    binned = counts.withColumn("span", value_range.scalar()).select(
        "span", F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin"), count_col
    )
    bin_spine = value_range.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    bin_counts = union_and_sum([binned, bin_spine], ["span", "bin"]).fillna(0)
    return bin_counts.select(
        "bin",
        (lower_bound + width * (bin_number - 1) / bins).alias("lower_edge"),
        (lower_bound + width * bin_number / bins).alias("upper_edge"),
        count_col,
    )


def compute_money_histogram(
    df: DataFrame, cents: ColumnLike, bins: int, count_col: str
) -> DataFrame:
    """Run `compute_histogram` on amounts in cents and convert the bin edges to currency units."""
    histogram = compute_histogram(
        df, cents, bins, count_col, margin=CENTS_PER_UNIT // 2
    )
    return histogram.withColumns(
        {edge: from_cents(edge) for edge in ("lower_edge", "upper_edge")}
    )


def compute_domain_overlap(
    first: DataFrame, second: DataFrame, column: str, weight_col: str | None = None
) -> DataFrame:
    """Count each value of a column, including null, in two tables as `first_rows` and `second_rows`.

    For pre-aggregated input, `weight_col` names the column holding the row count of each record.
    """
    counts = [
        df.groupBy(column).agg(
            (F.sum(weight_col) if weight_col else F.count("*")).alias(name)
        )
        for df, name in ((first, "first_rows"), (second, "second_rows"))
    ]
    return union_and_sum(counts, [column]).fillna(0, ["first_rows", "second_rows"])


def compute_join_loss(
    facts: DataFrame, dimension: DataFrame, join_key: str, user_col: str
) -> DataFrame:
    """Measure the row loss, user loss and fan-out of an inner join without running that join."""
    key_counts = dimension.groupBy(join_key).agg(F.count("*").alias("matches"))
    per_user = (
        lookup_join(facts.select(join_key, user_col), key_counts, [join_key], "left")
        .groupBy(user_col)
        .agg(
            F.count("*").alias("before"),
            F.count_if(F.col("matches").isNull()).alias("lost"),
            sum_or_zero("matches").alias("after"),
        )
    )
    user_count = F.count(user_col)
    users_lost = F.count_if(F.col(user_col).isNotNull() & (F.col("after") == 0))
    return per_user.agg(
        sum_or_zero("before").alias("rows_before"),
        sum_or_zero("lost").alias("rows_lost"),
        sum_or_zero("after").alias("rows_after"),
        user_count.alias("users_before"),
        (user_count - users_lost).alias("users_after"),
        users_lost.alias("users_lost"),
        ratio(F.sum("lost"), F.sum("before")).alias("row_loss_share"),
        ratio(users_lost, user_count).alias("user_loss_share"),
    )
