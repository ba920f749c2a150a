"""Daily marts, updated incrementally as listening log files arrive."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.listening import gate
from tallyhouse.operators.listening.marts import build_marts
from tallyhouse.operators.listening.sessions import parse_business_date
from tallyhouse.plans.listening.mart_store import MartStore
from tallyhouse.plans.listening.raw_layer import CATALOG, LOG, RawLayer
from tallyhouse.sources.dated_table import (
    BUSINESS_DATE_COLUMN,
    create_dates_df,
    collect_distinct_dates,
    filter_by_dates,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import scope, materialize_all
from tallyhouse.streaming import arrivals
from tallyhouse.streaming.tables import BatchTable

log = logging.getLogger(__name__)


def update_marts(
    spark: SparkSession, inbox: str, catalog_path: str, state_dir: str
) -> DataFrame:
    """Rebuild the mart partitions for dates with new rows, and return the contents of the serving layer.

    Distinct listener counts are not additive across batches, so each affected date is fully recomputed.
    If it now fails the quality gate, its previously published version is removed too. Batches only ingest
    rows and record their dates. Each date is then rebuilt once, regardless of backlog size; after a crash,
    the next run completes any pending rebuilds.
    """
    raw_log_table = RawLayer(spark, f"{state_dir}/raw").log
    catalog_df = read_table(spark, {CATALOG: catalog_path}, CATALOG)
    serving_store = MartStore(spark, f"{state_dir}/serving", serving=True)
    affected_dates_table = BatchTable(
        spark, f"{state_dir}/touched", {BUSINESS_DATE_COLUMN: "date"}
    )
    rebuilt_dates_table = BatchTable(
        spark, f"{state_dir}/rebuilt", {BUSINESS_DATE_COLUMN: "date"}
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates_table.write(
            create_dates_df(spark, raw_log_table.add_delivery(batch_df, batch_id)),
            batch_id,
        )

    arrivals.process_available_batches(
        parse_business_date(arrivals.read_file_stream(spark, inbox, LOG)),
        ingest_batch,
        state_dir,
    )
    last_rebuilt_id = max(rebuilt_dates_table.batches(), default=-1)
    if pending_ids := [
        batch_id
        for batch_id in affected_dates_table.batches()
        if batch_id > last_rebuilt_id
    ]:
        dates = collect_distinct_dates(affected_dates_table.read(pending_ids))
        _rebuild_marts(raw_log_table.read(dates), catalog_df, serving_store, dates)
        rebuilt_dates_table.write(create_dates_df(spark, dates), pending_ids[-1])
    return serving_store.read_stacked()


def _rebuild_marts(
    log_df: DataFrame, catalog_df: DataFrame, serving_store: MartStore, dates: set[date]
) -> None:
    with scope(log_df.sparkSession):
        marts = materialize_all(build_marts(log_df, catalog_df), "mart")
        passing_dates = gate.collect_passing_dates(gate.count_violations(marts, dates))
        serving_store.replace_dates(
            {mart: filter_by_dates(df, passing_dates) for mart, df in marts.items()},
            dates,
        )
    for day in sorted(dates - passing_dates):
        log.info("%s failed the quality gate and is not served", day)
