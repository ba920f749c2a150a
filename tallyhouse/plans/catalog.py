"""All jobs of the library by name."""

import inspect
from collections.abc import Callable

from tallyhouse.plans.acquisition import queries as acquisition
from tallyhouse.plans.assortment import queries as assortment
from tallyhouse.plans.assortment import review
from tallyhouse.plans.listening import queries as listening
from tallyhouse.plans.listening import raw_layer, runs
from tallyhouse.plans.marketplace import queries as marketplace
from tallyhouse.plans.onboarding import queries as onboarding
from tallyhouse.plans.quality import extracts
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.sales import queries as sales
from tallyhouse.streaming import cancellations, experiments, marts, visitors

_QUERY_MODULES = (
    listening,
    quality,
    sales,
    assortment,
    onboarding,
    acquisition,
    marketplace,
)

_FOLDER_JOBS = (
    raw_layer.land_csv,
    runs.check_raw,
    runs.run_day,
    runs.backfill,
    runs.check_staged,
    runs.register_marts,
    runs.served_dashboard,
    extracts.load_extracts,
    extracts.import_table,
    review.assortment_review,
    marts.update_marts,
    visitors.update_first_touches,
    visitors.update_daily_active_users,
    cancellations.update_cancellation_ledger,
    experiments.update_experiment_monitor,
)


def get_table_queries() -> dict[str, Callable]:
    """The jobs that need only a session and the input tables."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable]:
    """The jobs that work on folders of their own, and the `table_queries`."""
    return {job.__name__: job for job in _FOLDER_JOBS} | get_table_queries()
