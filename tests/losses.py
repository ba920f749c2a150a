"""Inject mid-stage shuffle file loss into a local session to simulate losing a cluster worker."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from tallyhouse.sources.workspace import store
from tests.helpers import collect_sorted_tuples


def run_with_shuffle_file_loss(spark, job, input_dir):
    """Run the job and write its output while injecting shuffle file loss, then return the sorted rows."""
    session = session_with_task_waves(spark)
    with losing_shuffle_files(session) as interrupted_job_ids:
        result_df = store(job(session, input_dir), "result")
    assert interrupted_job_ids, "no stage was interrupted"
    return collect_sorted_tuples(result_df)


def session_with_task_waves(spark):
    """Create a session that uses large-table query plans and has more shuffle partitions than task slots."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism + 1
    )
    return session


@contextmanager
def losing_shuffle_files(spark):
    """Invalidate all shuffle files once for each job observed with a partially completed stage.

    That stage then mixes already completed tasks with tasks that read recomputed input. Yields the set
    of interrupted job IDs, which is updated until the context exits.
    """
    sc = spark.sparkContext
    stop_event = Event()
    interrupted_job_ids = set()
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    host = jvm_sc.env().blockManager().blockManagerId().host()

    def is_partially_complete(stage_id):
        stage = tracker.getStageInfo(stage_id)
        return stage and 0 < stage.numCompletedTasks < stage.numTasks

    def inject_failures():
        while not stop_event.wait(0.005):
            job_ids = set(tracker.getActiveJobsIds()) - interrupted_job_ids
            if job_ids and any(map(is_partially_complete, tracker.getActiveStageIds())):
                interrupted_job_ids.update(job_ids)
                jvm_sc.dagScheduler().workerRemoved("worker", host, "lost for a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield interrupted_job_ids
        finally:
            stop_event.set()
            future.result()
