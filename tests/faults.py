"""Fault injection helpers that simulate publish failures and shuffle output loss from a failed worker."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from rookhouse.sources.paths import Folder


@contextmanager
def inject_publish_failure(table: str, just_after: bool = False) -> Iterator[None]:
    """Inject a failure once the table's files are written, and assert that the enclosed job raises.

    The failure occurs just before publishing, or just after it if `just_after` is set.
    """
    original_publish_text = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        is_target = folder.location.endswith(table)
        if just_after or not is_target:
            original_publish_text(folder, name, text)
        if is_target:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)
        yield


@contextmanager
def simulate_shuffle_loss(spark: SparkSession) -> Iterator[None]:
    """Invalidate all shuffle output whenever a new Spark job is detected, by reporting a lost worker to the scheduler.

    Spark then reruns the map tasks for any output that is still needed.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    loss_events = []
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_loss(last_job_count: int) -> None:
        while not stop_event.wait(0.02):
            if (job_count := scheduler.numTotalJobs()) > last_job_count:
                scheduler.workerRemoved("worker", host, "lost by the test")
                loss_events.append(last_job_count := job_count)

    injector_thread = Thread(target=inject_worker_loss, args=[scheduler.numTotalJobs()])
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert loss_events
