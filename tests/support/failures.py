"""Simulate executor loss by removing shuffle output while jobs are running."""

import threading
from contextlib import contextmanager

EXECUTOR_LOSS_INTERVAL_SECONDS = 0.3
MAX_EXECUTOR_LOSSES = 50


@contextmanager
def losing_shuffle_output(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def remove_shuffle_output():
        for _ in range(MAX_EXECUTOR_LOSSES):
            if stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
                return
            tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))

    injector_thread = threading.Thread(target=remove_shuffle_output)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
