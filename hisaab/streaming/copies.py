"""Passing each row of a stream on once, with little memory of the rows before.

A table's ``seq`` numbers have few gaps, and a copy of a row has the number of the
first. So the state keeps runs of numbers seen so far, as their first and last: it grows
with the gaps between them, not with the rows. Numbers are dealt over ``SLOTS`` keys by
their remainder, so that new rows, whose numbers are close together, spread over as
many tasks. In a slot the quotients are as gapless as the numbers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hisaab.session import DEFAULT_CONF

# Parallel tasks that a stream can use; fixed at its first run.
SLOTS = 64
STORE_CONF = "spark.sql.streaming.stateStore.providerClass"

# A stream's first batch loads the state processor in a Python process that knows neither the
# paths nor the files of the session, so this module's code travels with the processor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_to_runs(runs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``runs`` (rows of first and last number, sorted, with gaps between them) with new numbers."""
    every = np.concatenate([runs, np.stack([numbers, numbers], axis=1)])
    every = every[np.argsort(every[:, 0])]
    begins = np.append(True, every[1:, 0] > every[:-1, 1] + 1)
    ends = np.append(begins[1:], True)
    return np.stack([every[begins, 0], every[ends, 1]], axis=1) if len(every) else every


def in_runs(runs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    at = np.searchsorted(runs[:, 0], numbers, "right") - 1
    return (at >= 0) & (numbers <= runs[at, 1]) if len(runs) else np.zeros(len(numbers), bool)


class FirstCopies(StatefulProcessor):
    """Lets the first row of each ``seq`` through."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("runs", "runs binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.state.get() if self.state.exists() else (b"",)
        runs = np.frombuffer(known[0], np.int64).reshape(-1, 2)
        for frame in rows:
            frame = frame.drop_duplicates("seq")
            numbers = frame["seq"].to_numpy(np.int64) // SLOTS
            new = ~in_runs(runs, numbers)
            runs = add_to_runs(runs, numbers[new])
            yield frame[new].drop(columns="slot").reset_index(drop=True)
        self.state.update((runs.tobytes(),))

    def close(self) -> None:
        pass


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session is set to.

    ``first_copies`` needs it; Spark's default store has no named state variables. A stream
    copies the settings as it starts, so the session gets its own back.
    """
    before = spark.conf.get(STORE_CONF)
    spark.conf.set(STORE_CONF, DEFAULT_CONF[STORE_CONF])
    try:
        yield
    finally:
        spark.conf.set(STORE_CONF, before)


def first_copies(stream: DataFrame) -> DataFrame:
    """The rows of ``stream`` without later copies of a ``seq``, however late they arrive."""
    return stream.withColumn("slot", F.pmod("seq", F.lit(SLOTS))).groupBy("slot").transformWithStateInPandas(
        FirstCopies(), stream.schema, outputMode="Append", timeMode="None")
