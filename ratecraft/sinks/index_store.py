"""The latest stored price index of every hotel, room type and stay date, kept from run to run.

The price history grows by one row per key and run, but published prices need the newest run of each
key only. This table holds just those rows. A new run is folded into the newest generation, so the
work of a night follows the number of keys, not the number of stored runs.

Each generation is a folder ``<root>/generation=<n>/`` with the rows and, written last, the file
``taken.json`` that says how far the history has been taken up. A generation without that file was
stopped and is never read. Runs are taken up oldest first, whole runs at a time.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ratecraft.operators.history import fold_latest
from ratecraft.sinks import fs
from ratecraft.sinks.history_store import HistoryStore, Taken
from ratecraft.sources.schemas import HISTORY

_NAME = re.compile(r"generation=(\d+)")
_STORED = StructType([*HISTORY.fields]).add("current", BooleanType())


class LatestIndexStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(m[1]) for name in fs.child_dirs(self.spark, self.root) if (m := _NAME.fullmatch(name)))

    def latest(self) -> int | None:
        """The newest complete generation."""
        return next((n for n in reversed(self._numbers())
                     if fs.exists(self.spark, f"{self.root}/generation={n}/taken.json")), None)

    def superseded(self) -> list[str]:
        """Folders of generations that new readers no longer open."""
        current = self.latest()
        return [f"{self.root}/generation={n}" for n in self._numbers() if current is not None and n != current]

    def taken(self) -> Taken:
        """How far the history has been taken up."""
        current = self.latest()
        if current is None:
            return Taken()
        return Taken(**json.loads(fs.read_texts(self.spark, f"{self.root}/generation={current}")["taken.json"]))

    def _stored(self) -> DataFrame:
        current = self.latest()
        if current is None:
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(_STORED).parquet(f"{self.root}/generation={current}/rows")

    def read(self) -> DataFrame:
        """All rows at the latest valid capture time of each key, past stay dates included."""
        return self._stored().filter("current").drop("current")

    def take_up(self, history: HistoryStore) -> int | None:
        """Fold in the runs stored since the last call and return the newest generation.

        Without new runs nothing is written. Only the new runs are read.
        """
        before = self.taken()
        after = history.extent(before)
        if after == before:
            return self.latest()
        number = max(self._numbers(), default=0) + 1
        folder = f"{self.root}/generation={number}"
        fold_latest(self._stored().drop("current").unionByName(history.read_since(before))).select(
            *[F.col(f.name) for f in _STORED.fields]).write.parquet(f"{folder}/rows")
        fs.write_text(self.spark, f"{folder}/taken.json", json.dumps(after._asdict()))
        return number
