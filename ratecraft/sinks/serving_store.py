"""The serving table, kept as numbered generations on plain Parquet.

Plain Parquet has no in-place update, so every change writes a complete new generation
``<root>/generation=<n>/``, computed from the newest complete one and the batch. Readers take
the newest complete generation. Numbers only ever grow and no folder is written twice, so a
reader's generation stays as it is.

A pricing run adds its history version and an attempt to the folder name
(``generation=<n>.run=<version>.attempt=<k>``). If the run was stopped after publishing and is started
again, its new attempt takes the same number and starts from the generation below, so the rows served
always come from the attempt that is also recorded in the history. Readers take a number's newest
complete attempt.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import serving as ops
from ratecraft.sinks import fs
from ratecraft.sources.schemas import SERVING

_NAME = re.compile(r"generation=(\d+)(?:\.run=(\d+)(?:\.attempt=(\d+))?)?")


class Generation(NamedTuple):
    number: int
    attempt: int
    run: int | None
    path: str


class ServingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> list[Generation]:
        """Every attempt at every generation, complete or not, oldest first."""
        found = ((name, _NAME.fullmatch(name)) for name in fs.child_dirs(self.spark, self.root))
        return sorted(Generation(int(m[1]), int(m[3] or 1), int(m[2]) if m[2] else None, f"{self.root}/{name}")
                      for name, m in found if m)

    def _complete(self) -> dict[int, Generation]:
        """The newest complete attempt of each generation."""
        return {g.number: g for g in self._folders() if fs.is_complete(self.spark, g.path)}

    def path(self, generation: int) -> str:
        return self._complete()[generation].path

    def generations(self) -> list[int]:
        """Complete generations, oldest first."""
        return sorted(self._complete())

    def of_run(self, run: int) -> int | None:
        """The complete generation that a pricing run has left."""
        return max((g.number for g in self._complete().values() if g.run == run), default=None)

    def superseded(self) -> list[str]:
        """Folders that new readers no longer open: older generations and attempts that were started anew."""
        current = self.latest()
        return [g.path for g in self._folders() if current is not None and g.path != self.path(current)]

    def latest(self) -> int | None:
        return max(self.generations(), default=None)

    def read(self, generation: int | None = None) -> DataFrame:
        """A generation (the newest by default); an empty table when there is none."""
        g = self.latest() if generation is None else generation
        if g is None:
            return self.spark.createDataFrame([], SERVING)
        return self.spark.read.schema(SERVING).parquet(self.path(g))

    def _write(self, table: DataFrame, run: int | None = None) -> int:
        newest = max(self._folders(), default=Generation(0, 0, None, ""))
        again = run is not None and newest.run == run
        number, attempt = (newest.number, newest.attempt + 1) if again else (newest.number + 1, 1)
        name = f"generation={number}" + (f".run={run}.attempt={attempt}" if run is not None else "")
        ops.to_serving(table).write.parquet(f"{self.root}/{name}")
        return number

    def append(self, batch: DataFrame) -> int:
        """New generation = current rows plus all batch rows."""
        return self._write(self.read().unionByName(ops.to_serving(batch)))

    def update(self, batch: DataFrame) -> int:
        """New generation = current rows with measures overwritten from matching batch rows."""
        return self._write(ops.serving_update(self.read(), batch))

    def publish(self, batch: DataFrame, run: int | None = None) -> int:
        """New generation: known hotels updated, new hotels appended (routing per hotel).

        A new table holds no hotel yet, so every batch row is appended. ``run`` names the
        history version of a pricing run; publishing under it again replaces what the earlier
        attempt has published.
        """
        complete = self._complete()
        before = [n for n in sorted(complete) if run is None or complete[n].run != run or n < max(complete)]
        rows = ops.serving_publish(self.read(before[-1]), batch) if before else ops.to_serving(batch)
        return self._write(rows, run)
