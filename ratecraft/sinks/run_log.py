"""A record of the nightly runs: which steps each attempt has finished, for which date, and what it wrote.

One small JSON file per attempt and step, written after the step. A run that stopped shows its last
finished step; ``leftovers`` names the folders that only stopped attempts have written and nothing
reads any more.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from ratecraft.sinks import fs

STARTED, PUBLISHED, EXPORTED, RECORDED = "started", "published", "exported", "recorded"
STEPS = (STARTED, PUBLISHED, EXPORTED, RECORDED)


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, attempt: str, step: str, version: int, as_of: dt.date, **paths: str) -> None:
        entry = {"attempt": attempt, "step": step, "version": version, "as_of": as_of.isoformat(),
                 "at": dt.datetime.now(dt.timezone.utc).isoformat(), **paths}
        fs.write_text(self.spark, f"{self.root}/{attempt}.{step}.json", json.dumps(entry))

    def attempts(self) -> list[dict]:
        """Every attempt with its version, as-of date, folders and last finished step, oldest first."""
        found: dict[str, dict] = {}
        entries = [json.loads(text) for text in fs.read_texts(self.spark, self.root).values()]
        for entry in sorted(entries, key=lambda e: STEPS.index(e["step"])):
            known = found.setdefault(entry["attempt"], {"started_at": entry["at"]})
            known.update({k: v for k, v in entry.items() if k != "at"})
        return sorted(found.values(), key=lambda e: e["started_at"])

    def leftovers(self) -> list[str]:
        """Staging and export folders of stopped attempts whose version another attempt has recorded since."""
        attempts = self.attempts()
        recorded = {a["version"] for a in attempts if a["step"] == RECORDED}
        return [a[part] for a in attempts if a["step"] != RECORDED and a["version"] in recorded
                for part in ("staging", "export") if part in a]
