"""Track completed stages so that multi-stage jobs can resume."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from funnelcast.sources import files

log = logging.getLogger(__name__)


@dataclass
class StageRunner:
    """Run a sequence of stages, writing a completion record for each to ``folder``.

    A stage is skipped if it already completed with the same inputs and no upstream stage has run since. A failed
    stage is retried once.
    """

    spark: SparkSession
    folder: str
    retry_delay: timedelta = timedelta(0)
    executed: list[str] = field(default_factory=list, init=False)
    _after: str = field(default="", init=False)

    def run(
        self,
        name: str,
        work: Callable[[], Any],
        inputs: Any = None,
        outputs: Callable[[], Any] = str,
    ) -> Any:
        """Run ``work`` and return its JSON-serializable result, or the recorded result if the stage is up to date.

        ``inputs`` are compared by their ``repr``. ``outputs`` returns a fingerprint of the stage's outputs, so that
        the stage is rerun if they have since been deleted or modified.
        """
        path = files.join(self.folder, f"{name}.json")
        cache_key = {"after": self._after, "inputs": repr(inputs)}
        record = (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )
        if cache_key.items() <= record.items() and record["outputs"] == repr(outputs()):
            log.info("Stage %s is up to date", name)
        else:
            if record:
                files.write_json(self.spark, path, {})
            result = self._attempt(name, work)
            record = {
                **cache_key,
                "run_id": uuid4().hex,
                "outputs": repr(outputs()),
                "result": result,
            }
            files.write_json(self.spark, path, record)
            self.executed.append(name)
        self._after = record["run_id"]
        return record["result"]

    def _attempt(self, name: str, work: Callable[[], Any]) -> Any:
        log.info("Running stage %s", name)
        try:
            return work()
        except Exception as exc:
            log.warning("Stage %s failed and will be tried once more: %s", name, exc)
            time.sleep(self.retry_delay.total_seconds())
            return work()
