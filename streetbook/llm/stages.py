"""Run corpus pipeline stages with checkpointing, so an interrupted job resumes after its last completed stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from streetbook.sinks.store import Store

log = logging.getLogger(__name__)

# Store metadata key for the checkpoint: the input version followed by the names of the completed stages.
_PROGRESS_KEY = "corpus stages"


def run_stages(
    store: Store,
    docs: DataFrame,
    version: str,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, int]:
    """Run the stages in order and return the row count of each stage's output.

    Each output is committed atomically to a table named after its stage, which the next stage reads. A stage is
    skipped if it already completed for the same ``version`` of ``docs`` and the same upstream stages. Stages are
    identified by name only, so change ``version`` whenever their configuration changes.
    """
    progress = [version]
    for name, stage in stages.items():
        progress.append(name)
        if store.edition().marks.get(_PROGRESS_KEY, [])[: len(progress)] == progress:
            log.info("stage %s was finished by an earlier run", name)
        else:
            with store.update() as transaction:
                transaction.replace(name, stage(docs))
                transaction.marks[_PROGRESS_KEY] = progress
        docs = store.read(name)
    snapshot = store.edition()
    return {name: snapshot.count(name) for name in stages}
