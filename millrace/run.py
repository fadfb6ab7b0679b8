"""Job run metadata and idempotency tokens."""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Run:
    """The id and timestamp shared by all writes in one job execution.

    Writes to each output are idempotent per job and run id. Rerunning a job with the same id completes only
    the missing writes, so new input needs a new id. Different jobs in a workflow may share a run id.
    """

    id: str = field(default_factory=lambda: str(uuid4()))
    clock: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamps(self) -> dict[str, Column]:
        """Return the audit columns that link a stored row to this run."""
        return {"processing_id": lit(self.id), "processed_at": lit(self.clock)}


def idempotency_token(job: str, run_id: str) -> str:
    """Return the token that identifies a job's writes in a run."""
    return f"{job}/{run_id}"
