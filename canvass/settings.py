"""Run configuration: recommender request options, send scheduling and history recording."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time

# Maximum candidates per job, allowed nationalities ('' means "not stated") and the send schedule.
LIMIT = 100
NATIONALITIES = ("Malaysian", "")
GAP_SECONDS = 10
SENDING_STARTS = time(9, tzinfo=UTC)

# Sends between checkpoints in a rate-limited run: about 15 minutes at the default interval.
WAVE_SIZE = 100

# IDs per row when a job's list is paginated.
PAGE_SIZE = 500

# Default run date for reports and dry runs. Live runs use the current date.
PENDING_DATE = date(2024, 7, 1)
PENDING_START = datetime.combine(PENDING_DATE, SENDING_STARTS)


def format_run_id(run_date: date) -> str:
    """Return the default run ID for a date."""
    return f"run-{run_date:%Y%m%d}"


PENDING_RUN = format_run_id(PENDING_DATE)


@dataclass(frozen=True)
class RequestOptions:
    """Recommender request options, defaulting to the values the service expects."""

    limit: int = LIMIT
    similar: bool = False
    version: str = "v1.2"
    minimum_topk: int = 100
    nationality: tuple[str, ...] = NATIONALITIES


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a run, excluding data locations.

    Attributes:
        run_id: Name of the run's directory. Restarting with the same ID resumes the run.
        run_date: Date recorded in the history. It does not roll over at midnight.
        options: Recommender request options.
        start: Time of the first send. Defaults to `SENDING_STARTS` on the run date.
        gap_seconds: Interval between consecutive scheduled sends.
        dedupe: Deduplicate candidates that the recommender lists more than once for a job.
        enforce_exclusions: Also drop excluded candidates from the recommender's lists and
            truncate the lists to the limit.
        accepted_only: Record only sends with a 2xx response, rather than any response.
        wave_size: Approximate number of sends per batch. If set, receipts are persisted and
            recorded in the history after each batch, rather than only at the end.
        lanes: Number of parallel tasks per batch. Values above 1 help only when webhook latency
            exceeds `gap_seconds`, and do not preserve worklist order across jobs.
    """

    run_id: str
    run_date: date = field(default_factory=date.today)
    options: RequestOptions = RequestOptions()
    start: datetime | None = None
    gap_seconds: float = GAP_SECONDS
    dedupe: bool = False
    enforce_exclusions: bool = False
    accepted_only: bool = False
    wave_size: int | None = None
    lanes: int = 1

    @property
    def first_slot(self) -> datetime:
        """The scheduled time of the first send."""
        return self.start or datetime.combine(self.run_date, SENDING_STARTS)
