"""Rate-limit sends across all workers without coordination between them."""

import math
import time
from dataclasses import dataclass, field

from canvass.settings import GAP_SECONDS


class Clock:
    """Wall-clock time in seconds since the Unix epoch."""

    def now(self) -> float:
        return time.time()

    def sleep_until(self, wake_time: float) -> None:
        while (remaining := wake_time - self.now()) > 0:
            time.sleep(remaining)


@dataclass(frozen=True)
class RateLimiter:
    """Enforces at least `gap_seconds` between the starts of any two sends.

    Epoch time is divided into slots of `gap_seconds + slack_seconds`, assigned round-robin to the
    sending lanes. A send may only start in the first `slack_seconds` of one of its lane's slots. A
    lane that misses its slot waits for its next one, so neither a slow webhook nor a restarted task
    causes a burst. Worker clocks must be synchronized; add any clock drift to the gap.

    With `after_reply`, the gap is measured from the webhook's response instead, so a slow webhook
    still gets a full cooldown. Only one send can then be in flight, so there is a single lane.
    """

    gap_seconds: float = GAP_SECONDS
    slack_seconds: float = 0.1
    clock: Clock = field(default_factory=Clock)
    after_reply: bool = False

    def __post_init__(self) -> None:
        if self.gap_seconds < 0 or self.slack_seconds <= 0:
            raise ValueError(
                "the gap cannot be negative and the slack must be positive"
            )

    def wait_for_turn(self, lane: int, lanes: int, not_before: float = 0) -> float:
        """Block until `lane` may send, then return the current time."""
        if self.after_reply:
            self.clock.sleep_until(max(self.clock.now() + self.gap_seconds, not_before))
            return self.clock.now()
        slot_seconds = self.gap_seconds + self.slack_seconds
        while True:
            # Add half the slack so that a slot that has just started is not used twice.
            earliest = max(self.clock.now() + self.slack_seconds / 2, not_before)
            slot_start = (
                math.ceil((earliest / slot_seconds - lane) / lanes) * lanes + lane
            ) * slot_seconds
            self.clock.sleep_until(slot_start)
            if (now := self.clock.now()) <= slot_start + self.slack_seconds:
                return now
