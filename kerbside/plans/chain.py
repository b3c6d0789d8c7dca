"""The batch pipeline: from the event log through bronze and silver to the gold star schema."""

import itertools
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from kerbside.functions.calendar import DEFAULT_CALENDAR, Calendar
from kerbside.plans.bronze import replay_log
from kerbside.plans.gold import update_gold
from kerbside.plans.silver import update_silver
from kerbside.sources.lake import Lake
from kerbside.sources.log import EventLog

logger = logging.getLogger(__name__)

Step = Callable[[], None]


@dataclass(frozen=True)
class Retry:
    """The maximum number of retries for a failed step, and the delay before each retry."""

    times: int = 1
    wait_seconds: float = 300


def build_layer_steps(
    log: EventLog, lake: Lake, calendar: Calendar = DEFAULT_CALENDAR
) -> dict[str, Step]:
    """Return the three layer loads in order. Each reads its input from storage, so it can run independently."""
    return {
        "bronze": lambda: replay_log(log, lake),
        "silver": lambda: update_silver(lake),
        "gold": lambda: update_gold(lake, calendar),
    }


def run_steps(steps: Mapping[str, Step], retry: Retry = Retry()) -> dict[str, int]:
    """Run steps in order and return the number of attempts for each.

    If a step exhausts its retries, its exception propagates and the remaining steps don't run.
    """
    return {name: _run_with_retries(name, step, retry) for name, step in steps.items()}


def _run_with_retries(name: str, step: Step, retry: Retry) -> int:
    for attempt in itertools.count(1):
        start_time = time.monotonic()
        try:
            step()
        except Exception as error:
            if attempt > retry.times:
                raise
            logger.warning(
                "%s failed on attempt %d; retrying in %s s: %s",
                name,
                attempt,
                retry.wait_seconds,
                error,
            )
            time.sleep(retry.wait_seconds)
        else:
            logger.info("%s loaded in %.1f s", name, time.monotonic() - start_time)
            return attempt


def run_batch_pipeline(
    log: EventLog,
    lake: Lake,
    calendar: Calendar = DEFAULT_CALENDAR,
    retry: Retry = Retry(),
) -> dict[str, int]:
    """Replay the log into the lake. Bronze grows with each run; the silver and gold loads are idempotent."""
    return run_steps(build_layer_steps(log, lake, calendar), retry)
