"""Fault injection: crash a job at a chosen point to verify that it recovers on restart."""

from collections.abc import Callable


class SimulatedCrashError(RuntimeError):
    """Raised inside a job to simulate a crash."""


class CrashPointNotReachedError(RuntimeError):
    """Raised when a job finishes without reaching the requested crash point."""


def run_until(
    crash_point: object, job: Callable[[Callable[[object], None]], object]
) -> None:
    """Run ``job`` with a progress callback, and simulate a crash when it reports ``crash_point``."""
    crash_injected = False

    def on_progress(current_point: object) -> None:
        nonlocal crash_injected
        if current_point == crash_point:
            crash_injected = True
            raise SimulatedCrashError(f"Stopped on purpose at {crash_point!r}.")

    try:
        job(on_progress)
    except Exception:
        # A streaming query wraps micro-batch errors in its own exception, so check the flag instead of the type.
        if not crash_injected:
            raise
    if not crash_injected:
        raise CrashPointNotReachedError(
            f"The job ended without reaching {crash_point!r}."
        )
