"""Entry point for running a single request."""

from coppice.events.lifecycle import TRAINING
from coppice.plans.run import TerminalEvent, Run
from coppice.plans.scoring import score
from coppice.plans.service import Service
from coppice.plans.training import train
from coppice.protocol.triage import validate_request


def run_request(
    service: Service,
    op_type: str,
    op_id: str,
    payload: str,
    received_ms: int | None = None,
) -> TerminalEvent:
    """Validate and run a JSON request, producing and returning exactly one terminal event.

    Idempotent: a finished request returns its existing terminal event without running again. The timeout is measured
    from ``received_ms``, which defaults to the current time.
    """
    run = Run(
        service,
        validate_request(service.workspace.spark, op_type, op_id, payload),
        received_ms,
    )
    return run.earlier_ending() or run.execute(train if op_type == TRAINING else score)
