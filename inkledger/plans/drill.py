"""Fault injection to verify that an interrupted nightly run can be restarted on a given storage backend."""

import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame

from inkledger.plans.nightly import run_nightly
from inkledger.runs import Run
from inkledger.sources.inputs import Inputs
from inkledger.sources.table import Commit, Table
from inkledger.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a run."""


@dataclass(frozen=True)
class _FailBeforeCommitTable(Table):
    """A table that simulates a worst-case failure: after its data files are written but before the commit."""

    def _write(self, df: DataFrame, commit: Commit) -> None:
        super()._write(df, commit)
        raise InjectedFailure(self.path)


def run_with_injected_failure(
    warehouse: Warehouse, inputs: Inputs, run: Run, table_name: str
) -> None:
    """Run the nightly load and inject a failure while writing ``table_name`` (``users`` or ``documents``)."""
    failing_warehouse = copy.copy(warehouse)
    setattr(
        failing_warehouse,
        table_name,
        _FailBeforeCommitTable(**vars(getattr(warehouse, table_name))),
    )
    try:
        run_nightly(failing_warehouse, inputs, run)
    except InjectedFailure:
        return
    raise RuntimeError(
        f"the run had nothing left to change in {table_name}; drill a run that hasn't been loaded yet"
    )


def simulate_crash_recovery(
    warehouse: Warehouse, inputs: Inputs, run: Run
) -> DataFrame:
    """Fail the run during the user merge, then during the document append, then complete it and return its report."""
    run_with_injected_failure(warehouse, inputs, run, "users")
    run_with_injected_failure(warehouse, inputs, run, "documents")
    return run_nightly(warehouse, inputs, run)
