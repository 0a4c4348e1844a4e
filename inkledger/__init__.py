"""Spark jobs that load, audit and report on the members and signed documents of a signing service."""

from inkledger.runs import Run
from inkledger.session import build_session
from inkledger.sources.inputs import Inputs
from inkledger.warehouse import Warehouse

__all__ = ["Inputs", "Run", "Warehouse", "build_session"]
