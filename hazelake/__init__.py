"""A Spark lakehouse for citizen particulate sensors: ingest, validate, load, audit and analyse."""

from hazelake.config import PARIS, Box, Scope, Thresholds
from hazelake.session import build_session
from hazelake.sources.lake import Lake
from hazelake.sources.snapshot import Snapshot
from hazelake.star import Star

__all__ = [
    "PARIS",
    "Box",
    "Lake",
    "Scope",
    "Snapshot",
    "Star",
    "Thresholds",
    "build_session",
]
