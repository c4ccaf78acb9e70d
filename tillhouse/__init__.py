"""Tillhouse uses Spark to transform messy sales files into validated star schemas."""

from tillhouse.lake import Lake
from tillhouse.plans.audited import run_audited_load
from tillhouse.plans.daily import run_daily_marts, run_daily_warehouse
from tillhouse.plans.dimensions import Calendar
from tillhouse.plans.ingest import ingest_files, ingest_if_empty, ingest_with_account
from tillhouse.plans.marts import build_marts, check_marts
from tillhouse.plans.screening import Cleaning
from tillhouse.session import build_session
from tillhouse.star import Star
from tillhouse.streaming.inbox import watch_inbox

__all__ = [
    "Calendar",
    "Cleaning",
    "Lake",
    "Star",
    "build_marts",
    "build_session",
    "check_marts",
    "ingest_files",
    "ingest_if_empty",
    "ingest_with_account",
    "run_audited_load",
    "run_daily_marts",
    "run_daily_warehouse",
    "watch_inbox",
]
