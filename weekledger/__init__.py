"""Build a weekly business review and its data warehouse from agent logs with Spark."""

from weekledger.period import ReportPeriod
from weekledger.refresh import refresh_warehouse
from weekledger.session import build_session
from weekledger.warehouse.layout import Warehouse

__all__ = ["ReportPeriod", "Warehouse", "build_session", "refresh_warehouse"]
