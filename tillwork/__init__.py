"""Validated loading, reporting and forecasting of e-commerce data on Apache Spark."""

from tillwork.schemas import ORDERS, PRODUCTS, USERS, Tables
from tillwork.session import build_session
from tillwork.sources.folder import DataFolder

__all__ = ["ORDERS", "PRODUCTS", "USERS", "DataFolder", "Tables", "build_session"]
