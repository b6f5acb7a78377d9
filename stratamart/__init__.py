"""A layered retail sales warehouse (landing, Bronze, Silver, Gold) on stock PySpark and plain Parquet."""

from stratamart.session import build_session
from stratamart.storage.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
