"""Sales analytics for web shops on Apache Spark."""

from tillwise.model import Shop
from tillwise.reports.slices import SalesFilter
from tillwise.session import build_session
from tillwise.sources.store import read_shop

__all__ = ["SalesFilter", "Shop", "build_session", "read_shop"]
