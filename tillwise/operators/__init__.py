"""Distributed operators that Spark does not provide, independent of the shop data model."""
