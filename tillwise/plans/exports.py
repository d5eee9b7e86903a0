"""Export the store as CSV files."""

from tillwise.model import SCHEMAS, Shop
from tillwise.reports.quality import preview
from tillwise.sources.csv_files import read_csv_tables, write_csv_folders


def export_tables_csv(shop: Shop, export_dir: str) -> Shop:
    """Write or overwrite one directory of CSV files with headers per table, and read them back.

    Empty strings are read back as null; all other values round-trip unchanged. Also writes a
    ``preview_<table>`` with each table's first five rows by key.
    """
    conformed = shop.declared()
    previews = {f"preview_{name}": preview(conformed, name) for name in SCHEMAS}
    write_csv_folders(export_dir, conformed.tables() | previews)
    return read_csv_tables(shop.spark, export_dir)
