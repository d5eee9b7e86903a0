"""Spark SQL implementations of SQLite date functions, for compatibility with SQLite reports.

They are defined as SQL UDFs, which Spark inlines into the calling query.
"""

from pyspark.sql import SparkSession

# Supported strftime specifiers, mapped to Spark datetime patterns.
_STRFTIME_TO_SPARK_FORMAT = {
    "Y": "yyyy",
    "m": "MM",
    "d": "dd",
    "j": "DDD",
    "H": "HH",
    "M": "mm",
    "S": "ss",
}

_UNIX_EPOCH_JULIAN_DAY = 2440587.5


def enable_sqlite_compatibility(spark: SparkSession) -> None:
    """Register ``strftime`` and ``julianday``, disable ANSI mode and set the time zone to UTC.

    Strings are then implicitly cast to numbers, and division by zero returns null. Unlike in
    SQLite, ``/`` never truncates, and a bare ``YYYY-MM`` is parsed as the first of that month.
    """
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Spark datetime patterns require literal text to be quoted.
    pattern = """concat("'", layout, "'")"""
    for specifier, spark_format in _STRFTIME_TO_SPARK_FORMAT.items():
        pattern = f"""replace({pattern}, "%{specifier}", "'{spark_format}'")"""
    spark.sql(f"""
        CREATE TEMPORARY FUNCTION strftime(layout STRING, moment TIMESTAMP) RETURNS STRING
        RETURN if(
          layout RLIKE "%[^{"".join(_STRFTIME_TO_SPARK_FORMAT)}]|'",
          raise_error("Unsupported strftime layout " || layout),
          date_format(moment, replace({pattern}, "''"))
        )
    """)
    spark.sql(f"""
        CREATE TEMPORARY FUNCTION julianday(moment TIMESTAMP) RETURNS DOUBLE
        RETURN unix_seconds(moment) / 86400 + {_UNIX_EPOCH_JULIAN_DAY}
    """)
