"""Run analyst-written SQL against ``customers``, ``products``, ``orders`` and ``order_items``.

Spark recomputes a CTE each time it is referenced. When running a folder of reports, a top-level CTE
written as ``name AS /* materialized */ (...)`` is instead materialized for the duration of the run.
Files that are identical up to the end of that CTE, ignoring comments and whitespace, share the
result. The hint is only a SQL comment, so every file can also run standalone.
"""

import re
from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwise import scratch
from tillwise.functions.columns import total
from tillwise.functions.sqlite import enable_sqlite_compatibility
from tillwise.operators.frames import union_by_name
from tillwise.session import fork
from tillwise.sources.files import Location
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder, TableWrite, WriteError

# The core reports in Spark SQL. They take the parameters :as_of and :top_n.
CORE_REPORT_SQL = resources.files(__package__) / "report_sql"

# The column of each core report whose sum serves as its control total.
CONTROL_COLUMNS = {
    "monthly_revenue_growth": "monthly_revenue",
    "top_products_by_revenue": "total_revenue",
    "top_products_by_margin": "total_gross_profit",
    "revenue_by_region": "total_revenue",
    "revenue_by_category": "total_revenue",
    "rfm_segments": "monetary",
    "cohort_retention": "active_customers",
    "repeat_purchase_rate": "repeat_customers",
}

# Match and preserve quoted text and comments so that semicolons inside them are not stripped.
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_FINAL_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?=(?:\s|{_COMMENT})*+\Z)", re.DOTALL
)
_SPACING = re.compile(rf"({_QUOTED})|(?:\s|{_COMMENT})+", re.DOTALL)
_PARENTHESIS = re.compile(rf"{_QUOTED}|{_COMMENT}|[()]", re.DOTALL)
_MATERIALIZED_CTE = re.compile(
    rf"{_QUOTED}|{_COMMENT}|\b(?P<name>\w+)\s+AS\s*/\* materialized \*/\s*\(",
    re.DOTALL | re.IGNORECASE,
)


class ReportError(RuntimeError):
    """Raised when the SQL statement in ``file_name`` fails."""

    def __init__(self, file_name: str, cause: BaseException):
        super().__init__(f"{file_name}: {cause}")
        self.file_name = file_name


class SqlConsole:
    """Runs read-only SQL on a store, in a separate session so temp views don't leak to the caller.

    With ``sqlite``, statements may use SQLite's date functions (see ``functions.sqlite``).
    """

    def __init__(self, spark: SparkSession, store_dir: str, *, sqlite: bool = False):
        self._session = fork(spark)
        if sqlite:
            enable_sqlite_compatibility(self._session)
        for name, df in read_shop(self._session, store_dir).tables().items():
            df.createTempView(name)

    def query(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a single query, binding ``:name`` markers to the values in ``parameters``."""
        stripped_sql = _FINAL_SEMICOLON.sub(r"\1", statement)
        # Only a query parses inside parentheses, so a command fails before it can run.
        return self._session.sql(f"({stripped_sql}\n)", args=dict(parameters or {}))


class _ReportRun:
    """Runs a batch of statements, reusing materialized CTEs across them."""

    def __init__(self, console: SqlConsole, parameters: Mapping[str, object] | None):
        self._run = partial(console.query, parameters=parameters)
        self._views: dict[str, str] = {}

    def query(self, statement: str) -> DataFrame:
        """Run a single query, first materializing any hinted CTEs not yet seen in this run."""
        while cte := _find_materialized_cte(statement):
            end = _find_cte_end(statement, cte.end())
            cte_query = f"{statement[:end]} TABLE {cte['name']}"
            cache_key = _SPACING.sub(lambda match: match[1] or " ", cte_query).strip()
            if cache_key not in self._views:
                view = f"_stored_step_{len(self._views)}"
                scratch.materialize(self._run(cte_query)).createTempView(view)
                self._views[cache_key] = view
            rewritten_cte = f"{cte['name']} AS (TABLE {self._views[cache_key]})"
            statement = statement[: cte.start()] + rewritten_cte + statement[end:]
        return self._run(statement)


def _find_materialized_cte(statement: str) -> re.Match | None:
    """Match the header of the first CTE with the ``materialized`` hint, if any."""
    return next(
        (match for match in _MATERIALIZED_CTE.finditer(statement) if match["name"]),
        None,
    )


def _find_cte_end(statement: str, start: int) -> int:
    """Return the index just past the closing parenthesis of the CTE body beginning at ``start``."""
    depth = 1
    for token in _PARENTHESIS.finditer(statement, start):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if depth == 0:
            return token.end()
    return len(statement)


def run_sql_reports(
    spark: SparkSession,
    store_dir: str,
    sql_dir: str | Traversable,
    output_dir: str,
    parameters: Mapping[str, object] | None = None,
    *,
    sqlite: bool = False,
) -> TableFolder:
    """Run every ``.sql`` file in a folder and publish each result as a table named after its file.

    The folder can be on Spark-accessible storage or a package resource such as ``CORE_REPORT_SQL``.
    If a statement fails, ``ReportError`` is raised with its file name and no table is overwritten.
    """
    statements = _read_statements(spark, sql_dir)
    if not statements:
        raise FileNotFoundError(f"No .sql files in {sql_dir}")
    run = _ReportRun(SqlConsole(spark, store_dir, sqlite=sqlite), parameters)
    catalog = TableFolder(spark, output_dir)
    # Only use scratch space for materialized CTEs, so other folders can run on clusters without it.
    with (
        scratch.scope(spark)
        if any(map(_find_materialized_cte, statements.values()))
        else nullcontext()
    ):
        writes = []
        for file_name, statement in statements.items():
            try:
                report_df = run.query(statement)
            except (PySparkException, Py4JJavaError) as error:
                raise ReportError(file_name, error) from error
            writes.append(TableWrite(file_name.removesuffix(".sql"), report_df))
        try:
            catalog.publish(*writes)
        except WriteError as error:
            raise ReportError(f"{error.table}.sql", error.__cause__) from error
    return catalog


def _read_statements(spark: SparkSession, sql_dir: str | Traversable) -> dict[str, str]:
    if isinstance(sql_dir, str):
        names = Location(spark, sql_dir).children("*.sql")
        return {
            name: Location(spark, f"{sql_dir}/{name}").read_text() for name in names
        }
    files = (file for file in sql_dir.iterdir() if file.name.endswith(".sql"))
    return {file.name: file.read_text(encoding="utf-8-sig") for file in files}


def control_totals(
    catalog: TableFolder, columns: Mapping[str, str] = CONTROL_COLUMNS
) -> DataFrame:
    """Return each published report's row count and control column sum, for reconciling runs."""
    return union_by_name(
        catalog.read(report).agg(
            lit(report).alias("report"),
            count("*").alias("row_count"),
            total(column).cast("double").alias("control_total"),
        )
        for report, column in columns.items()
    )
