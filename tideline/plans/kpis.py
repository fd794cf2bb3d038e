"""All headline figures as one table of names and values, for dashboard tiles.

The one-row reports of every domain are turned into a row per figure.  Users
register further KPIs as queries over the raw tables.  Each figure is computed
on its own, so one that fails is null and the others still appear.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tideline.plans import finance, gaming, healthcare, manufacturing, risk, screening, usage
from tideline.plans.platform import INPUT_TABLES
from tideline.sources import try_read_table

log = logging.getLogger(__name__)

HEADLINES = {
    "production_kpis": manufacturing.production_kpis,
    "operations_kpis": healthcare.operations_kpis,
    "live_ops_kpis": gaming.live_ops_kpis,
    "risk_dashboard_kpis": finance.risk_dashboard_kpis,
    "risk_summary": risk.risk_summary,
    "query_usage_kpis": usage.query_usage_kpis,
    "case_headline_kpis": screening.case_headline_kpis,
}


def report_figures(name: str, report: Callable[[], DataFrame]) -> list[tuple[str, float | None]]:
    """(name.column, value) for the numeric columns of a one-row report; null values if the row cannot be computed."""
    columns, row = [], None
    try:
        result = report()
        columns = [f.name for f in result.schema if isinstance(f.dataType, NumericType)]
        row = result.select(*columns).first()
    except (PySparkException, Py4JError) as error:
        log.warning("KPI report %s failed: %s", name, error)
    return [(f"{name}.{c}", None if row is None or row[c] is None else float(row[c])) for c in columns]


def query_figure(session: SparkSession, name: str, query: str) -> tuple[str, float | None]:
    """(name, value): the first column of the query's first row; null if there is none or it is no number."""
    try:
        row = session.sql(query).first()
        return name, None if row is None or row[0] is None else float(row[0])
    except (PySparkException, Py4JError, TypeError, ValueError) as error:
        log.warning("KPI %s failed: %s", name, error)
        return name, None


def kpi_registry(spark: SparkSession, root: str, queries: Mapping[str, str] | None = None,
                 headlines: Mapping[str, Callable[[SparkSession, str], DataFrame]] = HEADLINES) -> DataFrame:
    """One row per figure of the ``headlines`` reports and per registered query (name to SQL over the raw tables)."""
    rows = [figure for name, report in headlines.items() for figure in report_figures(name, lambda: report(spark, root))]
    if queries:
        session = spark.newSession()  # keeps the table names out of the caller's session
        for table in [*INPUT_TABLES, "order_receipts"]:
            if (df := try_read_table(session, root, table)) is not None:
                df.createOrReplaceTempView(table)
        rows += [query_figure(session, name, query) for name, query in queries.items()]
    return spark.createDataFrame(rows, "kpi string, value double")
