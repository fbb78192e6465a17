"""Report failed requests without stopping the load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from chatmart.operators.responses import failed
from chatmart.schemas import Endpoint, failed_responses_spec
from chatmart.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def report_failures(warehouse: Warehouse, endpoint: Endpoint, pages: DataFrame) -> bool:
    """Append failed pages and their errors to the endpoint's report, and return whether any failed."""
    line_id_expr = (
        "line_id" if "line_id" in pages.columns else "STRING(fetch_seq) AS line_id"
    )
    failures = failed(pages).selectExpr(
        "fetch_seq",
        "export_id",
        f"{endpoint.subject or 'NULL'} AS request_id",
        "error",
        line_id_expr,
    )
    if failures.isEmpty():
        return False
    report_table = warehouse.table(failed_responses_spec(endpoint))
    report_table.append_absent(failures)
    logger.warning("Some %s requests failed; see %s", endpoint.name, report_table.path)
    return True
