"""Search-index documents: one JSON document per ledger row, appended without ids.

The documents are written as newline-delimited JSON files, the bulk format a search
index ingests.  No document id is set, so publishing the same rows twice indexes
them twice; identical ledger rows give identical documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.schema import LEDGER_COLUMNS


def ledger_documents(ledger: DataFrame, columns: list[str] = LEDGER_COLUMNS) -> DataFrame:
    """One ``document`` per row: a JSON object of the ledger columns in order.

    NULL values are omitted, ``''`` is kept, numbers stay JSON numbers and non-ASCII
    text is written as is.
    """
    return ledger.select(F.to_json(F.struct(*[F.col(c) for c in columns])).alias("document"))


def write_documents(documents: DataFrame, path: str) -> None:
    """Append documents to a folder of newline-delimited JSON files."""
    documents.select("document").write.mode("append").text(path)


def write_search_index(
    ledger: DataFrame,
    target: str,
    connector: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Append one document per ledger row to a search index, without document ids.

    With ``connector`` (a Spark data source for the index, when installed) the rows go
    straight to the index named by ``target``; otherwise ``target`` is a folder of
    newline-delimited JSON bulk files.  Either way a republished day is indexed twice.
    """
    if connector is None:
        write_documents(ledger_documents(ledger), target)
        return
    ledger.select(*LEDGER_COLUMNS).write.format(connector).options(**(options or {})).mode("append").save(target)
