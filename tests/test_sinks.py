"""Ledger tables and search documents: reruns, empty runs, positional appends, JSON documents."""

import json
import os
from ledgerforge.params import DEFAULT_RUN_DAY
from ledgerforge.plans import orders
from ledgerforge.schema import LEDGER_COLUMNS
from ledgerforge.sinks.search import ledger_documents

DAY = DEFAULT_RUN_DAY


def test_documents_omit_nulls_keep_empty_text_and_unicode(spark):
    row = {c: "" for c in LEDGER_COLUMNS}
    row.update(DATE_VENTE="20240101", CANAL=None, LIBELLE_ENTITE="KIOSQUE MÈLOZA", MONTANT_TTC=70800, MONTANT_HT=-99)
    ddl = ", ".join(f"{c} {'bigint' if c.startswith('MONTANT') else 'string'}" for c in LEDGER_COLUMNS)
    df = spark.createDataFrame([tuple(row[c] for c in LEDGER_COLUMNS)] * 2, ddl)
    docs = [r.document for r in ledger_documents(df).collect()]
    assert docs[0] == docs[1]
    parsed = json.loads(docs[0])
    assert "CANAL" not in parsed and parsed["ZONE"] == "" and parsed["MONTANT_TTC"] == 70800
    assert "MÈLOZA" in docs[0]
    assert list(parsed) == [c for c in LEDGER_COLUMNS if c != "CANAL"]
