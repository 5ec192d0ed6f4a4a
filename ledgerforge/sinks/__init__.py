"""Where the ledger goes: a partitioned ledger table, a warehouse table and a search-document folder."""

from ledgerforge.sinks.search import ledger_documents, write_documents, write_search_index

__all__ = [
    "ledger_documents",
    "write_documents",
    "write_search_index",
]
