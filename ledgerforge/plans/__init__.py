"""The feeds' jobs: extracts from the source systems and the ledgers built from them.

Each job composes the operators into one lazy ``DataFrame``; writing is a separate
step (see :mod:`ledgerforge.sinks` and :mod:`ledgerforge.plans.publish`).
"""
