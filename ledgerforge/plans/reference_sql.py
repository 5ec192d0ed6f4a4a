"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside this module states in plain SQL (DuckDB dialect,
over the source tables registered under their own names) what the job of the same
name returns.  ``$name`` placeholders take run parameters.
"""

from __future__ import annotations

import datetime as dt
import os
from string import Template

from ledgerforge.params import DEFAULT_PARAMS, DEFAULT_RUN_DAY, HISTORY_FIRST_DAY, HISTORY_LAST_DAY, FeedParams

_HERE = os.path.dirname(__file__)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def parameters(day: dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS) -> dict[str, str]:
    """SQL literals for the run parameters."""
    labels = params.item_labels
    return {
        "run_day": f"DATE '{day.isoformat()}'",
        "first_day": f"DATE '{HISTORY_FIRST_DAY.isoformat()}'",
        "last_day": f"DATE '{HISTORY_LAST_DAY.isoformat()}'",
        "orders_app": _quote(params.orders_app),
        "billing_app": _quote(params.billing_app),
        "billing_tag": _quote(params.billing_tag),
        "wallet_app": _quote(params.wallet_app),
        "provider": _quote(params.wallet_provider),
        "merchant": _quote(params.merchant),
        "label_dec": _quote(labels["ACTNTDEC"]),
        "label_ant": _quote(labels["ACTNTANT"]),
        "label_cab": _quote(labels["ACTNTCAB"]),
    }


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))


def render(sql: str, day: dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS) -> str:
    """Fill the parameters of a reference SQL text.

    Shared definitions live in ``_*.sql`` files and are spliced in as ``WITH`` clauses
    where the text names them as ``$with_<part>``.
    """
    values = parameters(day, params)
    for f in os.listdir(_HERE):
        if f.startswith("_") and f.endswith(".sql"):
            with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                values["with_" + f[1:-4]] = Template(fh.read()).substitute(values).strip()
    return Template(sql).substitute(values)


def load(name: str, day: dt.date = DEFAULT_RUN_DAY, params: FeedParams = DEFAULT_PARAMS) -> str:
    """The reference SQL of job ``name`` with parameters filled in."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return render(fh.read(), day, params)
