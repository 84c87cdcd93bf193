"""Every named job of the library, for the command-line runner."""

from __future__ import annotations

from veritab.plans import (
    checks,
    cleaning,
    data_impact,
    exercises,
    grading,
    live_sessions,
    loading,
    query_costs,
    query_pairs,
    reports,
    sales,
    sales_credit,
    sessions,
    shop,
)
from veritab.sources import generate
from veritab.sources.tables import shop_tables_load
from veritab.streaming import jobs as streams


def _jobs(module, suffix="_job"):
    return {name[: -len(suffix)]: getattr(module, name)
            for name in dir(module)
            if name.endswith(suffix) and not name.startswith("_")
            and callable(getattr(module, name))}


def all_jobs() -> dict:
    """Job name -> function of (spark, data_dir)."""
    out = {}
    for module in (sales, sales_credit, shop, cleaning, exercises, grading, loading, query_costs, query_pairs, data_impact,
                   sessions, live_sessions, checks, reports, generate, streams):
        out.update(_jobs(module))
    out["shop_tables_load"] = shop_tables_load
    return dict(sorted(out.items()))
