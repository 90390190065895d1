"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<NAME>_SQL`` constant in the ``plans/*_sql`` modules states, in DuckDB SQL over
the tables registered as views under their own names, what the job ``<name>``
returns with its default parameters.
"""

from __future__ import annotations

from .plans import captures_sql, catalog_sql, inventory_sql, ledger_sql, reports_sql, stored_sql

MODULES = [ledger_sql, stored_sql, catalog_sql, inventory_sql, reports_sql, captures_sql]


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[:-4].lower()] = value
    return out


def query_function(name: str):
    """The library job called ``name`` (a function of (spark, base_folder))."""
    from .plans import captures, catalog, inventory, ledger, reports, snapshots, stored
    for module in (ledger, snapshots, stored, catalog, inventory, reports, captures):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
