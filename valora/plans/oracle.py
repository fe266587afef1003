"""DuckDB SQL stating what each query returns, run over the input tables
registered as views under their names.  The statements live beside the plan
modules (``*_sql.py``); tests compare each query with its statement."""

from __future__ import annotations

from valora.plans import contracts_sql, curves_sql, ledger_sql, quotes_sql, sheets_sql

SQL_MODULES = [quotes_sql, contracts_sql, curves_sql, sheets_sql, ledger_sql]


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in SQL_MODULES:
        out.update(module.SQL)
    return out
