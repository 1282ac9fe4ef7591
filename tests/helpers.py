"""Comparison of Spark results with the same results stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("dec", str(value.quantize(Decimal("0.0001"))))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", round(value, 6))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    columns, expected = duckdb_rows(sql, folder)
    assert df.columns == columns, f"columns differ:\n{df.columns}\n{columns}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")


def table_schema(name: str) -> str:
    """DDL of the required columns of a finance table."""
    from pundi.sources.schemas import REQUIRED

    return ", ".join(f"{col} {kind}" for col, kind in REQUIRED[name])


def write_tables(spark, folder: str, rows: dict) -> str:
    """Write every finance table to ``folder`` as Parquet: ``rows[name]`` as dicts, others empty.

    Columns missing from a dict are NULL.
    """
    from pundi.sources.schemas import REQUIRED, TABLES

    for name in TABLES:
        cols = [c for c, _ in REQUIRED[name]]
        data = [tuple(r.get(c) for c in cols) for r in rows.get(name, [])]
        for r in rows.get(name, []):
            unknown = set(r) - set(cols)
            assert not unknown, f"{name}: unknown columns {unknown}"
        df = spark.createDataFrame(data, table_schema(name))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def chart_rows(accounts, saldonorm="D") -> list[dict]:
    """Chart nodes of every level for the given six-code accounts."""
    seen, out = set(), []
    for acct in accounts:
        for level in range(1, 7):
            key = tuple(acct[:level])
            if key in seen:
                continue
            seen.add(key)
            node = {f"kd_rek90_{i + 1}": key[i] for i in range(level)}
            node.update(tingkat=level, nm_rek90=f"Akun {'.'.join(map(str, key))}")
            if level == 3:
                node["saldonorm"] = saldonorm
            out.append(node)
    return out


def acct(codes) -> dict:
    return {f"kd_rek90_{i + 1}": c for i, c in enumerate(codes)}


def legacy(codes) -> dict:
    return {f"kd_rek_{i + 1}": c for i, c in enumerate(codes)}


UNIT_1 = {"kd_urusan": 1, "kd_bidang": 1, "kd_unit": 1}


def rows_of(df, order=None) -> list[dict]:
    out = [r.asDict() for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in order))
    return out
