"""The quality gate against a plain check of every record, and its two tables against the source."""

import datetime as dt
import operator
import re
from collections import Counter

import pytest

from ledgerline.plans import gate
from ledgerline.plans.bronze import account_latest, customer_latest, txn_latest
from ledgerline.sources import tables
from tests.helpers import bag

COMPARE = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "=": operator.eq, "!=": operator.ne, "<>": operator.ne}
LATEST = {"customer_changes": customer_latest, "account_changes": account_latest, "txn_changes": txn_latest}


@pytest.fixture
def strict_dir(spark, odd_dir, tmp_path):
    """The odd tables with more rules than they come with, some of which can't be applied."""
    more = [("customer_changes", "email", "UNIQUE", None, "ERROR", True), ("customer_changes", "email", "UNIQUE", None, "ERROR", True),
            ("customer_changes", "phone", "NOT_NULL", None, "WARN", True), ("account_changes", "balance", "RANGE", "balance >= 0", "ERROR", True),
            ("txn_changes", "amount", "RANGE", "amount > 0", "WARN", True), ("txn_changes", "amount", "RANGE", None, "ERROR", True),
            ("txn_changes", "amount", "SHAPE", None, "ERROR", True), ("txn_changes", "nothing", "NOT_NULL", None, "ERROR", True),
            ("elsewhere", "amount", "NOT_NULL", None, "ERROR", True), ("txn_changes", "account_id", "NOT_NULL", None, "ERROR", False)]
    rules = spark.read.parquet(f"{odd_dir}/quality_rules.parquet")
    added = spark.createDataFrame([(*r, dt.datetime(2025, 1, i + 1)) for i, r in enumerate(more)], rules.schema)
    rules.union(added).write.parquet(f"{tmp_path}/quality_rules.parquet")
    for name in LATEST:
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    return str(tmp_path)


def expected(spark, folder):
    rules = {tuple(r)[:5] for r in tables.read_table(spark, folder, "quality_rules").where("is_active")
             .select("source_table", "column_name", "rule_type", "rule_value", "severity").collect()}
    found = []
    for source, latest in LATEST.items():
        records = latest(spark, folder).collect()
        times = {column: Counter(r[column] for r in records) for column in (records[0].asDict() if records else ())}
        for record in records:
            broken = []
            for _, column, kind, value, severity in (r for r in rules if r[0] == source and r[1] in records[0]):
                own = record[column]
                if kind == "NOT_NULL":
                    bad = own is None
                elif kind == "UNIQUE":
                    bad = own is not None and times[column][own] > 1
                elif kind == "RANGE" and value:
                    _, sign, limit = re.fullmatch(r"\s*(\w+)\s*([<>=!]+)\s*(-?[\d.]+)\s*", value).groups()
                    bad = own is not None and not COMPARE[sign](float(own), float(limit))
                else:
                    bad = False
                if bad:
                    broken.append((column, kind, value, severity))
            apart = any(b[3] == "ERROR" for b in broken)
            found += [(source, str(record[0]), *b, apart) for b in broken]
    return Counter(found)


def test_gate_equals_a_check_of_each_record(spark, strict_dir, tmp_path):
    report = gate.pass_gate(spark, strict_dir, f"{tmp_path}/out").collect()
    assert Counter(map(tuple, report)) == expected(spark, strict_dir)
    assert {r.quarantined for r in report} == {True, False}
    for source, latest in LATEST.items():
        apart = {r.record_key for r in report if r.source_table == source and r.quarantined}
        clean, kept = (spark.read.parquet(f"{tmp_path}/out/{part}/{source}").collect() for part in ("clean", "quarantine"))
        assert {str(r[0]) for r in kept} == apart and not apart & {str(r[0]) for r in clean}
        assert bag(clean) + bag(kept) == bag(latest(spark, strict_dir).collect())
