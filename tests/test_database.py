"""Statements of keyed upserts, and the rows they accept.  No database is used; all rows are made up for the tests."""

import pytest

from playmetrics.sources.database import in_transaction, upsert_sql, upsertable


def _sql(database, update=("v", "w")):
    quote = "`{}`" if database == "mysql" else '"{}"'
    return upsert_sql(f"jdbc:{database}://host/db", quote.format, "users", "new", ["k", "j", "v", "w"], ["k", "j"], update)


def test_statements_by_database():
    assert _sql("mysql") == ("INSERT INTO users (`k`, `j`, `v`, `w`) SELECT `k`, `j`, `v`, `w` FROM new "
                             "ON DUPLICATE KEY UPDATE `v` = VALUES(`v`), `w` = VALUES(`w`)")
    assert _sql("mysql", ()).endswith("ON DUPLICATE KEY UPDATE `k` = users.`k`")
    assert _sql("postgresql") == ('INSERT INTO users ("k", "j", "v", "w") SELECT "k", "j", "v", "w" FROM new WHERE 1 = 1 '
                                  'ON CONFLICT ("k", "j") DO UPDATE SET "v" = EXCLUDED."v", "w" = EXCLUDED."w"')
    assert _sql("postgresql", ()).endswith('ON CONFLICT ("k", "j") DO NOTHING')
    assert _sql("oracle", ["w"]) == (
        'MERGE INTO users t USING new s ON (t."k" = s."k" AND t."j" = s."j") WHEN MATCHED THEN UPDATE SET "w" = s."w" '
        'WHEN NOT MATCHED THEN INSERT ("k", "j", "v", "w") VALUES (s."k", s."j", s."v", s."w")')
    assert _sql("sqlserver", ()).endswith(';') and "WHEN MATCHED" not in _sql("sqlserver", ())


class Connection:
    """Notes what is asked of it; a statement that starts with FAIL fails."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        return lambda *values: self.calls.append((name, *values))

    def prepareStatement(self, text):
        if text.startswith("FAIL"):
            raise RuntimeError(text)
        self.calls.append(text)
        return self


def test_transactions_commit_whole_or_not_at_all():
    good, bad = Connection(), Connection()
    in_transaction(good, [("A", (5, 6)), ("B", ())])
    assert good.calls == [("setAutoCommit", False), "A", ("setInt", 1, 5), ("setInt", 2, 6), ("executeUpdate",), "B",
                          ("executeUpdate",), ("commit",), ("close",)]
    with pytest.raises(RuntimeError):
        in_transaction(bad, [("A", ()), ("FAIL", ())])
    assert bad.calls[-2:] == [("rollback",), ("close",)] and ("commit",) not in bad.calls


def test_rows_that_can_be_upserted(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), (None, 1, "x"), (None, 1, "y"), ("A", 1, "")],
                                 "k string, j int, v string")
    assert {tuple(r) for r in upsertable(rows, ["k", "j"], ["v"]).collect()} == {("a", 1, None), ("a", 2, "x"), ("A", 1, "")}
    with pytest.raises(ValueError, match="several rows"):
        upsertable(rows, ["k"], ["v"])
    for keys, update in ([], ["v"]), (["k"], ["k"]), (["k"], ["other"]):
        with pytest.raises(ValueError, match="different columns"):
            upsertable(rows, keys, update)
    with pytest.raises(TypeError, match="m map"):
        upsertable(rows.selectExpr("k", "map(k, v) AS m"), ["k"], ["m"])
