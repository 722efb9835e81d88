"""Keyed user loads, copies, catalog registration, scans and the text readers."""

from __future__ import annotations

import glob
import os

import pytest

from creditlens import schemas
from creditlens.operators.keyed import read_keyed_users
from creditlens.plans import warehouse
from creditlens.sources import jdbc, text
from creditlens.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_keyed_import_keeps_first_row_and_skips_reloads(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    dest = f"{scratch}/users"
    first = warehouse.import_users_keyed_job(spark, data_dir, dest)
    n = assert_same_rows(first, warehouse.KEYED_USERS_TABLE_SQL, data_dir)
    again = warehouse.import_users_keyed_job(spark, data_dir, dest)
    assert again.count() == n
    assert again.exceptAll(first).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_copy_users_round_trips_exactly(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    dest = f"{scratch}/copy"
    copied = warehouse.copy_users_to_files_job(spark, data_dir, dest)
    keyed = read_keyed_users(spark, data_dir)
    assert copied.exceptAll(keyed).count() == 0 and keyed.exceptAll(copied).count() == 0
    files = [f for f in glob.glob(f"{dest}/part-*")]
    assert len(files) >= 4
    with open(sorted(files)[0], encoding="utf-8") as fh:
        assert not fh.readline().startswith("uid")


def test_copy_keeps_empty_text_trailing_spaces_and_nulls(spark, scratch):
    # Made-up users whose sex codes need exact text.
    users = spark.createDataFrame([(1, 20, "", None, None), (2, None, "2 ", None, 1.5), (3, 25, None, None, None)],
                                  schemas.USER)
    back = sorted(tuple(r) for r in warehouse.copy_users_to_files(users, f"{scratch}/u", 2).collect())
    assert back == sorted(tuple(r) for r in users.collect())


def test_land_and_register_is_repeatable(spark, sf001, scratch):
    dest = f"{scratch}/landed"
    first = {r.table_name: r.landed_rows for r in warehouse.land_and_register_tables(
        spark, sf001, dest, database="landed_check").collect()}
    again = {r.table_name: r.landed_rows for r in warehouse.land_and_register_tables(
        spark, sf001, dest, database="landed_check").collect()}
    assert first == again
    assert assert_same_rows(warehouse.land_and_register_tables(spark, sf001, dest, database="landed_check"),
                            warehouse.LAND_AND_REGISTER_TABLES_SQL, sf001) == 5


@pytest.mark.parametrize("name,job,sql", [
    ("scan_order_columns", warehouse.scan_order_columns, warehouse.SCAN_ORDER_COLUMNS_SQL),
    ("sql_over_named_tables", warehouse.sql_over_named_tables, warehouse.BORROWERS_PURCHASES_SQL),
    ("read_user_ages", warehouse.read_user_ages, warehouse.READ_USER_AGES_SQL),
    ("preview_users", warehouse.preview_users, warehouse.PREVIEW_USERS_SQL),
    ("upsert_keyed_rows", warehouse.upsert_keyed_rows, warehouse.UPSERT_KEYED_ROWS_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_warehouse_queries_match_oracle(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_scan_without_columns_returns_all(spark, sf0001):
    assert warehouse.scan_order_columns(spark, sf0001, []).columns == schemas.ORDER.fieldNames()


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_reader_matches_header_names_and_sets_aside_bad_lines(spark, scratch):
    # Made-up loan totals; the header lists the columns in another order.
    _write(f"{scratch}/sums/a.csv", ["month,uid,loan_sum", "2016-11,1,10.5", ",2,3", "2016-11,x1,5",
                                     "2016-11,12,abc", "2016-11,13"])
    rows, rejects = text.read_csv_with_header(spark, f"{scratch}/sums", schemas.LOAN_SUM)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "2016-11", 10.5), (2, None, 3.0)]
    assert rejects.count() == 3
    with pytest.raises(Exception):
        text.read_csv_with_header(spark, f"{scratch}/sums", schemas.LOAN_SUM, strict=True)[0].collect()


def test_positional_reader_drops_headers_anywhere(spark, scratch):
    # Made-up order lines with a repeated header in the middle and one short line.
    header = "uid,buy_time,price,qty,cate_id,discount"
    _write(f"{scratch}/orders/p1.csv", [header, "1,2016-11-01,10.5,2,3,0.0", header, "2,2016-11-02,,1,,1.5"])
    _write(f"{scratch}/orders/p2.csv", [header, "3,2016-11-03,1.0,1,1", "4,bad-date,1.0,1,1,0"])
    rows, rejects = text.read_positional(spark, f"{scratch}/orders", schemas.ORDER)
    got = sorted(tuple(r) for r in rows.collect())
    assert [r[0] for r in got] == [1, 2]
    assert got[1][2] is None and got[1][4] is None
    assert rejects.count() == 2


def test_positional_reader_reads_back_the_orders(spark, sf0001, scratch):
    from pyspark.sql import functions as F
    orders = read_table(spark, sf0001, "t_order")
    lines = orders.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in orders.columns]))
    lines.repartition(3).write.text(f"{scratch}/o")
    rows, rejects = text.read_positional(spark, f"{scratch}/o", schemas.ORDER)
    assert rejects.count() == 0
    assert rows.exceptAll(orders).count() == 0 and orders.exceptAll(rows).count() == 0


def test_registration_follows_the_requested_folder(spark, sf0001, sf001, scratch):
    small = {r.table_name: r.landed_rows for r in warehouse.land_and_register_tables(
        spark, sf0001, f"{scratch}/a", database="moving_check").collect()}
    large = {r.table_name: r.landed_rows for r in warehouse.land_and_register_tables(
        spark, sf001, f"{scratch}/b", database="moving_check").collect()}
    assert large["t_order"] == read_table(spark, sf001, "t_order").count() > small["t_order"]


def test_files_with_different_headers_fail_loudly(spark, tmp_path):
    (tmp_path / "a.csv").write_text("uid,month,loan_sum\n1,2016-11,2.5\n")
    rows, _ = text.read_csv_with_header(spark, str(tmp_path), schemas.LOAN_SUM)
    assert rows.first().loan_sum == 2.5
    (tmp_path / "b.csv").write_text("loan_sum,month,uid\n3,2016-11,4\n")
    rows, _ = text.read_csv_with_header(spark, str(tmp_path), schemas.LOAN_SUM)
    with pytest.raises(Exception, match="header"):
        rows.collect()


def test_views_of_the_caller_stay(spark, sf0001):
    spark.range(3).createOrReplaceTempView("t_order")
    warehouse.sql_over_named_tables(spark, sf0001).count()
    assert warehouse.scan_order_columns(spark, sf0001).columns == ["uid", "price", "qty", "discount"]
    assert spark.table("t_order").columns == ["id"] and spark.table("t_order").count() == 3
    spark.catalog.dropTempView("t_order")
    warehouse.scan_order_columns(spark, sf0001)
    assert "t_order" not in [view.name for view in spark.catalog.listTables() if view.isTemporary]


def test_merge_statement_in_the_form_the_database_knows():
    args = ("t_user", "t_user_staging", ["uid"], ["age"])
    assert jdbc.merge_statement("jdbc:mysql://host/credit", *args) == (
        "INSERT INTO t_user (uid, age) SELECT uid, age FROM t_user_staging ON DUPLICATE KEY UPDATE age = VALUES(age)")
    assert jdbc.merge_statement("jdbc:postgresql://host/credit", *args) == (
        "MERGE INTO t_user t USING t_user_staging s ON t.uid = s.uid WHEN MATCHED THEN UPDATE SET age = s.age "
        "WHEN NOT MATCHED THEN INSERT (uid, age) VALUES (s.uid, s.age)")
