"""The command line writes where it is told and reports failures through its exit status."""

from cellar import cli


def test_copy_table_writes_target(spark, sf0001, tmp_path):
    target = str(tmp_path / "copy")
    assert cli.main(["copy-table", "--tables", sf0001, "--target", target]) == 0
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{sf0001}/people.parquet").count()


def test_refusing_an_existing_target_exits_non_zero(spark, sf0001, tmp_path):
    target = str(tmp_path / "copy")
    assert cli.main(["copy-table", "--tables", sf0001, "--target", target]) == 0
    assert cli.main(["copy-table", "--tables", sf0001, "--target", target]) == 1


def test_unreachable_database_exits_non_zero(spark, sf0001):
    # No database is started: the URL names a driver that is not installed.
    assert cli.main(["export-jdbc", "--tables", sf0001, "--url", "jdbc:nosuchdb://nowhere/db", "--table", "t"]) == 1


def test_jdbc_rows_keep_key_name_and_age(spark):
    from cellar.sources.jdbc import people_rows_for_jdbc

    df = spark.createDataFrame([("2001", "ann", None, "170")], "rowkey string, name string, age string, height string")
    assert [tuple(r) for r in people_rows_for_jdbc(df).collect()] == [("2001", "ann", None)]


def test_text_files_are_imported(spark, tmp_path):
    folder, target = tmp_path / "landed", str(tmp_path / "people")
    folder.mkdir()
    (folder / "a b.txt").write_bytes(b"\xef\xbb\xbfk1,old,1,2\r\nk2,ann,3,4\rk2,bob, 5,6\n,none,1,2\nk3,short\nk5,first,1,2\n")
    (folder / "a!b.txt").write_bytes("k5,last,1,2\nk1,mid,1,2\nk4,é,7,8,,\r\nk4,é,9,8".encode())
    (folder / "a+b.txt").write_bytes(b"k1,new,1,2\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "12")
    try:
        assert cli.main(["import-text-files", "--files", str(folder), "--target", target]) == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [
        ("k1", "new", "1", "2"), ("k2", "bob", " 5", "6"), ("k4", "é", "9", "8"), ("k5", "last", "1", "2")]


def test_text_files_in_folders_are_imported(spark, tmp_path):
    (tmp_path / "landed" / "2025-01-02" / "late").mkdir(parents=True)
    (tmp_path / "landed" / "2025-01-01").mkdir()
    (tmp_path / "landed" / "2025-01-02" / "late" / "people-1.csv").write_bytes(b"k1,new,1,2\n")
    (tmp_path / "landed" / "2025-01-01" / "people-9.csv").write_bytes(b"k1,old,1,2\nk2,only,1,2\n")
    target = str(tmp_path / "people")
    assert cli.main(["import-text-files", "--files", str(tmp_path / "landed"), "--target", target]) == 0
    assert sorted(r["name"] for r in spark.read.parquet(target).collect()) == ["new", "only"]


def test_a_folder_without_files_fails(spark, tmp_path):
    (tmp_path / "landed" / "empty").mkdir(parents=True)
    assert cli.main(["import-text-files", "--files", str(tmp_path / "landed"), "--target", str(tmp_path / "people")]) == 1
