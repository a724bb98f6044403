"""CSV files of other programs: columns by name, exact types, and faults named by file and column."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest

from cardscope import schemas
from cardscope.plans import jobs
from cardscope.sources.external_csv import MissingColumnError, read_external_csv
from cardscope.sources.table_store import MissingTableError

SCHEMA = "n long, text string, flag boolean, ratio double, day date, money decimal(18,2)"


def read(spark, folder, content):
    from pyspark.sql.types import _parse_datatype_string

    with open(f"{folder}/made_up.csv", "w", encoding="utf-8", newline="") as file:
        file.write(content)
    return read_external_csv(spark, f"{folder}/made_up.csv", _parse_datatype_string(SCHEMA))


def test_columns_are_found_by_name_and_read_exactly(spark, out_dir):
    rows = read(
        spark,
        out_dir,
        'text,more,n,day,flag,money,ratio\n" a, ""b""\nc ",x,12.0,2025-06-30,True,1.50,inf\n"",,,,,,\n,x,-3,2025-01-02 00:00:00,False,7,-inf\n\\N,x,9007199254740993,,,,0.1\n',
    ).collect()
    assert [tuple(r) for r in rows] == [
        (12, ' a, "b"\nc ', True, float("inf"), date(2025, 6, 30), Decimal("1.50")),
        (None, "", None, None, None, None),
        (-3, None, False, float("-inf"), date(2025, 1, 2), Decimal("7.00")),
        (9007199254740993, "\\N", None, 0.1, None, None),
    ]


@pytest.mark.parametrize(("column", "value"), [("n", "1.5"), ("n", "x"), ("n", "99999999999999999999"), ("flag", "yes"), ("ratio", "1,5"), ("day", "2025"), ("day", "2025-02-30"), ("money", "1.234"), ("money", " ")])
def test_an_unreadable_value_names_file_and_column(spark, out_dir, column, value):
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    line = ",".join(f'"{value}"' if x == column else "" for x in names)
    with pytest.raises(Exception, match=f"made_up.csv: column {column} cannot hold"):
        read(spark, out_dir, f"{','.join(names)}\n{line}\n").collect()


def test_a_missing_column_names_file_and_column(spark, out_dir):
    with pytest.raises(MissingColumnError, match="made_up.csv: column flag, money is missing"):
        read(spark, out_dir, "n,text,ratio,day\n1,a,1,\n")


def test_a_faulty_file_leaves_the_stored_tables_alone(spark, out_dir):
    for name, schema in schemas.PROCESSED_SCHEMAS.items():
        with open(f"{out_dir}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(",".join(schema.names) + "\n" + ",".join("x" if name == "campaigns_summary" else "" for _ in schema.names) + "\n")
    with pytest.raises(Exception, match="campaigns_summary.csv: column campaign_id"):
        jobs.external_csv_load(spark, out_dir, output_dir=f"{out_dir}/stored")
    with pytest.raises(MissingTableError):
        jobs.read_processed(spark, f"{out_dir}/stored", "transactions_processed")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_file_is_read_in_pieces_unless_a_text_has_line_breaks(spark, out_dir, end):
    header, plain = "n,text,flag,ratio,day,money", [f'{i},"a, ""{i}""",True,,,' for i in range(2000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for kind, more, pieces in (("plain", [], True), ("broken", ['2000,"x\n1,""y"",z",,,,'], False), ("stray", ['2000,x"y,"open\nclose",,,'], False)):
            folder = f"{out_dir}/{kind}"
            os.mkdir(folder)
            df = read(spark, folder, end.join([header, *plain, *more, ""]))
            assert (df.rdd.getNumPartitions() > 1) == pieces
            if kind != "stray":
                texts = {r["n"]: r["text"] for r in df.collect()}
                assert len(texts) == 2000 + len(more) and all(texts[i] == f'a, "{i}"' for i in range(2000))
                assert texts.get(2000) == ('x\n1,"y",z' if more else None)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
