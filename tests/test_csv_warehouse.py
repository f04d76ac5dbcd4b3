"""CSV reading and the warehouse: fidelity, types, errors and idempotence.

Every file here is made up for the test.
"""

import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.sources import csv as csv_source


def write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        out.write(data)
    return path


def test_bom_crlf_and_no_final_newline(spark, scratch_dir):
    path = write(scratch_dir, "t.csv", b'\xef\xbb\xbfa,b\r\nx,"line1\r\nline2"\r\ny,z')
    df = csv_source.read_csv(spark, path)
    assert df.columns == ["a", "b"]
    assert [tuple(r) for r in df.orderBy("a").collect()] == [("x", "line1\r\nline2"), ("y", "z")]


def test_quoted_text_is_kept(spark, scratch_dir):
    data = (
        'id,msg\n'
        '1,"a, b"\n'
        '2,"he said ""hi"""\n'
        '3,"two\r\nlines  "\n'
        '4,  padded \n'
        '5,emoji \U0001f600\n'
    ).encode()
    df = csv_source.read_csv(spark, write(scratch_dir, "t.csv", data))
    got = dict((r.id, r.msg) for r in df.collect())
    assert got == {
        1: "a, b",
        2: 'he said "hi"',
        3: "two\r\nlines  ",
        4: "  padded ",
        5: "emoji \U0001f600",
    }


def test_missing_tokens_and_types(spark, scratch_dir):
    data = (
        "n,x,flag,code,ts,s\n"
        "1,1.5,True,01234,2018-01-02 03:04:05,NA\n"
        "NA,,False,7,2018-01-03 00:00:00,n/a\n"
        "3,nan,true,,2018-01-04 00:00:00,text\n"
    ).encode()
    df = csv_source.read_csv(spark, write(scratch_dir, "t.csv", data))
    types = dict(df.dtypes)
    assert types == {
        "n": "bigint",
        "x": "double",
        "flag": "boolean",
        "code": "bigint",
        "ts": "string",
        "s": "string",
    }
    rows = df.orderBy("ts").collect()
    assert [r.n for r in rows] == [1, None, 3]
    assert [r.x for r in rows] == [1.5, None, None]
    assert [r.code for r in rows] == [1234, 7, None]
    assert [r.s for r in rows] == [None, None, "text"]
    assert rows[0].ts == "2018-01-02 03:04:05"


@pytest.mark.parametrize("body", [b"a,b,c\n1,2\n", b"a,b,c\n1,2,3,4\n"])
def test_malformed_records_fail(spark, scratch_dir, body):
    with pytest.raises(Exception):
        csv_source.read_csv(spark, write(scratch_dir, "bad.csv", body)).collect()


def test_declared_schema_binds_by_name(spark, scratch_dir):
    path = write(scratch_dir, "t.csv", b"a,b\n01234,5\n")
    schema = StructType([StructField("b", StringType()), StructField("a", StringType())])
    df = csv_source.read_csv(spark, path, schema=schema)
    assert [tuple(r) for r in df.collect()] == [("01234", "5")]
    partial = csv_source.read_csv(spark, path, schema=StructType([StructField("a", StringType())]))
    assert dict(partial.dtypes) == {"a": "string", "b": "bigint"}


def _exports(folder, value):
    os.makedirs(folder, exist_ok=True)
    write(folder, "one.csv", f"k,v\n1,{value}\n2,{value}\n".encode())
    write(folder, "two.csv", b'\xef\xbb\xbfa,"b,c"\r\nx,"multi\r\nline"\r\n')
