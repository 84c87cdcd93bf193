"""CSV files of unknown shape: names and types come from all files, missing values and faults included."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from veritab.sources.csv_files import read_csv_inferred


def _folder(tmp_path, *files) -> str:
    for i, text in enumerate(files):
        (tmp_path / f"part-{i}.csv").write_text(text, encoding="utf-8")
    return str(tmp_path)


def test_types_come_from_all_files(spark, tmp_path):
    df = read_csv_inferred(spark, _folder(
        tmp_path,
        'a,b.b,big,text, odd name ,none,date\n1,1,9223372036854775807,1,x,NA,2024-01-02\nNA,N/A,1,2, y ,,2024-01-03\n',
        'a,b.b,big,text, odd name ,none,date\n 3 ,2.5e1,9223372036854775808,three,"a ""b""\nc,d",nan,NULL\n-4,NaN,NA,"NA",None,None,2024-01-02\n'))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("a", "bigint"), ("b.b", "double"), ("big", "double"), ("text", "string"), (" odd name ", "string"), ("none", "double"), ("date", "string")]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([
        (1, 1.0, 9223372036854775807.0, "1", "x", None, "2024-01-02"), (None, None, 1.0, "2", " y ", None, "2024-01-03"),
        (3, 25.0, 9223372036854775808.0, "three", 'a "b"\nc,d', None, None), (-4, None, None, None, None, None, "2024-01-02")], key=repr)


def test_own_tokens_for_missing_values(spark, tmp_path):
    df = read_csv_inferred(spark, _folder(tmp_path, "a,b\n-,NA\n7,x\n"), null_tokens=("-",))
    assert df.dtypes == [("a", "bigint"), ("b", "string")]
    assert sorted(df.collect(), key=repr) == [(7, "x"), (None, "NA")]


@pytest.mark.parametrize("broken", ["a,b\n1\n", "a,b\n1,2,3\n", "b,a\n1,2\n"])
def test_a_broken_file_fails_the_job(spark, tmp_path, broken):
    folder = _folder(tmp_path, "a,b\n1,2\n", broken)
    with pytest.raises(Py4JJavaError, match="MALFORMED|does not conform"):
        read_csv_inferred(spark, folder).count()
