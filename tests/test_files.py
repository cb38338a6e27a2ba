"""Readers and writers through real files in the formats they name."""

import glob
import json
import os
from collections import Counter

import pytest

from lodestar.functions.columns import extract_fields
from lodestar.operators import relational as rel
from lodestar.plans import feeds
from lodestar.sources.csv_files import read_csv
from lodestar.sources.text import read_lines


def test_text_files_give_one_row_per_line(spark, tmp_path):
    path = tmp_path / "readme.txt"
    path.write_bytes(b"Spark is fast\r\n\r\nscala and spark\nlast")
    rows = [r.value for r in read_lines(spark, str(path)).collect()]
    assert rows == ["Spark is fast", "", "scala and spark", "last"]
    assert rel.count_rows(read_lines(spark, str(path))).first()["row_count"] == 4


def test_csv_readers(spark, tmp_path):
    # Made-up dump rows covering short, long and bad cells.
    (tmp_path / "posts.csv").write_text('1,10,,,5,spark\n2,11,,10,x,\n1,12,"",,3000000000,"a,b"\n2,13\n1,14,,,1,t,extra\n')
    typed = read_csv(spark, str(tmp_path / "posts.csv"), "postTypeId INT, id INT, acceptedAnswer STRING, parentId INT, score INT, tag STRING")
    assert [tuple(r) for r in typed.orderBy("id").collect()] == [
        (1, 10, None, None, 5, "spark"),
        (2, 11, None, 10, None, None),
        (1, 12, None, None, None, "a,b"),
        (2, 13, None, None, None, None),
        (1, 14, None, None, 1, "t"),
    ]
    inferred = read_csv(spark, str(tmp_path / "posts.csv"))
    assert inferred.columns[:6] == ["_c0", "_c1", "_c2", "_c3", "_c4", "_c5"]
    assert dict(inferred.dtypes)["_c1"] == "int"
    # Made-up users with a header in another column order.
    (tmp_path / "users.csv").write_text("city,age,name,id\nParis,30,Ann,1\n,24,Bob,2\n")
    users = read_csv(spark, str(tmp_path / "users.csv"), "id INT, name STRING, age INT, city STRING", header=True)
    # The header's names are ignored: cells bind by position, so these rows,
    # written in another column order, do not parse as the declared types.
    assert [tuple(r) for r in users.collect()] == [(None, "30", None, "1"), (None, "24", None, "2")]


def _feed(items):
    return json.dumps({"CVE_data_type": "CVE", "CVE_Items": items}, indent=2)


def _item(cve_id, descriptions, score=None):
    it = {"cve": {"CVE_data_meta": {"ID": cve_id}, "description": {"description_data": descriptions}}, "impact": {}}
    if score is not None:
        it["impact"]["baseMetricV3"] = {"cvssV3": {"baseScore": score, "baseSeverity": "HIGH"}, "exploitabilityScore": 1.0, "impactScore": 2.0}
    return it


def test_feed_etl_on_files(spark, tmp_path):
    # Made-up feed documents: several descriptions, an empty list, no v3 metrics, an ID in two years.
    years = [2002, 2003]
    (tmp_path / "nvdcve-1.1-2002.json").write_text(_feed([
        _item("CVE-1", [{"lang": "fr", "value": "premier"}, {"lang": "en", "value": "second"}], 7.5),
        _item("CVE-2", []),
    ]))
    (tmp_path / "nvdcve-1.1-2003.json").write_text(_feed([_item("CVE-1", [{"lang": "en", "value": "again"}])]))
    out = str(tmp_path / "out")
    rows = feeds.run_cve_etl_on_files(spark, str(tmp_path / "nvdcve-1.1-{year}.json"), out, years)
    assert Counter(tuple(r) for r in rows.collect()) == Counter([
        ("CVE-1", "premier", 7.5, "HIGH", 1.0, 2.0),
        ("CVE-2", None, None, None, None, None),
        ("CVE-1", "again", None, None, None, None),
    ])
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    with pytest.raises(Exception):
        feeds.run_cve_etl_on_files(spark, str(tmp_path / "nvdcve-1.1-{year}.json"), out, [2002, 2004]).collect()
    (tmp_path / "nvdcve-1.1-2004.json").write_text(_feed([_item("CVE-3", [])])[:-20])
    with pytest.raises(Exception):
        feeds.run_cve_etl_on_files(spark, str(tmp_path / "nvdcve-1.1-{year}.json"), str(tmp_path / "o2"), [2004]).collect()


def test_extract_fields_and_explode_records(spark):
    df = spark.createDataFrame(
        [({"a": {"b": 1}}, [1, 2]), (None, []), ({"a": None}, None)], "s struct<a: struct<b: int>>, xs array<int>"
    )
    assert [r.v for r in df.select(*extract_fields({"v": "s.a.b"})).collect()] == [1, None, None]
    assert sorted(r.x for r in rel.explode_records(df, "xs", "x").collect()) == [1, 2]
