"""Reports over small files written by the tests; their people and posts are made up."""

from lodestar.plans import file_reports as R


def test_all_reports_on_files(spark, tmp_path):
    (tmp_path / "posts.csv").write_text('1,10,,,5,"a ""b"""\r\n\n2,11,,10,7,\n1,12,,,x,java\n1,13,,,-2,java\n')
    (tmp_path / "users.csv").write_text('id,name,age,city\n1,Ann,25,"New\nTown"\n2,"B ""b""",24,\n3,,,Rome \n')
    (tmp_path / "notes.txt").write_text("spark and scala\r\nnothing\nSpark")
    (tmp_path / "first.jsonl").write_text('{"name": "A", "surname": "B", "age": 1}\n{"name": "A", "surname": "B", "age": 2}\nbroken\n')
    (tmp_path / "second.jsonl").write_text('{"name": "C", "surname": "D", "age": 3}\n{"name": "A", "surname": "B", "city": "X"}\n')
    at = str(tmp_path)
    got = R.all_reports(spark, f"{at}/posts.csv", f"{at}/users.csv", f"{at}/notes.txt", [f"{at}/first.jsonl", f"{at}/second.jsonl"], f"{at}/out")
    rows = {}
    for r in got.collect():
        rows.setdefault(r.report, []).append((r.item, r.value))
    assert sorted(rows["top_scores"]) == [("10", 5), ("11", 7), ("12", None), ("13", -2)]
    assert sorted(rows["popular_tags"]) == [('a "b"', 1), ("java", 2)]
    assert rows["users"] == [(None, 3)] and rows["users_25"] == [(None, 1)]
    assert set(rows["users_by_city"]) == {("New\nTown", 1), (None, 1), ("Rome ", 1)}
    assert dict(rows["keyword_lines"])["spark"] == 1 and dict(rows["keyword_lines"])["a"] == 2
    assert set(rows["persons"]) == {("A B", None), ("C D", 3)}
    rejected = spark.read.parquet(f"{at}/out/persons/quarantine").collect()
    assert [(r.line, r.reason) for r in rejected] == [("broken", "malformed")]
    assert spark.read.parquet(f"{at}/out/posts/schema").first().row_count == 4


def test_line_numbers_rise_across_blocks(spark, tmp_path):
    lines = [f'{{"name": "n", "surname": "s", "age": {i}}}' for i in range(3000)]
    (tmp_path / "people.jsonl").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = R.person_lines(spark, [f"{tmp_path}/people.jsonl"], f"{tmp_path}/out").orderBy("record_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in got] == lines and len({r.record_id for r in got}) == 3000


def test_batches_in_one_folder_go_by_their_number(spark, tmp_path):
    for batch, age in ((9, 1), (10, 2)):
        (tmp_path / f"in/batch_id={batch}").mkdir(parents=True)
        (tmp_path / f"in/batch_id={batch}/people.jsonl").write_text(f'{{"name": "n", "surname": "s", "age": {age}}}\n')
    assert [r.age for r in R.persons_report(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()] == [2]
