"""Property tests on generated inputs. Each example is one Spark job over
many generated rows, so the number of examples stays small."""

import json
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodestar.operators import relational as rel
from lodestar.sources import feeds, nodes
from lodestar.sources.text import split_lines

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

cell = st.one_of(
    st.from_regex(r"-?[0-9]{1,12}", fullmatch=True),
    st.sampled_from(["", " 5", "+3", "1.5", "NaN", "x", "abc", "2147483648", "-2147483648", "007"]),
    st.text(alphabet="abcé -", max_size=6),
    st.text(alphabet="ab,c", max_size=5).map(lambda t: '"' + t.replace('"', '""') + '"'),
)
line = st.lists(cell, min_size=0, max_size=8).map(",".join).flatmap(
    lambda l: st.sampled_from([l, l + "\r"])
)


text = st.lists(st.sampled_from(["a", "b", " ", "\t", "é", "\n", "\r", "\r\n", "Spark"]), max_size=30).map("".join)


def python_lines(content):
    if content == "":
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", content))


@SETTINGS
@given(st.lists(text, min_size=1, max_size=20))
def test_line_split_matches_python(spark, contents):
    df = spark.createDataFrame(list(enumerate(contents)), "file_id long, content string")
    got = sorted((r.file_id, r.line_no, r.value) for r in split_lines(df).collect())
    exp = sorted((i, n + 1, v) for i, c in enumerate(contents) for n, v in enumerate(python_lines(c)))
    assert got == exp


keys = st.lists(st.tuples(st.sampled_from(["a", "b", None, "A", " a"]), st.integers(-3, 3)), min_size=0, max_size=80)


@SETTINGS
@given(keys, keys)
def test_group_counts_sum_and_union_counts_add(spark, left, right):
    l = spark.createDataFrame(left, "k string, v int")
    r = spark.createDataFrame(right, "k string, v int")
    counts = {row.k: row.n for row in rel.count_by(l, ["k"], "n").collect()}
    assert counts == dict(Counter(k for k, _ in left))
    assert sum(counts.values()) == len(left)
    assert rel.union_all([l, r]).count() == len(left) + len(right)


@SETTINGS
@given(keys, st.integers(1, 7))
def test_top_k_is_unchanged_by_repartitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int")
    def order():
        return [rel.F.col("v").desc_nulls_last(), rel.F.col("k").asc_nulls_last()]

    a = [tuple(r) for r in rel.top_k(df, order(), 5).collect()]
    b = [tuple(r) for r in rel.top_k(df.repartition(parts), order(), 5).collect()]
    assert a == b


item = st.fixed_dictionaries(
    {},
    optional={
        "cve": st.fixed_dictionaries({"CVE_data_meta": st.fixed_dictionaries({"ID": st.sampled_from(["CVE-1", "CVE-2"])})}),
        "impact": st.fixed_dictionaries(
            {}, optional={"baseMetricV3": st.fixed_dictionaries({"cvssV3": st.fixed_dictionaries({"baseScore": st.floats(0, 10)})})}
        ),
    },
)
document = st.one_of(
    st.lists(item, max_size=5).map(lambda items: json.dumps({"CVE_data_type": "CVE", "CVE_Items": items}, indent=1)),
    st.just('{"CVE_data_type": "CVE"}'),
    st.lists(item, min_size=1, max_size=3).map(lambda items: json.dumps({"CVE_Items": items})[:-3]),
)


@SETTINGS
@given(st.lists(document, min_size=1, max_size=8))
def test_flattened_rows_equal_summed_array_sizes(spark, bodies):
    files = spark.createDataFrame(
        [(i, f"f{i}", 2002, None, b) for i, b in enumerate(bodies)],
        "file_id long, file_path string, feed_year int, fetchedAt timestamp, body string",
    )
    expected = 0
    for b in bodies:
        try:
            doc = json.loads(b)
        except ValueError:
            continue
        expected += len(doc.get("CVE_Items", []))
    assert feeds.feed_items(files).count() == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=20))
def test_upsert_is_idempotent(spark, tmp_path_factory, records):
    rows = [(n, s, a, i, 1) for i, (n, s, a) in enumerate(records)]
    df = spark.createDataFrame(rows, "name string, surname string, age long, record_id long, batch_id long")
    store = str(tmp_path_factory.mktemp("store"))
    nodes.upsert_nodes(spark, store, "P", df, ["name", "surname"], ["age"], "record_id")
    first = Counter(tuple(r) for r in nodes.read_nodes(spark, store, "P").collect())
    nodes.upsert_nodes(spark, store, "P", df, ["name", "surname"], ["age"], "record_id")
    assert Counter(tuple(r) for r in nodes.read_nodes(spark, store, "P").collect()) == first
    last = {}
    for n, s, a, i, _ in rows:
        last[(n, s)] = (a, i)
    assert {(r.name, r.surname): (r.age, r.last_record_id) for r in nodes.read_nodes(spark, store, "P").collect()} == last


@SETTINGS
@given(
    st.lists(st.floats(-50, 50, allow_nan=False), min_size=1, max_size=300),
    st.lists(st.tuples(st.sampled_from(["b", None]), st.floats(-5, 5, allow_nan=False)), max_size=20),
)
def test_exact_median_with_a_hot_key(spark, hot, others):
    import statistics

    from lodestar.plans.posts import exact_median_by

    rows = [("a", v) for v in hot] + others
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.m) for r in exact_median_by(df, "k", "v", "n", "m").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert got.keys() == groups.keys()
    for k, vs in groups.items():
        assert got[k][0] == len(vs)
        assert abs(got[k][1] - statistics.median(vs)) < 1e-9


words_text = st.lists(st.sampled_from(["Spark", "spark", "a.b", "é", " ", "\t", "\n", "\r\n", " ", " ", "x"]), max_size=25).map("".join)


@SETTINGS
@given(st.lists(words_text, min_size=1, max_size=12))
def test_word_frequencies_match_python_split(spark, contents):
    from lodestar.operators import text as txt

    df = spark.createDataFrame(list(enumerate(contents)), "file_id long, content string")
    got = {r.word: (r.occurrences, r.n_files) for r in txt.word_frequencies(df, "content", "file_id").collect()}
    occ, files = Counter(), {}
    for i, c in enumerate(contents):
        for w in c.split():
            occ[w] += 1
            files.setdefault(w, set()).add(i)
    assert got == {w: (n, len(files[w])) for w, n in occ.items()}


cities = st.lists(st.sampled_from(["New", "new", "NEW", "York", " ", "  ", "\t", " ", "Zürich", "ZÜRICH"]), max_size=6).map("".join)


@SETTINGS
@given(st.lists(st.one_of(st.none(), cities), min_size=1, max_size=40))
def test_city_key_folds_case_and_white_space(spark, values):
    from lodestar.functions.columns import city_key

    df = spark.createDataFrame([(v,) for v in values], "city string")
    got = [r.k for r in df.select(city_key("city").alias("k")).collect()]
    expected = []
    for v in values:
        folded = None if v is None else " ".join(v.split()).lower()
        expected.append(folded or None)
    assert got == expected


json_value = st.one_of(st.none(), st.integers(-5, 200), st.text(alphabet="aZé ", max_size=4))
person = st.fixed_dictionaries({}, optional={"name": json_value, "surname": json_value, "age": st.one_of(st.none(), st.integers(0, 120)), "city": json_value, "x": st.integers()})


def person_line():
    encoded = st.builds(lambda o, a: json.dumps(o, ensure_ascii=a), person, st.booleans())
    padded = st.builds(lambda l, p: p + l + p, encoded, st.sampled_from(["", " ", "  "]))
    broken = encoded.map(lambda l: l[:-1])
    return st.one_of(padded, broken, st.just("[1, 2]"), st.just('{"name": "a"} tail'), st.just(""))
