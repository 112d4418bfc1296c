"""Line rules of the text formats."""

from __future__ import annotations

from centrum.sources import centroids, cluster_lists, points


def _lines(spark, texts):
    rows = [("f.csv", i, "d", t, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "file_name string, line_no long, dataset string, line string, observed_at timestamp, loaded_at timestamp"
    )


def test_point_line_reasons(spark):
    texts = ["1,2\r", "+3,-4", "5,6,extra", "7, 8", "", "x,y", "9", "1.5,2", "2147483648,0", "1,",
             "-2147483648,2147483647", "2\r,3", "4,5\r\r", "0;0"]
    got = {r["line_no"]: r["reason"] for r in points.parse(_lines(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [
        None, None, None, "format", "blank", "format", "fields", "format", "range", "format",
        None, "format", "format", "fields",
    ]
    pts = {r["line_no"]: (r["x"], r["y"], r["line"]) for r in points.valid_points(_lines(spark, texts)).collect()}
    assert pts[0] == (1, 2, "1,2")
    assert pts[1] == (3, -4, "+3,-4")
    assert pts[2] == (5, 6, "5,6,extra")
    assert pts[10] == (-2147483648, 2147483647, "-2147483648,2147483647")


def test_repeated_lines_count_once(spark):
    rows = [("f", 0, "d", "1,2", None, None)] * 3 + [("f", 1, "d", "1,2", None, None)]
    df = spark.createDataFrame(
        rows, "file_name string, line_no long, dataset string, line string, observed_at timestamp, loaded_at timestamp"
    )
    assert points.valid_points(df).count() == 2
    assert {(r["line_no"], r["copies"]) for r in points.repeated_deliveries(df).collect()} == {(0, 3)}


def test_centroid_files(spark):
    files = spark.createDataFrame(
        [
            ("crlf", "1,2\r\n3,4\r\n"),
            ("lf_no_final", "5,6\n7,8"),
            ("empty", ""),
            ("header", "x,y\r\n1,2\r\n"),
            ("padded", "1, 2\r\n"),
            ("blank_tail", "1,2\r\n\r\n"),
            ("repeat", "1,1\n1,1\n"),
        ],
        "centroid_set string, content string",
    )
    checks = {r["centroid_set"]: tuple(r)[1:] for r in centroids.validate_files(files).collect()}
    assert checks["crlf"] == (2, True, None, 2)
    assert checks["lf_no_final"] == (2, True, None, 2)
    assert checks["empty"] == (0, False, None, None)
    assert checks["header"] == (2, False, 0, None)
    assert checks["padded"] == (1, False, 0, None)
    assert checks["blank_tail"] == (2, False, 1, None)
    assert checks["repeat"] == (2, True, None, 1)
    rows = sorted(tuple(r) for r in centroids.read_centroids(files).collect())
    assert rows == [("crlf", 0, 1, 2), ("crlf", 1, 3, 4), ("lf_no_final", 0, 5, 6), ("lf_no_final", 1, 7, 8),
                    ("repeat", 0, 1, 1), ("repeat", 1, 1, 1)]


def test_saved_iterations_skip_cut_files(spark):
    saved = spark.createDataFrame(
        [("r", 1, "1,2\n3,4\n"), ("r", 2, "1,2\n3,"), ("r", 3, ""), ("r", 4, "5,6\r\n")],
        "run_id string, iteration int, content string",
    )
    rows = sorted(tuple(r) for r in centroids.read_saved(saved).collect())
    assert rows == [("r", 1, 0, 1, 2), ("r", 1, 1, 3, 4), ("r", 4, 0, 5, 6)]


def test_cluster_lists(spark):
    lines = spark.createDataFrame(
        [("a", 0, "h|0,0|2,0"), ("a", 1, "h|10,0|12,0|"), ("a", 2, "h"),
         ("b", 0, "h|1,2||3,4"), ("c", 0, "h|1,2,3"), ("d", 0, "9,9|1,1")],
        "list_file string, line_no long, line string",
    )
    members = sorted(tuple(r) for r in cluster_lists.read_members(lines).collect())
    assert members == [("a", 0, 0, 0, 0), ("a", 0, 1, 2, 0), ("a", 1, 0, 10, 0), ("a", 1, 1, 12, 0),
                       ("d", 0, 0, 1, 1)]
    bad = sorted(tuple(r) for r in cluster_lists.invalid_members(lines).collect())
    assert bad == [("b", 0, 1, ""), ("c", 0, 0, "1,2,3")]


def test_valid_lines_are_those_without_a_reason(spark, monkeypatch):
    """The short way to valid lines agrees with the full rules, also where lines are dealt out.

    The lines are made up for the test."""
    fields = ["", "1", "+1", "-07", " 1", "1 ", "1\n", "1\r", "x", "1.0", "2147483647", "2147483648", "-2147483648", "-2147483649"]
    lines = [f"{a},{b}{rest}" for a in fields for b in fields for rest in ("", "\r", "\r\r", ",", ",a,b\r", "\n")] + [*fields, None]
    raw = spark.createDataFrame([("f", i // 2, "d", line) for i, line in enumerate(lines)], "file_name string, line_no long, dataset string, line string")
    expected = points.parse(raw).where("reason is null").select("line", "text", "x", "y").collect()
    for most in (points.TASK_LINES, 100):
        monkeypatch.setattr(points, "TASK_LINES", most)
        found = points.dealt_out(points.valid_lines(raw), raw)
        assert sorted(found.select("line", "text", "x", "y").collect()) == sorted(expected) and len(expected) > 100
    assert found.rdd.getNumPartitions() >= len(lines) / 100
