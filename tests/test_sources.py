"""Readers of tab-separated deliveries."""

from __future__ import annotations

from reelspark.sources.tables import read_genres_tsv, read_ratings_tsv


def test_ratings_tsv_numbers_lines_in_file_order(spark, scratch):
    header = "userID\tmovieID\trating\tdate_day\tdate_month\tdate_year\tdate_hour\tdate_minute\tdate_second"
    # Made-up lines for the test, including an empty rating and NaN.
    lines = ["75\t3\t1.0\t29\t10\t2006\t23\t17\t16", "75\t32\t4.5\t29\t10\t2006\t23\t23\t44",
             "78\t110\t\t1\t1\t2001\t0\t0\t0", "80\t1\tNaN\t2\t2\t2002\t2\t2\t2"]
    with open(f"{scratch}/a.tsv", "w") as f:
        f.write("\n".join([header, *lines]) + "\n")
    got = read_ratings_tsv(spark, f"{scratch}/a.tsv").orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [1, 2, 3, 4]
    assert [r["movieID"] for r in got] == [3, 32, 110, 1]
    assert got[2]["rating"] is None and got[3]["rating"] != got[3]["rating"]
    with open(f"{scratch}/g.tsv", "w") as f:
        f.write("movieID\tgenre\n1\tAdventure\n1\tComedy\n")
    assert sorted(tuple(r) for r in read_genres_tsv(spark, f"{scratch}/g.tsv").collect()) == [
        (1, "Adventure"), (1, "Comedy")]


def test_json_records_absent_keys_are_null(spark, scratch):
    from reelspark.sources.tables import read_json_records
    # Made-up records: one complete, one missing its rating, one with an extra key.
    with open(f"{scratch}/r.json", "w") as f:
        f.write('{"line_no": 1, "userID": 5, "movieID": 7, "rating": 4.5}\n'
                '{"line_no": 2, "userID": 6, "movieID": 8}\n'
                '{"line_no": 3, "userID": 6, "movieID": 9, "rating": 1.0, "note": "x"}\n')
    rows = read_json_records(spark, f"{scratch}/r.json", "rated_movies").orderBy("line_no").collect()
    assert [r["rating"] for r in rows] == [4.5, None, 1.0]
    assert rows[0]["date_year"] is None
