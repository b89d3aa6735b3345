"""Text sources: exact round trips against the stored tables, and strict parsing."""

import pytest
from pyspark.sql import functions as F

from helpers import canon
from marquee.sources import pages as P
from marquee.sources import ratings as R
from marquee.sources import text as X
from marquee.sources.tables import read_table


def test_ratings_text_round_trip_keeps_current_ratings(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "rating_log")
    path = str(tmp_path / "ratings")
    X.write_ratings_text(log, path)
    back = X.read_ratings_text(spark, path)
    assert back.count() == log.count()
    cols = ["user_id", "item_id", "rating", "ts"]
    assert canon(R.latest_ratings(back).select(*cols).collect()) == \
        canon(R.latest_ratings(log).select(*cols).collect())
    assert sorted(r["seq"] for r in back.select("seq").collect()) == list(range(log.count()))


def test_ratings_text_fails_on_a_malformed_line(spark, tmp_path):
    # A made-up ratings file whose second line is deliberately corrupted.
    path = tmp_path / "bad.tsv"
    path.write_text("1\t2\t3\t100\n1\tx\t4\t100\n")
    with pytest.raises(Exception):
        X.read_ratings_text(spark, str(path)).collect()


def test_page_text_round_trip_parses_like_the_table(spark, odd_dir, tmp_path):
    stored = read_table(spark, odd_dir, "page_lines").orderBy("line_id")
    lines = [r["line"] for r in stored.collect()]
    path = tmp_path / "pages.tsv"
    path.write_text("".join(line + "\n" for line in lines))
    back = X.read_page_lines_text(spark, str(path))
    assert [r["line"] for r in back.orderBy("line_id").collect()] == lines
    ours = canon(P.parse_examples(back).select("page_id", "category", "label", "features").collect())
    want = canon(P.parse_examples(stored).select("page_id", "category", "label", "features").collect())
    assert ours == want


def test_hourly_text_round_trip(spark, odd_dir, tmp_path):
    hourly = read_table(spark, odd_dir, "hourly_rides")
    station = hourly.select("station_id").first()[0]
    one = hourly.where(F.col("station_id") == station).drop("station_id")
    path = str(tmp_path / "hourly")
    one.write.option("header", "false").option("dateFormat", "yyyy-MM-dd").csv(path)
    back = X.read_hourly_text(spark, path, station_id=station)
    assert canon(back.collect()) == canon(hourly.where(F.col("station_id") == station).collect())


def test_line_numbers_follow_file_order_when_files_differ_in_size(spark, tmp_path):
    lines = [f"line {i}" for i in range(400)]
    (tmp_path / "part-00000").write_text(lines[0] + "\n")
    (tmp_path / "part-00001").write_text("\n".join(lines[1:390]) + "\n")
    (tmp_path / "part-00002").write_text("\n".join(lines[390:]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # several blocks a file
    try:
        rows = X.read_page_lines_text(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line"] for r in sorted(rows, key=lambda r: r["line_id"])] == lines
    assert sorted(r["line_id"] for r in rows) == list(range(400))
