import io
import os
import zipfile

from statline.schemas import GAME_COLUMNS
from statline.sources import archives, csv

HEADER = ",".join(GAME_COLUMNS)


def test_csv_by_position(spark, scratch):
    # Made-up lines: a short row, a long row, a quoted comma and a doubled quote.
    path = os.path.join(scratch, "games.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n")
        f.write("9/1/2000,2000,1,FALSE,Alpha,10\n")
        f.write(",".join(["x"] * 17) + ",extra,more\n")
        f.write('9/2/2000,2000,2,FALSE,Alpha,1,2,Beta,A,-3,40,"Field, North ""Old""",FALSE, 70 ,,,\n')
    rows = csv.read_games_csv(spark, path).collect()
    assert len(rows) == 3
    assert rows[0].score_home == "10" and rows[0].score_away is None and rows[0].weather_detail is None
    assert rows[1].weather_detail == "x"
    assert rows[2].stadium == 'Field, North "Old"' and rows[2].weather_temperature == " 70 "


def test_csv_round_trip(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(os.path.join(small_dir, "game_scores.parquet"))
    csv.write_delimited(raw, os.path.join(scratch, "out"))
    back = csv.read_games_csv(spark, os.path.join(scratch, "out"))
    expected = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in GAME_COLUMNS])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_zipped_csv(spark):
    # Made-up archives: two good ones, one without the scores member, one truncated.
    good1 = _zip({"game_scores.csv": HEADER + "\r\n9/1/2000,2000,1,FALSE,A,1,2,B\r\n\r\n", "team_list.csv": "x\n"})
    good2 = _zip({"game_scores.csv": HEADER + '\n9/2/2000,2000,2,FALSE,C,3,4,D,,,,"a,b"\n' + HEADER + "\n"})
    none = _zip({"stadium_list.csv": "y\n"})
    broken = good1[: len(good1) // 2]
    df = spark.createDataFrame(
        [("a1.zip", good1), ("a2.zip", good2), ("a3.zip", none), ("a4.zip", broken)],
        "archive_name string, content binary",
    )
    rows = sorted(archives.read_zipped_csv(df).collect(), key=lambda r: r.archive_name)
    assert [r.archive_name for r in rows] == ["a1.zip", "a2.zip"]
    assert rows[0].team_away == "B" and rows[0].team_favorite_id is None
    assert rows[1].stadium == "a,b"
    problems = {r.archive_name: r.problem for r in archives.archive_problems(archives.member_texts(df)).collect()}
    assert problems == {"a3.zip": "missing member", "a4.zip": "unreadable"}
    members = archives.archive_members(df).collect()
    assert {(r.archive_name, r.member_name) for r in members if r.readable and r.member_name == "game_scores.csv"} == {
        ("a1.zip", "game_scores.csv"), ("a2.zip", "game_scores.csv")}
    assert [r.readable for r in members if r.archive_name == "a4.zip"] == [False]


def test_archive_table(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "archives.parquet"))
    rows = archives.read_zipped_csv(df)
    members = archives.archive_members(df)
    with_member = {r.archive_name for r in members.where("member_name = 'game_scores.csv'").collect()}
    assert {r.archive_name for r in rows.select("archive_name").distinct().collect()} <= with_member


def test_damaged_members(spark):
    # Made-up archives with one damaged member each: another file's, and the scores file's.
    text = HEADER + "\n9/1/2000,2000,1,FALSE,A,1,2,B\n"

    def damaged(member):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
            for name in ("game_scores.csv", "stadium_list.csv"):
                z.writestr(name, text)
            at = z.getinfo(member).header_offset + 30 + len(member)
        data = bytearray(buf.getvalue())
        data[at : at + 20] = b"\xff" * 20
        return bytes(data)

    df = spark.createDataFrame(
        [("other.zip", damaged("stadium_list.csv")), ("scores.zip", damaged("game_scores.csv"))],
        "archive_name string, content binary",
    )
    assert [r.archive_name for r in archives.read_zipped_csv(df).collect()] == ["other.zip"]
    problems = archives.archive_problems(archives.member_texts(df)).collect()
    assert [(r.archive_name, r.problem) for r in problems] == [("scores.zip", "damaged member")]
    listed = {(r.archive_name, r.member_name) for r in archives.archive_members(df).collect()}
    assert listed == {("other.zip", "game_scores.csv"), ("scores.zip", "stadium_list.csv")}


def test_delimited_files_hold_a_bounded_number_of_rows(spark, small_dir, scratch, monkeypatch):
    from pathlib import Path

    from statline.tables import game_scores

    raw = game_scores(spark, small_dir).limit(250).coalesce(1)
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 100)
    csv.write_delimited(raw, f"{scratch}/bounded")
    assert len(list(Path(f"{scratch}/bounded").glob("*.csv"))) == 3
    assert csv.read_games_csv(spark, f"{scratch}/bounded").count() == 250


def test_copies_meet_in_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    from statline.operators import quality
    from statline.tables import game_scores

    raw = game_scores(spark, small_dir).limit(250)
    monkeypatch.setattr(quality, "COMPARED_ROWS", 100)
    assert quality.dedupe_game_rows(raw.union(raw)).rdd.getNumPartitions() == 6
    assert quality.dedupe_game_rows(raw.union(raw)).count() == raw.distinct().count()
