import os

from statline.plans import cli, history
from statline.sources import csv
from statline.tables import game_scores, team_names


def test_rebuild_and_batch_from_text_files(spark, small_dir, scratch, capsys):
    teams, games = os.path.join(scratch, "teams"), os.path.join(scratch, "games")
    csv.write_delimited(team_names(spark, small_dir), teams)
    csv.write_delimited(game_scores(spark, small_dir), games)
    assert cli.main(["rebuild-warehouse", "--teams", teams, "--games", games,
                     "--database", "cli_wh", "--location", os.path.join(scratch, "wh")]) == 0
    out = capsys.readouterr().out
    assert '"table_name": "seasons_data", "row_count": 7000' in out or '"row_count": 7000' in out
    assert spark.table("cli_wh.spread").count() > 0
    hist = os.path.join(scratch, "history")
    assert cli.main(["report-batch", "--teams", teams, "--games", games, "--history", hist,
                     "--line-bands", "30,10,9.5,3"]) == 0
    saved = history.list_results(spark, hist, "overunder").collect()
    assert 0 < len(saved) <= 3
    assert all(r.type_stat.startswith("OVERUNDER19662021") for r in saved)
