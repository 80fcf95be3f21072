"""Every report family over a parameter grid in one job, appended to the histories.

The games are summed once per season and value; all reports of the grid are then
answered from these totals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.labels import band_label, home_away_label
from statline.functions.predicates import band_limits
from statline.operators import summaries
from statline.plans.history import HISTORY_KEYS, current_epoch_path, to_history_json
from statline.plans.warehouse import write_parquet
from statline.session import fresh_folder

PHASES = ("regular", "playoff")


@dataclass
class Grid:
    """Report parameters: seasons and, per banded family, (first low limit, step, width, count)."""

    y0: int = 1966
    y1: int = 2021
    temperature: tuple[float, float, float, int] = (-10, 10, 9, 11)
    spread: tuple[float, float, float, int] = (0, 0.5, 0.5, 41)
    line: tuple[float, float, float, int] = (25, 5, 4.5, 9)
    families: list[str] = field(
        default_factory=lambda: ["homeaway", "teams", "temperature", "spreadhits", "overunder"]
    )


def requests(spark: SparkSession, team_list: DataFrame, grid: Grid) -> DataFrame:
    """The reports of the grid, as ``summaries.answer`` takes them."""
    y0, y1 = grid.y0, grid.y1
    rows: list[tuple] = []
    if "homeaway" in grid.families:
        rows += [("homeaway/all", home_away_label(y0, y1, phase), f"league {phase}", y0, y1, 0.0, 0.0) for phase in PHASES]
    banded = {
        "temperature": (grid.temperature, "temperature", [("temperature", "TEMP"), ("temperaturescore", "TEMPSCORE")]),
        "spreadhits": (grid.spread, "spread", [("spreadhits", "SPREADHITS")]),
        "overunder": (grid.line, "line", [("overunder", "OVERUNDER")]),
    }
    for family in set(grid.families) & set(banded):
        (low, step, width, count), subject, reports = banded[family]
        for i in range(count):
            ends = [float(low + i * step), float(low + i * step + width)]
            # Spread limits are given as positive points and stored with a minus sign.
            hi, lo = band_limits(*[-x for x in ends] if subject == "spread" else ends)
            rows += [(folder, band_label(prefix, y0, y1, hi, lo), subject, y0, y1, lo, hi) for folder, prefix in reports]
    found = spark.createDataFrame(rows, summaries.REQUESTS.replace(summaries.LIMIT_TYPE, "double"))
    if "teams" in grid.families:
        teams = team_list.select(F.upper(F.trim("team_id")).alias("team")).distinct()
        each = teams.select("team", F.explode(F.array(*map(F.lit, PHASES))).alias("phase"))
        label = F.concat("team", F.lit(f"HAD{y0}{y1}"), "phase")
        found = found.union(each.select(F.lit("homeaway/teams"), label, F.concat("team", F.lit(" "), "phase"), F.lit(y0), F.lit(y1), F.lit(0.0), F.lit(0.0)))
    return found.select(*[F.col(c).cast(t) for c, t in (x.split() for x in summaries.REQUESTS.split(", "))])


def run_batch(spark: SparkSession, sources: summaries.Sources, team_list: DataFrame, grid: Grid | None = None) -> DataFrame:
    """All report rows of the grid: folder, type_stat and a map of measures."""
    totals = write_parquet(spark, summaries.totals(sources), fresh_folder(spark, "report-totals"))
    return summaries.answer(totals, requests(spark, team_list, grid or Grid()))


def append_batch(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Append every batch row to the history of its folder (the six appends run as
    concurrent Spark jobs over the same stored rows)."""
    from concurrent.futures import ThreadPoolExecutor

    def append(item: tuple[str, list[tuple[str, str]]]) -> None:
        folder, keys = item
        part = rows.where(F.col("folder") == folder).select(
            "type_stat", *[F.col("measures")[c].alias(c) for c, _ in keys if c != "type_stat"]
        )
        to_history_json(part, folder).coalesce(1).write.mode("append").text(current_epoch_path(spark, root, folder))

    with ThreadPoolExecutor(max_workers=len(HISTORY_KEYS)) as pool:
        list(pool.map(append, HISTORY_KEYS.items()))


def report_batch(
    spark: SparkSession, sources: summaries.Sources, team_list: DataFrame, root: str, grid: Grid | None = None
) -> DataFrame:
    """Run the grid, append all rows to their histories, and return the rows.

    The rows (bounded by the grid size) are computed once, for the six history appends
    and the caller.
    """
    rows = write_parquet(spark, run_batch(spark, sources, team_list, grid), fresh_folder(spark, "report-batch"))
    append_batch(spark, rows, root)
    return rows
