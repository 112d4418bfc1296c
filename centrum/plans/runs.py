"""Configured clustering runs: settings table in, centroids, history and labels out.

``run_configs`` names, per run, a data set, a start-centroid file, a variant and
its own ``max_iter`` and ``threshold``. Runs are independent: one with an
unknown variant or a missing or malformed start file is reported and skipped,
and the others go on. All valid runs fit together (``centrum.plans.kmeans``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum import workspace
from centrum.operators.assign import BROADCAST_LIMIT, label, sets_frame
from centrum.plans import kmeans
from centrum.sinks import snapshots
from centrum.sources import centroids as centroid_src
from centrum.sources import points as point_src

# Most start-centroid rows collected to the driver to seed the runs.
START_ROW_LIMIT = 5_000_000

FINAL_DDL = (
    "run_id string, variant string, ord int, cx long, cy long, n_points long, "
    "iterations int, converged boolean"
)
HISTORY_DDL = "run_id string, iteration int, ord int, cx long, cy long, n_points long"
SUMMARY_DDL = (
    "run_id string, status string, k_start int, k_final int, iterations int, "
    "converged boolean, n_points long, elapsed_ms long"
)


@dataclass
class Config:
    run_id: str
    dataset: str
    start_set: str
    variant: str
    max_iter: int
    threshold: float


@dataclass
class Fitted:
    """Everything a set of configured runs produced."""

    spark: SparkSession
    configs: dict[str, Config]
    status: dict[str, str]
    starts: dict[str, list[kmeans.Centroid]]
    outcomes: dict[str, kmeans.Outcome]
    dataset_points: dict[str, int]
    points: DataFrame  # weighted (dataset, x, y, w), checkpointed

    def finals(self) -> DataFrame:
        rows = []
        for run_id, out in sorted(self.outcomes.items()):
            cfg = self.configs[run_id]
            for o, cx, cy, n in out.final:
                rows.append((run_id, cfg.variant, o, cx, cy, n, out.iterations, out.converged))
        return self.spark.createDataFrame(rows, FINAL_DDL)

    def history(self) -> DataFrame:
        rows = [
            (run_id, it, o, cx, cy, n)
            for run_id, out in sorted(self.outcomes.items())
            for it, o, cx, cy, n in out.history
        ]
        return self.spark.createDataFrame(rows, HISTORY_DDL)

    def summary(self) -> DataFrame:
        rows = []
        for run_id in sorted(self.configs):
            status = self.status[run_id]
            out = self.outcomes.get(run_id)
            if status == "ok" and out is not None:
                rows.append((
                    run_id, status, len(self.starts[run_id]), len(out.final), out.iterations,
                    out.converged, self.dataset_points.get(self.configs[run_id].dataset, 0),
                    out.elapsed_ms,
                ))
            else:
                rows.append((run_id, status, None, None, None, None, None, None))
        return self.spark.createDataFrame(rows, SUMMARY_DDL)

    def final_sets(self) -> DataFrame:
        """One row per run: run_id, dataset and its final centroid array."""
        rows = [
            (run_id, self.configs[run_id].dataset, [(o, cx, cy) for o, cx, cy, _ in out.final])
            for run_id, out in sorted(self.outcomes.items())
        ]
        return sets_frame(self.spark, rows, [("run_id", "string"), ("dataset", "string")])


def read_configs(run_configs: DataFrame, variants: Sequence[str] | None = None) -> dict[str, Config]:
    """Collect the run settings (one small row per run)."""
    df = run_configs
    if variants is not None:
        df = df.where(F.col("variant").isin(list(variants)))
    return {
        r["run_id"]: Config(
            r["run_id"], r["dataset"], r["start_set"], r["variant"],
            int(r["max_iter"]), float(r["threshold"]),
        )
        for r in df.select(
            "run_id", "dataset", "start_set", "variant", "max_iter", "threshold"
        ).collect()
    }


def start_centroids(
    spark: SparkSession, configs: dict[str, Config], centroid_files: DataFrame
) -> dict[str, list[kmeans.Centroid]]:
    """Ordered start centroids of every valid start file the runs name."""
    names = sorted({c.start_set for c in configs.values()})
    rows = centroid_src.read_centroids(
        centroid_files.where(F.col("centroid_set").isin(names)).select("centroid_set", "content")
    )
    n = rows.count()
    if n > START_ROW_LIMIT:
        raise ValueError(f"start files hold {n} centroids, more than {START_ROW_LIMIT}")
    sets: dict[str, list[tuple[int, int, int]]] = {}
    for r in rows.collect():
        sets.setdefault(r["centroid_set"], []).append((r["ord"], r["cx"], r["cy"]))
    return {name: [(cx, cy) for _, cx, cy in sorted(v)] for name, v in sets.items()}


def fit_configured(
    spark: SparkSession,
    run_configs: DataFrame,
    centroid_files: DataFrame,
    point_lines: DataFrame,
    variants: Sequence[str] | None = None,
    limit: int = BROADCAST_LIMIT,
    engine: str = "arrow",
) -> Fitted:
    """Run every configured run (optionally only some variants) by its variant."""
    configs = read_configs(run_configs, variants)
    sets = start_centroids(spark, configs, centroid_files)
    status, starts, runs = {}, {}, []
    for run_id, cfg in sorted(configs.items()):
        if cfg.variant not in kmeans.VARIANTS:
            status[run_id] = "unknown_variant"
        elif cfg.start_set not in sets:
            status[run_id] = "invalid_start"
        else:
            status[run_id] = "ok"
            starts[run_id] = sets[cfg.start_set]
            runs.append(kmeans.run_for(
                run_id, cfg.dataset, cfg.variant, starts[run_id], cfg.max_iter, cfg.threshold
            ))
    datasets = sorted({r.dataset for r in runs})
    weighted = workspace.cut_lineage(
        point_src.weighted_points(point_lines.where(F.col("dataset").isin(datasets)))
    )
    counts = {
        r["dataset"]: int(r["n"])
        for r in weighted.groupBy("dataset").agg(F.sum("w").alias("n")).collect()
    }
    outcomes = kmeans.fit(weighted, runs, limit, engine)
    return Fitted(spark, configs, status, starts, outcomes, counts, weighted)


def label_points(fitted: Fitted, point_lines: DataFrame) -> DataFrame:
    """Every valid point of each fitted run's data set with its nearest final
    centroid: run_id, file_name, line_no, x, y, ord, cx, cy, line."""
    runs = fitted.final_sets()
    datasets = sorted({fitted.configs[r].dataset for r in fitted.outcomes})
    pts = point_src.valid_points(point_lines.where(F.col("dataset").isin(datasets)))
    labelled = label(pts, runs, key=["dataset"], point_key=["file_name", "line_no"])
    return labelled.select(
        "run_id", "file_name", "line_no", "x", "y", "ord", "cx", "cy", "line"
    )


def write_history(history: DataFrame, path: str) -> None:
    """Keep the history of the given runs, partitioned by run and iteration.

    A rerun replaces all earlier rows of its run, later iterations included."""
    snapshots.replace(history, path, "run_id", ["iteration"])


def read_history(spark: SparkSession, path: str, schema: str = HISTORY_DDL, version: int | None = None) -> DataFrame:
    """The history of all runs written to ``path``, now or as of an earlier write."""
    return snapshots.read(spark, path, schema, "run_id", version)
