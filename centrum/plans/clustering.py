"""Clustering jobs over a folder of tables (``point_lines``, ``run_configs``,
``centroid_files``, ``saved_iterations``).

Each job takes the Spark session and the folder, runs on the whole tables and
returns its result as a DataFrame. Jobs that keep outputs (history, centroid
text, labelled points) write them under ``out``, by default the session's
output root (``centrum.workspace``).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum import workspace
from centrum.functions.literal import literal_table
from centrum.functions.text import centroid_text
from centrum.operators import drift as drift_ops
from centrum.operators.assign import label, sets_frame
from centrum.operators.ordering import with_position
from centrum.operators.outlines import outlines
from centrum.plans import kmeans
from centrum.plans import runs as run_plans
from centrum.plans.tables import Tables
from centrum.sinks import snapshots
from centrum.sinks import text as text_sink
from centrum.sources import centroids as centroid_src
from centrum.sources import points as point_src

STEP_COLUMNS = ["run_id", "ord", "cx", "cy", "n_points", "converged"]
CONVERGE_COLUMNS = ["run_id", "ord", "cx", "cy", "n_points", "iterations", "converged"]


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return posixpath.join(out, name) if out else workspace.path(spark, name)


def fit_variant(
    spark: SparkSession, folder: str, variants, engine: str = "arrow", tables: Tables | None = None
) -> run_plans.Fitted:
    t = tables or Tables(spark, folder)
    return run_plans.fit_configured(
        spark, t["run_configs"], t["centroid_files"], t["point_lines"], variants, engine=engine
    )


def _keep_outputs(fitted: run_plans.Fitted, out: str | None, history: bool = True) -> None:
    spark = fitted.spark
    if not fitted.outcomes:
        return
    if history:
        run_plans.write_history(fitted.history(), _out(spark, out, "history"))
    text_sink.write_centroids(fitted.finals(), _out(spark, out, "centroids_text"))


def kmeans_step(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One iteration of every 'step' run from its start file; ``converged`` tells
    whether every new centroid lies within the threshold of a start centroid.
    Malformed lines of the runs' data sets go to a quarantine table."""
    t = Tables(spark, folder)
    fitted = fit_variant(spark, folder, ["step"], tables=t)
    _keep_outputs(fitted, out, history=False)
    datasets = sorted({fitted.configs[r].dataset for r in fitted.outcomes})
    lines = t["point_lines"].where(F.col("dataset").isin(datasets))
    point_src.invalid_lines(lines).write.mode("overwrite").parquet(_out(spark, out, "quarantine"))
    return fitted.finals().select(*STEP_COLUMNS)


def kmeans_fixed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exactly ``max_iter`` iterations of every 'fixed' run, then the test of the
    last two iterations."""
    fitted = fit_variant(spark, folder, ["fixed"])
    _keep_outputs(fitted, out)
    return fitted.finals().select(*STEP_COLUMNS)


def kmeans_converge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Iterate every 'converge' run until convergence (tested from iteration 2)
    or its cap."""
    fitted = fit_variant(spark, folder, ["converge"])
    _keep_outputs(fitted, out)
    return fitted.finals().select(*CONVERGE_COLUMNS)


def kmeans_preaggregated(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The converging fit of 'preaggregated' runs. Every iteration already sums
    mergeable partials (per task, then across tasks), so results do not depend
    on how points are split."""
    fitted = fit_variant(spark, folder, ["preaggregated"])
    _keep_outputs(fitted, out)
    return fitted.finals().select(*CONVERGE_COLUMNS)


def _cluster_outputs(spark: SparkSession, folder: str, out: str | None, write: bool = True):
    t = Tables(spark, folder)
    fitted = fit_variant(spark, folder, ["cluster"], tables=t)
    labelled = run_plans.label_points(fitted, t["point_lines"]) if fitted.outcomes else None
    if write and fitted.outcomes:
        _keep_outputs(fitted, out)
    return fitted, labelled


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return literal_table(spark, [], ddl)


LABEL_DDL = (
    "run_id string, file_name string, line_no long, x long, y long, ord int, cx long, "
    "cy long, line string"
)


def kmeans_cluster(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit every 'cluster' run, then label every point of its data set with the
    nearest final centroid; writes history, final centroids, the labelled
    points as ``cx,cy<TAB>line`` text and a summary row per run."""
    fitted, labelled = _cluster_outputs(spark, folder, out)
    if labelled is None:
        return _empty(spark, LABEL_DDL)
    labelled = workspace.cut_lineage(labelled)
    write_assignments(labelled, _out(spark, out, "assignments_text"))
    fitted.summary().write.mode("overwrite").parquet(_out(spark, out, "cluster_summary"))
    return labelled


def configured_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Execute every run_configs row by its variant and settings; final centroids
    of all valid runs. Writes history, centroid text, labelled points of
    'cluster' runs and one summary row per run."""
    t = Tables(spark, folder)
    fitted = fit_variant(spark, folder, None, tables=t)
    _keep_outputs(fitted, out)
    fitted.summary().write.mode("overwrite").parquet(_out(spark, out, "run_summary"))
    cluster_runs = [r for r, c in fitted.configs.items() if c.variant == "cluster" and r in fitted.outcomes]
    if cluster_runs:
        sub = run_plans.Fitted(
            spark, fitted.configs, fitted.status, fitted.starts,
            {r: fitted.outcomes[r] for r in cluster_runs}, fitted.dataset_points, fitted.points,
        )
        write_assignments(run_plans.label_points(sub, t["point_lines"]), _out(spark, out, "assignments_text"))
    return fitted.finals()


def run_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One outcome row per configured run: status, k at start and end,
    iterations, converged, points and elapsed time."""
    return fit_variant(spark, folder, None).summary()


def centroid_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Centroids after every iteration of every valid iterative run, written as a
    history table partitioned by run and iteration (a rerun replaces the run's rows)."""
    fitted = fit_variant(spark, folder, ["fixed", "converge", "preaggregated", "cluster"])
    history = fitted.history()
    if fitted.outcomes:
        path = _out(spark, out, "history")
        run_plans.write_history(history, path)
    return history


def convergence_trace(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per iterative run and iteration i >= 2: the greatest drift from iteration
    i-1 and whether it passes the run's threshold."""
    fitted = fit_variant(spark, folder, ["fixed", "converge", "preaggregated", "cluster"])
    history = fitted.history()
    thresholds = literal_table(
        spark,
        [(r, fitted.configs[r].threshold) for r in fitted.outcomes],
        "run_id string, threshold double",
    )
    drift = drift_ops.centroid_drift(history, ["run_id"])
    return drift_ops.pair_convergence(drift, ["run_id"], thresholds).select(
        "run_id", "iteration", "max_drift", "converged"
    )


def empty_clusters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Start centroids of every valid run that attract no point in the first
    iteration: 'repeat' when an earlier line of the file has equal
    coordinates, else 'no_points'."""
    t = Tables(spark, folder)
    configs = run_plans.read_configs(t["run_configs"])
    sets = run_plans.start_centroids(spark, configs, t["centroid_files"])
    runs = [
        kmeans.Run(r, c.dataset, sets[c.start_set], 1, c.threshold, stop_early=False)
        for r, c in sorted(configs.items())
        if c.start_set in sets
    ]
    if not runs:
        return _empty(spark, "run_id string, ord int, cx long, cy long, reason string")
    datasets = sorted({r.dataset for r in runs})
    weighted = workspace.cut_lineage(
        point_src.weighted_points(t["point_lines"].where(F.col("dataset").isin(datasets)))
    )
    sums = kmeans.first_sums(weighted, runs)
    rows = []
    for r in runs:
        hit = sums.get(r.run_id, {})
        for o, c in enumerate(r.start):
            if o not in hit:
                reason = "repeat" if c in r.start[:o] else "no_points"
                rows.append((r.run_id, o, c[0], c[1], reason))
    return literal_table(spark, rows, "run_id string, ord int, cx long, cy long, reason string")


def kmeans_per_dataset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit every data set from its own five-centroid start file ``<dataset>_k5``
    (at most 50 iterations, threshold 0.5), all data sets in the same jobs."""
    t = Tables(spark, folder)
    datasets = [r["dataset"] for r in t["point_lines"].select("dataset").distinct().collect()]
    configs = {
        d: run_plans.Config(d, d, f"{d}_k5", "converge", 50, 0.5) for d in datasets
    }
    sets = run_plans.start_centroids(spark, configs, t["centroid_files"])
    runs = [
        kmeans.Run(d, d, sets[c.start_set], 50, 0.5, stop_early=True)
        for d, c in sorted(configs.items())
        if c.start_set in sets
    ]
    weighted = workspace.cut_lineage(
        point_src.weighted_points(t["point_lines"].where(F.col("dataset").isin([r.dataset for r in runs])))
    )
    outcomes = kmeans.fit(weighted, runs)
    rows = [
        (d, o, cx, cy, n, out_.iterations, out_.converged)
        for d, out_ in sorted(outcomes.items())
        for o, cx, cy, n in out_.final
    ]
    return literal_table(
        spark, rows,
        "dataset string, ord int, cx long, cy long, n_points long, iterations int, converged boolean",
    )


# ---- outputs of 'cluster' runs -------------------------------------------------

def order_rows(labelled: DataFrame) -> DataFrame:
    """Labelled points with ``key`` (the centroid's text) and ``seq``, the 1-based
    position within the run ordered by key bytes, file_name bytes, line_no."""
    keyed = labelled.withColumn("key", centroid_text(F.col("cx"), F.col("cy")))
    return with_position(keyed, ["run_id"], ["run_id", "key", "file_name", "line_no"])


def write_assignments(labelled: DataFrame, path: str) -> None:
    """Write ``cx,cy<TAB>line`` per point, per run, in centroid-text order."""
    rows = labelled.withColumn("key", centroid_text(F.col("cx"), F.col("cy"))).withColumn(
        "text", F.concat(F.col("key"), F.lit("\t"), F.col("line"))
    )
    text_sink.write_grouped_text(rows, path, "run_id", ["key", "file_name", "line_no"])


def order_by_cluster(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labelled points of each 'cluster' run in byte order of their centroid's
    text, with their position ``seq``; also writes the lines as text in that order."""
    _, labelled = _cluster_outputs(spark, folder, out, write=False)
    if labelled is None:
        return _empty(spark, "run_id string, key string, file_name string, line_no long, seq long")
    labelled = workspace.cut_lineage(labelled)
    write_assignments(labelled, _out(spark, out, "ordered_text"))
    return order_rows(labelled).select("run_id", "key", "file_name", "line_no", "seq")


def write_centroids_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Final centroids of every valid run as ``cx,cy`` text lines, one output
    per run in ord order."""
    fitted = fit_variant(spark, folder, None)
    finals = fitted.finals()
    if fitted.outcomes:
        text_sink.write_centroids(finals, _out(spark, out, "centroids_text"))
    return finals.select("run_id", "ord", centroid_text(F.col("cx"), F.col("cy")).alias("text"))


def write_assignments_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labelled points of each 'cluster' run as ``cx,cy<TAB>original line``."""
    _, labelled = _cluster_outputs(spark, folder, out, write=False)
    if labelled is None:
        return _empty(spark, "run_id string, file_name string, line_no long, text string")
    labelled = workspace.cut_lineage(labelled)
    write_assignments(labelled, _out(spark, out, "assignments_text"))
    return labelled.select(
        "run_id",
        "file_name",
        "line_no",
        F.concat(centroid_text(F.col("cx"), F.col("cy")), F.lit("\t"), F.col("line")).alias("text"),
    )


# Members concatenated per chunk before the lines are assembled.
LIST_CHUNK = 4096


def cluster_list_lines(labelled: DataFrame) -> DataFrame:
    """One pipe-delimited line per run and final centroid: ``cx,cy|x,y|x,y...``.

    Members are concatenated in bounded chunks first (partial strings of at
    most ``LIST_CHUNK`` members), then the chunks of a line are joined.
    """
    members = labelled.withColumn(
        "_chunk", F.pmod(F.xxhash64("file_name", "line_no"), F.lit(1 << 30))
    )
    counts = labelled.groupBy("run_id", "ord").agg(F.count(F.lit(1)).alias("_n"))
    members = members.join(counts, ["run_id", "ord"]).withColumn(
        "_chunk", F.pmod(F.col("_chunk"), F.greatest(F.lit(1), F.ceil(F.col("_n") / LIST_CHUNK)))
    )
    chunks = members.groupBy("run_id", "ord", "_chunk").agg(
        F.any_value("cx").alias("cx"),
        F.any_value("cy").alias("cy"),
        F.concat_ws("", F.collect_list(F.concat(F.lit("|"), centroid_text(F.col("x"), F.col("y"))))).alias("_text"),
        F.count(F.lit(1)).alias("_members"),
    )
    return chunks.groupBy("run_id", "ord").agg(
        F.any_value("cx").alias("cx"),
        F.any_value("cy").alias("cy"),
        F.concat_ws("", F.collect_list("_text")).alias("_text"),
        F.sum("_members").alias("members"),
    ).select(
        "run_id",
        F.col("ord").cast("long").alias("line_no"),
        F.concat(centroid_text(F.col("cx"), F.col("cy")), F.col("_text")).alias("line"),
        F.col("members").cast("long").alias("members"),
    )


def write_cluster_lists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The final clustering of each 'cluster' run as a cluster-list file (one line
    per final centroid, cluster id = ord), ready for silhouette scoring."""
    _, labelled = _cluster_outputs(spark, folder, out, write=False)
    if labelled is None:
        return _empty(spark, "run_id string, line_no long, line string, members long")
    lines = workspace.cut_lineage(cluster_list_lines(labelled))
    text_sink.write_grouped_text(
        lines.withColumn("text", F.col("line")), _out(spark, out, "cluster_lists"), "run_id", ["line_no"]
    )
    return lines


def cluster_sizes_by_source(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per final cluster of each 'cluster' run: points from each point file and
    their share of the cluster."""
    _, labelled = _cluster_outputs(spark, folder, out, write=False)
    if labelled is None:
        return _empty(spark, "run_id string, ord int, file_name string, n long, share double")
    per_file = labelled.groupBy("run_id", "ord", "file_name").agg(F.count(F.lit(1)).alias("n"))
    totals = per_file.groupBy("run_id", "ord").agg(F.sum("n").alias("_total"))
    return per_file.join(totals, ["run_id", "ord"]).select(
        "run_id", "ord", "file_name", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def cluster_outlines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The convex outline and its area for every final cluster of each 'cluster' run, to draw
    it on a map."""
    fitted = fit_variant(spark, folder, ["cluster"])
    if not fitted.outcomes:
        return _empty(spark, "run_id string, ord int, n_points long, outline string, area double")
    return outlines(label(fitted.points, fitted.final_sets(), ["dataset"], ["dataset", "x", "y"]))


# ---- stopped runs ------------------------------------------------------------

def _last_saved(spark: SparkSession, saved: DataFrame, iterations: int) -> dict[str, dict[int, list]]:
    """Per run, its last valid saved iteration and up to ``iterations`` - 1 right before it."""
    last = saved.groupBy("run_id").agg(F.max("iteration").alias("_last"))
    wanted = saved.join(last, "run_id").where(F.col("iteration") > F.col("_last") - iterations).drop("_last")
    n = wanted.count()
    if n > run_plans.START_ROW_LIMIT:
        raise ValueError(f"saved iterations hold {n} centroids, more than {run_plans.START_ROW_LIMIT}")
    state: dict[str, dict[int, list]] = {}
    for r in wanted.orderBy("run_id", "iteration", "ord").collect():
        state.setdefault(r["run_id"], {}).setdefault(r["iteration"], []).append((r["cx"], r["cy"]))
    return state


RESUMED_DDL = "run_id string, iteration int, ord int, cx long, cy long, resumed boolean"


def _resume(spark: SparkSession, folder: str, out: str | None) -> dict[str, kmeans.Outcome]:
    """Finish the stopped runs and write their whole history: the saved iterations up
    to the last valid one, m, and the new ones numbered on from there. What is wrong with
    the other saved files goes to a report."""
    t = Tables(spark, folder)
    configs = run_plans.read_configs(t["run_configs"])
    report = centroid_src.saved_report(t["saved_iterations"]).where(~F.col("valid"))
    snapshots.replace(report, _out(spark, out, "saved_iteration_rejects"), "run_id")
    saved = centroid_src.read_saved(t["saved_iterations"])
    runs = []
    for run_id, its in _last_saved(spark, saved, 2).items():
        cfg = configs.get(run_id)
        if cfg is None or cfg.variant not in kmeans.VARIANTS:
            continue
        m = max(its)
        base = kmeans.run_for(run_id, cfg.dataset, cfg.variant, its[m], cfg.max_iter, cfg.threshold)
        base.first = m + 1
        base.before_start = its.get(m - 1)
        runs.append(base)
    if not runs:
        return {}
    datasets = sorted({r.dataset for r in runs})
    weighted = workspace.cut_lineage(
        point_src.weighted_points(t["point_lines"].where(F.col("dataset").isin(datasets)))
    )
    outcomes = kmeans.fit(weighted, runs)
    kept = saved.where(F.col("run_id").isin(list(outcomes))).select("run_id", "iteration", "ord", "cx", "cy", F.lit(False).alias("resumed"))
    new = [(run_id, it, o, cx, cy, True) for run_id, o_ in outcomes.items() for it, o, cx, cy, _ in o_.history]
    run_plans.write_history(kept.unionByName(literal_table(spark, new, RESUMED_DDL)), _out(spark, out, "resumed_history"))
    return outcomes


def kmeans_resume(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Restart stopped runs from their last valid saved iteration and finish them by
    their variant's rules; the history they end up with is kept as one table."""
    rows = [
        (run_id, o, cx, cy, o_.iterations, o_.converged)
        for run_id, o_ in sorted(_resume(spark, folder, out).items())
        for o, cx, cy, _ in o_.final
    ]
    return literal_table(spark, rows, "run_id string, ord int, cx long, cy long, iterations int, converged boolean")


def resume_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every iteration of every resumed run: the saved ones unchanged, then those run
    after the restart (``resumed``)."""
    outcomes = _resume(spark, folder, out)
    if not outcomes:
        return _empty(spark, RESUMED_DDL)
    history = run_plans.read_history(spark, _out(spark, out, "resumed_history"), RESUMED_DDL)
    return history.where(F.col("run_id").isin(list(outcomes)))


def assign_with_saved_iteration(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Label the current points of each stopped run's data set with the centroids
    of its last valid saved iteration."""
    t = Tables(spark, folder)
    configs = run_plans.read_configs(t["run_configs"])
    rows = []
    for run_id, its in _last_saved(spark, centroid_src.read_saved(t["saved_iterations"]), 1).items():
        cfg = configs.get(run_id)
        if cfg is None:
            continue
        m = max(its)
        rows.append((run_id, m, cfg.dataset, [(o, cx, cy) for o, (cx, cy) in enumerate(its[m])]))
    ddl = "run_id string, iteration int, file_name string, line_no long, ord int, cx long, cy long"
    if not rows:
        return _empty(spark, ddl)
    sets = sets_frame(spark, rows, [("run_id", "string"), ("iteration", "int"), ("dataset", "string")])
    datasets = sorted({r[2] for r in rows})
    pts = point_src.point_coordinates(t["point_lines"].where(F.col("dataset").isin(datasets)))
    labelled = label(pts, sets, key=["dataset"], point_key=["file_name", "line_no"])
    return labelled.select("run_id", "iteration", "file_name", "line_no", "ord", "cx", "cy")


def centroid_drift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For each valid saved iteration i >= 2 whose iteration i-1 is also valid:
    every centroid's distance to the nearest centroid of i-1."""
    t = Tables(spark, folder)
    saved = centroid_src.read_saved(t["saved_iterations"])
    return drift_ops.centroid_drift(saved, ["run_id"])


def has_converged(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Convergence test of each pair of successive valid saved iterations under
    the run's threshold, with the greatest drift."""
    t = Tables(spark, folder)
    saved = centroid_src.read_saved(t["saved_iterations"])
    drift = drift_ops.centroid_drift(saved, ["run_id"])
    thresholds = t["run_configs"].select("run_id", F.col("threshold").cast("double"))
    return drift_ops.pair_convergence(drift, ["run_id"], thresholds)
