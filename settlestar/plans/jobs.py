"""End-to-end jobs: validate the feed, load the star, refresh reports, merge corrections.

Each job writes into a run folder of its own under a caller-given root, so it
never overwrites a table it reads, and makes the run visible only by appending
to the root's publish log after every table is written and checked. A job
stopped midway leaves an unpublished folder that readers never see; rerunning
it writes a new folder with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlestar.operators import cleaning, quality, reports, star as star_ops, versions
from settlestar.plans.storage import (
    latest_published,
    mark_published,
    new_run_dir,
    pin,
    published_runs,
    read_table,
    write_table,
)
from settlestar.schema import FACT_COLUMNS, FACT_TYPES, FEED_COLUMNS, Star
from settlestar.sources.feed import read_feed

DIMENSIONS = ["dim_date", "dim_merchant", "dim_card", "dim_acquirer", "dim_category"]


class KeyCheckFailed(RuntimeError):
    """A star table has NULL or repeated primary keys, or the fact has orphan keys."""


def validate_feed(spark: SparkSession, feed: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """Clean and label the feed; write accepted rows, the quarantine and the check counts.

    The labelled rows are written once, split into ``status=accepted`` and
    ``status=rejected`` folders, and read back, so the cleaning runs once however
    many steps read its result.
    """
    labelled = cleaning.prepare_feed(feed)
    status = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    labelled = labelled.withColumn("status", status)
    write_table(labelled, f"{run_dir}/labelled", ["status"])
    write_table(quality.check_counts(feed), f"{run_dir}/feed_checks")
    stored = read_table(spark, f"{run_dir}/labelled", labelled.schema)
    return {
        "labelled": stored.drop("status"),
        "accepted": cleaning.accepted(stored.where(F.col("status") == "accepted").drop("status")),
        "quarantine": stored.where(F.col("status") == "rejected").drop("status"),
    }


def write_star(star: Star, run_dir: str) -> None:
    """Write the six tables; the fact is partitioned by a derived year for date filters."""
    for name in DIMENSIONS:
        write_table(getattr(star, name), f"{run_dir}/{name}")
    fact = star.fact_interchange.withColumn(
        "year", (F.col("date_key") / 10000).cast("int")
    )
    write_table(fact, f"{run_dir}/fact_interchange", ["year"])


def read_star(spark: SparkSession, run_dir: str) -> Star:
    tables = {name: read_table(spark, f"{run_dir}/{name}") for name in DIMENSIONS}
    fact = read_table(spark, f"{run_dir}/fact_interchange", f"{FACT_TYPES}, year int").select(*FACT_COLUMNS)
    return Star(**tables, fact_interchange=fact)


def verify_keys(star: Star) -> None:
    """Fail unless every primary key is non-NULL and unique and no foreign key is orphaned."""
    bad_pk = star_ops.check_primary_keys(star).where(
        (F.col("null_keys") > 0) | (F.col("duplicate_keys") > 0)
    )
    bad_fk = star_ops.check_foreign_keys(star).where(F.col("orphan_rows") > 0)
    problems = [r.asDict() for r in bad_pk.collect()] + [r.asDict() for r in bad_fk.collect()]
    if problems:
        raise KeyCheckFailed(f"star keys do not hold: {problems}")


def load_star(spark: SparkSession, rows: DataFrame, run_dir: str) -> Star:
    """Build dimensions from accepted rows, store them, look keys up in the stored copies,
    store the fact, and check keys. Returns the stored star.

    Looking keys up in the stored dimensions gives the planner their file sizes,
    so small dimensions are broadcast from the start.
    """
    for name, dim in star_ops.build_dimensions(rows).items():
        write_table(dim, f"{run_dir}/{name}")
    dims = {name: read_table(spark, f"{run_dir}/{name}") for name in DIMENSIONS}
    fact = star_ops.build_fact(rows, dims).withColumn(
        "year", (F.col("date_key") / 10000).cast("int")
    )
    write_table(fact, f"{run_dir}/fact_interchange", ["year"])
    stored = read_star(spark, run_dir)
    verify_keys(stored)
    return stored


def run_load(
    spark: SparkSession, feed_path: str, root: str, publish: bool = True
) -> tuple[str, dict[str, DataFrame], Star]:
    """Validate the feed at ``feed_path`` and load the star into a new run folder under ``root``.

    The run is published once the key checks have passed, unless the caller
    publishes it later together with more tables.
    """
    run_dir = new_run_dir(root, "load")
    cleaned = validate_feed(spark, read_feed(spark, feed_path), run_dir)
    loaded = load_star(spark, cleaned["accepted"], run_dir)
    if publish:
        mark_published(spark, root, run_dir, "load")
    return run_dir, cleaned, loaded


def incremental_load(
    spark: SparkSession,
    rows: DataFrame,
    prior: dict[str, DataFrame],
    run_dir: str,
) -> Star:
    """Load accepted rows into a star whose merchant, acquirer and category dimensions exist.

    ``prior`` holds merchant_keys, acquirer_keys and category_keys. Each is
    extended with the rows' unseen members (old keys kept) and written as a new
    table; the prior tables are only read. Date and card dimensions are built fresh.
    Fails if a key of the result is missing, repeated or without its member, as it is
    when an earlier dimension gives one key to two members.
    """
    dims = {
        "dim_date": star_ops.build_dim_date(rows),
        "dim_card": star_ops.build_dim_card(rows),
        "dim_merchant": star_ops.extend_merchants(prior["merchant_keys"], rows),
        "dim_acquirer": star_ops.extend_acquirers(prior["acquirer_keys"], rows),
        "dim_category": star_ops.extend_categories(prior["category_keys"], rows),
    }
    for name, dim in dims.items():
        write_table(dim, f"{run_dir}/{name}")
    stored = {name: read_table(spark, f"{run_dir}/{name}") for name in DIMENSIONS}
    for name in ("dim_merchant", "dim_acquirer", "dim_category"):
        write_table(star_ops.smallest_keys(name, stored[name]), f"{run_dir}/smallest_keys/{name}")
        stored[name] = read_table(spark, f"{run_dir}/smallest_keys/{name}")
    fact = star_ops.build_fact(rows, stored).withColumn(
        "year", (F.col("date_key") / 10000).cast("int")
    )
    write_table(fact, f"{run_dir}/fact_interchange", ["year"])
    built = read_star(spark, run_dir)
    verify_keys(built)
    return built


def reconcile(feed: DataFrame, labelled: DataFrame, fact: DataFrame) -> DataFrame:
    """One row from raw feed rows to fact rows by removal cause, with money totals."""
    accepted = F.col("reject_reason").isNull()
    raw_rows = feed.agg(F.count(F.lit(1))).scalar()
    distinct_rows = labelled.agg(F.count(F.lit(1))).scalar()
    reasons = [
        labelled.agg(F.count_if(F.col("reject_reason") == r)).scalar().alias(r)
        for r in cleaning.BASE_RULES
    ]
    money = {
        "fact_rows": fact.agg(F.count(F.lit(1))).scalar(),
        "accepted_settlement": labelled.agg(
            F.sum(F.when(accepted, F.col("settlement_amount"))).cast("decimal(28,2)")
        ).scalar(),
        "fact_settlement": fact.agg(F.sum("settlement_amount").cast("decimal(28,2)")).scalar(),
        "accepted_revenue": labelled.agg(
            F.sum(F.when(accepted, F.col("interchange_revenue"))).cast("decimal(28,2)")
        ).scalar(),
        "fact_revenue": fact.agg(F.sum("interchange_revenue").cast("decimal(28,2)")).scalar(),
    }
    # One row of scalar subqueries; Spark runs each aggregate once.
    return feed.sparkSession.range(1).select(
        raw_rows.alias("raw_rows"),
        (raw_rows - distinct_rows).alias("copies_removed"),
        *reasons,
        *[c.alias(n) for n, c in money.items()],
    )


def nightly_run(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Validate, load, write the reports, check keys and publish; return rows per table.

    Nothing becomes visible before the publish record is appended, which happens
    only after every table is written and the key checks passed.
    """
    feed = read_feed(spark, feed_path)
    run_dir, cleaned, loaded = run_load(spark, feed_path, root, publish=False)
    tables = {
        "monthly_rank": reports.monthly_rank(loaded),
        "merchant_rank": reports.merchant_rank(loaded),
        "reconciliation": reconcile(feed, cleaned["labelled"], loaded.fact_interchange),
    }
    for name, df in tables.items():
        write_table(df, f"{run_dir}/{name}")
    mark_published(spark, root, run_dir, "nightly")
    return published_counts(spark, run_dir)


def published_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows per table of a run, counted from the stored files."""
    labelled = read_table(spark, f"{run_dir}/labelled")
    parts = [
        labelled.where(F.col("status") == "rejected").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("quarantine").alias("table_name"), "row_count")
    ]
    for name in DIMENSIONS + ["fact_interchange", "monthly_rank", "merchant_rank", "reconciliation"]:
        parts.append(
            read_table(spark, f"{run_dir}/{name}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_star(spark: SparkSession, root: str) -> Star:
    """The star of the most recently published run under ``root``."""
    return read_star(spark, latest_published(spark, root))


def _feed_files(feed: DataFrame) -> DataFrame:
    """The files of the feed, by name and number of rows."""
    return feed.groupBy(F.coalesce("batch_id", F.lit("")).alias("file")).agg(F.count(F.lit(1)).alias("file_rows"))


def _pending(feed: DataFrame, files: DataFrame, previous: str | None) -> DataFrame:
    """Rows of files that the run in folder ``previous`` had not seen in full.

    A file of which more rows have arrived since is pending again as a whole.
    """
    if not previous:
        return feed
    applied = read_table(feed.sparkSession, f"{previous}/applied_files")
    new = files.join(applied, ["file", "file_rows"], "left_anti")
    return feed.join(new, F.coalesce("batch_id", F.lit("")) == F.col("file"), "left_semi")


def merge_feed_files(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Merge feed files not yet applied into the current-state table under ``root``.

    The stored state keeps, per id, the versions of its latest receipt; that
    reduction is associative and idempotent, so merging all pending files at once
    equals applying them one by one in receipt order, and reapplying a file
    changes nothing. Each merge writes the new state and the list of applied
    files to a new folder and then publishes it; a merge stopped before
    publishing is simply redone from the last published state. Files that were
    withdrawn (see ``upkeep.withdraw_files``) are skipped.
    """
    previous, run_dir = latest_published(spark, root), new_run_dir(root, "merge")
    feed = read_feed(spark, feed_path)
    if previous:
        withdrawn = read_table(spark, f"{previous}/withdrawn_files")
        feed = feed.join(withdrawn, "batch_id", "left_anti").select(*FEED_COLUMNS)
    else:
        withdrawn = spark.createDataFrame([], "batch_id string")
    files = _feed_files(feed)
    pending = _pending(feed, files, previous)
    if previous:
        merged = versions.merge_files(read_table(spark, f"{previous}/candidates"), pending)
    else:
        merged = versions.line_candidates(versions.loadable_lines(pending))
    write_table(merged, f"{run_dir}/candidates")
    write_table(files, f"{run_dir}/applied_files")
    write_table(withdrawn, f"{run_dir}/withdrawn_files")
    mark_published(spark, root, run_dir, "merge")
    return versions.current_state(read_table(spark, f"{run_dir}/candidates"))


REWRITTEN = "history rewritten"


def extend_version_history(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Add feed files not yet applied to the version history under ``root``.

    Versions that have been replaced are written once, to the folder of the run
    that saw their successor; only the current versions are written anew. A file that
    arrives after one received later can put a version before or between closed ones.
    Then the closed versions are all written again, and those of earlier runs no longer count.
    """
    feed = read_feed(spark, feed_path)
    previous, files, run_dir = latest_published(spark, root), _feed_files(feed), new_run_dir(root, "history")
    pending, note = _pending(feed, files, previous), "history"
    if previous:
        known = stored_history(spark, root)
        changed = pin(versions.extend_history(known, pending))
        known_closed = known.where("NOT is_current")
        if _reopens(known, known_closed, pending, changed):
            note, closed = REWRITTEN, known_closed.join(changed, "interchange_id", "left_anti").unionByName(changed)
        else:
            closed = changed.join(known_closed, ["interchange_id", "version_no"], "left_anti")
        unchanged = read_table(spark, f"{previous}/current").join(changed, "interchange_id", "left_anti")
        current = unchanged.unionByName(changed.where("is_current"))
    else:
        closed = pin(versions.version_history(pending))
        current = closed.where("is_current")
    write_table(closed.where("NOT is_current").select(current.columns), f"{run_dir}/closed")
    write_table(current, f"{run_dir}/current")
    write_table(files, f"{run_dir}/applied_files")
    mark_published(spark, root, run_dir, note)
    return stored_history(spark, root)


def _reopens(known: DataFrame, closed: DataFrame, pending: DataFrame, changed: DataFrame) -> bool:
    """Whether late files change closed versions. Files in order are told by their time alone."""
    last, first = known.agg(F.max("valid_from")).first()[0], pending.agg(F.min("received_at")).first()[0]
    if last is None or first is None or first > last:
        return False
    touched = closed.join(changed.select("interchange_id").distinct(), "interchange_id", "left_semi")
    # A version put before another moves its number or the end of the one before.
    return not touched.select(changed.columns).subtract(changed).isEmpty()


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions: those closed by any run since they were last rewritten, and the current ones of the last run."""
    log = published_runs(spark, root).orderBy(F.desc("published_at"), F.desc("run")).collect()
    rewritten = next((n for n, r in enumerate(log) if r["note"] == REWRITTEN), len(log) - 1)
    current = read_table(spark, f"{log[0]['run']}/current")
    closed = spark.read.schema(current.schema).parquet(*(f"{r['run']}/closed" for r in log[: rewritten + 1]))
    return closed.unionByName(current)


def _months(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reporting_date").isNotNull()).select(
        F.year("reporting_date").cast("int").alias("year"),
        F.month("reporting_date").cast("int").alias("month"),
    ).distinct()


def touched_months(feed: DataFrame, pending: DataFrame) -> DataFrame:
    """Months whose ranking can change when the ``pending`` rows of the feed arrive.

    Those are the months of the new rows, and the months of any row sharing a
    typed id with a new row, since a correction or a conflicting copy can
    accept or reject an earlier row.
    """
    ids = versions.typed_lines(pending).select("interchange_id").distinct()
    related = versions.typed_lines(feed).join(ids, "interchange_id", "left_semi")
    return _months(pending).unionByName(_months(related)).distinct()


def refresh_monthly_rank(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Bring the stored monthly merchant ranking under ``root`` up to date with the feed.

    The star is rebuilt from the whole feed (so keys equal a full rebuild). If
    the merchant keys are unchanged since the last refresh, only months touched
    by files not yet applied are written; otherwise every month is. They go to
    the folder of this run, with a list of where each month now lies. A month
    without rows is no longer listed. The list counts once the run is published,
    so readers never see a month half written.
    """
    feed = read_feed(spark, feed_path)
    previous = latest_published(spark, root)
    run_dir, _, loaded = run_load(spark, feed_path, f"{root}/runs", publish=False)
    files = _feed_files(feed)
    write_table(files, f"{run_dir}/applied_files")
    ranking = reports.monthly_rank(loaded)
    live = {tuple(r) for r in ranking.select("year", "month").distinct().collect()}
    places: dict[tuple[int, int], str] = {}
    if previous:
        old_dim = read_table(spark, f"{previous}/dim_merchant")
        if old_dim.exceptAll(loaded.dim_merchant).isEmpty() and loaded.dim_merchant.exceptAll(old_dim).isEmpty():
            touched = {tuple(r) for r in touched_months(feed, _pending(feed, files, previous)).collect()}
            places = {m: run for m, run in _month_places(spark, previous).items() if m in live - touched}
    changed = spark.createDataFrame(sorted(live - set(places)), "year int, month int")
    # The months are also kept as columns, so that each month's folder can be read by itself.
    foldered = ranking.join(F.broadcast(changed), ["year", "month"], "left_semi").withColumns(
        {"of_year": F.col("year"), "of_month": F.col("month")}
    )
    write_table(foldered, f"{run_dir}/ranking", ["of_year", "of_month"])
    places |= {m: run_dir for m in live - set(places)}
    write_table(
        spark.createDataFrame([(y, m, run) for (y, m), run in sorted(places.items())], "year int, month int, run string"),
        f"{run_dir}/months",
    )
    mark_published(spark, root, run_dir, "refresh")
    return stored_ranking(spark, root)


def _month_places(spark: SparkSession, run_dir: str) -> dict[tuple[int, int], str]:
    """The run that wrote each month; one row per calendar month."""
    return {(r["year"], r["month"]): r["run"] for r in read_table(spark, f"{run_dir}/months").collect()}


def stored_ranking(spark: SparkSession, root: str) -> DataFrame:
    places = _month_places(spark, latest_published(spark, root))
    folders = [f"{run}/ranking/of_year={y}/of_month={m}" for (y, m), run in places.items()]
    schema = "merchant_key long, merchant_name string, year int, month int, total_revenue decimal(28,2), revenue_rank int"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
