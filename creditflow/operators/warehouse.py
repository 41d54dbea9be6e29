"""The warehouse: a Parquet fact table of applications, two marts and a quarantine.

Loads are insert-only: each application's latest landed row becomes a
candidate, candidates whose id the fact already holds are skipped whatever
their values, invalid candidates go to the quarantine, and the rest are
appended with one load time for the run. A rerun therefore inserts nothing.

Scale notes:

* Candidates are staged to Parquet once per run (cutting lineage, surviving
  lost executors) and every later step reads the staged copy.
* A load that is small against the fact reads only the fact ids that could equal its
  own, through :class:`~creditflow.sources.id_lookup.IdLookup`.
* The fact is never shuffled to find loaded ids while the run's candidates
  stay under ``broadcast_limit`` rows: the fact's id column is filtered by a
  broadcast of the candidate ids instead. Above the limit the join shuffles.
* Writes are ranged and sorted on ``created`` so each file covers a narrow
  time span and Parquet statistics prune reads by time.
* Replacing a table's contents writes a new version folder and then switches
  to it, so a failure while computing the new contents never leaves the table
  empty, and no file is deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow import schemas
from creditflow.functions.rules import decision_result
from creditflow.functions.timeshift import shift_back
from creditflow.operators.contract import candidate_problem, check_candidates
from creditflow.operators.dedupe import latest_per_key
from creditflow.operators.marts import monthly_counts, region_job_counts
from creditflow.operators.shapes import conform_types, project_applications
from creditflow.sources.id_lookup import IdLookup
from creditflow.sources.landing import declare_external_table
from creditflow.sources.versions import VersionedFolder

# Candidate id sets up to this many rows are broadcast to filter the fact.
DEFAULT_BROADCAST_LIMIT = 1_000_000


def write_sorted(df: DataFrame, path: str, sort_by: list[str], mode: str = "append") -> None:
    """Write ``df`` range-partitioned and sorted on ``sort_by``: each file is sorted."""
    (df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
     .write.mode(mode).parquet(path))


def stamp_load_time(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """``df`` plus ``load_dt``: one load time for every row of the run."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return df.withColumn("load_dt", F.lit(now).cast("timestamp"))


def fact_rows(candidates: DataFrame, load_time: dt.datetime,
              shift_days: int | None = None, seed: int = 0) -> DataFrame:
    """Valid candidates in the fact's shape.

    Text and ``created`` as landed, amounts as doubles, period rounded to the
    nearest integer, ``res`` from the decision text. With ``shift_days`` the
    creation time moves back by a repeatable random amount keyed on the id.
    """
    rows = stamp_load_time(candidates, load_time).withColumn("res", decision_result("target"))
    if shift_days is not None:
        rows = rows.withColumn("created", shift_back("created", shift_days, seed, F.col("uuid")))
    return conform_types(rows, schemas.FACT)


@dataclass
class MergeOutcome:
    """What one merge run did; every DataFrame reads files the run wrote."""

    load_time: dt.datetime
    candidates: DataFrame
    inserted: DataFrame
    quarantined: DataFrame
    checks: DataFrame
    written: bool

    def summary(self) -> DataFrame:
        """One row: landed rows and ids, already loaded, quarantined, inserted."""
        c = self.candidates
        fresh = ~F.col("loaded")
        return c.agg(
            F.coalesce(F.sum("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
            F.count(F.lit(1)).alias("landed_ids"),
            F.count_if(F.col("loaded")).cast("bigint").alias("already_loaded"),
            F.count_if(fresh & F.col("problem").isNotNull()).cast("bigint").alias("quarantined"),
            F.count_if(fresh & F.col("problem").isNull()).cast("bigint").alias("inserted"),
        )


class Warehouse:
    """The fact, the two marts and the quarantine under ``root``.

    The fact and each mart are versioned folders (see
    :class:`~creditflow.sources.versions.VersionedFolder`): loads append to
    the current fact version, and replacing a table's contents writes a new
    version and then switches to it, so a failed rebuild never leaves a table
    empty and nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str,
                 broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, fact_path: str | None = None):
        """``fact_path`` reads the fact from a fixed folder instead, e.g. a read-only
        snapshot that only feeds mart refreshes."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.broadcast_limit = broadcast_limit
        self._fixed_fact = fact_path
        self._fact = VersionedFolder(spark, f"{self.root}/fact")
        self.id_lookup = IdLookup(spark, f"{self.root}/fact_ids", "uuid")
        self._monthly = VersionedFolder(spark, f"{self.root}/monthly_mart")
        self._region_job = VersionedFolder(spark, f"{self.root}/region_job_mart")
        self.quarantine_path = f"{self.root}/quarantine"
        self.staging_root = f"{self.root}/_staging"
        self._runs = 0

    # -- set-up and reads -------------------------------------------------

    @property
    def fact_path(self) -> str | None:
        """The folder the fact is read from and appended to (its current version)."""
        return self._fixed_fact or self._fact.current()

    def create(self) -> "Warehouse":
        """Start an empty fact when none exists yet; existing data is kept.

        The marts come into being with their first refresh.
        """
        if self._fixed_fact is None and self._fact.current() is None:
            self._start_empty(self._fact, schemas.FACT)
        return self

    def _start_empty(self, versions: VersionedFolder, schema: StructType) -> None:
        folder = versions.new_version()
        self.spark.createDataFrame([], schema).write.parquet(folder)
        versions.commit(folder)

    def reset(self) -> "Warehouse":
        """Go on with an empty fact and empty marts; their earlier versions stay on disk."""
        if self._fixed_fact is not None:
            raise ValueError("this warehouse reads a fixed fact and cannot reset it")
        self._start_empty(self._monthly, schemas.MONTHLY_MART)
        self._start_empty(self._region_job, schemas.REGION_JOB_MART)
        self._start_empty(self._fact, schemas.FACT)
        return self

    def load_fact(self, rows: DataFrame) -> DataFrame:
        """Initial load of a warehouse without a fact yet: one sorted write of ``rows``."""
        if self.fact_path is not None:
            raise ValueError(f"{self.fact_path} already holds a fact; use replace_fact")
        return self.replace_fact(rows)

    def register(self, namespace: str, reset: bool = False,
                 landing_folder: str | None = None) -> dict[str, str]:
        """Declare the tables in the session catalog as ``<namespace>.fact`` and so on.

        Every table is external, declared over its current version folder, so
        ``reset`` replaces the declarations without touching data; register
        with ``reset`` again after a replacement.
        ``landing_folder`` adds ``<namespace>.landing`` over a stream join's
        landing folder. Parquet tables do not enforce the declared contract;
        loads check it themselves. Marts not yet built are left out.
        """
        tables = {"fact": (self.fact_path, schemas.FACT),
                  "monthly_mart": (self._monthly.current(), schemas.MONTHLY_MART),
                  "region_job_mart": (self._region_job.current(), schemas.REGION_JOB_MART)}
        if landing_folder:
            tables["landing"] = (landing_folder, schemas.LANDING)
        tables = {name: spec for name, spec in tables.items() if spec[0]}
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} "
                       f"LOCATION '{self.root}/_catalog/{namespace}'")
        for name, (path, schema) in tables.items():
            definition = f"({schemas.ddl(schema)}) USING parquet LOCATION '{path}'"
            if reset:
                declare_external_table(self.spark, f"{namespace}.{name}", definition)
            else:
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} {definition}")
        return {name: f"{namespace}.{name}" for name in tables}

    def _read(self, folder: str | None, schema) -> DataFrame:
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def fact(self) -> DataFrame:
        return self._read(self.fact_path, schemas.FACT)

    def monthly_mart(self) -> DataFrame:
        return self._read(self._monthly.current(), schemas.MONTHLY_MART)

    def region_job_mart(self) -> DataFrame:
        return self._read(self._region_job.current(), schemas.REGION_JOB_MART)

    def _staging(self, name: str) -> str:
        self._runs += 1
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.staging_root}/{name}-{stamp}-{self._runs}"

    # -- replacing contents ----------------------------------------------

    @staticmethod
    def _replace(df: DataFrame, versions: VersionedFolder, sort_by: list[str],
                 loads: DataFrame | None = None) -> str:
        folder = versions.new_version()
        write_sorted(df, folder, sort_by, mode="errorifexists")
        return versions.commit(folder, loads)

    def replace_fact(self, rows: DataFrame) -> DataFrame:
        """Replace the fact's contents with ``rows``, stored sorted by ``created``."""
        if self._fixed_fact is not None:
            raise ValueError("this warehouse reads a fixed fact and cannot replace it")
        self._replace(project_applications(rows, schemas.FACT), self._fact, ["created"])
        return self.fact()

    def correct_results(self, landing: DataFrame) -> DataFrame:
        """Set the result of every fact row to its application's latest landed decision, and rebuild both marts.

        Applications whose latest landed row is missing or invalid keep their result, and
        none is added. A run that failed can simply be repeated.
        """
        self._fact.refresh()
        landed = (latest_per_key(landing, "uuid", "created").where(candidate_problem().isNull())
                  .select("uuid", decision_result("target").alias("landed_res")))
        self.replace_fact(self.fact().join(landed, "uuid", "left")
                          .withColumn("res", F.coalesce("landed_res", "res")))
        self.refresh_marts()
        return self.fact()

    @staticmethod
    def _loads(fact: DataFrame) -> DataFrame:
        return fact.select("load_dt").where(F.col("load_dt").isNotNull()).distinct()

    def _rebuild(self, versions: VersionedFolder, counts: Callable[[DataFrame], DataFrame],
                 sort_by: list[str]) -> None:
        fact = self.fact()
        self._replace(counts(fact), versions, sort_by, loads=self._loads(fact))

    def refresh_monthly_mart(self) -> DataFrame:
        """Rebuild the monthly mart from the whole fact, stored by year and month."""
        self._rebuild(self._monthly, monthly_counts, ["c_year", "c_month"])
        return self.monthly_mart()

    def refresh_region_job_mart(self) -> DataFrame:
        """Rebuild the region/job mart from the whole fact, stored by region and job."""
        self._rebuild(self._region_job, region_job_counts, ["region", "job_title"])
        return self.region_job_mart()

    def refresh_marts(self) -> tuple[DataFrame, DataFrame]:
        """Rebuild both marts from the fact, as two concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            monthly = pool.submit(self.refresh_monthly_mart)
            region_job = pool.submit(self.refresh_region_job_mart)
            return monthly.result(), region_job.result()

    def update_marts(self) -> tuple[DataFrame, DataFrame]:
        """Bring both marts up to date with the fact rows loaded since their last version.

        The fact is insert-only and each mart version knows the loads that it
        includes, so only rows of the missing loads are counted. That holds after a
        failure too, and when a load carries an earlier time than the one before it:
        whatever a mart missed is added at the next call.
        A mart that was never built is built from the whole fact.
        """
        for versions, counts, keys in (
                (self._monthly, monthly_counts, ["c_year", "c_month", "res"]),
                (self._region_job, region_job_counts, ["region", "job_title", "res"])):
            versions.refresh()
            included = versions.loads()
            if included is None:
                self._rebuild(versions, counts, keys[:2])
                continue
            fact = self.fact()
            new = self._loads(fact).join(included, "load_dt", "left_anti")
            first, last = new.agg(F.min("load_dt"), F.max("load_dt")).first()
            if first is None:
                continue
            # The span of the missing loads lets the scan skip the files of most others.
            span = F.col("load_dt").between(F.lit(first), F.lit(last))
            missing = fact.where(span).join(included.where(span), "load_dt", "left_anti")
            current = self.spark.read.parquet(versions.current())
            combined = (current.unionByName(counts(missing))
                        .groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt")))
            self._replace(combined, versions, keys[:2], loads=included.unionByName(new))
        return self.monthly_mart(), self.region_job_mart()

    # -- the insert-only merge --------------------------------------------

    def stage_candidates(self, landing: DataFrame) -> DataFrame:
        """Latest landed row per id, flagged ``loaded`` and with its ``problem``.

        Written once to a staging folder; the returned DataFrame reads it.
        """
        latest = latest_per_key(landing, "uuid", "created",
                                extra_aggs=[F.count(F.lit(1)).alias("landed_rows")])
        staged_latest = self._staging("latest")
        latest.write.parquet(staged_latest)
        latest = self.spark.read.parquet(staged_latest)

        if self._fixed_fact is not None or self.fact_path is None:
            fact_ids = self.fact().select("uuid")
        else:
            fact_ids = self.id_lookup.near(self.fact_path, latest)
        if latest.count() <= self.broadcast_limit:
            # The fact's id column is filtered by the broadcast candidate ids, so
            # they are scanned but never shuffled; what survives is at most
            # the candidates and is broadcast back.
            loaded = F.broadcast(
                fact_ids.join(F.broadcast(latest.select("uuid")), "uuid", "left_semi").distinct())
        else:
            loaded = fact_ids.distinct()
        flagged = (latest.join(loaded.withColumn("loaded", F.lit(True)), "uuid", "left")
                   .withColumn("loaded", F.col("loaded").isNotNull())
                   .withColumn("problem", F.when(~F.col("loaded"), candidate_problem())))
        staged = self._staging("candidates")
        flagged.write.parquet(staged)
        return self.spark.read.parquet(staged)

    def merge(self, landing: DataFrame, load_time: dt.datetime | None = None,
              strict: bool = False, shift_days: int | None = None,
              seed: int = 0) -> MergeOutcome:
        """Insert the latest landed row of every id the fact does not hold yet.

        Invalid candidates go to the quarantine. With ``strict`` nothing is
        written at all when any candidate breaks the contract. ``shift_days``
        turns on the demo spread of creation times.
        """
        self._fact.refresh()
        chosen, load_time = load_time, load_time or dt.datetime.now(dt.timezone.utc)
        while chosen and not self.fact().where(F.col("load_dt") == F.lit(load_time).cast("timestamp")).isEmpty():
            load_time += dt.timedelta(microseconds=1)  # a load is known by its time
        candidates = self.stage_candidates(landing)
        fresh = candidates.where(~F.col("loaded"))
        checks = check_candidates(fresh)
        invalid = fresh.where(F.col("problem").isNotNull())
        valid = fresh.where(F.col("problem").isNull())
        if strict and checks.where(F.col("violations") > 0).limit(1).count() > 0:
            nothing = fact_rows(valid, load_time).limit(0)
            return MergeOutcome(load_time, candidates, nothing, invalid, checks, written=False)

        if self._fixed_fact is not None:
            raise ValueError("this warehouse reads a fixed fact and cannot load into it")
        self.create()
        quarantine_run = f"{self.quarantine_path}/load_dt={load_time.strftime('%Y%m%dT%H%M%S%f')}"
        with ThreadPoolExecutor(max_workers=2) as pool:
            quarantining = pool.submit(
                lambda: invalid.select(*schemas.LANDING.fieldNames(), "problem")
                .write.mode("append").parquet(quarantine_run))
            write_sorted(fact_rows(valid, load_time, shift_days, seed), self.fact_path,
                         ["created"])
            quarantining.result()
        stamp = F.lit(load_time).cast("timestamp")
        inserted = self.fact().where(F.col("load_dt") == stamp)
        quarantined = self.spark.read.parquet(quarantine_run)
        return MergeOutcome(load_time, candidates, inserted, quarantined, checks, written=True)
