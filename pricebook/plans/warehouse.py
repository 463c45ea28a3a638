"""A versioned store for the price book's state tables and watermarks.

Parquet tables cannot be updated in place, and a job that stops half way must
leave every table as it was. So each run writes what it changes to new folders and
then adds one commit record, last, that names the folders of every table, the
watermarks and the feeds. Readers take the newest commit: a run is visible all at
once or not at all, a failed run leaves only unused folders behind, and repeating
it writes new folders again.

The quote tables are dealt to parts by quote number. A run that changes some quotes
rewrites the parts that hold them; the commit takes all other parts from where they
are.

Layout under ``root``:

- ``commits/``: one numbered record per commit;
- ``tables/<name>/<run id>-<n>/``: table versions, with a folder per part where a table has parts;
- ``tables/<name>/<run id>-<n>-short/``: versions with line quotes in short form, which are read as one row per SKU;
- ``feeds/<run id>/<feed>/``: exported feeds;
- ``aside/<run id>-<n>/``: rows that one run wrote for its own later steps.

A commit's record takes the number after the one that its run began from. Of two
runs that began from the same commit, the second to end therefore fails, as its
tables would undo the first one's.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import itertools
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import config, schemas
from pricebook.operators.line_quotes import QuoteRows
from pricebook.sources import records
from pricebook.sources.tables import Tables, empty

COMMIT_SCHEMA = (
    "seq BIGINT, commit_id STRING, kind STRING, committed_at TIMESTAMP_NTZ, base STRING, "
    "tables MAP<STRING, STRING>, parts MAP<STRING, ARRAY<STRING>>, sync_date INT, sync_time INT, sync_first BOOLEAN, "
    "export_last TIMESTAMP_NTZ, export_first BOOLEAN, feeds MAP<STRING, STRING>, stream_batch BIGINT, stream_id STRING"
)

# Ends the folder names of versions in short form.
SHORT = "-short"
# Parts of a table that is dealt to parts: about its bytes / 1 GB.
PARTS = 16


@dataclasses.dataclass(frozen=True)
class Commit:
    seq: int
    commit_id: str
    kind: str
    base: str | None
    tables: Mapping[str, str]
    # For each part of a table the version that holds it; empty for a part without rows.
    parts: Mapping[str, tuple[str, ...]]
    sync_watermark: config.SyncWatermark | None
    export_since: dt.datetime | None
    export_first: bool
    feeds: Mapping[str, str]
    stream_batch: int | None
    # The streaming query that stream_batch belongs to; another query counts its batches anew.
    stream_id: str | None = None


def part_of(spec: schemas.TableSpec, n_parts: int) -> Column:
    """The part that a row belongs to."""
    return F.pmod(F.xxhash64(*spec.part_by), F.lit(n_parts)).cast("int")


class Warehouse:
    """The price book at ``root``. ``source`` has frames that stand in for tables of the base folder, such as
    those of a source database."""

    def __init__(self, spark: SparkSession, root: str, source: Mapping[str, DataFrame] | None = None,
                 n_parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = dict(source or {})
        self.n_parts = n_parts
        self.log = records.Records(spark, f"{self.root}/commits", COMMIT_SCHEMA)

    @classmethod
    def create(cls, spark: SparkSession, root: str, base: str | None = None,
               sync_watermark: config.SyncWatermark | None = None,
               export_since: dt.datetime | None = None, source: Mapping[str, DataFrame] | None = None,
               n_parts: int = PARTS) -> Warehouse:
        """A new store whose first version is the tables stored as
        ``<base>/<name>.parquet``, read in place, with optional watermarks."""
        wh = cls(spark, root, source, n_parts)
        first = Commit(0, "initial", "initial", base, {}, {}, sync_watermark, export_since,
                       export_since is None, {}, None)
        wh._append(first)
        return wh

    def head(self) -> Commit:
        """The newest commit; one small record is read to the driver."""
        found = self.log.newest()
        if found is None:
            raise FileNotFoundError(f"no price book at {self.root}")
        r = found[1]
        wm = None
        if r["sync_date"] is not None:
            wm = config.SyncWatermark(r["sync_date"], r["sync_time"], bool(r["sync_first"]))
        return Commit(r["seq"], r["commit_id"], r["kind"], r["base"], dict(r["tables"] or {}),
                      {k: tuple(v) for k, v in (r["parts"] or {}).items()}, wm, r["export_last"],
                      bool(r["export_first"]), dict(r["feeds"] or {}), r["stream_batch"], r["stream_id"])

    def tables(self, commit: Commit | None = None) -> Tables:
        commit = commit or self.head()
        frames = {name: functools.partial(self._read_short, name, path) if path.endswith(SHORT) else self.spark.read.parquet(path)
                  for name, path in commit.tables.items()}
        frames |= {name: self.read_parts(name, dict(enumerate(versions))) for name, versions in commit.parts.items()}
        return Tables(self.spark, {**self.source, **frames}, folder=commit.base)

    def _read_short(self, name: str, path: str) -> DataFrame:
        layered = schemas.STATE_TABLES.get(name.removesuffix("_layered"))
        return QuoteRows.read(self.spark, path, layered.key if layered else ()).rows()

    def read_parts(self, name: str, versions: Mapping[int, str]) -> DataFrame:
        """The rows of some parts of a table, given the version that holds each."""
        spec = schemas.STATE_TABLES[name]
        paths = [f"{self.root}/tables/{name}/{version}/part={part}" for part, version in versions.items() if version]
        return self.spark.read.schema(spec.schema).parquet(*paths) if paths else empty(self.spark, spec)

    def table_report(self, commit: Commit | None = None) -> DataFrame:
        """``(table_name, written_by_commit, rows)`` for every table version a
        commit names, each count computed by Spark from the written files."""
        commit = commit or self.head()
        tables = self.tables(commit)
        versions = {name: [path] for name, path in commit.tables.items()} | dict(commit.parts)
        parts = [tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
                     F.lit(name).alias("table_name"),
                     F.lit(any(f"{commit.commit_id}-" in path for path in paths)).alias("written_by_commit"), "rows")
                 for name, paths in sorted(versions.items())]
        if not parts:
            return self.spark.createDataFrame([], "table_name string, written_by_commit boolean, rows bigint")
        return functools.reduce(DataFrame.unionByName, parts)

    def begin(self, kind: str) -> Run:
        return Run(self, self.head(), kind)

    def _append(self, c: Commit) -> None:
        wm = c.sync_watermark
        self.log.add(c.seq, (
            c.seq, c.commit_id, c.kind, dt.datetime.now().replace(microsecond=0), c.base,
            dict(c.tables), {k: list(v) for k, v in c.parts.items()}, wm.date_jd if wm else None,
            wm.time_hms if wm else None, wm.is_first_run if wm else None, c.export_since, c.export_first,
            dict(c.feeds), c.stream_batch, c.stream_id))


_KEEP = object()


class HeadMovedError(RuntimeError):
    """Another run committed while this one was at work; run it again."""


class Run:
    """One job's changes, staged in new folders until ``commit``."""

    def __init__(self, warehouse: Warehouse, head: Commit, kind: str):
        self.warehouse = warehouse
        self.head = head
        self.kind = kind
        self.run_id = f"{head.seq + 1:06d}-{uuid.uuid4().hex[:12]}"
        self.tables = warehouse.tables(head)
        self.paths = dict(head.tables)
        self.parts = dict(head.parts)
        self.feeds: dict[str, str] = {}
        self._n = itertools.count()

    @property
    def sync_watermark(self) -> config.SyncWatermark | None:
        return self.head.sync_watermark

    @property
    def export_since(self) -> dt.datetime:
        """The stored export watermark, or the epoch before the first export."""
        if self.head.export_first or self.head.export_since is None:
            return config.EPOCH
        return self.head.export_since

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table and continue from what was written.
        Reading it back also cuts the lineage for the next step."""
        path = f"{self.warehouse.root}/tables/{name}/{self.run_id}-{next(self._n)}"
        df.write.mode("errorifexists").parquet(path)
        self.paths[name] = path
        back = self.warehouse.spark.read.parquet(path)
        self.tables = self.tables.replace(**{name: back})
        return back

    def stage_quotes(self, name: str, quotes: QuoteRows) -> QuoteRows:
        """``stage`` for quotes that are written in short form, as popular lines fan out to very many rows."""
        path = f"{self.warehouse.root}/tables/{name}/{self.run_id}-{next(self._n)}{SHORT}"
        back = quotes.written(path)
        self.paths[name] = path
        self.tables = self.tables.replace(**{name: back.rows})
        return back

    def set_aside(self, df: DataFrame) -> DataFrame:
        """Write rows that only this run reads again; no commit names them."""
        path = f"{self.warehouse.root}/aside/{self.run_id}-{next(self._n)}"
        df.write.mode("errorifexists").parquet(path)
        return self.warehouse.spark.read.parquet(path)

    def change(self, name: str, touched: DataFrame, build: Callable[[DataFrame], DataFrame],
               dealt: bool = False) -> DataFrame:
        """Rewrite the parts of a table that hold rows of ``touched``, which has the columns a table is dealt by.

        ``build`` turns the stored rows of those parts into the new ones. Other parts
        stay where they are. A table without parts yet is dealt to them as a whole.
        Rows that are ``dealt`` come in tasks of a fit size and are written by them,
        which spares a shuffle of the whole table but leaves more files.
        """
        warehouse, spec = self.warehouse, schemas.STATE_TABLES[name]
        versions = self.parts.get(name)
        if versions is None:
            versions, stored = ("",) * warehouse.n_parts, self.tables[name]
        else:
            # At most one small number per part reaches the driver.
            hit = [r[0] for r in touched.select(part_of(spec, len(versions))).distinct().collect()]
            if not hit:
                return self.tables[name]
            stored = warehouse.read_parts(name, {p: versions[p] for p in hit})
            versions = tuple("" if p in hit else v for p, v in enumerate(versions))
        version = f"{self.run_id}-{next(self._n)}"
        path = f"{warehouse.root}/tables/{name}/{version}"
        rows = build(stored).withColumn("part", part_of(spec, len(versions)))
        if not dealt:
            # Rebalancing puts a part's rows together, and splits a part that is much larger than others.
            rows = rows.hint("rebalance", "part")
        rows.write.mode("errorifexists").partitionBy("part").parquet(path)
        written = {int(n.removeprefix("part=")) for n in records.children(self.warehouse.spark, path) if n.startswith("part=")}
        self.parts[name] = tuple(version if p in written else v for p, v in enumerate(versions))
        back = warehouse.read_parts(name, dict(enumerate(self.parts[name])))
        self.tables = self.tables.replace(**{name: back})
        return back

    def feed_path(self, feed: str) -> str:
        path = f"{self.warehouse.root}/feeds/{self.run_id}/{feed}"
        self.feeds[feed] = path
        return path

    def commit(self, sync_watermark=_KEEP, export_since=_KEEP, stream_batch: int | None = None,
               stream_id: str | None = None) -> Commit:
        """Make the staged tables, feeds and watermarks visible at once."""
        h = self.head
        c = Commit(
            h.seq + 1, self.run_id, self.kind, h.base, self.paths, self.parts,
            h.sync_watermark if sync_watermark is _KEEP else sync_watermark,
            h.export_since if export_since is _KEEP else export_since,
            h.export_first if export_since is _KEEP else False,
            {**h.feeds, **self.feeds},
            h.stream_batch if stream_batch is None else stream_batch,
            h.stream_id if stream_batch is None else stream_id,
        )
        try:
            self.warehouse._append(c)
        except records.NumberTakenError as error:
            raise HeadMovedError(f"{self.kind} began at commit {h.seq}, but the price book has gone on") from error
        return c


def new_warehouse_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a price book under the session's shared scratch root."""
    return f"{config.scratch_root(spark)}/pricebook/{name}-{uuid.uuid4().hex[:12]}"
