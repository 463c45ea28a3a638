"""Run parameters and deployment settings.

Every job takes one explicit ``RunConfig``: the run's start time ``as_of`` and the
business constants of the ERP feed. No row a job writes depends on the clock (only
the commit log notes when a commit was made), so a run can be repeated and gives
the same rows.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile

from pyspark.sql import SparkSession

# Business constants of the ERP feed, kept as the defaults of RunConfig:
# in-country code and branch prefix, the list-price group, the placeholder
# ship-to that holds catalog ("dummy") quotes, the business unit given to seeded
# products, and the retention of product actions in calendar months.
COUNTRY = "CN"
BRANCH_PREFIX = "CN"
LIST_PRICE_GROUP = 20316
DUMMY_SHIP_TO = 90714
BUSINESS_UNIT = "BID"
ACTION_RETENTION_MONTHS = 3
PRICE_RETENTION_MONTHS = 0
SYSTEM_USER = "System"

# Quote types synced for customers, and the subset held on the dummy ship-to.
CUSTOMER_QUOTE_TYPES = ("F", "E", "D", "P")
DUMMY_QUOTE_TYPES = ("D", "P")

# The export watermark used when no export has run yet.
EPOCH = dt.datetime(1970, 1, 1)


@dataclasses.dataclass(frozen=True)
class SyncWatermark:
    """Start of the last successful sync, as ERP date code and HHMMSS time."""

    date_jd: int
    time_hms: int
    is_first_run: bool = False


@dataclasses.dataclass(frozen=True)
class RunConfig:
    """Parameters of one run. ``as_of`` stamps every written row."""

    as_of: dt.datetime
    country: str = COUNTRY
    branch_prefix: str = BRANCH_PREFIX
    price_group: int = LIST_PRICE_GROUP
    dummy_ship_to: int = DUMMY_SHIP_TO
    business_unit: str = BUSINESS_UNIT
    action_retention_months: int = ACTION_RETENTION_MONTHS
    price_retention_months: int = PRICE_RETENTION_MONTHS
    customer_quote_types: tuple[str, ...] = CUSTOMER_QUOTE_TYPES
    dummy_quote_types: tuple[str, ...] = DUMMY_QUOTE_TYPES
    user: str = SYSTEM_USER

    @property
    def today_jd(self) -> int:
        """The run date as a CYYDDD code."""
        return to_date_code(self.as_of.date())

    @property
    def tomorrow(self) -> dt.date:
        return self.as_of.date() + dt.timedelta(days=1)

    @property
    def is_night(self) -> bool:
        """Night runs last from 18:00:00 to 06:00:00, both ends included."""
        t = self.as_of.time().replace(microsecond=0)
        return t >= dt.time(18, 0, 0) or t <= dt.time(6, 0, 0)

    def start_watermark(self) -> SyncWatermark:
        """The watermark a successful run at ``as_of`` leaves for the next one."""
        t = self.as_of.time()
        return SyncWatermark(self.today_jd, t.hour * 10000 + t.minute * 100 + t.second, False)

    def at(self, as_of: dt.datetime) -> RunConfig:
        return dataclasses.replace(self, as_of=as_of)


def to_date_code(day: dt.date) -> int:
    """CYYDDD code of a calendar date: (year - 1900) * 1000 + day of year."""
    return (day.year - 1900) * 1000 + day.timetuple().tm_yday


def from_date_code(code: int) -> dt.date:
    """Calendar date of a CYYDDD code; a day past the year's end rolls over."""
    return dt.date(1900 + code // 1000, 1, 1) + dt.timedelta(days=code % 1000 - 1)


def next_date_code(code: int) -> int:
    return to_date_code(from_date_code(code) + dt.timedelta(days=1))


# The snapshot time of the bundled sample tables: the run time at which their
# state tables were taken. Jobs use it as the default ``as_of``.
SAMPLE_AS_OF = dt.datetime(2022, 6, 15, 20, 0, 0)
SAMPLE_RUN = RunConfig(as_of=SAMPLE_AS_OF)
SAMPLE_SYNC_WATERMARK = SyncWatermark(122165, 120000, False)
SAMPLE_EXPORT_SINCE = dt.datetime(2022, 6, 10, 0, 0, 0)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a private temporary folder, which is then set as its checkpoint
    directory; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricebook-"))
    return sc.getCheckpointDir().rstrip("/")
