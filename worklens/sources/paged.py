"""The remote works service as a Spark data source.

The service returns a publication day's works in pages, each holding up to ``per_page``
works and a cursor to the next page (``*`` starts, null ends). The source reads one input
partition per day, so days are fetched in parallel while pages of one day follow each
other. A page gets ``retries`` tries ``retry_wait_s`` apart, and ``pause_s`` separates pages
(the request rate is bounded per task; cap the number of days read at once to bound it
overall). A page read is repeatable, so Spark may retry a whole partition.

Transports: ``http`` (the service's URL in ``base_url``) and ``recorded`` (pages saved under
``pages_dir`` as ``pub=<day>/cursor=<cursor>/*.txt``, for replays and tests).
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.parse
import urllib.request
from pathlib import Path

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA_DDL = (
    "id string, display_name string, doi string, publication_date date, "
    "primary_topic struct<id:string, display_name:string, "
    "subfield:struct<id:string, display_name:string>, field:struct<id:string, display_name:string>, "
    "domain:struct<id:string, display_name:string>>, referenced_works array<string>, fwci double"
)
FIELDS = "id,display_name,doi,publication_date,primary_topic,referenced_works,fwci"


class PageError(RuntimeError):
    """A page could not be fetched after all tries."""


class HttpTransport:
    def __init__(self, base_url: str, timeout_s: float = 30.0):
        self.base_url = base_url
        self.timeout_s = timeout_s

    def fetch(self, day: str, cursor: str, per_page: int) -> dict:
        query = urllib.parse.urlencode({"filter": f"publication_date:{day}", "per_page": per_page,
                                        "cursor": cursor, "select": FIELDS})
        with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout_s) as resp:
            return json.loads(resp.read().decode("utf-8"))


class RecordedTransport:
    """Pages saved as JSON text files; a missing day answers with an empty last page."""

    def __init__(self, pages_dir: str):
        self.pages_dir = Path(pages_dir.replace("file:", ""))

    def fetch(self, day: str, cursor: str, per_page: int) -> dict:
        folder = self.pages_dir / f"pub={day}" / f"cursor={urllib.parse.quote(cursor, safe='')}"
        parts = sorted(folder.glob("part-*")) if folder.exists() else []
        if not parts:
            if cursor == "*":
                return {"meta": {"next_cursor": None}, "results": []}
            raise PageError(f"no recorded page {day} {cursor}")
        return json.loads(parts[0].read_text(encoding="utf-8").strip())


TRANSPORTS = {"http": lambda o: HttpTransport(o["base_url"]),
              "recorded": lambda o: RecordedTransport(o["pages_dir"])}


def fetch_with_retries(transport, day: str, cursor: str, per_page: int, tries: int, wait_s: float,
                       sleep=time.sleep) -> dict:
    last = None
    for attempt in range(tries):
        try:
            return transport.fetch(day, cursor, per_page)
        except Exception as exc:
            last = exc
            if attempt + 1 < tries:
                sleep(wait_s)
    raise PageError(f"page {day} {cursor} failed after {tries} tries: {last}")


def _named(value):
    return None if value is None else (value.get("id"), value.get("display_name"))


def to_row(work: dict) -> tuple:
    """A work object of a page as a row of the source schema."""
    topic = work.get("primary_topic")
    if topic is not None:
        topic = (topic.get("id"), topic.get("display_name"), _named(topic.get("subfield")),
                 _named(topic.get("field")), _named(topic.get("domain")))
    pub = work.get("publication_date")
    fwci = work.get("fwci")
    return (work.get("id"), work.get("display_name"), work.get("doi"),
            _dt.date.fromisoformat(pub) if pub else None, topic, work.get("referenced_works"),
            float(fwci) if fwci is not None else None)


class DayPartition(InputPartition):
    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


class PagedWorksReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.days = [d for d in self.options.get("dates", "").split(",") if d]

    def partitions(self):
        return [DayPartition(d) for d in self.days]

    def read(self, partition):
        opts = self.options
        transport = TRANSPORTS[opts.get("transport", "http")](opts)
        per_page = int(opts.get("per_page", 200))
        tries = int(opts.get("retries", 5))
        wait_s = float(opts.get("retry_wait_s", 5))
        pause_s = float(opts.get("pause_s", 1))
        cursor = "*"
        first = True
        while cursor is not None:
            if not first and pause_s > 0:
                time.sleep(pause_s)
            first = False
            page = fetch_with_retries(transport, partition.day, cursor, per_page, tries, wait_s)
            for work in page.get("results") or []:
                yield to_row(work)
            cursor = (page.get("meta") or {}).get("next_cursor")


class PagedWorksDataSource(DataSource):
    """``spark.read.format("paged_works").option("dates", "d1,d2").option("transport", ...)``."""

    @classmethod
    def name(cls):
        return "paged_works"

    def schema(self):
        return SCHEMA_DDL

    def reader(self, schema):
        return PagedWorksReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedWorksDataSource)


def read_paged_works(spark, days, **options):
    """Works of the given publication days from the service (one partition per day)."""
    register(spark)
    reader = spark.read.format("paged_works").option("dates", ",".join(str(d) for d in days))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
