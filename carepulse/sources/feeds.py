"""Fetching the feeds page by page on executors, into the raw archive.

A request is one logical query to a feed: the treatment feed once per
treatment code, the evaluation feed once per run.  Requests are rows of a
DataFrame; ``fetch_pages`` spreads them over tasks with ``mapInPandas`` and
each task pages through its requests.  A large request is split into
``lanes``: lane k of n reads pages k+1, k+1+n, ... so its pages are fetched
in parallel.  Every HTTP response (every attempt) becomes one archive row,
so failures stay visible; a page is retried up to ``max_attempts`` times.

A lane stops at an empty page or past the last page the response's
``totalCount`` implies.  A page that never comes back usable costs only
itself; the missing-pages report then shows the gap.  Only when the page
count is still unknown after ``LOST_PAGES_IN_A_ROW`` such pages is the feed
taken to be down and the lane given up.

The transport is pluggable: ``HttpTransport`` for the live service (its key
is passed in by the caller and never stored), ``DirectoryTransport`` for
recorded responses in shared storage.

Spark re-runs a task after a failure, so the fetched responses are written
once (``archive``) and later jobs parse the written copy.
"""

from __future__ import annotations

import math
import time
import urllib.error
import urllib.parse
import urllib.request
import xml.etree.ElementTree as ET

import datetime as dt
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.sources.csv import with_row_index
from carepulse.tables import FEED_PAGES
from carepulse.workspace import checkpoint_root, path_exists, ship_package

# The 37 special-treatment codes the treatment feed is queried with, in
# request order: 03-05, 08, 12-30, 56-64, 71-74 and 99.
TREATMENT_CODES = [
    "03", "04", "05", "08", "12", "13", "14", "15", "16", "17", "18", "19", "20", "21", "22",
    "23", "24", "25", "26", "27", "28", "29", "30", "56", "57", "58", "59", "60", "61", "62",
    "63", "64", "71", "72", "73", "74", "99",
]

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("num_of_rows", T.IntegerType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("lanes", T.IntegerType()),
    ]
)

FETCHED = T.StructType([f for f in FEED_PAGES.fields if f.name != "page_id"])

LOST_PAGES_IN_A_ROW = 10

# Ids set aside for the requests of one run; those that depend on other
# feeds' rows are numbered from a place far beyond them.
REQUESTS_PER_RUN = 1000
FIRST_DEPENDENT_REQUEST = 1 << 40

# Responses are handed on in groups of this size, so a task holds few bodies.
_RESPONSES_PER_BATCH = 20


class DirectoryTransport:
    """Recorded responses: ``<root>/<feed>/<key>/<page_no>.xml``.

    ``root`` is a folder in storage that every executor can reach, as a path
    or URI.  ``key`` is ``_`` for requests without a key, and otherwise
    written by ``key_folder``.  Optional companions: ``<page_no>.status``
    holds an HTTP status other than 200, and ``<page_no>.fail<k>`` makes
    attempt k come back as 503 (a transient failure).  A missing page file
    answers 404.
    """

    #: Tasks that may fetch at once; None for no limit.
    max_tasks: int | None = None

    def __init__(self, root: str):
        self.root = root

    def get(self, feed: str, key: str | None, page_no: int, num_of_rows: int, attempt: int):
        if self._read(feed, key, f"{page_no}.fail{attempt}") is not None:
            return 503, "<html><body>Service Unavailable</body></html>"
        body = self._read(feed, key, f"{page_no}.xml")
        if body is None:
            return 404, None
        return int(self._read(feed, key, f"{page_no}.status") or 200), body

    def record(self, feed: str, key: str | None, name: str, text: str = "") -> None:
        """Write one file of a recorded request."""
        system, root = fs.FileSystem.from_uri(self.root)
        folder = f"{root}/{feed}/{key_folder(key)}"
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{name}") as file:
            file.write(text.encode("utf-8"))

    def _read(self, feed: str, key: str | None, name: str) -> str | None:
        system, root = fs.FileSystem.from_uri(self.root)
        try:
            with system.open_input_stream(f"{root}/{feed}/{key_folder(key)}/{name}") as file:
                return file.read().decode("utf-8")
        except FileNotFoundError:
            return None


def key_folder(key: str | None) -> str:
    """A request key as one folder name: never a path, whatever the key holds."""
    if not key:
        return "_"
    return urllib.parse.quote(key, safe="").replace(".", "%2E")


class HttpTransport:
    """The live feed service over HTTP GET.

    ``endpoints`` maps a feed name to its URL; ``key_param`` maps a feed to
    the query parameter that carries the request key.  ``params`` (such as
    the service key) are added to every request.  At most ``max_tasks``
    tasks fetch at once, however large the cluster: set it to what the
    service allows.
    """

    def __init__(self, endpoints: dict, params: dict | None = None, key_param: dict | None = None,
                 timeout: float = 30.0, max_tasks: int | None = 16):
        self.max_tasks = max_tasks
        self.endpoints = endpoints
        self.params = params or {}
        self.key_param = key_param or {"treatment": "srchCd"}
        self.timeout = timeout

    def get(self, feed: str, key: str | None, page_no: int, num_of_rows: int, attempt: int):
        query = dict(self.params, numOfRows=num_of_rows, pageNo=page_no)
        if key is not None and feed in self.key_param:
            query[self.key_param[feed]] = key
        url = f"{self.endpoints[feed]}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _page_state(status, body):
    """(usable, n_items, total_count) of one response."""
    if status != 200 or body is None:
        return False, 0, None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, 0, None
    if root.tag != "response" or root.find("body") is None:
        return False, 0, None
    total = root.find("body/totalCount")
    try:
        total = int("".join(total.itertext()).strip()) if total is not None else None
    except ValueError:
        total = None
    return True, sum(1 for _ in root.iter("item")), total


def fetch_request(
    req: dict,
    transport,
    max_attempts: int,
    retry_wait_seconds: float,
    max_pages: int | None,
    lost_in_a_row: int = LOST_PAGES_IN_A_ROW,
):
    """The responses of one lane of one request, as archive rows, one by one.

    A lane learns from its pages how many there are.  One that loses
    ``lost_in_a_row`` pages before it does asks another lane's first page,
    and gives up only if that is lost, too.
    """

    def fetch(page: int, earlier: int = 0):
        """Yield the attempts at one page; return its number of items and the last page, if told."""
        for attempt in range(1, max_attempts + 1):
            number = earlier + attempt
            status, body = transport.get(req["feed"], req["request_key"], page, req["num_of_rows"], number)
            yield {
                "request_id": req["request_id"], "run_date": req["run_date"], "feed": req["feed"],
                "request_key": req["request_key"], "page_no": page, "num_of_rows": req["num_of_rows"],
                "attempt": number, "fetched_at": dt.datetime.utcnow(), "http_status": status, "body": body,
            }
            usable, n_items, total = _page_state(status, body)
            if usable:
                told = total is not None and req["num_of_rows"]
                return n_items, max(1, math.ceil(total / req["num_of_rows"])) if told else None
            if attempt < max_attempts and retry_wait_seconds:
                time.sleep(retry_wait_seconds * (2 ** (attempt - 1)))
        return None, None

    page, last_page, lost = req["lane"] + 1, None, 0
    while (max_pages is None or page <= max_pages) and (last_page is None or page <= last_page):
        n_items, told = yield from fetch(page)
        last_page = told or last_page
        if n_items == 0:
            break
        lost = lost + 1 if n_items is None else 0
        if last_page is None and lost >= lost_in_a_row:
            if req["lanes"] > 1:
                # These attempts come after those of the lane that the page belongs to.
                other = 1 if req["lane"] else 2
                _, last_page = yield from fetch(other, earlier=max_attempts * (req["lane"] + 1))
            if last_page is None:
                break
        page += req["lanes"]


def fetch_pages(
    requests: DataFrame,
    transport,
    max_attempts: int = 3,
    retry_wait_seconds: float = 0.0,
    max_pages: int | None = None,
    lost_in_a_row: int = LOST_PAGES_IN_A_ROW,
) -> DataFrame:
    """Fetch every request lane on executors; one row per HTTP response.

    ``max_pages`` limits the page numbers asked for (1 for feeds answered
    on page 1 only).  The transport's ``max_tasks`` limits how many tasks
    fetch at once; without one the requests go to as many tasks as the
    session has shuffle partitions.
    """
    spark = requests.sparkSession
    ship_package(spark)
    n = transport.max_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = requests.repartition(n, "request_id", "lane")

    def run(batches):
        for pdf in batches:
            responses = (
                row
                for req in pdf.to_dict("records")
                for row in fetch_request(
                    req, transport, max_attempts, retry_wait_seconds, max_pages, lost_in_a_row
                )
            )
            while rows := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pd.DataFrame(rows, columns=FETCHED.names)

    return spread.mapInPandas(run, FETCHED)


def feed_requests(
    spark: SparkSession,
    run_date,
    first_request_id: int | None = None,
    codes=TREATMENT_CODES,
    treatment_rows: int = 500,
    evaluation_rows: int = 500,
    evaluation_lanes: int = 4,
) -> DataFrame:
    """One run's requests: the treatment feed per code and the evaluation feed.

    Request ids follow from the run date, so those of two runs differ, and
    fetching a run again adds pages to the same requests.
    """
    if first_request_id is None:
        day = dt.date.fromisoformat(str(run_date)) - dt.date(1970, 1, 1)
        first_request_id = day.days * REQUESTS_PER_RUN
    rows = [
        (first_request_id + i, run_date, "treatment", code, treatment_rows, 0, 1)
        for i, code in enumerate(codes)
    ]
    eval_id = first_request_id + len(codes)
    rows += [
        (eval_id, run_date, "evaluation", None, evaluation_rows, lane, evaluation_lanes)
        for lane in range(evaluation_lanes)
    ]
    return spark.createDataFrame(rows, REQUESTS)


def archive(fetched: DataFrame, target: str) -> DataFrame:
    """Add fetched responses to the archive at ``target``, and read it.

    ``page_id`` numbers them by (fetched_at, request, page, attempt) after
    the pages already archived, gap-free, without gathering them in one
    task.  Nothing archived before is changed.
    """
    spark = fetched.sparkSession
    checkpoint_root(spark)
    # Fetch exactly once: the checkpoint stores the responses, and the
    # numbering below (which samples its input) reads the stored copy.
    staged = fetched.checkpoint(eager=True).withColumn(
        "_order", F.struct("fetched_at", "request_id", "page_no", "attempt")
    )
    last = None
    if path_exists(spark, target):
        last = spark.read.schema(FEED_PAGES).parquet(target).agg(F.max("page_id")).first()[0]
    numbered = with_row_index(staged, "_order", "page_id").drop("_order")
    numbered = numbered.withColumn("page_id", F.col("page_id") + (0 if last is None else last + 1))
    numbered.select(*FEED_PAGES.names).write.mode("append").partitionBy("run_date").parquet(target)
    return spark.read.schema(FEED_PAGES).parquet(target).select(*FEED_PAGES.names)


def dependent_requests(
    evaluation_rows: DataFrame, run_date, first_request_id: int = FIRST_DEPENDENT_REQUEST, num_of_rows: int = 100
) -> DataFrame:
    """One top-5 request per evaluation row: the provider id is the key.

    Like a lateral join to the feed, ids are not de-duplicated: a provider
    listed twice is requested twice.  ``request_id`` is the offset plus the
    evaluation row's ``row_id``, unique without any numbering pass.  Fetch
    these with ``max_pages=1``: the feed is asked for page 1 only.
    """
    return evaluation_rows.where(F.col("ykiho").isNotNull()).select(
        (F.lit(first_request_id) + F.col("row_id")).alias("request_id"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit("top5").alias("feed"),
        F.col("ykiho").alias("request_key"),
        F.lit(num_of_rows).cast("int").alias("num_of_rows"),
        F.lit(0).alias("lane"),
        F.lit(1).alias("lanes"),
    )
