"""Fetching pages over HTTP on the executors.

``fetch_pages`` deals a table of page requests to tasks and returns the
response log: one row per HTTP attempt, retried on connection errors and
non-200 statuses.

Every host has a number of lanes, and each of its requests is dealt to one of
them by its id.  A lane belongs to one task and has one request in flight, so
a host never gets more requests at once than it has lanes, however many tasks
run; a task works on all its lanes at the same time.

The log is meant to be written to storage right away; every later stage reads
the written log, so no request is sent twice when those stages rerun.  With a
``journal`` folder, a task also notes its answers as they arrive.  If the task
is lost, its next try takes them from there and sends only what is missing.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A transport takes (url, timeout in seconds) and returns
# (status, content type, body); it raises on a connection failure.
Transport = Callable[[str, float], tuple[int, str | None, str | None]]

RESPONSE_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])
_LOG = pa.schema([("request_id", pa.int64()), ("attempt", pa.int32()), ("received_at", pa.timestamp("us", "UTC")),
                  ("status", pa.int32()), ("content_type", pa.string()), ("body", pa.string())])
# Requests that a task reads ahead to keep its lanes busy, and the answers and
# seconds after which it notes and passes on what it has.
_AHEAD = 1000
_NOTED_ROWS, _NOTED_SECONDS = 50, 10.0


def urllib_transport(url: str, timeout: float) -> tuple[int, str | None, str | None]:
    """Plain GET with the standard library; non-2xx answers are returned."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp else None
        return err.code, err.headers.get("Content-Type") if err.headers else None, body


def answers_by_lane(requests: Iterator[tuple[str, int, str]], send: Callable[[int, str], list[tuple]]) -> Iterator[list[tuple]]:
    """The log rows of every (lane, request id, url), with one request of each lane in flight."""
    waiting: dict[str, deque] = defaultdict(deque)
    busy: dict = {}
    n_waiting, more = 0, True
    with ThreadPoolExecutor(max_workers=256) as pool:
        while more or n_waiting or busy:
            while more and n_waiting < _AHEAD:
                if (request := next(requests, None)) is None:
                    more = False
                    break
                waiting[request[0]].append(request[1:])
                n_waiting += 1
            for lane in [lane for lane in waiting if lane not in busy.values()]:
                busy[pool.submit(send, *waiting[lane].popleft())] = lane
                n_waiting -= 1
                if not waiting[lane]:
                    del waiting[lane]
            if busy:
                for done in wait(busy, return_when=FIRST_COMPLETED).done:
                    del busy[done]
                    yield done.result()


class Journal:
    """Answers that one task has noted, in files of its own below a shared folder."""

    def __init__(self, folder: str, task: int) -> None:
        self.files, path = arrow_fs.FileSystem.from_uri(folder)
        self.path = f"{path.rstrip('/')}/task={task}"
        self.files.create_dir(self.path, recursive=True)

    def batches(self) -> Iterator[pa.RecordBatch]:
        for found in self.files.get_file_info(arrow_fs.FileSelector(self.path)):
            if found.path.endswith(".parquet"):
                yield from pq.read_table(found.path, filesystem=self.files, schema=_LOG, partitioning=None).to_batches()

    def note(self, batch: pa.RecordBatch) -> None:
        # Under another name first, so that a file that a stop cut off is never read.
        name = f"{self.path}/{uuid.uuid4().hex}"
        pq.write_table(pa.Table.from_batches([batch]), f"{name}.part", filesystem=self.files)
        self.files.move(f"{name}.part", f"{name}.parquet")


def host_of(url: Column | str) -> Column:
    return F.lower(F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.lit("")))


def deal_requests(requests: DataFrame, tasks: int, per_host: int) -> DataFrame:
    """(lane, request_id, url), with the lanes of each host dealt to the tasks in turns."""
    number = F.pmod(F.xxhash64("request_id"), F.lit(per_host))
    host = host_of("url")
    rows = requests.select(F.concat_ws("/", host, number).alias("lane"), "request_id", "url",
                           F.pmod(F.xxhash64(host) % tasks + number, F.lit(tasks)).cast("int").alias("_task"))
    # In order of their hashes the requests of different lanes take turns.
    return (rows.repartitionById(tasks, "_task").sortWithinPartitions(F.xxhash64("request_id", F.lit(1)))
            .select("lane", "request_id", "url"))


def fetch_pages(requests: DataFrame, transport: Transport | None = None, retries: int = 3,
                retry_delay_s: float = 300.0, timeout_s: float = 30.0, parallelism: int | None = None,
                skip_answered: DataFrame | None = None, per_host: int = 16, journal: str | None = None) -> DataFrame:
    """The response log of sending every ``requests`` row (``request_id``,
    ``url``): one try plus up to ``retries`` retries each, stopping at the
    first status 200; a connection failure is logged with NULL status.

    ``parallelism`` is the number of tasks (as many as Spark runs at once by
    default) and ``per_host`` the most requests that a host gets at the same
    time.  ``journal`` must be a folder that all executors share, new for each
    table of requests.  Requests in the log ``skip_answered`` are left out.
    """
    todo = requests.select("request_id", "url")
    if skip_answered is not None:
        todo = todo.join(skip_answered.select("request_id").distinct(), "request_id", "left_anti")
    tasks = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    get = transport or urllib_transport

    def send(request_id: int, url: str) -> list[tuple]:
        rows = []
        for attempt in range(1, retries + 2):
            try:
                answer = get(url, timeout_s)
            except Exception:
                answer = None, None, None
            rows.append((request_id, attempt, dt.datetime.now(dt.timezone.utc), *answer))
            if answer[0] == 200 or attempt == retries + 1:
                break
            if retry_delay_s:
                time.sleep(retry_delay_s)
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notes = Journal(journal, TaskContext.get().partitionId()) if journal else None
        answered: set[int] = set()
        for batch in notes.batches() if notes else ():
            answered.update(batch.column(0).to_pylist())
            yield batch
        rows, since = [], time.monotonic()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _LOG, strict=True)], schema=_LOG)
            if notes:
                notes.note(batch)
            return batch

        wanted = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True) if r[1] not in answered)
        for found in answers_by_lane(wanted, send):
            rows += found
            if len(rows) >= _NOTED_ROWS or time.monotonic() - since > _NOTED_SECONDS:
                yield batch_of(rows)
                rows, since = [], time.monotonic()
        if rows:
            yield batch_of(rows)

    return deal_requests(todo, tasks, per_host).mapInArrow(run, RESPONSE_LOG_SCHEMA)
