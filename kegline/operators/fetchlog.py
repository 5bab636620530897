"""Fetch outcomes from a log of HTTP attempts.

Every fetch writes one row per HTTP attempt (``request_id, attempt,
received_at, status, content_type, body``) before anything else reads the
answers, so each attempt happens once however often later stages rerun.
These operators turn such a log into per-request outcomes: the retry rule
is one try plus up to ``retries`` retries, in attempt order; tries stop at
the first status 200, and a missing attempt ends the tries.  Log rows with
the same ``response_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.functions.text import trim_whitespace
from kegline.operators.membership import join_keys
from kegline.session import stored
from kegline.tables import BODY_SCHEMA

OK_STATUS = 200


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _strict(text: Column, kind: str) -> Column:
    """``text`` parsed as ``kind``, or NULL unless all of it is one JSON value of that kind.

    The parser stops after the first value, so the text is put before a
    second field, which is only read if nothing else follows the value.
    """
    check = F.xxhash64(text)
    whole = F.from_json(F.concat(F.lit('{"a":'), text, F.lit(',"z":'), check.cast("string"), F.lit("}")),
                        f"a {kind}, z bigint", STRICT_JSON)
    return F.when(whole["z"].eqNullSafe(check), whole["a"])


def body_elements(body) -> Column:
    """The top-level elements of a JSON array body as JSON text, or NULL when
    the body is not a JSON array (HTML, cut off mid-record, an object)."""
    return _strict(F.col(body) if isinstance(body, str) else body, "array<string>")


def is_json_array(body) -> Column:
    return F.coalesce(body_elements(body).isNotNull(), F.lit(False))


def body_problem(body) -> Column:
    """Why a body is not a JSON array: 'empty', 'not_json' or 'not_array';
    NULL for a JSON array."""
    b = F.col(body) if isinstance(body, str) else body
    blank = b.isNull() | (trim_whitespace(b) == "")
    one_value = F.coalesce(F.size(_strict(F.concat(F.lit("["), b, F.lit("]")), "array<string>")) == 1, F.lit(False))
    return (F.when(blank, F.lit("empty"))
            .when(is_json_array(b), F.lit(None).cast("string"))
            .when(one_value & ~trim_whitespace(b).startswith("["), F.lit("not_array"))
            .otherwise(F.lit("not_json")))


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """Log rows without copies, bodies left out (what the retry rule needs)."""
    return (responses.select("response_id", "request_id", "attempt", "status")
            .dropDuplicates(["response_id"]))


def request_outcomes(requests: DataFrame, responses: DataFrame, retries: int = 3,
                     until_page: bool = False) -> DataFrame:
    """Per request of ``requests``: ``attempts`` made under the retry rule, and of
    the last one its response id, status, content type and time of arrival,
    whether the request ``succeeded`` (status 200 with a JSON array body) and
    its number of records.

    Attempts stop at the first status 200, or with ``until_page`` at the first
    one whose body is a JSON array.  Of several answers to one attempt the one
    with the smallest response id counts.  Bodies are judged where they are
    read and never shuffled; see ``with_bodies``.
    """
    extra = [c for c in ("content_type", "received_at") if c in responses.columns]
    n_records = F.when(F.col("status") == OK_STATUS, F.array_size(body_elements("body")))
    answer = F.struct("response_id", "status", n_records.alias("n_records"), *extra)
    numbers = range(1, retries + 2)
    per = (responses.select("request_id", "attempt", answer.alias("_answer")).groupBy("request_id")
           .agg(*(F.min(F.when(F.col("attempt") == k, F.col("_answer"))).alias(f"_{k}") for k in numbers),
                *(F.count(F.when(F.col("attempt") == k, 1)).alias(f"_n{k}") for k in numbers)))
    per = per.select("request_id", *(F.when(F.col(f"_{k}").isNotNull(), F.struct(f"_{k}.*", F.col(f"_n{k}").alias("n_logged"))).alias(f"_{k}") for k in numbers))
    made, last = F.lit(retries + 1), F.col(f"_{retries + 1}")
    for k in reversed(numbers):
        missing, before = F.col(f"_{k}").isNull(), F.col(f"_{k - 1}") if k > 1 else F.lit(None)
        good = F.col(f"_{k}.n_records").isNotNull() if until_page else F.col(f"_{k}.status").eqNullSafe(OK_STATUS)
        made = F.when(missing, k - 1).when(good, k).otherwise(made)
        last = F.when(missing, before).when(good, F.col(f"_{k}")).otherwise(last)
    out = requests.join(per.select("request_id", made.alias("attempts"), last.alias("_last")), "request_id", "left")
    return out.select(
        *requests.columns, F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        F.col("_last.response_id").alias("last_response_id"), F.col("_last.status").alias("last_status"),
        *(F.col(f"_last.{c}").alias(c) for c in extra), F.col("_last.n_records").isNotNull().alias("succeeded"),
        F.col("_last.n_records").alias("n_records"), F.col("_last.n_logged").alias("n_logged"))


def with_bodies(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored ``outcomes`` with the ``body`` of each last response; bodies of other responses are left where they are.

    Only answers that were logged more than once need a shuffle to become one again.
    """
    def joined(some: DataFrame) -> DataFrame:
        keys = some.select("last_response_id", *(c for c in some.columns if c != "last_response_id"))
        return join_keys(responses.select("response_id", "body"), "response_id", keys).drop("response_id")

    found, repeated = joined(outcomes.where("n_logged = 1")), outcomes.where("n_logged > 1")
    if repeated.limit(1).count():
        found = found.unionByName(joined(repeated).dropDuplicates(["last_response_id"]))
    return found


def http_fetch_report(requests: DataFrame, responses: DataFrame, retries: int = 3) -> DataFrame:
    """Per request: attempts, final status and records returned."""
    out = request_outcomes(requests, responses, retries)
    return out.select("request_id", "run_stamp", "page", "attempts",
                      F.col("last_status").cast("int").alias("status"), "n_records")


def failed_requests(requests: DataFrame, responses: DataFrame, retries: int = 3) -> DataFrame:
    """The rejected side of the status gate: requests that never produced a
    status 200 with a JSON array body, with the reason."""
    out = request_outcomes(requests, responses, retries).where(~F.col("succeeded"))
    reason = (F.when(F.col("attempts") == 0, F.lit("no_response"))
              .when(F.col("last_status").isNull(), F.lit("connection"))
              .when(F.col("last_status") != OK_STATUS, F.lit("status"))
              .otherwise(F.lit("invalid_body")))
    return out.select("request_id", "run_stamp", "page", "attempts",
                      F.col("last_status").cast("int").alias("last_status"), reason.alias("reason"))


def shard_of(url) -> Column:
    """The value of the URL's ``shard`` query parameter."""
    u = F.col(url) if isinstance(url, str) else url
    return F.nullif(F.regexp_extract(u, r"[?&]shard=([^&#]*)", 1), F.lit(""))


def page_completeness(requests: DataFrame, responses: DataFrame, retries: int = 3) -> DataFrame:
    """Per (run, shard): pages, successes, failures, records, the last page
    with records, short pages before it and the first empty page."""
    out = request_outcomes(requests, responses, retries).withColumn("shard", shard_of("url"))
    n = F.when(F.col("succeeded"), F.col("n_records"))
    per = out.groupBy("run_stamp", "shard").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("succeeded"), F.lit(1))).alias("n_succeeded"),
        F.count(F.when(~F.col("succeeded"), F.lit(1))).alias("n_failed"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_records"),
        F.max(F.when(n >= 1, F.col("page"))).alias("last_full_page"),
        F.min(F.when(n == 0, F.col("page"))).alias("first_empty_page"),
        F.collect_list(F.when(n < F.col("per_page"), F.col("page"))).alias("_short"))
    short = F.size(F.filter("_short", lambda page: page < F.col("last_full_page")))
    return per.select("run_stamp", "shard", "n_pages", "n_succeeded", "n_failed", "n_records",
                      F.col("last_full_page").cast("int"), short.cast("bigint").alias("n_short"),
                      F.col("first_empty_page").cast("int"))


def attempt_stats(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses per (run, attempt, status); a NULL status is a failed connection."""
    light = distinct_attempts(responses)
    runs = requests.select("request_id", "run_stamp")
    return (light.join(runs, "request_id", "left")
            .groupBy("run_stamp", "attempt", "status")
            .agg(F.count_distinct("response_id").alias("n_responses")))


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Distinct status-200 log rows."""
    return responses.where(F.col("status") == OK_STATUS).dropDuplicates(["response_id"])


BODY_FIELD_NAMES = ["id", "name", "type", "city", "state", "postal_code", "longitude", "latitude",
                    "phone", "website_url", "updated_at", "tags"]


def decode_records(bodies: DataFrame, keep: list[str], schema: T.StructType = BODY_SCHEMA) -> DataFrame:
    """One row per element of each JSON array body, with its 0-based
    ``position`` and the element's fields (text kept exactly; absent fields
    and JSON nulls are NULL; an element that is not an object gives NULLs)."""
    # An element that is a text holding an object looks like that object once it
    # is text itself; only bodies with such a text are parsed again for kinds.
    kinds = F.when(F.col("body").rlike(r'"\s*\{'), F.transform(
        F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>"), lambda e: F.schema_of_variant(e).startswith("OBJECT")))
    zipped = F.arrays_zip(body_elements("body").alias("element"), F.coalesce(kinds, F.array().cast("array<boolean>")).alias("is_object"))
    exploded = bodies.select(*keep, F.posexplode(zipped).alias("position", "_e"))
    parsed = F.when(F.coalesce("_e.is_object", F.lit(True)), F.from_json(F.col("_e.element"), schema))
    return exploded.select(*keep, F.col("position").cast("int"), parsed.alias("_r")).select(
        *keep, "position", *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Accepted bodies decoded into one row per listing record."""
    decoded = decode_records(accepted_responses(responses), ["response_id", "request_id"])
    return decoded.select("response_id", "request_id", "position", *BODY_FIELD_NAMES)


def quarantined_bodies(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is not a JSON array, with the raw body."""
    problems = accepted_responses(responses).withColumn("reason", body_problem("body"))
    return problems.where(F.col("reason").isNotNull()).select(
        "response_id", "request_id", "content_type",
        F.length("body").cast("int").alias("body_chars"), "reason", "body")


HTTP_FETCH_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
f AS (SELECT request_id, bool_or(attempt = 1) AS h1, bool_or(attempt = 2) AS h2, bool_or(attempt = 3) AS h3,
             bool_or(attempt = 4) AS h4, min(attempt) FILTER (WHERE status = 200) AS ok FROM r GROUP BY request_id),
m AS (SELECT request_id, CASE WHEN NOT h1 THEN 0 WHEN NOT h2 THEN 1 WHEN NOT h3 THEN 2 WHEN NOT h4 THEN 3 ELSE 4 END AS reached, ok FROM f),
a AS (SELECT request_id, CASE WHEN ok IS NOT NULL AND ok <= reached THEN ok ELSE reached END AS attempts FROM m),
l AS (SELECT a.request_id, a.attempts, r.status, r.body FROM a LEFT JOIN r ON r.request_id = a.request_id AND r.attempt = a.attempts
      QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY r.response_id) = 1)
SELECT q.request_id, q.run_stamp, q.page, CAST(coalesce(l.attempts, 0) AS INTEGER) AS attempts, l.status,
       CASE WHEN l.status = 200 AND json_valid(l.body)
            THEN CASE WHEN json_type(l.body) = 'ARRAY' THEN CAST(json_array_length(l.body) AS INTEGER) END END AS n_records
FROM fetch_requests q LEFT JOIN l USING (request_id)"""

FETCH_ATTEMPT_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT q.run_stamp, r.attempt, r.status, count(DISTINCT r.response_id) AS n_responses
FROM r LEFT JOIN fetch_requests q USING (request_id) GROUP BY 1, 2, 3"""

# Per-request outcome under the retry rule, shared by the SQL below.
OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
f AS (SELECT request_id, bool_or(attempt = 1) AS h1, bool_or(attempt = 2) AS h2, bool_or(attempt = 3) AS h3,
             bool_or(attempt = 4) AS h4, min(attempt) FILTER (WHERE status = 200) AS ok FROM r GROUP BY request_id),
m AS (SELECT request_id, CASE WHEN NOT h1 THEN 0 WHEN NOT h2 THEN 1 WHEN NOT h3 THEN 2 WHEN NOT h4 THEN 3 ELSE 4 END AS reached, ok FROM f),
a AS (SELECT request_id, CASE WHEN ok IS NOT NULL AND ok <= reached THEN ok ELSE reached END AS attempts FROM m),
l AS (SELECT a.request_id, a.attempts, r.status, r.body FROM a LEFT JOIN r ON r.request_id = a.request_id AND r.attempt = a.attempts
      QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY r.response_id) = 1),
o AS (SELECT q.*, coalesce(l.attempts, 0) AS attempts, l.status AS last_status, l.body AS last_body,
             coalesce(l.status = 200 AND CASE WHEN json_valid(l.body) THEN json_type(l.body) = 'ARRAY' END, false) AS succeeded,
             CASE WHEN l.status = 200 AND json_valid(l.body)
                  THEN CASE WHEN json_type(l.body) = 'ARRAY' THEN CAST(json_array_length(l.body) AS INTEGER) END END AS n_records
      FROM fetch_requests q LEFT JOIN l USING (request_id))"""

FAILED_FETCH_REPORT_SQL = OUTCOMES_SQL + """
SELECT request_id, run_stamp, page, CAST(attempts AS INTEGER) AS attempts, last_status,
       CASE WHEN attempts = 0 THEN 'no_response' WHEN last_status IS NULL THEN 'connection'
            WHEN last_status <> 200 THEN 'status' ELSE 'invalid_body' END AS reason
FROM o WHERE NOT succeeded"""

PAGE_COMPLETENESS_SQL = OUTCOMES_SQL + """,
s AS (SELECT *, nullif(regexp_extract(url, '[?&]shard=([^&#]*)', 1), '') AS shard,
             CASE WHEN succeeded THEN n_records END AS n FROM o),
g AS (SELECT run_stamp, shard, count(*) AS n_pages, count(*) FILTER (WHERE succeeded) AS n_succeeded,
             count(*) FILTER (WHERE NOT succeeded) AS n_failed, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records,
             CAST(max(page) FILTER (WHERE n >= 1) AS INTEGER) AS last_full_page,
             CAST(min(page) FILTER (WHERE n = 0) AS INTEGER) AS first_empty_page FROM s GROUP BY run_stamp, shard)
SELECT g.run_stamp, g.shard, n_pages, n_succeeded, n_failed, n_records, last_full_page,
       (SELECT count(*) FROM s WHERE s.run_stamp = g.run_stamp AND s.shard IS NOT DISTINCT FROM g.shard AND s.succeeded
          AND s.page < g.last_full_page AND s.n_records < s.per_page) AS n_short,
       first_empty_page
FROM g"""


def fetch_latency(requests: DataFrame, responses: DataFrame, retries: int = 3) -> DataFrame:
    """Per (run, shard): requests, accepted requests, the share accepted on
    the first try, and the mean and worst seconds from a request's schedule
    to its accepted answer; to watch the source API slowing down."""
    out = request_outcomes(requests, responses, retries).withColumn("shard", shard_of("url"))
    wait_us = F.unix_micros("received_at") - F.unix_micros("scheduled_at")
    ok_wait = F.when(F.col("succeeded"), wait_us / 1_000_000.0)
    return out.groupBy("run_stamp", "shard").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("succeeded"), F.lit(1))).alias("n_succeeded"),
        (F.count(F.when(F.col("succeeded") & (F.col("attempts") == 1), F.lit(1))) / F.count(F.lit(1)))
        .alias("first_try_share"),
        F.avg(ok_wait).alias("mean_wait_s"),
        F.max(ok_wait).alias("max_wait_s"))


FETCH_LATENCY_REPORT_SQL = OUTCOMES_SQL.replace(
    "o AS (SELECT q.*, coalesce(l.attempts, 0) AS attempts,",
    "o AS (SELECT q.*, l.received_at, coalesce(l.attempts, 0) AS attempts,").replace(
    "l AS (SELECT a.request_id, a.attempts, r.status, r.body FROM a",
    "l AS (SELECT a.request_id, a.attempts, r.status, r.body, r.received_at FROM a") + """
SELECT run_stamp, nullif(regexp_extract(url, '[?&]shard=([^&#]*)', 1), '') AS shard, count(*) AS n_requests,
       count(*) FILTER (WHERE succeeded) AS n_succeeded,
       count(*) FILTER (WHERE succeeded AND attempts = 1) / count(*) AS first_try_share,
       avg((epoch_us(received_at) - epoch_us(scheduled_at)) / 1000000.0) FILTER (WHERE succeeded) AS mean_wait_s,
       max((epoch_us(received_at) - epoch_us(scheduled_at)) / 1000000.0) FILTER (WHERE succeeded) AS max_wait_s
FROM o GROUP BY 1, 2"""


class StatusGateFailed(RuntimeError):
    """A strict status gate found requests without an accepted answer."""


def status_gate(requests: DataFrame, responses: DataFrame, strict: bool = True,
                retries: int = 3) -> tuple[DataFrame, DataFrame]:
    """Split requests into the accepted side (final status 200) and the
    rejected side (any other final status, a failed connection or no
    answer).  In strict mode a non-empty rejected side raises, so nothing
    downstream runs on a partial fetch."""
    out = request_outcomes(requests, responses, retries)
    ok = F.coalesce(F.col("last_status") == OK_STATUS, F.lit(False))
    columns = ["request_id", "run_stamp", "page", "attempts", F.col("last_status").cast("int").alias("status")]
    accepted, rejected = out.where(ok).select(*columns), out.where(~ok).select(*columns)
    if strict:
        n = rejected.count()
        if n:
            raise StatusGateFailed(f"{n} requests without status 200")
    return accepted, rejected


STATUS_GATE_SQL = OUTCOMES_SQL + """
SELECT request_id, run_stamp, page, CAST(attempts AS INTEGER) AS attempts, last_status AS status
FROM o WHERE last_status = 200"""


def _element_field_sql(field: str) -> str:
    path = f"'$[' || position || '].{field}'"
    if field == "tags":
        return f"CAST(json_extract(body, {path}) AS VARCHAR[]) AS tags"
    return f"json_extract_string(body, {path}) AS {field}"


DECODE_BODIES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE status = 200),
ok AS (SELECT * FROM r WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
e AS (SELECT response_id, request_id, body,
             unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM ok)
SELECT response_id, request_id, CAST(position AS INTEGER) AS position,
       {", ".join(_element_field_sql(f) for f in BODY_FIELD_NAMES)}
FROM e"""


# Record fields that the source sends as text and bronze keeps unchanged.
AUDITED_FIELDS = ["name", "type", "street", "address_2", "city", "state", "postal_code", "country", "longitude",
                  "latitude", "phone", "website_url"]


def landing_audit(requests: DataFrame, responses: DataFrame, records: DataFrame, retries: int = 3) -> DataFrame:
    """(run_stamp, id, n_fetched, n_landed, finding) of every listing whose
    landed records don't match what the source returned in that run.

    Both sides are counted together per distinct record, so the comparison is
    two aggregations and never joins the records of a run with each other.
    """
    pages = with_bodies(stored(request_outcomes(requests, responses, retries, until_page=True).where("succeeded"), "outcomes"), responses)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["id", *AUDITED_FIELDS]])
    fetched = decode_records(pages, ["run_stamp"], schema).where("id IS NOT NULL").withColumns(
        {"fetched": F.lit(1), "landed": F.lit(0)}).drop("position")
    runs = requests.select("run_stamp").distinct()
    landed = records.join(runs, records["snapshot"] == runs["run_stamp"], "left_semi").select(
        F.col("snapshot").alias("run_stamp"), "id", *AUDITED_FIELDS, F.lit(0).alias("fetched"), F.lit(1).alias("landed"))
    distinct = fetched.unionByName(landed).groupBy("run_stamp", "id", *AUDITED_FIELDS).agg(
        F.sum("fetched").alias("fetched"), F.sum("landed").alias("landed"))
    per = distinct.groupBy("run_stamp", "id").agg(
        F.sum("fetched").alias("n_fetched"), F.sum("landed").alias("n_landed"),
        F.bool_or((F.col("fetched") == 0) | (F.col("landed") == 0)).alias("differs"))
    finding = (F.when(F.col("n_landed") == 0, "not_landed").when(F.col("n_fetched") == 0, "not_fetched")
               .when(F.col("differs"), "changed"))
    return per.select("run_stamp", "id", "n_fetched", "n_landed", finding.alias("finding")).where("finding IS NOT NULL")


LANDING_AUDIT_SQL = f"""
WITH r AS (SELECT * FROM api_responses WHERE attempt BETWEEN 1 AND 4
           QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1),
t AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt) AS place FROM r),
p AS (SELECT request_id, body FROM t WHERE attempt = place AND status = 200
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1),
e AS (SELECT run_stamp, unnest(from_json(body, '["JSON"]')) AS e FROM p JOIN fetch_requests USING (request_id)),
f AS (SELECT run_stamp, e->>'id' AS id, count(*) AS n,
             list_sort(list(DISTINCT [{", ".join(f"e->>'{c}'" for c in AUDITED_FIELDS)}])) AS found
      FROM e WHERE (e->>'id') IS NOT NULL GROUP BY ALL),
l AS (SELECT snapshot AS run_stamp, id, count(*) AS n, list_sort(list(DISTINCT [{", ".join(AUDITED_FIELDS)}])) AS found
      FROM snapshot_records WHERE snapshot IN (SELECT run_stamp FROM fetch_requests) GROUP BY ALL)
SELECT run_stamp, id, coalesce(f.n, 0) AS n_fetched, coalesce(l.n, 0) AS n_landed,
       CASE WHEN l.n IS NULL THEN 'not_landed' WHEN f.n IS NULL THEN 'not_fetched' ELSE 'changed' END AS finding
FROM f FULL JOIN l USING (run_stamp, id) WHERE f.n IS NULL OR l.n IS NULL OR f.found IS DISTINCT FROM l.found"""
