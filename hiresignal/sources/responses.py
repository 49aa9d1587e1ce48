"""Screening and decoding of landed API responses.

Every response body is parsed once into a VARIANT (``try_parse_json``) and
fields are read with typed ``try_variant_get`` calls, all JVM-side.  A
response is accepted or rejected with the first applicable reason; decoders
only ever see accepted payloads.  Screened responses can be stored with their
payload: every function here takes landed and screened responses alike, and
parses none a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresignal.functions.common import computed_once

REJECT_REASONS = ("status", "html", "bad_json", "exception", "wrong_class")

# Class markers required of the salary feeds.
CLASS_MARKERS = {
    "salary_history": "HistoricalSalary",
    "salary_histogram": "SalaryHistogram",
}


def _vget(v: Column | str, path: str, dtype: str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, dtype)


def _present(v: Column | str, path: str) -> Column:
    """True when ``path`` exists, even if it holds JSON null."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, "variant").isNotNull()


def screen(responses: DataFrame) -> DataFrame:
    """Add ``payload`` (parsed body) and ``reject_reason`` to each response.

    Reasons in order: 'status' (not 200), 'html' (content type mentions
    html), 'bad_json' (missing, unparseable, or neither object nor array),
    'exception' (object with an 'exception' key), 'wrong_class' (salary
    feeds whose __CLASS__ lacks the expected marker).  NULL means accepted.
    Responses that were screened before are returned as they are.
    """
    if {"payload", "reject_reason"} <= set(responses.columns):
        return responses
    # The parser ignores what follows a value.  One more item after the body shows that nothing does.
    parsed = computed_once(responses, "_parsed", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",true]"))))
    whole = _present("_parsed", "$[1]") & ~_present("_parsed", "$[2]")
    responses = computed_once(parsed, "payload", F.when(whole, _vget("_parsed", "$[0]", "variant"))).drop("_parsed")
    payload = F.col("payload")
    is_object = payload.isNotNull() & F.col("body").rlike(r"^\s*\{")
    is_array = payload.isNotNull() & F.col("body").rlike(r"^\s*\[")
    klass = _vget(payload, "$.__CLASS__", "string")
    wrong_class = None
    for source, marker in CLASS_MARKERS.items():
        cond = (F.col("source") == source) & (klass.isNull() | ~klass.contains(marker))
        wrong_class = cond if wrong_class is None else (wrong_class | cond)
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(F.lower(F.col("content_type")).contains("html"), "html")
        .when(F.col("body").isNull() | ~(is_object | is_array), "bad_json")
        .when(is_object & _present(payload, "$.exception"), "exception")
        .when(wrong_class, "wrong_class")
    )
    return responses.withColumn("reject_reason", reason)


def screening_result(responses: DataFrame) -> DataFrame:
    """One row per response: id, source and its reject reason (NULL = accepted)."""
    return screen(responses).select("response_id", "source", "reject_reason")


def accepted(responses: DataFrame, source: str | None = None) -> DataFrame:
    """Accepted responses (of one source), with their parsed ``payload``.

    The source filter is applied before parsing so it reaches the scan.
    """
    if source is not None:
        responses = responses.where(F.col("source") == source)
    return screen(responses).where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(responses: DataFrame) -> DataFrame:
    """Rejected responses with their reason: the quarantine rows."""
    return (screen(responses).where(F.col("reject_reason").isNotNull())
            .select("response_id", "source", "request", "status", "content_type", "body",
                    "fetched_at", "reject_reason"))


# ---------------------------------------------------------------------------
# Decoders
# ---------------------------------------------------------------------------

def decode_salary_history(responses: DataFrame) -> DataFrame:
    """One row per month entry of accepted salary-history payloads.

    Columns: response_id, fetched_at, country_label, month_key, average_salary.
    The amount is kept exact (decimal) and rounded half up to cents.
    """
    acc = accepted(responses, "salary_history")
    entries = acc.select(
        "response_id", "fetched_at",
        F.col("request")["country_label"].alias("country_label"),
        F.explode(_vget("payload", "$.month", "map<string,variant>")).alias("month_key", "v"))
    return entries.select(
        "response_id", "fetched_at", "country_label", "month_key",
        _vget("v", "$", "decimal(15,2)").alias("average_salary"))


def decode_salary_histogram(responses: DataFrame) -> DataFrame:
    """One row per bucket of accepted salary-histogram payloads."""
    acc = accepted(responses, "salary_histogram")
    entries = acc.select(
        "response_id", "fetched_at",
        F.col("request")["country_label"].alias("country_label"),
        F.explode(_vget("payload", "$.histogram", "map<string,variant>")).alias("salary_range", "v"))
    return entries.select(
        "response_id", "fetched_at", "country_label", "salary_range",
        _vget("v", "$", "bigint").alias("job_count"))


_REPO_COUNTS = [
    ("stars_count", "stargazers_count"),
    ("forks_count", "forks_count"),
    ("watchers_count", "watchers_count"),
    ("open_issues_count", "open_issues_count"),
]


def decode_repo_search(responses: DataFrame) -> DataFrame:
    """One bronze sighting per element of accepted repository-search pages.

    An absent count is 0, an explicit JSON null stays NULL; items without an
    id are dropped.  Texts are copied unchanged.
    """
    acc = accepted(responses, "repo_search")
    items = acc.select(
        "response_id", "fetched_at",
        F.col("request")["technology"].alias("technology"),
        F.col("request")["search_type"].alias("search_type"),
        F.posexplode(_vget("payload", "$.items", "array<variant>")).alias("position", "item"))
    counts = {
        out: F.when(~_present("item", f"$.{key}"), F.lit(0).cast("bigint"))
              .otherwise(_vget("item", f"$.{key}", "bigint"))
        for out, key in _REPO_COUNTS
    }
    decoded = items.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        _vget("item", "$.id", "bigint").alias("id"),
        _vget("item", "$.name", "string").alias("name"),
        "technology", "search_type",
        *[counts[out].alias(out) for out, _ in _REPO_COUNTS],
        _vget("item", "$.created_at", "string").alias("created_at"),
        F.col("fetched_at").alias("collected_at"))
    return decoded.where(F.col("id").isNotNull())


def _text_or_joined(v: Column, path: str) -> Column:
    """Arrays are joined with ', '; plain text is kept; absent is NULL."""
    as_array = _vget(v, path, "array<string>")
    return F.coalesce(F.array_join(as_array, ", "), _vget(v, path, "string"))


def decode_remote_feed(responses: DataFrame) -> DataFrame:
    """One bronze remote-job row per listing of accepted remote feeds."""
    acc = accepted(responses, "remote_jobs")
    jobs = acc.select(
        "response_id", "fetched_at",
        F.col("request")["geo"].alias("geo"),
        F.posexplode(_vget("payload", "$.jobs", "array<variant>")).alias("position", "job"))
    texts = ["jobTitle", "companyName", "companyLogo", "jobGeo", "jobLevel"]
    return jobs.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "geo", "fetched_at",
        _vget("job", "$.id", "bigint").alias("id"),
        *[_vget("job", f"$.{t}", "string").alias(t) for t in texts],
        _text_or_joined(F.col("job"), "$.jobType").alias("jobType"),
        _vget("job", "$.pubDate", "string").alias("pubDate"),
        _vget("job", "$.jobExcerpt", "string").alias("jobExcerpt"),
        _vget("job", "$.url", "string").alias("url"),
        _text_or_joined(F.col("job"), "$.jobIndustry").alias("jobIndustry"),
        _vget("job", "$.tags", "array<string>").alias("tags"),
        _vget("job", "$.annualSalaryMin", "double").alias("annualSalaryMin"),
        _vget("job", "$.annualSalaryMax", "double").alias("annualSalaryMax"),
        _vget("job", "$.salaryCurrency", "string").alias("salaryCurrency"))


def _latest_per_repo(acc: DataFrame) -> DataFrame:
    keyed = acc.select(
        F.col("request")["owner"].alias("owner"), F.col("request")["repo"].alias("repo"),
        "fetched_at", "response_id", "payload")
    return (keyed.groupBy("owner", "repo")
            .agg(F.max_by("payload", F.struct("fetched_at", "response_id")).alias("payload"),
                 F.max(F.struct("fetched_at", "response_id")).alias("version")))


def decode_repo_activity(responses: DataFrame) -> DataFrame:
    """One activity record per repository with an accepted details response.

    Of each source (details, commits, contributors) only the latest accepted
    response per (owner, repo) counts.  ``id`` and ``version`` are the
    repository's id in the details response and that response's time and id.
    """
    screened = accepted(responses.where(
        F.col("source").isin("repo_details", "repo_commits", "repo_contributors")))
    details = _latest_per_repo(screened.where(F.col("source") == "repo_details"))
    commits = _latest_per_repo(screened.where(F.col("source") == "repo_commits")).select(
        "owner", "repo",
        F.aggregate(
            F.coalesce(_vget("payload", "$", "array<variant>"), F.array().cast("array<variant>")),
            F.lit(0).cast("bigint"),
            lambda acc_, w: acc_ + F.coalesce(F.try_variant_get(w, "$.total", "bigint"), F.lit(0).cast("bigint")),
        ).alias("commit_activity_last_year"))
    contributors = _latest_per_repo(screened.where(F.col("source") == "repo_contributors")).select(
        "owner", "repo",
        F.coalesce(F.size(_vget("payload", "$", "array<variant>")), F.lit(-1)).alias("_n"))
    flags = ["has_wiki", "has_pages", "archived", "disabled"]
    base = details.select(
        "owner", "repo", _vget("payload", "$.id", "bigint").alias("id"), "version",
        *[F.coalesce(_vget("payload", f"$.{f}", "boolean"), F.lit(False)).alias(f) for f in flags])
    out = (base.join(commits, ["owner", "repo"], "left")
           .join(contributors, ["owner", "repo"], "left"))
    return out.select(
        "id", "version", "owner", "repo", *flags,
        F.coalesce("commit_activity_last_year", F.lit(0).cast("bigint")).alias("commit_activity_last_year"),
        F.when(F.col("_n").isNull() | (F.col("_n") < 0), F.lit(0)).otherwise(F.col("_n"))
        .cast("int").alias("contributors_count"))


def decode_repo_details(responses: DataFrame) -> DataFrame:
    """Activity records by owner and repository name."""
    return decode_repo_activity(responses).drop("id", "version")
