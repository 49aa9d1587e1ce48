"""Star-schema warehouse: dimensions, activity and job facts, job-technology bridge.

Dimension members compare text ignoring case and accents (collation
``UNICODE_CI_AI``); each member is spelled by its smallest binary spelling.
Surrogate ids are hashes of member spellings or silver keys, so a rebuild
over the same silver tables gives the same ids and never duplicates rows.

Small dimensions (countries, technologies, roles, sources) are joined by
broadcast by Spark where it is small; the company dimension grows with the data and
is left to a shuffle join (AQE may still broadcast it at run time).
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import map_lookup, ntz_literal, stable_id, strip
from hiresignal.operators.staging import stage
from hiresignal.session import AS_OF

COLLATION = "UNICODE_CI_AI"


def member_key(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, COLLATION)


class SilverTables:
    """The five silver tables feeding the warehouse.

    Each may be given as a DataFrame or as a zero-argument function; a
    function is called (and its result staged) only when a table is first
    used, so a query touching two tables never builds the other three.
    """

    NAMES = ("trends", "salary", "repos", "survey", "postings")

    def __init__(self, **tables):
        missing = set(self.NAMES) - set(tables)
        if missing:
            raise TypeError(f"missing silver tables: {sorted(missing)}")
        self._sources = tables
        self._ready: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SilverTables.NAMES:
            raise AttributeError(name)
        if name not in self._ready:
            source = self._sources[name]
            built = source() if callable(source) else source
            with self._lock:
                self._ready.setdefault(name, built)
        return self._ready[name]

    def prepare(self, names: tuple[str, ...] = NAMES) -> SilverTables:
        """Build (and stage) several tables at once: their jobs run concurrently."""
        pending = [n for n in names if n not in self._ready]
        if len(pending) > 1:
            with ThreadPoolExecutor(max_workers=len(pending)) as pool:
                list(pool.map(lambda n: getattr(self, n), pending))
        else:
            for n in pending:
                getattr(self, n)
        return self


def silver_from_raw(spark: SparkSession, data_dir: str) -> SilverTables:
    """Silver tables computed from the raw inputs, each staged on first use."""
    from hiresignal.plans.postings import postings_load
    from hiresignal.plans.repos import repo_search_load
    from hiresignal.plans.salary import salary_history_load
    from hiresignal.plans.survey import survey_load
    from hiresignal.plans.trends import trends_load

    def staged(load, name):
        return lambda: stage(load(spark, data_dir), name)

    return SilverTables(trends=staged(trends_load, "silver_trends"),
                        salary=staged(salary_history_load, "silver_salary"),
                        repos=staged(repo_search_load, "silver_repos"),
                        survey=staged(survey_load, "silver_survey"),
                        postings=staged(postings_load, "silver_postings"))


def _members(names: DataFrame, out: str) -> DataFrame:
    """Distinct non-empty names grouped ignoring case and accents."""
    # Spark sorts rows to group them by a collated text, but hashes plain ones: equal spellings go first.
    usable = names.where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    # min() of a plain string compares UTF-8 bytes: the smallest binary spelling.
    grouped = usable.groupBy(member_key("name").alias("_member")).agg(F.min("name").alias(out))
    return grouped.select(out)


def _names(*frames: tuple[DataFrame, str]) -> DataFrame:
    parts = [df.select(F.col(c).alias("name")) for df, c in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_country(silver: SilverTables) -> DataFrame:
    members = _members(_names((silver.trends, "country_code"), (silver.salary, "country_code"),
                              (silver.postings, "country_code")), "country_code")
    name = F.coalesce(map_lookup(rules.GOLD_COUNTRY_NAMES, F.col("country_code")), F.col("country_code"))
    return members.select(
        stable_id("country_code").alias("id_country"), "country_code", name.alias("country_name"),
        F.lit("Europe").alias("region"), F.lit(None).cast("string").alias("continent"))


def _tech_class(lowered: Column, index: int) -> Column:
    expr = None
    for entry in rules.GOLD_TECH_CLASSES:
        cond = lowered.isin(entry[2])
        expr = F.when(cond, entry[index]) if expr is None else expr.when(cond, entry[index])
    return expr.otherwise("Other" if index == 0 else "other")


def dim_technology(silver: SilverTables) -> DataFrame:
    members = _members(_names((silver.trends, "keyword"), (silver.repos, "technology_normalized"),
                              (silver.postings, "primary_technology"),
                              (silver.survey, "primary_language")), "technology_name")
    lowered = F.lower(F.col("technology_name"))
    return members.select(
        stable_id("technology_name").alias("id_technology"), "technology_name",
        _tech_class(lowered, 0).alias("technology_category"),
        _tech_class(lowered, 1).alias("technology_type"),
        F.lit(None).cast("int").alias("popularity_rank"))


def dim_company(silver: SilverTables) -> DataFrame:
    members = _members(_names((silver.postings, "company")), "company_name")
    return members.select(
        stable_id("company_name").alias("id_company"), "company_name",
        F.lower(strip("company_name")).alias("company_normalized"),
        F.lit("Technology").alias("sector"), F.lit(None).cast("string").alias("size_category"))


def dim_job_role(silver: SilverTables) -> DataFrame:
    members = _members(_names((silver.survey, "primary_role"), (silver.postings, "job_title_category")),
                       "role_title")
    t = F.lower(F.col("role_title"))
    dev = t.contains("developer") | t.contains("engineer")
    category = (F.when(dev, "Development").when(t.contains("data"), "Data")
                .when(t.contains("manager"), "Management").otherwise("Other"))
    role_type = (F.when(dev, "developer").when(t.contains("data"), "data")
                 .when(t.contains("manager"), "management").otherwise("other"))
    seniority = (F.when(t.contains("senior") | t.contains("lead"), "senior")
                 .when(t.contains("junior"), "junior").otherwise("mid"))
    return members.select(stable_id("role_title").alias("id_job_role"), "role_title",
                          category.alias("role_category"), seniority.alias("seniority_level"),
                          role_type.alias("role_type"))


def dim_data_source(spark: SparkSession) -> DataFrame:
    rows = [(name, kind, text, True) for name, kind, text in rules.DATA_SOURCES]
    df = spark.createDataFrame(rows, "source_name string, source_type string, "
                                     "source_description string, is_active boolean")
    return df.select(stable_id("source_name").alias("id_source"), *df.columns)


def _processing_dates(*frames: DataFrame) -> DataFrame:
    parts = [df.select(F.to_date("processed_at").alias("date_key")).distinct() for df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calendar_days(dates: DataFrame) -> DataFrame:
    """Calendar attributes of every ``date_key``."""
    d = F.col("date_key")
    dow = F.dayofweek(d)
    return dates.select(
        "date_key", F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"), dow.alias("day_of_week"),
        F.floor((F.dayofyear(d) + 7 - dow) / 7).cast("int").alias("week_of_year"),
        dow.isin(1, 7).alias("is_weekend"))


def dim_calendar(silver: SilverTables) -> DataFrame:
    dates = (silver.trends.select(F.col("date").alias("date_key"))
             .unionByName(silver.salary.select(F.col("date").alias("date_key")))
             .unionByName(_processing_dates(silver.repos, silver.survey, silver.postings))
             .where(F.col("date_key").isNotNull()).distinct())
    return calendar_days(dates)


class Warehouse:
    """The warehouse tables of one build, each built (and staged) on first use.

    Dimensions and job facts are staged because every fact and report joins
    them again; facts used once stay lazy plans.
    """

    def __init__(self, spark: SparkSession, silver: SilverTables, as_of: dt.datetime = AS_OF):
        self.spark, self.silver, self.as_of = spark, silver, as_of

    # The silver tables that each dimension is built from.
    SOURCES = {"dim_country": ("trends", "salary", "postings"), "dim_technology": ("trends", "repos", "postings", "survey"),
               "dim_company": ("postings",), "dim_job_role": ("survey", "postings")}

    def prepare_dimensions(self, *names: str) -> Warehouse:
        """Stage dimensions concurrently, after the silver tables that they need; without names, all four."""
        names = names or tuple(self.SOURCES)
        self.silver.prepare(tuple({table for name in names for table in self.SOURCES[name]}))
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(lambda n: getattr(self, n), names))
        return self

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dim_calendar(self.silver)

    @cached_property
    def dim_country(self) -> DataFrame:
        return stage(dim_country(self.silver), "dim_country")

    @cached_property
    def dim_company(self) -> DataFrame:
        return stage(dim_company(self.silver), "dim_company")

    @cached_property
    def dim_technology(self) -> DataFrame:
        return stage(dim_technology(self.silver), "dim_technology")

    @cached_property
    def dim_data_source(self) -> DataFrame:
        return dim_data_source(self.spark)

    @cached_property
    def dim_job_role(self) -> DataFrame:
        return stage(dim_job_role(self.silver), "dim_job_role")

    @cached_property
    def search_activity(self) -> DataFrame:
        return search_activity(self.silver, self.dim_country, self.dim_technology, self.as_of)

    @cached_property
    def repo_activity(self) -> DataFrame:
        return repo_activity(self.silver, self.dim_technology, self.as_of)

    @cached_property
    def job_details(self) -> DataFrame:
        return stage(job_details(self.silver, self.dim_country, self.dim_company, self.dim_job_role,
                                 self.as_of), "job_details")

    @cached_property
    def bridge(self) -> DataFrame:
        return stage(bridge(self.job_details, self.dim_technology), "bridge")

    @cached_property
    def job_count_activity(self) -> DataFrame:
        return job_count_activity(self.job_details, self.bridge, self.dim_country, self.as_of)

    def activity(self) -> DataFrame:
        """All activity-fact rows (search, repository and job-count rows)."""
        return (self.search_activity.select(*ACTIVITY_COLUMNS)
                .unionByName(self.repo_activity.select(*ACTIVITY_COLUMNS))
                .unionByName(self.job_count_activity.select(*ACTIVITY_COLUMNS)))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_calendar": self.dim_calendar, "dim_country": self.dim_country,
            "dim_company": self.dim_company, "dim_technology": self.dim_technology,
            "dim_data_source": self.dim_data_source, "dim_job_role": self.dim_job_role,
            "analysis_tech_activity": self.activity(),
            "analysis_job_details": self.job_details.select(*JOB_COLUMNS),
            "bridge_job_technologies": self.bridge.select("id_job", "id_technology", "is_primary"),
        }


ACTIVITY_COLUMNS = [
    "id_activity", "date_key", "id_country", "id_technology", "id_source", "job_count",
    "developer_count", "github_stars", "github_forks", "search_volume", "data_quality_score",
    "avg_salary_usd", "avg_developer_salary", "popularity_score", "created_at",
]
JOB_COLUMNS = [
    "id_job", "date_key", "id_country", "id_company", "id_job_role", "id_source", "job_title",
    "salary_range", "job_type", "seniority", "salary_usd", "data_quality_score", "created_at",
]


def source_id(name: str) -> Column:
    return F.xxhash64(F.lit(False), F.lit(name))


def activity_defaults(as_of: dt.datetime) -> dict[str, Column]:
    return {
        "job_count": F.lit(0), "developer_count": F.lit(0), "github_stars": F.lit(0),
        "github_forks": F.lit(0), "search_volume": F.lit(0), "data_quality_score": F.lit(0),
        "avg_salary_usd": F.lit(None).cast("decimal(15,2)"),
        "avg_developer_salary": F.lit(None).cast("decimal(15,2)"),
        "popularity_score": F.lit(0).cast("decimal(15,2)"),
        "created_at": ntz_literal(as_of),
    }


def _lookup(dim: DataFrame, name_col: str, id_col: str, prefix: str) -> DataFrame:
    return dim.select(F.col(id_col), F.col(name_col).alias(f"{prefix}_name"),
                      member_key(name_col).alias(f"{prefix}_key"))


def _join_member(rows: DataFrame, name: str, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of the dimension member that each names in its column ``name``.

    Spark hashes collated texts, and so broadcasts a small dimension, only if both sides of the comparison are columns.
    """
    return (rows.withColumn("_member", member_key(name))
            .join(dim, F.col("_member") == F.col(key), how).drop("_member"))


def search_activity(silver: SilverTables, countries: DataFrame, techs: DataFrame,
                    as_of: dt.datetime = AS_OF) -> DataFrame:
    c = _lookup(countries, "country_code", "id_country", "c")
    t = _lookup(techs, "technology_name", "id_technology", "t")
    rows = _join_member(_join_member(silver.trends, "country_code", c, "c_key"), "keyword", t, "t_key")
    base = activity_defaults(as_of)
    base.update({
        "id_activity": F.xxhash64(F.lit("trends"), F.col("id")),
        "date_key": F.col("date"), "id_source": source_id("trends_silver"),
        "search_volume": F.col("search_frequency"),
        "data_quality_score": F.col("data_quality_score"),
    })
    return rows.select("keyword", "country_code", "id_country", "id_technology",
                       F.col("t_name").alias("technology_name"), F.col("c_name").alias("member_country_code"),
                       *[v.alias(k) for k, v in base.items() if k not in ("id_country", "id_technology")])


def repo_activity(silver: SilverTables, techs: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = _lookup(techs, "technology_name", "id_technology", "t")
    rows = _join_member(silver.repos, "technology_normalized", t, "t_key")
    base = activity_defaults(as_of)
    base.update({
        "id_activity": F.xxhash64(F.lit("repos"), F.col("id")),
        "date_key": F.to_date("processed_at"), "id_source": source_id("github_repos_silver"),
        "id_country": F.lit(None).cast("bigint"),
        "github_stars": F.col("stars_count"), "github_forks": F.col("forks_count"),
        "popularity_score": F.col("popularity_score"),
        "data_quality_score": F.col("data_quality_score"),
    })
    return rows.select(F.col("id").alias("repo_id"), "id_technology",
                       *[v.alias(k) for k, v in base.items()])


def _seniority(job_type: Column) -> Column:
    return (F.when(job_type == "senior", "senior").when(job_type == "junior", "junior")
            .when(job_type == "mid_level", "mid").otherwise("unknown"))


def job_details(silver: SilverTables, countries: DataFrame, companies: DataFrame, roles: DataFrame,
                as_of: dt.datetime = AS_OF) -> DataFrame:
    c = _lookup(countries, "country_code", "id_country", "c")
    r = _lookup(roles, "role_title", "id_job_role", "r")
    k = _lookup(companies, "company_name", "id_company", "k")
    rows = _join_member(silver.postings, "country_code", c, "c_key", "left")
    rows = _join_member(rows, "company", k, "k_key", "left")
    rows = _join_member(rows, "job_title_category", r, "r_key", "left")
    job_type = F.when(F.col("job_type").isin("full_time", "part_time"), F.col("job_type")).otherwise("unknown")
    return rows.select(
        "url", F.xxhash64(F.lit("postings"), F.col("id")).alias("id_job"),
        F.to_date("processed_at").alias("date_key"), "id_country", "id_company", "id_job_role",
        source_id("eurotechjobs_silver").alias("id_source"), "job_title",
        F.lit(None).cast("string").alias("salary_range"), job_type.alias("job_type"),
        _seniority(F.col("job_type")).alias("seniority"),
        F.lit(None).cast("decimal(15,2)").alias("salary_usd"), "data_quality_score",
        ntz_literal(as_of).alias("created_at"),
        F.col("primary_technology"))


def bridge(jobs: DataFrame, techs: DataFrame) -> DataFrame:
    """Each job to its own posting's primary technology (matched by URL, not title)."""
    t = _lookup(techs, "technology_name", "id_technology", "t")
    rows = _join_member(jobs, "primary_technology", t, "t_key")
    return rows.select("url", "id_job", "id_technology", F.col("t_name").alias("technology_name"),
                       F.lit(True).alias("is_primary"))


def job_count_activity(jobs: DataFrame, links: DataFrame, countries: DataFrame,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Job counts per (date, country, technology) as activity rows."""
    joined = jobs.select("id_job", "date_key", "id_country").join(
        links.select("id_job", "id_technology", "technology_name"), "id_job")
    grouped = joined.groupBy("date_key", "id_country", "id_technology", "technology_name").agg(
        F.count(F.lit(1)).cast("int").alias("job_count"))
    codes = countries.select("id_country", "country_code")
    grouped = grouped.join(codes, "id_country", "left")
    base = activity_defaults(as_of)
    base.update({
        "id_activity": F.xxhash64(F.lit("jobs"), F.col("date_key"), F.coalesce(F.col("id_country"), F.lit(0)),
                                  F.col("id_country").isNull(), F.col("id_technology")),
        "id_source": source_id("eurotechjobs_silver"), "job_count": F.col("job_count"),
    })
    return grouped.select("date_key", "id_country", "id_technology", "country_code", "technology_name",
                          *[v.alias(k) for k, v in base.items()])


def build_warehouse(spark: SparkSession, silver: SilverTables, as_of: dt.datetime = AS_OF) -> Warehouse:
    return Warehouse(spark, silver, as_of)


def warehouse_from_raw(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> Warehouse:
    """A warehouse over silver tables built from raw inputs; each table is built when it is first used."""
    return build_warehouse(spark, silver_from_raw(spark, data_dir), as_of)


def warehouse_counts_of(wh: Warehouse) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in wh.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
