"""Traffic reports over sessions and pageviews.

Pageviews are the largest table and one session (a crawler) can hold a large
share of them. Reports that need per-session figures first aggregate pageviews
per session; when the input is not bucketed, Spark does that with a map-side
partial aggregation (and a two-level plan for distinct counts), so a hot
session is reduced to a few partial rows before any shuffle by session id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.functions.ratios import rounded_ratio, rounded_ratio_sql, sorted_summary

SID = "website_session_id"
PVID = "website_pageview_id"


def pageviews_by_device(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Mean pageviews per session by device type, over sessions with pageviews.

    Counts joined (session row, pageview row) pairs, so repeated rows on either
    side count each time; sessions are distinct ids. Pageviews are reduced to
    one count per session and session rows to one count per (device, session)
    before the join, which on tables bucketed by session id stays in-bucket.
    """
    pv = (pageviews.where(F.col(SID).isNotNull()).groupBy(SID)
          .agg(F.count(PVID).alias("pv_rows")))
    s = (sessions.where(F.col(SID).isNotNull()).groupBy("device_type", SID)
         .agg(F.count("*").alias("session_rows")))
    return (
        s.join(pv, SID)
        .groupBy("device_type")
        .agg(F.sum(F.col("session_rows") * F.col("pv_rows")).cast("bigint").alias("total_pageviews"),
             F.count("*").alias("total_sessions"))
        .withColumn("avg_pv", rounded_ratio("total_pageviews", "total_sessions"))
    )


PAGEVIEWS_BY_DEVICE_SQL = f"""
WITH j AS (SELECT s.device_type, s.website_session_id, p.website_pageview_id
           FROM website_sessions s JOIN website_pageviews p ON s.website_session_id = p.website_session_id),
g AS (SELECT device_type, COUNT(website_pageview_id) AS total_pageviews,
             COUNT(DISTINCT website_session_id) AS total_sessions FROM j GROUP BY device_type)
SELECT device_type, CAST(total_pageviews AS BIGINT) AS total_pageviews, CAST(total_sessions AS BIGINT) AS total_sessions,
       {rounded_ratio_sql('total_pageviews', 'total_sessions')} AS avg_pv FROM g"""


def session_depths(pageviews: DataFrame) -> DataFrame:
    """Distinct pageviews per session id (sessions with pageviews only)."""
    return (pageviews.where(F.col(SID).isNotNull()).groupBy(SID)
            .agg(F.countDistinct(PVID).alias("depth")))


def session_depth_histogram(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """How many known sessions showed 0, 1, 2, ... distinct pages."""
    ids = sessions.where(F.col(SID).isNotNull()).select(SID).distinct()
    return (
        ids.join(session_depths(pageviews), SID, "left")
        .groupBy(F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth"))
        .agg(F.count("*").alias("sessions"))
    ).transform(lambda df: sorted_summary(df, "depth"))


SESSION_DEPTH_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL),
d AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS depth FROM website_pageviews
      WHERE website_session_id IS NOT NULL GROUP BY 1)
SELECT CAST(COALESCE(depth, 0) AS BIGINT) AS depth, CAST(COUNT(*) AS BIGINT) AS sessions
FROM s LEFT JOIN d ON s.website_session_id = d.website_session_id GROUP BY 1 ORDER BY 1"""


def landing_page_performance(pageviews: DataFrame) -> DataFrame:
    """Sessions and bounce rate per landing page (each session's first page).

    The first page is the earliest pageview, ties broken by the smallest id; a
    session bounced when it has exactly one distinct pageview.
    """
    per_session = (
        pageviews.where(F.col(SID).isNotNull() & F.col("created_at").isNotNull())
        .groupBy(SID)
        .agg(F.min_by("pageview_url", F.struct("created_at", PVID)).alias("landing_page"),
             F.countDistinct(PVID).alias("pages"))
    )
    return (
        per_session.groupBy("landing_page")
        .agg(F.count("*").alias("sessions"), F.count(F.when(F.col("pages") == 1, 1)).alias("bounced"))
        .withColumn("bounce_rate", rounded_ratio("bounced", "sessions", percent=True))
    )


LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM website_pageviews WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT website_session_id, pageview_url,
             row_number() OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS rn,
             COUNT(DISTINCT website_pageview_id) OVER (PARTITION BY website_session_id) AS pages FROM p),
g AS (SELECT pageview_url AS landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE pages = 1) AS bounced
      FROM r WHERE rn = 1 GROUP BY 1)
SELECT landing_page, CAST(sessions AS BIGINT) AS sessions, CAST(bounced AS BIGINT) AS bounced,
       {rounded_ratio_sql('bounced', 'sessions', percent=True)} AS bounce_rate FROM g"""

# The checkout path: step number, label, and the page that marks it ('' for any page).
FUNNEL_STEPS = [
    (1, "any", ""),
    (2, "/catalog", "/catalog"),
    (3, "/toy/", "/toy/"),
    (4, "/basket", "/basket"),
    (5, "/delivery", "/delivery"),
    (6, "/payment", "/payment"),
    (7, "/order-complete", "/order-complete"),
]


def checkout_funnel(spark: SparkSession, pageviews: DataFrame) -> DataFrame:
    """Distinct sessions reaching each checkout step, and their share of all
    sessions with pageviews. URLs must equal the step's path exactly, except
    step 3, which matches any URL starting with '/toy/'."""
    url = F.col("pageview_url")
    step = F.when(url == "/catalog", 2).when(url.startswith("/toy/"), 3).when(url == "/basket", 4) \
        .when(url == "/delivery", 5).when(url == "/payment", 6).when(url == "/order-complete", 7)
    reached = (
        pageviews.where(F.col(SID).isNotNull())
        .select(SID, F.explode(F.array_compact(F.array(F.lit(1), step))).alias("step_no"))
        .distinct()
        .groupBy("step_no").agg(F.count("*").alias("sessions"))
    )
    steps = spark.createDataFrame([(n, label) for n, label, _ in FUNNEL_STEPS], "step_no int, step string")
    counted = steps.join(F.broadcast(reached), "step_no", "left").select(
        "step_no", "step", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
    # Seven rows: the window over all of them is trivially small.
    first = F.max(F.when(F.col("step_no") == 1, F.col("sessions"))).over(Window.partitionBy())
    return sorted_summary(counted.withColumn("pct_of_all", rounded_ratio(F.col("sessions"), first, percent=True)),
                          "step_no")


CHECKOUT_FUNNEL_SQL = f"""
WITH steps(step_no, step) AS (VALUES (1, 'any'), (2, '/catalog'), (3, '/toy/'), (4, '/basket'),
                                     (5, '/delivery'), (6, '/payment'), (7, '/order-complete')),
p AS (SELECT website_session_id, pageview_url FROM website_pageviews WHERE website_session_id IS NOT NULL),
c AS (SELECT st.step_no, COUNT(DISTINCT p.website_session_id) AS sessions FROM steps st JOIN p ON
        st.step_no = 1 OR (st.step_no = 3 AND starts_with(p.pageview_url, '/toy/'))
        OR (st.step_no NOT IN (1, 3) AND p.pageview_url = st.step) GROUP BY 1),
a AS (SELECT st.step_no, st.step, COALESCE(c.sessions, 0) AS sessions FROM steps st LEFT JOIN c ON st.step_no = c.step_no),
t AS (SELECT sessions AS total FROM a WHERE step_no = 1)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(sessions AS BIGINT) AS sessions,
       {rounded_ratio_sql('sessions', 'total', percent=True)} AS pct_of_all FROM a, t"""


def _reached_steps(pageviews: DataFrame) -> DataFrame:
    """Distinct (session, step_no) pairs: step 1 for any pageview, other steps
    when the URL equals the step's path (step 3: starts with '/toy/')."""
    url = F.col("pageview_url")
    step = F.when(url == "/catalog", 2).when(url.startswith("/toy/"), 3).when(url == "/basket", 4) \
        .when(url == "/delivery", 5).when(url == "/payment", 6).when(url == "/order-complete", 7)
    return (pageviews.where(F.col(SID).isNotNull())
            .select(SID, F.explode(F.array_compact(F.array(F.lit(1), step))).alias("step_no"))
            .distinct())


def funnel_by_source(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """The checkout funnel per traffic source and device (NULLs are groups).

    Each (source, device) group of a session's rows gets every step its
    pageviews reach; ``pct_of_all`` is the share of the group's sessions with
    any pageview. Pageviews are first reduced to distinct (session, step)
    pairs, at most seven per session, before meeting the sessions.
    """
    groups = (sessions.where(F.col(SID).isNotNull())
              .select("utm_source", "device_type", SID).distinct())
    counted = (groups.join(_reached_steps(pageviews), SID)
               .groupBy("utm_source", "device_type", "step_no").agg(F.count("*").alias("sessions")))
    # At most seven (step, count) entries per group, gathered into a map so
    # missing steps read 0 and NULL groups need no join.
    per_group = counted.groupBy("utm_source", "device_type").agg(
        F.map_from_entries(F.collect_list(F.struct("step_no", "sessions"))).alias("m"))
    steps = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(label).alias("label")) for n, label, _ in FUNNEL_STEPS])
    rows = per_group.select("utm_source", "device_type", "m", F.explode(steps).alias("s"))
    sessions_at = F.coalesce(F.col("m")[F.col("s.n")], F.lit(0)).cast("bigint")
    base = F.coalesce(F.col("m")[F.lit(1)], F.lit(0)).cast("bigint")
    return rows.select("utm_source", "device_type", F.col("s.n").cast("int").alias("step_no"),
                       F.col("s.label").alias("step"), sessions_at.alias("sessions"),
                       rounded_ratio(sessions_at, base, percent=True).alias("pct_of_all"))


FUNNEL_BY_SOURCE_SQL = f"""
WITH steps(step_no, step) AS (VALUES (1, 'any'), (2, '/catalog'), (3, '/toy/'), (4, '/basket'),
                                     (5, '/delivery'), (6, '/payment'), (7, '/order-complete')),
g AS (SELECT DISTINCT utm_source, device_type, website_session_id FROM website_sessions
      WHERE website_session_id IS NOT NULL),
p AS (SELECT website_session_id, pageview_url FROM website_pageviews WHERE website_session_id IS NOT NULL),
r AS (SELECT DISTINCT p.website_session_id, st.step_no FROM steps st JOIN p ON
        st.step_no = 1 OR (st.step_no = 3 AND starts_with(p.pageview_url, '/toy/'))
        OR (st.step_no NOT IN (1, 3) AND p.pageview_url = st.step)),
c AS (SELECT utm_source, device_type, step_no, COUNT(*) AS sessions FROM g JOIN r
      ON g.website_session_id = r.website_session_id GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT utm_source, device_type FROM c),
f AS (SELECT k.utm_source, k.device_type, st.step_no, st.step, COALESCE(c.sessions, 0) AS sessions
      FROM k CROSS JOIN steps st LEFT JOIN c ON c.utm_source IS NOT DISTINCT FROM k.utm_source
        AND c.device_type IS NOT DISTINCT FROM k.device_type AND c.step_no = st.step_no),
b AS (SELECT utm_source, device_type, sessions AS base FROM f WHERE step_no = 1)
SELECT f.utm_source, f.device_type, CAST(f.step_no AS INTEGER) AS step_no, f.step,
       CAST(f.sessions AS BIGINT) AS sessions, {rounded_ratio_sql('f.sessions', 'b.base', percent=True)} AS pct_of_all
FROM f JOIN b ON f.utm_source IS NOT DISTINCT FROM b.utm_source AND f.device_type IS NOT DISTINCT FROM b.device_type"""


def top_sessions_by_pageviews(pageviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sessions with the most distinct pageviews, ranked 1..n
    (ties by session id). Per-partition top-n, then a merge of n rows each."""
    top = (session_depths(pageviews).withColumnRenamed("depth", "pageviews")
           .orderBy(F.desc("pageviews"), F.asc(SID)).limit(n))
    rank = F.row_number().over(Window.orderBy(F.desc("pageviews"), F.asc(SID)))
    return top.select(rank.cast("int").alias("rank"), SID, "pageviews")


TOP_SESSIONS_BY_PAGEVIEWS_SQL = """
WITH d AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews FROM website_pageviews
           WHERE website_session_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY pageviews DESC, website_session_id) AS INTEGER) AS rank,
       website_session_id, CAST(pageviews AS BIGINT) AS pageviews
FROM d ORDER BY pageviews DESC, website_session_id LIMIT 10"""


def top_pageview_urls(pageviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed URLs (distinct pageviews), ties by URL in code-point order."""
    per_url = (pageviews.where(F.col("pageview_url").isNotNull()).groupBy("pageview_url")
               .agg(F.countDistinct(PVID).alias("pageviews")))
    top = per_url.orderBy(F.desc("pageviews"), F.asc("pageview_url")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("pageviews"), F.asc("pageview_url")))
    return top.select(rank.cast("int").alias("rank"), "pageview_url", "pageviews")


TOP_PAGEVIEW_URLS_SQL = """
WITH d AS (SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS pageviews FROM website_pageviews
           WHERE pageview_url IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY pageviews DESC, pageview_url) AS INTEGER) AS rank,
       pageview_url, CAST(pageviews AS BIGINT) AS pageviews
FROM d ORDER BY pageviews DESC, pageview_url LIMIT 20"""


def late_pageview_report(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Distinct pageviews timed before their session's start, with the gap in
    whole seconds. A hot session's many pageviews meet a single start row; the
    adaptive skew-join split spreads them over tasks."""
    starts = (sessions.where(F.col(SID).isNotNull()).groupBy(SID)
              .agg(F.min("created_at").alias("session_at")).where(F.col("session_at").isNotNull()))
    pv = (pageviews.where(F.col(SID).isNotNull() & F.col("created_at").isNotNull()).distinct()
          .select(PVID, SID, F.col("created_at").alias("pageview_at")))
    early = F.timestamp_diff("MICROSECOND", F.col("pageview_at"), F.col("session_at"))
    return (
        pv.join(starts, SID).where(F.col("pageview_at") < F.col("session_at"))
        .select(PVID, SID, "pageview_at", "session_at",
                F.floor(early / F.lit(1_000_000)).cast("bigint").alias("seconds_early"))
    )


LATE_PAGEVIEW_REPORT_SQL = """
WITH st AS (SELECT website_session_id, MIN(created_at) AS session_at FROM website_sessions
            GROUP BY 1 HAVING MIN(created_at) IS NOT NULL),
p AS (SELECT DISTINCT * FROM website_pageviews WHERE created_at IS NOT NULL)
SELECT p.website_pageview_id, p.website_session_id, p.created_at AS pageview_at, st.session_at,
       CAST(floor(date_diff('microsecond', p.created_at, st.session_at) / 1000000) AS BIGINT) AS seconds_early
FROM p JOIN st ON p.website_session_id = st.website_session_id WHERE p.created_at < st.session_at"""


def referer_host_sessions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions and orders per referring host (NULL host is a group)."""
    from storefront.functions.values import url_host
    from storefront.plans.conversion import conversion_by

    return conversion_by(sessions, orders, [url_host("http_referer").alias("host")]).drop("conv_rate")


REFERER_HOST_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT CASE WHEN strpos(http_referer, '://') > 0
             THEN lower(regexp_extract(http_referer, '^.*?://([^/?#]*)', 1)) END AS host, website_session_id
           FROM website_sessions WHERE website_session_id IS NOT NULL),
o AS (SELECT DISTINCT website_session_id, order_id FROM shop_orders WHERE website_session_id IS NOT NULL AND order_id IS NOT NULL)
SELECT host, CAST(COUNT(DISTINCT s.website_session_id) AS BIGINT) AS sessions, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id GROUP BY host"""


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Users by month of first visit, and how many return in each later month."""
    month = F.trunc(F.to_date("created_at"), "month")
    visits = (sessions.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .select("user_id", month.alias("month")).distinct())
    cohorts = visits.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    offset = ((F.year("month") * 12 + F.month("month"))
              - (F.year("cohort_month") * 12 + F.month("cohort_month"))).cast("int")
    counts = (visits.join(cohorts, "user_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count("*").alias("users")))
    base = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("users").alias("base"))
    return (counts.join(base, "cohort_month")
            .select("cohort_month", "month_offset", "users",
                    rounded_ratio("users", "base", percent=True).alias("pct")))


COHORT_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM website_sessions
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort_month FROM v GROUP BY 1),
g AS (SELECT cohort_month, CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
             AS month_offset, COUNT(DISTINCT v.user_id) AS users FROM v JOIN c ON v.user_id = c.user_id GROUP BY 1, 2),
b AS (SELECT cohort_month, users AS base FROM g WHERE month_offset = 0)
SELECT g.cohort_month, month_offset, CAST(users AS BIGINT) AS users,
       {rounded_ratio_sql('users', 'base', percent=True)} AS pct FROM g JOIN b ON g.cohort_month = b.cohort_month"""
