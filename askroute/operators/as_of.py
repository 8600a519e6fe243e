"""Training rows with features as they were known when each invitation arrived.

Statistics over the whole history let a row see its own answer and later ones. Here an
invitation line sees only the history and the lines received before it. What was known
of an expert or question is a running total over its events. Totals of whole days are
carried to the next day first, so that a task sorts the events of one key and one day,
however long the history of a busy question is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askroute.functions.columns import fill_zero, ln_positive, rate_weighted
from askroute.operators.features import BASE_FEATURES
from askroute.sources import intake

COUNTERS = ("q_answers", "q_thumbs", "q_g_answers")
_VERSION = "struct<drop_id: bigint, line_no: int, q_answers: bigint, q_thumbs: bigint, q_g_answers: bigint>"


def utc_day(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(column, F.current_timezone()))


def _known_before(events: DataFrame, inv: DataFrame, key: str) -> DataFrame:
    """(key, received_at, n, a, version): invitations, answers and latest question line before each moment with an event.

    ``events`` has (key, received_at, n, a, version).
    """
    totals = {"n": F.sum, "a": F.sum, "version": F.max}
    moments = events.withColumn("day", utc_day("received_at")).groupBy(key, "day", "received_at").agg(*[f(c).alias(c) for c, f in totals.items()])
    days = moments.groupBy(key, "day").agg(*[f(c).alias(c) for c, f in totals.items()])
    base = inv.groupBy(key).agg(F.count(F.lit(1)).alias("n0"), F.count_if(F.col("label") == 1).alias("a0"))
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "day", *[f(c).over(earlier_days).alias(c) for c, f in totals.items()]).join(base, key, "left")
    opening = carried.select(
        key, "day", F.lit(None).cast("timestamp").alias("received_at"),
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}0", F.lit(0))).alias(c) for c in ("n", "a")], "version",
    )
    before = Window.partitionBy(key, "day").orderBy(F.asc_nulls_first("received_at")).rowsBetween(Window.unboundedPreceding, -1)
    running = moments.unionByName(opening).select(key, "received_at", *[f(c).over(before).alias(c) for c, f in totals.items()])
    return running.where("received_at is not null")


def training_rows_as_of(classified: DataFrame, inv: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per accepted invitation line: drop_id, line_no, received_at, label, ids and the seven features.

    ``classified`` holds classified intake lines with invitations and questions.
    Counters come from the latest question line known by then, or from ``questions``.
    Features without a value are 0.
    """
    received = classified.select("drop_id", "line_no", "received_at")
    lines = intake.load_invitations(classified).join(received, ["drop_id", "line_no"])
    asked = intake.question_rows(classified).join(received, ["drop_id", "line_no"])
    counted = (F.lit(1).alias("n"), (F.coalesce("label", F.lit(0)) == 1).cast("int").alias("a"), F.lit(None).cast(_VERSION).alias("version"))
    updates = asked.select("q_id", "received_at", F.lit(0).alias("n"), F.lit(0).alias("a"), F.struct("drop_id", "line_no", *COUNTERS).alias("version"))

    of_users = _known_before(lines.select("u_id", "received_at", *counted), inv, "u_id")
    of_questions = _known_before(lines.select("q_id", "received_at", *counted).unionAll(updates), inv, "q_id")
    u_rate, u_weighted = rate_weighted(F.col("a"), F.col("n"))
    q_rate, q_weighted = rate_weighted(F.col("a"), F.col("n"))
    users = of_users.select("u_id", "received_at", u_rate.alias("u_answers_rate"), u_weighted.alias("u_weighted_answers_rate"))
    asked_before = of_questions.select("q_id", "received_at", "version", q_rate.alias("q_answers_rate"), q_weighted.alias("q_weighted_answers_rate"))
    posted = questions.select("q_id", *COUNTERS)
    rows = lines.join(users, ["u_id", "received_at"], "left").join(asked_before, ["q_id", "received_at"], "left").join(posted, "q_id", "left")
    for counter in COUNTERS:
        known = F.when(F.col("version").isNotNull(), F.col(f"version.{counter}")).otherwise(F.col(counter))
        rows = rows.withColumn(f"log_{counter}", ln_positive(known))
    return rows.select(
        "drop_id", "line_no", "received_at", F.col("label").cast("double").alias("label"), "u_id", "q_id", *[fill_zero(F.col(c)).alias(c) for c in BASE_FEATURES]
    )


# Reference SQL (DuckDB) over intake_lines, invite_history and question_posts: every line looks at all it could know.
POINT_IN_TIME_SQL = intake._CLASSIFIED_CTE + """
, il as (
  select drop_id, line_no, received_at, fields[1] as q_id, fields[2] as u_id, cast(fields[3] as int) as label
  from c where accepted and file_kind = 'invited_info_train'
), ql as (
  select drop_id, line_no, received_at, fields[1] as q_id,
         case when regexp_full_match(fields[5], '[0-9]+') then try_cast(fields[5] as bigint) end as q_thumbs,
         case when regexp_full_match(fields[6], '[0-9]+') then try_cast(fields[6] as bigint) end as q_answers,
         case when regexp_full_match(fields[7], '[0-9]+') then try_cast(fields[7] as bigint) end as q_g_answers
  from c where accepted and file_kind = 'question_info'
), known as (
  select q_id, u_id, label, timestamptz '1970-01-01 00:00:00+00' as at from invite_history
  union all select q_id, u_id, label, received_at from il
), u as (
  select l.drop_id, l.line_no, count(*) as n, count(*) filter (where k.label = 1) as a
  from il l join known k on k.u_id = l.u_id and k.at < l.received_at group by all
), q as (
  select l.drop_id, l.line_no, count(*) as n, count(*) filter (where k.label = 1) as a
  from il l join known k on k.q_id = l.q_id and k.at < l.received_at group by all
), v as (
  select * from (
    select l.drop_id, l.line_no, k.q_thumbs, k.q_answers, k.q_g_answers,
           row_number() over (partition by l.drop_id, l.line_no order by k.drop_id desc, k.line_no desc) as turn
    from il l join ql k on k.q_id = l.q_id and k.received_at < l.received_at
  ) x where turn = 1
), s as (
  select l.*, u.n as un, u.a as ua, q.n as qn, q.a as qa,
         case when v.turn = 1 then v.q_answers else p.q_answers end as answers,
         case when v.turn = 1 then v.q_thumbs else p.q_thumbs end as thumbs,
         case when v.turn = 1 then v.q_g_answers else p.q_g_answers end as good
  from il l left join u using (drop_id, line_no) left join q using (drop_id, line_no) left join v using (drop_id, line_no)
  left join question_posts p on p.q_id = l.q_id
)
select drop_id, line_no, label::double as label, u_id, q_id,
       coalesce(case when ua > 0 then ua::double / un end, 0) as u_answers_rate,
       coalesce(case when ua > 0 then ua::double / un * ln(un) end, 0) as u_weighted_answers_rate,
       coalesce(case when qa > 0 then qa::double / qn end, 0) as q_answers_rate,
       coalesce(case when qa > 0 then qa::double / qn * ln(qn) end, 0) as q_weighted_answers_rate,
       coalesce(case when answers > 0 then ln(answers) end, 0) as log_q_answers,
       coalesce(case when thumbs > 0 then ln(thumbs) end, 0) as log_q_thumbs,
       coalesce(case when good > 0 then ln(good) end, 0) as log_q_g_answers
from s
"""
