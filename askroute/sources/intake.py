"""Parsing raw intake lines into typed expert, question, invitation and candidate rows.

Every line is classified once with built-in string functions (no Python per
row): a redelivered line (same drop_id and line_no) counts once, a trailing
carriage return is removed, fields are split on runs of white space (or on
commas for the candidate files), and each kind's rules decide between
accepted, rejected with a reason, or a skipped CSV header.

Formats, fields in order, lists joined by '/':

* user_info:           u_id tags words chars
* question_info:       q_id tag words chars thumbs answers good_answers
* invited_info_train:  q_id u_id label (0 or 1)
* validate_nolabel, test_nolabel: q_id,u_id[,]  with a header line qid,uid,label
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.functions.columns import drop_empty_tokens, hex_id_ok

USER_INFO = "user_info"
QUESTION_INFO = "question_info"
INVITED = "invited_info_train"
VALIDATE = "validate_nolabel"
TEST = "test_nolabel"
CANDIDATE_KINDS = {VALIDATE: "validate", TEST: "test"}
CSV_HEADER = "qid,uid,label"

# Number of white-space separated fields each kind must have.
FIELD_COUNTS = {USER_INFO: 4, QUESTION_INFO: 7, INVITED: 3}


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (drop_id, line_no): rows equal on those are copies of one delivered line."""
    return lines.dropDuplicates(["drop_id", "line_no"])


def _fields(kind: Column, text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    comma = F.split(trimmed, ",", -1)
    blank = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    return F.when(kind.isin(*CANDIDATE_KINDS), comma).otherwise(blank)


def classify_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Add ``fields``, ``is_header``, ``accepted`` and ``reason`` to each distinct intake line.

    ``dedupe=False`` is for callers that have already removed redelivered copies
    (a stream deduplicates with bounded state before classifying).
    """
    kind = F.col("file_kind")
    text = F.regexp_replace(F.col("line"), "\r$", "")
    df = (distinct_lines(lines) if dedupe else lines).withColumn("_text", text).withColumn("fields", _fields(kind, F.col("_text")))
    n = F.size(F.col("fields"))
    f1, f2, f3 = (F.get(F.col("fields"), i) for i in range(3))
    is_candidate = kind.isin(*CANDIDATE_KINDS)
    is_blank = F.trim(F.regexp_replace(F.col("_text"), r"\s", " ")) == ""
    is_header = is_candidate & (F.regexp_replace(F.col("_text"), r"^\s+|\s+$", "") == CSV_HEADER)
    expected = F.lit(-1)
    for k, count in FIELD_COUNTS.items():
        expected = F.when(kind == k, F.lit(count)).otherwise(expected)
    count_ok = F.when(is_candidate, (n == 2) | ((n == 3) & (f3 == ""))).otherwise(n == expected)
    ids_ok = F.when(kind.isin(INVITED, *CANDIDATE_KINDS), hex_id_ok(f1) & hex_id_ok(f2)).otherwise(hex_id_ok(f1))
    label_ok = F.when(kind == INVITED, f3.isin("0", "1")).otherwise(F.lit(True))
    known = kind.isin(USER_INFO, QUESTION_INFO, INVITED, *CANDIDATE_KINDS)
    reason = (
        F.when(~known, F.lit("unknown file kind"))
        .when(is_blank, F.lit("blank line"))
        .when(~count_ok, F.lit("wrong field count"))
        .when(~ids_ok, F.lit("bad id"))
        .when(~F.coalesce(label_ok, F.lit(False)), F.lit("bad label"))
    )
    return (
        df.withColumn("is_header", is_header)
        .withColumn("reason", F.when(~F.col("is_header"), reason))
        .withColumn("accepted", ~F.col("is_header") & F.col("reason").isNull())
        .drop("_text")
    )


def _tokens(c: Column) -> Column:
    return drop_empty_tokens(F.split(c, "/", -1))


def _counter(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def _accepted(classified: DataFrame, *kinds: str) -> DataFrame:
    return classified.where(F.col("file_kind").isin(*kinds) & F.col("accepted"))


def _latest(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per id, the row of the highest (drop_id, line_no), whatever it was received.

    ``max_by`` aggregates partially before the shuffle, so an id restated on many
    lines costs one partial row per task.
    """
    version = F.struct("drop_id", "line_no")
    best = F.max_by(F.struct(*cols), version)
    return df.groupBy(key).agg(best.alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def user_rows(classified: DataFrame) -> DataFrame:
    """Every accepted user_info line with its version (drop_id, line_no)."""
    fields = F.col("fields")
    return _accepted(classified, USER_INFO).select(
        "drop_id",
        "line_no",
        F.get(fields, 0).alias("u_id"),
        _tokens(F.get(fields, 1)).alias("u_labels"),
        _tokens(F.get(fields, 2)).alias("u_profile_words"),
        _tokens(F.get(fields, 3)).alias("u_profile_chars"),
    )


def question_rows(classified: DataFrame) -> DataFrame:
    fields = F.col("fields")
    return _accepted(classified, QUESTION_INFO).select(
        "drop_id",
        "line_no",
        F.get(fields, 0).alias("q_id"),
        F.get(fields, 1).alias("q_label"),
        _tokens(F.get(fields, 2)).alias("q_words"),
        _tokens(F.get(fields, 3)).alias("q_chars"),
        _counter(F.get(fields, 4)).alias("q_thumbs"),
        _counter(F.get(fields, 5)).alias("q_answers"),
        _counter(F.get(fields, 6)).alias("q_g_answers"),
    )


def load_users(classified: DataFrame) -> DataFrame:
    """Typed expert table: one row per accepted u_id, the latest line winning."""
    return _latest(user_rows(classified), "u_id", ["u_labels", "u_profile_words", "u_profile_chars"])


def load_questions(classified: DataFrame) -> DataFrame:
    """Typed question table with integer counters (a non-digit counter is NULL), latest line winning."""
    cols = ["q_label", "q_words", "q_chars", "q_thumbs", "q_answers", "q_g_answers"]
    return _latest(question_rows(classified), "q_id", cols)


def load_invitations(classified: DataFrame) -> DataFrame:
    """Every accepted invitation line; different lines with equal content are separate invitations."""
    fields = F.col("fields")
    return _accepted(classified, INVITED).select(
        "drop_id",
        "line_no",
        F.get(fields, 0).alias("q_id"),
        F.get(fields, 1).alias("u_id"),
        F.get(fields, 2).cast("int").alias("label"),
    )


def load_candidates(classified: DataFrame) -> DataFrame:
    """Every accepted candidate line tagged with its request set (validate or test)."""
    fields = F.col("fields")
    request_set = F.when(F.col("file_kind") == VALIDATE, F.lit("validate")).otherwise(F.lit("test"))
    return _accepted(classified, *CANDIDATE_KINDS).select(
        "drop_id",
        "line_no",
        F.get(fields, 0).alias("q_id"),
        F.get(fields, 1).alias("u_id"),
        request_set.alias("request_set"),
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with where they came from (also the file, for lines read by path) and why."""
    known = [c for c in ("file", "drop_id", "line_no", "file_kind", "received_at", "line", "reason") if c in classified.columns]
    return classified.where(~F.col("accepted") & ~F.col("is_header")).select(*known)


def intake_summary(classified: DataFrame) -> DataFrame:
    """Per file kind: distinct lines (headers excluded), accepted and rejected; accepted + rejected = lines."""
    counted = classified.where(~F.col("is_header"))
    return counted.groupBy("file_kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


# Reference SQL (DuckDB) over a view intake_lines.
_CLASSIFIED_CTE = r"""
with d as (
  select * exclude (rn) from (
    select *, row_number() over (partition by drop_id, line_no) as rn from intake_lines
  ) x where rn = 1
), t as (
  select *, regexp_replace(line, '\r$', '') as text from d
), f as (
  select *,
    case when file_kind in ('validate_nolabel', 'test_nolabel')
         then string_split(regexp_replace(text, '^\s+|\s+$', '', 'g'), ',')
         else regexp_extract_all(text, '\S+') end as fields,
    file_kind in ('validate_nolabel', 'test_nolabel')
      and regexp_replace(text, '^\s+|\s+$', '', 'g') = 'qid,uid,label' as is_header
  from t
), c as (
  select *,
    not is_header and (
      case file_kind
        when 'user_info' then len(fields) = 4 and regexp_full_match(fields[1], '[0-9a-f]{32}')
        when 'question_info' then len(fields) = 7 and regexp_full_match(fields[1], '[0-9a-f]{32}')
        when 'invited_info_train' then len(fields) = 3 and regexp_full_match(fields[1], '[0-9a-f]{32}')
             and regexp_full_match(fields[2], '[0-9a-f]{32}') and fields[3] in ('0', '1')
        when 'validate_nolabel' then (len(fields) = 2 or (len(fields) = 3 and fields[3] = ''))
             and regexp_full_match(fields[1], '[0-9a-f]{32}') and regexp_full_match(fields[2], '[0-9a-f]{32}')
        when 'test_nolabel' then (len(fields) = 2 or (len(fields) = 3 and fields[3] = ''))
             and regexp_full_match(fields[1], '[0-9a-f]{32}') and regexp_full_match(fields[2], '[0-9a-f]{32}')
        else false end) as accepted
  from f
)
"""

INGEST_SUMMARY_SQL = _CLASSIFIED_CTE + """
select file_kind, cast(count(*) as bigint) as lines,
       cast(count(*) filter (where accepted) as bigint) as accepted,
       cast(count(*) filter (where not accepted) as bigint) as rejected
from c where not is_header group by file_kind
"""

LOAD_USERS_SQL = _CLASSIFIED_CTE + """
select u_id, u_labels, u_profile_words, u_profile_chars from (
  select fields[1] as u_id,
         list_filter(string_split(fields[2], '/'), lambda x: x <> '') as u_labels,
         list_filter(string_split(fields[3], '/'), lambda x: x <> '') as u_profile_words,
         list_filter(string_split(fields[4], '/'), lambda x: x <> '') as u_profile_chars,
         row_number() over (partition by fields[1] order by drop_id desc, line_no desc) as rn
  from c where accepted and file_kind = 'user_info'
) x where rn = 1
"""

LOAD_QUESTIONS_SQL = _CLASSIFIED_CTE + """
select q_id, q_label, q_words, q_chars, q_thumbs, q_answers, q_g_answers from (
  select fields[1] as q_id, fields[2] as q_label,
         list_filter(string_split(fields[3], '/'), lambda x: x <> '') as q_words,
         list_filter(string_split(fields[4], '/'), lambda x: x <> '') as q_chars,
         case when regexp_full_match(fields[5], '[0-9]+') then try_cast(fields[5] as bigint) end as q_thumbs,
         case when regexp_full_match(fields[6], '[0-9]+') then try_cast(fields[6] as bigint) end as q_answers,
         case when regexp_full_match(fields[7], '[0-9]+') then try_cast(fields[7] as bigint) end as q_g_answers,
         row_number() over (partition by fields[1] order by drop_id desc, line_no desc) as rn
  from c where accepted and file_kind = 'question_info'
) x where rn = 1
"""

LOAD_INVITATIONS_SQL = _CLASSIFIED_CTE + """
select drop_id, line_no, fields[1] as q_id, fields[2] as u_id, cast(fields[3] as int) as label
from c where accepted and file_kind = 'invited_info_train'
"""

LOAD_CANDIDATES_SQL = _CLASSIFIED_CTE + """
select drop_id, line_no, fields[1] as q_id, fields[2] as u_id,
       case when file_kind = 'validate_nolabel' then 'validate' else 'test' end as request_set
from c where accepted and file_kind in ('validate_nolabel', 'test_nolabel')
"""
